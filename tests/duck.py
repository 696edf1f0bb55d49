"""Compare a job's result with SQL that DuckDB runs over the same tables."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = (
    "households", "workers", "sectioned_households", "survey_wide",
    "rule_criteria", "rule_helpers", "column_map", "documents",
)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


class _Float(float):
    """A float that compares equal within a relative 1e-9 (sums may differ in order)."""

    def __eq__(self, other):
        if isinstance(other, bool) or not isinstance(other, (int, float)):
            return False
        return math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-12)

    def __ne__(self, other):
        return not self.__eq__(other)

    __hash__ = float.__hash__

    def __repr__(self):
        return f"{float(self):.6g}"


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (datetime.datetime, pd.Timestamp)):
        v = v.to_pydatetime() if isinstance(v, pd.Timestamp) else v
        if v.time() == datetime.time(0):
            return v.date().isoformat()
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return _Float(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, str):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def compare(spark_df, sql: str, sf_dir: str) -> tuple[bool, str]:
    got = spark_df.toPandas()
    want = duck(sf_dir).execute(sql).df()
    cols = list(got.columns)
    if sorted(cols) != sorted(want.columns):
        return False, f"columns differ: {cols} vs {list(want.columns)}"
    a, b = rows(got, cols), rows(want, cols)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    if bad:
        return False, f"{len(bad)} rows differ, first: {bad[0]}"
    return True, f"{len(a)} rows equal"
