"""Keep the latest record per key, and count distinct submissions.

Both use a grouped aggregate rather than a ranking window: the aggregate
combines map-side, so a key holding a third of all rows is reduced inside
every map task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Column, order_by: Sequence[str], key_name: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` tuple.

    Of rows tied on it, the greatest counts when their other columns are
    compared one by one in the order of ``df`` (NULL lowest, text by code
    point), so the pick never depends on partitioning or arrival order.  Output
    columns are the input columns in input order.

    A key given by name leaves the aggregate as the grouping column itself, so
    the output keeps its hash partitioning on the key and later per-key
    aggregates and windows need no further shuffle.
    """
    named = isinstance(key, str)
    others = [c for c in df.columns if c not in order_by and not (named and c == key)]
    row = F.struct(*[F.col(f"`{c}`") for c in (*order_by, *others)])
    latest = df.groupBy(key if named else key.alias(key_name or "_key")).agg(F.max(row).alias("_latest"))
    return latest.select(*[F.col(key) if named and c == key else F.col(f"_latest.`{c}`").alias(c) for c in df.columns])


def _fingerprint_parts(df: DataFrame) -> list[Column]:
    cols = [F.col(f"`{c}`") for c in df.columns]
    # Hashes skip NULLs, so NULL and an empty list would hash alike: the
    # NULL mask and the list sizes keep such rows apart.
    nulls = [c.isNull() for c in cols]
    sizes = [F.size(F.col(f"`{c}`")) for c, t in df.dtypes if t.startswith("array")]
    return cols + nulls + sizes


def row_fingerprint(df: DataFrame) -> Column:
    """A 96-bit fingerprint of the whole row, for counting distinct copies."""
    parts = _fingerprint_parts(df)
    return F.struct(F.xxhash64(*parts).alias("h1"), F.hash(*parts).alias("h2"))
