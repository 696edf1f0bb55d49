"""Sinks: written tables, JSON result documents and wide CSV exports.

Tables are Parquet folders.  Writing a result and reading it back also cuts
the lineage, so a lost executor after the write costs a re-read, not a
recomputation of the whole job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write JSON Lines keeping NULL fields as explicit nulls.

    Dates become yyyy-MM-dd text; NaN scores become null.
    """
    cleaned = df.select(
        *[
            F.when(~F.isnan(F.col(c)), F.col(c)).alias(c) if t in ("double", "float") else F.col(c)
            for c, t in df.dtypes
        ]
    )
    (
        cleaned.write.mode(mode)
        .option("ignoreNullFields", False)
        .option("dateFormat", "yyyy-MM-dd")
        .json(path)
    )


def write_wide_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one CSV row per subject with a header; nested columns become JSON text.

    Quotes, line breaks and outer spaces survive; an empty text reads back as NULL.
    """
    flat = df.select(
        *[
            F.to_json(F.col(f"`{c}`")).alias(c)
            if t.startswith(("array", "struct", "map"))
            else F.col(f"`{c}`")
            for c, t in df.dtypes
        ]
    )
    writer = flat.write.mode(mode).option("header", True).option("escape", '"')
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
