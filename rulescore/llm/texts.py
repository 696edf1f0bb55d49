"""Shared helpers: tables, held-out folds and flat byte views of Arrow text."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescore.session import table_dir
from rulescore.sources.tables import table_path


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    The written table cuts the lineage: a lost executor costs a re-read, not
    the work behind it.  Every call writes a folder of its own.
    """
    path = f"{table_dir(df.sparkSession, name)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(id_col: str, folds: int) -> Column:
    """Fold of a row: crc32 of its id as text, modulo ``folds``; -1 for a NULL id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(-1))


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``, those with the smallest hash of ``key``.

    The rows are counted first, so that hardly more than ``rows`` of them take
    part in the sort, however many there are.
    """
    places = 1 << 30
    share = 1.5 * rows / max(df.count(), 1)
    likely = df.filter(F.pmod(F.xxhash64(key), F.lit(places)) < int(min(1.0, share) * places)) if share < 1 else df
    return likely.orderBy(F.pmod(F.xxhash64(key), F.lit(places)), key).limit(rows)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and the offsets that bound each text.

    NULL counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
