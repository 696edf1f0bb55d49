"""Keyed tables kept current by appending: latest-wins snapshots and running results.

Each merge writes only what its batch brings, under a version of its own, and
the current state is found on reading.  So a merge costs as much as its batch,
however large the table is.

    <path>/<part>/version=<n>/bucket=<b>  rows that version n brought
    <path>/_log                           one row per committed version
    <path>/compact/through=<n>/<part>     rows of all versions up to n, resolved
    <path>/_compacted                     one row per finished compaction

A version is written first and then committed by its number in the log, so a
job that dies half-way leaves the earlier state, and a rerun of the same version
overwrites the half-written folder.  ``compact`` is a separate job that keeps
reads cheap; run it as often as reads should be.  Versions up to a finished
compaction are not read any more and may be deleted.

Tables that are read by key are dealt to ``BUCKETS`` folders by a hash of it, so
that looking up some keys reads only their buckets.

A snapshot keeps one row per key, that with the greatest order tuple, and counts
the different rows seen for the key by their fingerprints.  Neither depends on
the order in which rows arrive or on whether some arrive twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rulescore.operators.latest import latest_per_key

# Changing it makes tables that are already written unreadable by key.
BUCKETS = 32


def bucket_of(key: str | Column) -> Column:
    """Bucket of a key; a literal key gives a literal, by which Spark prunes folders."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def buckets_of(keys: DataFrame, key: str) -> list[int]:
    """The buckets that hold any of ``keys``, ``BUCKETS`` at most."""
    return [r.bucket for r in keys.select(bucket_of(key).alias("bucket")).distinct().collect()]


def _newest(spark: SparkSession, log: str, upto: int | None = None) -> int | None:
    """Highest version in a log, at most ``upto``; None for a log not written yet."""
    try:
        entries = spark.read.schema("version long").parquet(log)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return entries.filter(F.lit(True) if upto is None else F.col("version") <= upto).agg(F.max("version")).first()[0]


def commit(spark: SparkSession, log: str, version: int) -> None:
    """Add a version to a log, which makes its parts part of the table."""
    spark.range(version, version + 1, numPartitions=1).toDF("version").write.mode("append").parquet(log)


def current_version(spark: SparkSession, path: str) -> int | None:
    """Highest committed version, or None for a table not written yet."""
    return _newest(spark, f"{path}/_log")


def write_part(rows: DataFrame, path: str, key: str | None = None) -> None:
    """Write one part of a version, in buckets of ``key`` if there is one."""
    writer = rows
    if key is not None:
        # Rebalancing splits a bucket with very many rows over several files.
        writer = rows.withColumn("bucket", bucket_of(key)).hint("rebalance", "bucket").sortWithinPartitions("bucket", key)
    writer = writer.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer if key is None else writer.partitionBy("bucket")).parquet(path)
    if key is not None:
        _write_columns(rows, path)


def _write_columns(rows: DataFrame, path: str) -> None:
    # Without a row there is no bucket; this file still tells the columns.
    rows.sparkSession.createDataFrame([], rows.drop("bucket").schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/bucket=-1")


def write_buckets(rows: DataFrame, path: str, key: str) -> None:
    """Write wide rows in buckets of ``key`` as they are read, without a shuffle.

    Every task keeps a file open for each bucket, so nothing is sorted either.
    That makes more files than ``write_part`` does, up to ``BUCKETS`` a task.
    """
    conf, setting = rows.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, str(BUCKETS + 1))
    try:
        writer = rows.withColumn("bucket", bucket_of(key)).write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy("bucket").parquet(path)
    finally:
        conf.set(setting, before)
    _write_columns(rows, path)


def append_version(spark: SparkSession, path: str, parts: dict[str, DataFrame], version: int | None = None, key: str | None = None) -> int:
    """Write ``parts`` as a version and commit it.

    ``version`` pins its number (a stream passes its batch id, so a replayed
    batch rewrites its own version); by default it is the next one.  With
    ``key`` the parts are written in buckets of it.
    """
    committed = current_version(spark, path)
    if version is None:
        version = 0 if committed is None else committed + 1
    for name, rows in parts.items():
        write_part(rows, f"{path}/{name}/version={version}", key)
    if committed is None or version > committed:
        commit(spark, f"{path}/_log", version)
    return version


def read_part(spark: SparkSession, path: str, name: str, version: int, buckets: list[int] | None = None) -> DataFrame:
    """All rows of a part up to ``version``, with the version that brought them.

    ``buckets`` limits the read to some buckets.
    """

    def read(folder: str) -> DataFrame:
        rows = spark.read.parquet(folder)
        return rows if buckets is None else rows.filter(F.col("bucket").isin(buckets))

    rows = read(f"{path}/{name}").withColumn("version", F.col("version").cast("long")).filter(F.col("version") <= version)
    through = _newest(spark, f"{path}/_compacted", version)
    if through is None:
        return rows
    return read(f"{path}/compact/through={through}/{name}").unionByName(rows.filter(F.col("version") > through))


def compact(spark: SparkSession, path: str, resolve: dict[str, Callable[[DataFrame], DataFrame]], key: str | None = None) -> None:
    """Merge all committed versions into one, so that reads start from it.

    ``resolve`` names the parts and what is left of their rows.
    """
    version = current_version(spark, path)
    if version is None or version == _newest(spark, f"{path}/_compacted"):
        return
    for name, reduced in resolve.items():
        write_part(reduced(read_part(spark, path, name, version)), f"{path}/compact/through={version}/{name}", key)
    commit(spark, f"{path}/_compacted", version)


def upsert(spark: SparkSession, path: str, batch: DataFrame, key: str, order: Sequence[str], version: int | None = None) -> int:
    """Merge ``batch`` into the snapshot at ``path``; returns the version.

    ``batch`` has ``key``, the ``order`` columns and the value columns, and
    ``fp`` (row fingerprint) if different rows are to be counted.
    """
    if "fp" not in batch.columns:
        # Read once, so there is nothing to keep.
        return append_version(spark, path, {"rows": latest_per_key(batch, key, order)}, version, key)
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parts = {"rows": latest_per_key(batch.drop("fp"), key, order), "seen": batch.select(key, "fp").distinct()}
        return append_version(spark, path, parts, version, key)
    finally:
        batch.unpersist()


def read_brought(spark: SparkSession, path: str, version: int) -> DataFrame:
    """What one version brought to a snapshot: one row per key of its batch."""
    return spark.read.parquet(f"{path}/rows/version={version}").drop("bucket")


def read_latest(
    spark: SparkSession, path: str, key: str, order: Sequence[str], version: int | None = None, only: DataFrame | None = None
) -> DataFrame:
    """One row per key, the latest.

    ``version`` (default: the newest) shows an earlier state; ``only`` limits
    the result to some keys, and the read to their buckets.
    """
    if version is None:
        version = current_version(spark, path)
    rows = read_part(spark, path, "rows", version, None if only is None else buckets_of(only, key)).drop("version", "bucket")
    return latest_per_key(rows if only is None else rows.join(only, key, "left_semi"), key, order)


def read_snapshot(spark: SparkSession, path: str, key: str, order: Sequence[str], count_name: str, version: int | None = None) -> DataFrame:
    """One row per key, the latest, and the number of different rows seen for it."""
    if version is None:
        version = current_version(spark, path)
    seen = read_part(spark, path, "seen", version).drop("version", "bucket")
    counts = seen.distinct().groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return read_latest(spark, path, key, order, version).join(counts, key)


def compact_snapshot(spark: SparkSession, path: str, key: str, order: Sequence[str]) -> None:
    """Compact a snapshot table: one row per key, each fingerprint once."""
    through = F.lit(current_version(spark, path)).cast("long")
    compact(spark, path, {
        "rows": lambda rows: latest_per_key(rows.drop("version", "bucket"), key, order).withColumn("version", through),
        "seen": lambda seen: seen.drop("version", "bucket").distinct().withColumn("version", through),
    }, key)


def replace_by_key(
    spark: SparkSession, path: str, updates: DataFrame, key: str, version: int | None = None, touched: DataFrame | None = None, bucketed: bool = False
) -> int:
    """Replace the rows of some keys in the table at ``path`` by ``updates``.

    ``touched`` names the keys to replace, where some have no new row.  Used for
    running results: each stream batch carries the new rows of its keys.
    """
    keys = (updates if touched is None else touched).select(key).distinct()
    return append_version(spark, path, {"rows": updates, "keys": keys}, version, key if bucketed else None)


def read_replaced(spark: SparkSession, path: str, key: str, where: Column | None = None) -> DataFrame:
    """The current rows: of each key, those of the last version that replaced it.

    ``where`` limits the rows, by ``key`` or its bucket.
    """
    version = current_version(spark, path)
    keys, rows = (read_part(spark, path, name, version).filter(F.lit(True) if where is None else where) for name in ("keys", "rows"))
    last = keys.groupBy(key).agg(F.max("version").alias("version"))
    same = F.col(key).eqNullSafe(F.col("_key")) & (rows["version"] == last["version"])
    return rows.join(last.withColumnRenamed(key, "_key"), same, "left_semi").drop("version", "bucket")
