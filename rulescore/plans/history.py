"""Every version of a household's answers, each with its period of validity.

An old decision can then be checked against the answers of its day.  The
history is a stored table in key buckets.  New submissions, late ones too, are
added to it: the households they belong to get their periods anew, and all
others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from rulescore.operators.households import pincode_text
from rulescore.operators.latest import latest_per_key
from rulescore.operators.snapshots import bucket_of, buckets_of, current_version, read_part, read_replaced, replace_by_key, write_buckets
from rulescore.session import table_dir
from rulescore.sources.sinks import write_table
from rulescore.sources.tables import read_table

KEY, TIME = "household_id", "received_at"
PERIOD_COLUMNS = [KEY, "valid_from", "valid_to", "changed_fields"]


def _ranks() -> dict[str, Column]:
    """What decides, after ``surveyed_at``, which of several submissions counts."""
    return {"_size": F.when(F.col("members").isNull(), 0).otherwise(F.size("members")), "_pincode": pincode_text(F.col("location"))}


def submissions(rows: DataFrame) -> DataFrame:
    """One row per household and time of arrival.

    Of rows that share both, the one surveyed last counts, then that with most
    members, the greatest postal code, and the greatest other columns in order.
    """
    ranks = _ranks()
    return latest_per_key(rows.withColumns(ranks), F.struct(KEY, TIME), ["surveyed_at", *ranks]).drop(*ranks)


def marks(rows: DataFrame) -> dict[str, Column]:
    """For each column of answers a short value that is equal where the answers are.

    Texts are short already; lists and structs, which make up most of a
    submission, are replaced by a digest of 128 bits.
    """

    def mark(name: str, dtype: str) -> Column:
        if not dtype.startswith(("array", "struct")):
            return F.col(name)
        return F.substring(F.unhex(F.sha2(F.to_json(name, {"ignoreNullFields": "true"}), 256)), 1, 16)

    return {c: mark(c, t) for c, t in rows.dtypes if c not in (KEY, TIME, "surveyed_at")}


def marked_versions(rows: DataFrame, path: str, version: int) -> DataFrame:
    """The rows of ``submissions`` with marks for answers, as a table under ``path``.

    Only marks are shuffled.  Whole submissions are compared just for the
    households and times at which different ones rank alike.
    """
    found = marks(rows)
    one = F.xxhash64(*found.values(), *[m.isNull() for m in found.values()])
    rank = F.struct("surveyed_at", *[c.alias(name) for name, c in _ranks().items()])
    fields = F.struct(*[m.alias(c) for c, m in found.items()])
    narrow = rows.select(KEY, TIME, rank.alias("rank"), one.alias("one"), fields.alias("fields"))
    # The highest-ranking rows are alike if the greatest of their hashes is also the least.
    greatest = narrow.groupBy(KEY, TIME).agg(F.max(F.struct("rank", "one", "fields")).alias("last"), F.max(F.struct("rank", F.bitwise_not("one").alias("not"))).alias("least"))
    tied = F.col("last.one") != F.bitwise_not(F.col("least.not"))
    versions = write_table(greatest.select(KEY, TIME, "last.fields.*", tied.alias("tied")), f"{path}/versions/version={version}")
    # As a table of its own its size is known, so few ties are sent to the submissions.
    ties = write_table(versions.filter("tied").select(KEY, TIME), f"{path}/ties/version={version}")
    versions = versions.filter("NOT tied").drop("tied")
    if ties.isEmpty():
        return versions
    resolved = submissions(rows.join(ties, [KEY, TIME], "left_semi").select(rows.columns))
    resolved = resolved.select(KEY, TIME, *[m.alias(c) for c, m in marks(resolved).items()])
    return versions.unionByName(write_table(resolved, f"{path}/resolved/version={version}"))


def periods(versions: DataFrame) -> DataFrame:
    """household_id, valid_from, valid_to and changed_fields of each version.

    ``versions`` has one row per household and ``received_at``.  A household
    is compared month by month, so that one with very many versions is spread
    over tasks; each month also sees the version before it and the time of the
    one after it.  ``versions`` is read several times, so it should be a table.
    """
    names = sorted(c for c in versions.columns if c not in (KEY, TIME, "surveyed_at"))
    month = 12 * F.year(TIME) + F.month(TIME)
    rows = versions.select(KEY, month.alias("month"), F.col(TIME).alias("at"), F.struct(*names).alias("fields"), F.lit(True).alias("own"))
    months = rows.groupBy(KEY, "month").agg(F.min("at").alias("first"), F.max(F.struct("at", "fields")).alias("last"))
    by_month = Window.partitionBy(KEY).orderBy("month")
    edges = months.select(KEY, "month", F.lag("last").over(by_month).alias("before"), F.lead("first").over(by_month).alias("after"))
    before = edges.filter("before IS NOT NULL").select(KEY, "month", "before.at", "before.fields", F.lit(False).alias("own"))
    after = edges.filter("after IS NOT NULL").select(
        KEY, "month", F.col("after").alias("at"), F.lit(None).cast(rows.schema["fields"].dataType).alias("fields"), F.lit(False).alias("own")
    )
    in_month = Window.partitionBy(KEY, "month").orderBy("at")
    found = rows.union(before).union(after).select("*", F.lag("fields").over(in_month).alias("previous"), F.lead("at").over(in_month).alias("valid_to"))
    changed = F.array(*[F.when(~F.col(f"previous.{c}").eqNullSafe(F.col(f"fields.{c}")), F.lit(c)) for c in names])
    return found.filter("own").select(
        KEY, F.col("at").alias("valid_from"), "valid_to", F.when(F.col("previous").isNotNull(), F.array_compact(changed)).alias("changed_fields")
    )


def add_submissions(spark: SparkSession, rows: DataFrame, path: str, version: int | None = None) -> int:
    """Add household rows to the history at ``path``, in any order; returns the version.

    Only the buckets of their households are read, and only the periods of
    these households are written.
    """
    newest = current_version(spark, path)
    if version is None:
        version = 0 if newest is None else newest + 1
    brought = f"{path}/submissions/version={version}"
    write_buckets(rows, brought, KEY)
    touched = spark.read.parquet(brought).select(KEY).distinct()
    if newest is None:
        stored = spark.read.parquet(brought).drop("bucket")
    else:
        stored = read_part(spark, path, "submissions", version, buckets_of(touched, KEY)).drop("version", "bucket")
        stored = stored.join(touched, KEY, "left_semi")
    return replace_by_key(spark, path, periods(marked_versions(stored, path, version)), KEY, version, touched, bucketed=True)


def read_history(spark: SparkSession, path: str, household_id: str | None = None) -> DataFrame:
    """The history at ``path``, or that of one household, which reads its bucket alone."""
    one = None
    if household_id is not None:
        one = (F.col("bucket") == bucket_of(F.lit(household_id))) & (F.col(KEY) == household_id)
    return read_replaced(spark, path, KEY, one).select(*PERIOD_COLUMNS)


def household_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add all household submissions to the stored history and return it."""
    out = out_dir or table_dir(spark, "household_history", base_dir)
    add_submissions(spark, read_table(spark, base_dir, "households"), out)
    return read_history(spark, out)


# Expected-result SQL (DuckDB, tables as views).
_COMPARED = (
    "caste", "caste_category", "has_phone", "has_residence_certificate", "are_forest_dwellers", "location", "members",
    "neighbourhood_phone", "pr_of_cg", "pregnant_names", "ptgo_or_pvtg", "ration_card_type",
)
HOUSEHOLD_HISTORY_SQL = f"""
WITH versions AS (
  SELECT * FROM households QUALIFY row_number() OVER (
    PARTITION BY household_id, received_at
    ORDER BY surveyed_at DESC, coalesce(len(members), 0) DESC, nullif(trim(location.pincode), '') DESC NULLS LAST) = 1
), compared AS (
  SELECT household_id, received_at AS valid_from, lead(received_at) OVER w AS valid_to, row_number() OVER w AS n,
    {", ".join(f"lag({c}) OVER w IS DISTINCT FROM {c} AS new_{c}" for c in _COMPARED)}
  FROM versions WINDOW w AS (PARTITION BY household_id ORDER BY received_at)
)
SELECT household_id, valid_from, valid_to, CASE WHEN n > 1 THEN list_sort(list_filter(
  [{", ".join(f"CASE WHEN new_{c} THEN '{c}' END" for c in _COMPARED)}], lambda x: x IS NOT NULL)) END AS changed_fields
FROM compared
"""
