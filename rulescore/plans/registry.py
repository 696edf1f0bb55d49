"""Keys of arriving requests, checked against all households and members stored before.

The registry is kept in key buckets: households with the request that first
named them, members with the request that brought them, and rejected members
with the reasons.  An intake reads only the buckets of its own keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescore.functions.text import sorted_reasons
from rulescore.operators.arrays import explode_structs
from rulescore.operators.sectioned import union_members
from rulescore.operators.snapshots import buckets_of, commit, current_version, read_part, write_part
from rulescore.session import table_dir
from rulescore.sources.sinks import write_table
from rulescore.sources.tables import read_table

REJECT_COLUMNS = ["request_id", "section", "position", "member_id", "reasons", "stored_request_id"]


def take_in(spark: SparkSession, requests: DataFrame, path: str) -> None:
    """Store the households and members of ``requests`` and reject members with bad keys.

    Requests count in the order of received_at and request_id, after those of
    earlier intakes; requests that were taken in before are left out.  Each
    household is stored first.  A member is rejected without an id
    (missing_id), if its family_id names no household stored so far
    (no_family), and if a stored member has its id (duplicate_id).  Rejected
    members take up no id.
    """
    newest = current_version(spark, path)
    version = 0 if newest is None else newest + 1

    def store(rows: DataFrame, name: str, key: str) -> None:
        write_part(rows, f"{path}/{name}/version={version}", key)

    def stored(name: str, key: str, wanted: DataFrame) -> DataFrame:
        """All rows of a part for the buckets of ``wanted`` keys, this intake's included."""
        return read_part(spark, path, name, version, buckets_of(wanted, key)).drop("bucket")

    if newest is not None:
        requests = requests.join(read_part(spark, path, "requests", newest).select("request_id"), "request_id", "left_anti")
    requests = write_table(requests.withColumn("version", F.lit(version).cast("long")), f"{path}/intake-{version}")
    store(requests.select("request_id"), "requests", "request_id")

    turn = F.struct("version", "received_at", "request_id")
    households = requests.filter("household.id IS NOT NULL").groupBy(F.col("household.id").alias("household_id")).agg(F.min(turn).alias("since"))
    store(households, "households", "household_id")
    members = explode_structs(requests, ["version", "received_at", "request_id"], union_members(requests), "section").select(
        "version", "received_at", "request_id", "section", "position", F.col("id").alias("member_id"), F.col("family_id").alias("household_id")
    )
    # Both sides are written tables, so that Spark can split a household with very many members.
    known = stored("households", "household_id", members).groupBy("household_id").agg(F.min("since").alias("since"))
    known = write_table(known, f"{path}/known-{version}")
    with_family = members.join(known, "household_id", "left").withColumn("has_family", F.coalesce(F.col("since") <= turn, F.lit(False))).drop("since")
    checked = write_table(with_family, f"{path}/checked-{version}")

    place = F.struct("version", "received_at", "request_id", "section", "position")
    candidates = checked.filter("has_family AND member_id IS NOT NULL")
    first = candidates.groupBy("member_id").agg(F.min(place).alias("place"))
    if newest is not None:
        taken = read_part(spark, path, "members", newest, buckets_of(candidates, "member_id")).select("member_id")
        first = first.join(taken, "member_id", "left_anti")
    store(first, "members", "member_id")

    judged = checked.join(stored("members", "member_id", checked).select("member_id", F.col("place").alias("stored")), "member_id", "left")
    duplicate = F.coalesce(F.col("stored") < place, F.lit(False))
    reasons = sorted_reasons((F.col("member_id").isNull(), "missing_id"), (~F.col("has_family"), "no_family"), (duplicate, "duplicate_id"))
    rejects = judged.select(
        "request_id", "section", "position", "member_id", reasons.alias("reasons"), F.when(duplicate, F.col("stored.request_id")).alias("stored_request_id")
    )
    store(rejects.filter(F.size("reasons") > 0), "rejects", "request_id")
    commit(spark, f"{path}/_log", version)


def rejected_members(spark: SparkSession, path: str) -> DataFrame:
    """All members that intakes rejected so far, with the reasons."""
    return read_part(spark, path, "rejects", current_version(spark, path)).select(*REJECT_COLUMNS)


def stored_key_check(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take in the sectioned requests that aren't stored yet; return all rejected members."""
    out = out_dir or table_dir(spark, "stored_key_check", base_dir)
    take_in(spark, read_table(spark, base_dir, "sectioned_households"), out)
    return rejected_members(spark, out)


# Expected-result SQL (DuckDB, tables as views).
STORED_KEY_CHECK_SQL = """
WITH entries AS (
  SELECT request_id, received_at, 'bocw' AS section, unnest(bocw) AS m, generate_subscripts(bocw, 1) AS position FROM sectioned_households
), more AS (
  SELECT request_id, received_at, section, CAST(position AS INTEGER) AS position, m.id AS member_id, m.family_id FROM entries
  UNION ALL
  SELECT request_id, received_at, 'pmmvy', CAST(position AS INTEGER), m.id, m.family_id
  FROM (SELECT request_id, received_at, unnest(pmmvy) AS m, generate_subscripts(pmmvy, 1) AS position FROM sectioned_households)
  UNION ALL
  SELECT request_id, received_at, 'rte', CAST(position AS INTEGER), m.id, m.family_id
  FROM (SELECT request_id, received_at, unnest(rte) AS m, generate_subscripts(rte, 1) AS position FROM sectioned_households)
), turns AS (
  SELECT request_id, household.id AS household_id, row_number() OVER (ORDER BY received_at, request_id) AS turn FROM sectioned_households
), since AS (
  SELECT household_id, min(turn) AS turn FROM turns WHERE household_id IS NOT NULL GROUP BY household_id
), checked AS (
  SELECT more.*, t.turn, coalesce(s.turn <= t.turn, false) AS has_family
  FROM more JOIN turns t USING (request_id) LEFT JOIN since s ON s.household_id = more.family_id
), stored AS (
  SELECT member_id, request_id AS stored_request_id, (turn, section, position) AS place FROM checked WHERE has_family AND member_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY turn, section, position) = 1
), judged AS (
  SELECT c.*, s.stored_request_id, coalesce(s.place < (c.turn, c.section, c.position), false) AS duplicate
  FROM checked c LEFT JOIN stored s USING (member_id)
)
SELECT request_id, section, position, member_id, list_filter([
    CASE WHEN duplicate THEN 'duplicate_id' END, CASE WHEN member_id IS NULL THEN 'missing_id' END, CASE WHEN NOT has_family THEN 'no_family' END
  ], lambda x: x IS NOT NULL) AS reasons, CASE WHEN duplicate THEN stored_request_id END AS stored_request_id
FROM judged WHERE duplicate OR member_id IS NULL OR NOT has_family
"""
