"""Households and members that arrive on separate streams, whichever comes first.

Both feeds come in the order of ``received_at``, and either may lag behind the
other.  A member waits for the household record of its request, and a household
for its members, until the other feed is ``max_lag`` past them.  Then Spark lets
go of the record, and a member whose household never came is rejected.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescore.operators.rules import load_rules
from rulescore.operators.scoring import score
from rulescore.operators.sectioned import typed_subjects
from rulescore.operators.snapshots import append_version, current_version, read_part
from rulescore.plans.households import DEFAULT_AS_OF
from rulescore.streaming.jobs import run_stream, scores_dir

SUBJECT = ["request_id", "section", "position"]

# A feed may hold several records of one time, so the next ones are not late yet.
SAME_TIME = "1 minute"


def with_household(members: DataFrame, households: DataFrame, max_lag: str = "30 days") -> DataFrame:
    """Each member with the ``household`` of its request whose id is its family_id.

    ``members`` has request_id, received_at, family_id and other columns;
    ``households`` has request_id, received_at and household.  On streams, a
    member gets a NULL household once none can come any more.
    """
    # Spark tells lateness by timestamps with a time zone only.
    left = members.withColumn("_member_time", F.col("received_at").cast("timestamp")).withWatermark("_member_time", SAME_TIME)
    right = households.select(
        F.col("request_id").alias("_request"), F.col("received_at").cast("timestamp").alias("_household_time"), "household"
    ).withWatermark("_household_time", SAME_TIME)
    same = (
        (F.col("request_id") == F.col("_request"))
        & (F.col("family_id") == F.col("household.id"))
        & (F.col("_household_time") >= F.col("_member_time") - F.expr(f"INTERVAL {max_lag}"))
        & (F.col("_household_time") <= F.col("_member_time") + F.expr(f"INTERVAL {max_lag}"))
    )
    return left.join(right, same, "left").drop("_request", "_household_time", "_member_time")


def feed_screening(
    spark: SparkSession,
    households: DataFrame,
    members: DataFrame,
    rule_criteria: DataFrame,
    out_dir: str,
    as_of: str | _dt.date | None = DEFAULT_AS_OF,
    max_lag: str = "30 days",
    trigger_once: bool = True,
) -> DataFrame:
    """Score members against the sectioned catalog as soon as their household is known.

    Both feeds are streams; ``members`` holds conformed member fields.  Returns
    request_id, section, position, rule_name, eligible and score.  Members
    without a household are kept in the part rejects.
    """
    rules = load_rules(rule_criteria, "sectioned")
    out = scores_dir(out_dir, (as_of, max_lag), rules)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        scores = score(typed_subjects(batch.filter("household IS NOT NULL"), as_of), rules, SUBJECT)
        rejects = batch.filter("household IS NULL").drop("household")
        append_version(batch.sparkSession, out, {"scores": scores.select(*SUBJECT, "rule_name", "eligible", "score"), "rejects": rejects}, batch_id)
        batch.unpersist()

    writer = with_household(members, households, max_lag).writeStream.foreachBatch(merge)
    run_stream(writer.option("checkpointLocation", f"{out}/_checkpoint"), trigger_once)
    return read_part(spark, out, "scores", current_version(spark, out)).drop("version")
