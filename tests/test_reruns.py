"""Jobs run twice, with other dates or newer rows, and inputs of unusual size or form."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rulescore.functions.text import number
from rulescore.operators.rules import load_rules
from rulescore.plans import households, reports, workers
from rulescore.sources.tables import read_table
from rulescore.streaming import jobs


@pytest.fixture
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def total(scores):
    return round(scores.agg(F.sum("score")).first()[0], 6)


def test_results_of_an_earlier_run_stay_readable(spark, base):
    first = workers.worker_screening_batch(spark, base, as_of="2026-01-01")
    before = total(first)
    second = workers.worker_screening_batch(spark, base, as_of="2030-01-01")
    assert total(first) == before != total(second)


def test_stream_scores_follow_the_date(spark, base):
    out = tempfile.mkdtemp(prefix="dates-", dir="/tmp")
    for as_of in ("2026-01-01", "2030-01-01"):
        streamed = jobs.worker_stream_screening(spark, base, as_of=as_of, out_dir=out)
        rules = load_rules(read_table(spark, base, "rule_criteria"), "worker")
        assert total(streamed) == total(jobs.worker_stream_scores(read_table(spark, base, "workers"), rules, as_of))


def test_scores_go_when_a_newer_submission_has_no_members(spark, base):
    folder = tempfile.mkdtemp(prefix="newer-", dir="/tmp")
    rows = read_table(spark, base, "households")
    read_table(spark, base, "rule_criteria").write.parquet(f"{folder}/rule_criteria.parquet")
    rows.write.parquet(f"{folder}/households.parquet")
    scored = jobs.household_stream_latest_screening(spark, folder)
    gone = scored.select("household_id").first()[0]
    newer = rows.filter(F.col("household_id") == gone).limit(1)
    newer = newer.withColumns({"received_at": F.lit("2099-01-01").cast(rows.schema["received_at"].dataType), "members": F.lit(None).cast(rows.schema["members"].dataType)})
    newer.write.mode("append").parquet(f"{folder}/households.parquet")
    after = jobs.household_stream_latest_screening(spark, folder)
    assert after.filter(F.col("household_id") == gone).count() == 0
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, households.household_screening_batch(spark, folder).select(*after.columns).collect()))


def test_only_plain_decimals_are_numbers(spark):
    texts = ["75d", "0x1p3", "NaN", " 77 ", "-1", "56.20", "Infinity", "", None, ".5", "1e3"]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", number("t").alias("n"))
    assert [r.n for r in found.orderBy("i").collect()] == [None, None, None, 77.0, -1.0, 56.2, None, None, None, 0.5, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_null_members_count_as_none(spark, base, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = read_table(spark, base, "households").limit(1)
        rows = rows.withColumn("members", F.lit(None).cast(rows.schema["members"].dataType))
        snapshot = reports.upsert_households(spark, rows, tempfile.mkdtemp(prefix="null-", dir="/tmp"))
        assert snapshot.first().n_members == 0
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_large_catalogs_load(spark):
    rows = spark.range(25_000).select(
        F.concat(F.lit("rule "), (F.col("id") / 5).cast("int")).alias("rule_name"), F.lit(None).cast("string").alias("rule_id"),
        F.lit("worker").alias("catalog"), (F.col("id") / 5).cast("int").alias("rule_ord"), (F.col("id") % 5).cast("int").alias("criterion_ord"),
        F.lit("age > 1").alias("predicate"), F.lit(None).cast("string").alias("probe"), F.lit(None).cast("string").alias("exclusion"),
        F.lit(None).cast("string").alias("department"), F.lit(None).cast("string").alias("description"),
    )
    assert sum(len(r.criteria) for r in load_rules(rows, "worker")) == 25_000
