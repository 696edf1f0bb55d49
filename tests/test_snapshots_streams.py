"""Snapshots merge in any order; streams give the batch result; restarts are safe."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rulescore.operators import households as hh
from rulescore.operators.rules import load_rules
from rulescore.operators.snapshots import read_brought, upsert
from rulescore.plans import reports, workers
from rulescore.sources.tables import read_table
from rulescore.streaming import jobs


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=f"{prefix}-", dir="/tmp")


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_household_snapshot_order_independent(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    rows = read_table(spark, base, "households")
    one = reports.upsert_households(spark, rows, _fresh("snap-one"))
    path = _fresh("snap-two")
    late, early = rows.filter(F.col("received_at") >= "2025-01-01"), rows.filter(F.col("received_at") < "2025-01-01")
    reports.upsert_households(spark, late, path)
    reports.upsert_households(spark, early, path)
    two = reports.upsert_households(spark, rows.limit(0), path)
    assert _sorted(one) == _sorted(two)
    # replaying every row again changes nothing
    three = reports.upsert_households(spark, rows, path)
    assert _sorted(one) == _sorted(three)


def test_a_merge_writes_only_its_batch_and_compaction_changes_nothing(spark, data_dir):
    rows = read_table(spark, os.path.join(data_dir, "odd"), "households")
    path = _fresh("snap-delta")
    reports.upsert_households(spark, rows, path)
    one = rows.filter(F.col("household_id") == rows.select(F.min("household_id")).first()[0])
    newer = one.limit(1).withColumn("received_at", F.lit("2099-01-01").cast(rows.schema["received_at"].dataType))
    merged = _sorted(reports.upsert_households(spark, newer, path))
    for part in ("rows", "seen"):
        assert spark.read.parquet(f"{path}/{part}/version=1").count() == 1
    reports.compact_households(spark, path)
    assert _sorted(reports.read_households(spark, path)) == merged
    assert merged == _sorted(reports.upsert_households(spark, rows, path))
    assert merged == _sorted(reports.upsert_households(spark, rows.unionByName(newer), _fresh("snap-whole")))


def test_worker_snapshot_counts_distinct_rows(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    rows = read_table(spark, base, "workers")
    snap = workers.upsert_workers(spark, rows, _fresh("wsnap"))
    want = rows.dropDuplicates().groupBy("worker_id").count()
    got = snap.select("worker_id", F.col("n_records").alias("count"))
    assert _sorted(got) == _sorted(want)


def test_household_stream_equals_batch(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    out = _fresh("hstream")
    streamed = jobs.household_stream_screening(spark, base, out_dir=out)
    rules = load_rules(read_table(spark, base, "rule_criteria"), "household")
    batch = jobs.household_stream_scores(read_table(spark, base, "households"), rules)
    assert _sorted(streamed) == _sorted(batch)
    # a restart over the same files neither loses nor repeats rows
    again = jobs.household_stream_screening(spark, base, out_dir=out)
    assert again.count() == streamed.count()


def test_late_report_equals_batch(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    streamed = jobs.late_submission_report(spark, base, out_dir=_fresh("late"))
    batch = jobs.late_counts(read_table(spark, base, "households"))
    assert _sorted(streamed) == _sorted(batch.select("day", "n_rows", "n_late", "max_delay_hours"))


def test_household_scores_do_not_depend_on_other_households(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    rows = hh.latest_households(read_table(spark, base, "households"))
    rules = load_rules(read_table(spark, base, "rule_criteria"), "household")
    from rulescore.operators.scoring import score

    full = score(hh.subject_rows(rows, "2026-01-01"), rules, ["household_id", "slot"])
    some = rows.filter(F.substring("household_id", -1, 1).isin("0", "1", "2", "3"))
    part = score(hh.subject_rows(some, "2026-01-01"), rules, ["household_id", "slot"])
    joined = part.join(full, part.columns, "left_anti")
    assert part.count() > 0 and joined.count() == 0


def test_latest_stream_scores_over_batches_with_late_old_rows(spark, data_dir):
    from rulescore.plans import households as hp

    base = os.path.join(data_dir, "odd")
    work = _fresh("latest-stream")
    rows = read_table(spark, base, "households")
    read_table(spark, base, "rule_criteria").write.parquet(f"{work}/rule_criteria.parquet")
    newer = rows.filter(F.col("received_at") >= "2025-01-01")
    older = rows.filter(F.col("received_at") < "2025-01-01")
    out = _fresh("latest-stream-out")
    newer.write.parquet(f"{work}/households.parquet")
    jobs.household_stream_latest_screening(spark, work, out_dir=out)
    older.write.mode("append").parquet(f"{work}/households.parquet")
    streamed = jobs.household_stream_latest_screening(spark, work, out_dir=out)
    assert _sorted(streamed) == _sorted(hp.household_scores(spark, base))


def test_a_merge_without_counts_reads_its_batch_once(spark, monkeypatch):
    batch = spark.createDataFrame([("a", 1, "old"), ("a", 2, "new"), ("b", 1, "one")], "id string, at int, v string")
    monkeypatch.setattr(type(batch), "persist", lambda *args: pytest.fail("the batch is kept in memory"))
    path = _fresh("merge")
    version = upsert(spark, path, batch, "id", ["at"])
    assert _sorted(read_brought(spark, path, version).select("id", "v")) == [("a", "new"), ("b", "one")]
