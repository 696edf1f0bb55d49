"""Arriving intake: any order, any cut into batches and any restart gives one result."""

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from rulescore.operators.arrays import explode_structs
from rulescore.operators.scoring import score
from rulescore.operators.sectioned import subject_rows, union_members
from rulescore.operators.snapshots import bucket_of, read_part
from rulescore.plans import history, registry
from rulescore.plans.sectioned import sectioned_rules
from rulescore.sources.tables import read_table
from rulescore.streaming import feeds, requests


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=f"{prefix}-", dir="/tmp")


def _sorted(df):
    return sorted(map(repr, df.collect()))


def test_requests_are_scored_or_rejected_once(spark, data_dir):
    base, out = os.path.join(data_dir, "sf0.001"), _fresh("requests")
    criteria = read_table(spark, base, "rule_criteria")
    # Made-up requests: a household with one member of its own, and broken bodies.
    member = '{"id":"m1","family_id":"%s","name":"Asha","dob":"1990-01-01T00:00:00.000Z","labour_card_status":"To be Applied"}'
    good = '{"beneficiaries":[{"household":{"id":"h1","place_of_residence":"Delhi"},"bocw":[' + member % "h1" + "," + member % "h2" + "]}]}"
    bodies = {
        "good": good, "twice": good.replace("}]}]}", "}]},null," + good[len('{"beneficiaries":[') :]), "empty": '{"beneficiaries":[]}',
        "cut": good[:-1], "trailing": good + "}", "second": good + good, "list": f"[{good}]", "no list": '{"other":1}', "object": '{"beneficiaries":{}}', "null": None,
    }
    want = {(name, "rejected", 0, 0) for name in bodies} - {(n, "rejected", 0, 0) for n in ("good", "twice", "empty")} | {
        ("good", "scored", 1, 1), ("twice", "scored", 2, 2), ("empty", "scored", 0, 0)
    }
    rows = spark.createDataFrame(list(bodies.items()), requests.REQUEST)
    rows.filter("request_id < 'm'").repartition(3).write.mode("append").json(f"{out}/in")
    requests.request_stream(spark, f"{out}/in", criteria, out, files_per_batch=1)
    rows.filter("request_id >= 'm'").write.mode("append").json(f"{out}/in")
    for _ in range(2):
        found = requests.request_stream(spark, f"{out}/in", criteria, out)
        assert sorted(map(tuple, found.collect())) == sorted(want)


def test_a_member_meets_its_household_whichever_comes_first(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    table, criteria = read_table(spark, base, "sectioned_households"), read_table(spark, base, "rule_criteria")
    keys = ["request_id", "section", "position"]
    want = score(subject_rows(table, "2026-01-01"), sectioned_rules(spark, base), keys).select(*keys, "rule_name", "eligible", "score")
    early = F.col("received_at") < "2025-01-01"
    parts = {
        "households": table.select("request_id", "received_at", "household"),
        "members": explode_structs(table, ["request_id", "received_at"], union_members(table), "section"),
    }
    for first in parts:
        out = _fresh("feeds")
        # One feed is there first, up to the end of the year; the other one catches up.
        for name, rows in parts.items():
            rows.filter(early if name == first else F.lit(False)).coalesce(1).write.parquet(f"{out}/{name}")
        for later in (None, early, ~early):
            for name, rows in parts.items():
                if later is not None and not (name == first and later is early):
                    rows.filter(later).coalesce(1).write.mode("append").parquet(f"{out}/{name}")
            streams = [spark.readStream.schema(rows.schema).parquet(f"{out}/{name}") for name, rows in parts.items()]
            found = feeds.feed_screening(spark, *streams, criteria, out, "2026-01-01", max_lag="400 days")
        assert _sorted(found) == _sorted(want)


def test_members_whose_household_never_comes_are_rejected(spark, data_dir):
    out = _fresh("orphans")
    criteria = read_table(spark, os.path.join(data_dir, "sf0.001"), "rule_criteria")
    table = read_table(spark, os.path.join(data_dir, "sf0.001"), "sectioned_households").limit(1)
    day = lambda n: datetime.datetime(2025, 1, 1) + datetime.timedelta(days=n)
    member = explode_structs(table, ["request_id", "received_at"], union_members(table), "section").schema
    households = "request_id string, received_at timestamp_ntz, household struct<id:string,annual_income:double,place_of_residence:string>"
    row = lambda request, n, family: {f.name: None for f in member} | {"request_id": request, "received_at": day(n), "section": "rte", "position": 1, "family_id": family}
    spark.createDataFrame([row("a", 0, "h"), row("b", 0, "other"), row("c", 90, "h")], member).write.parquet(f"{out}/members")
    spark.createDataFrame([("a", day(0), ("h", None, None)), ("b", day(0), ("h", None, None)), ("d", day(90), ("h", None, None))], households).write.parquet(f"{out}/households")
    streams = [spark.readStream.schema(spark.read.parquet(f"{out}/{n}").schema).parquet(f"{out}/{n}") for n in ("households", "members")]
    scores = feeds.feed_screening(spark, *streams, criteria, out)
    assert {r.request_id for r in scores.collect()} == {"a"}
    # The member of c may still meet its household; that of b can't any more.
    (folder,) = [f for f in os.listdir(out) if f.startswith("scores-")]
    assert [r.request_id for r in read_part(spark, f"{out}/{folder}", "rejects", 99).collect()] == ["b"]


def test_intakes_in_turn_give_the_rejects_of_one(spark, data_dir):
    rows = read_table(spark, os.path.join(data_dir, "odd"), "sectioned_households")
    one, many = _fresh("keys-one"), _fresh("keys-many")
    registry.take_in(spark, rows, one)
    for until in ("2024-06-01", "2025-03-01", "2099-01-01"):
        # Requests that were taken in before come again.
        registry.take_in(spark, rows.filter(F.col("received_at") < until), many)
    assert _sorted(registry.rejected_members(spark, one)) == _sorted(registry.rejected_members(spark, many))


def test_history_grows_in_any_order(spark, data_dir):
    rows = read_table(spark, os.path.join(data_dir, "odd"), "households")
    one, many = _fresh("history-one"), _fresh("history-many")
    history.add_submissions(spark, rows, one)
    late = F.pmod(F.xxhash64("household_id", "received_at", "caste"), F.lit(2)) == 0
    history.add_submissions(spark, rows.filter(late), many)
    history.add_submissions(spark, rows.filter(~late), many)
    whole = history.read_history(spark, many)
    assert _sorted(history.read_history(spark, one)) == _sorted(whole)
    busiest = whole.groupBy("household_id").count().orderBy(F.desc("count")).first().household_id
    alone = history.read_history(spark, many, busiest)
    assert _sorted(alone) == _sorted(whole.filter(F.col("household_id") == busiest))
    # Only the household's own bucket is read.
    bucket = spark.range(1).select(bucket_of(F.lit(busiest)).alias("b")).first().b
    plan = alone._jdf.queryExecution().executedPlan().toString()
    assert "bucket#" in plan and all(f"= {bucket})" in line for line in plan.splitlines() if "PartitionFilters" in line)


def test_history_compares_marks_and_resolves_ties_by_whole_submissions(spark):
    at = datetime.datetime(2025, 1, 1)

    def submission(day, pincode, *names):
        members = [{"name": n} for n in names]
        return ("h", at, at + datetime.timedelta(days=day), {"pincode": pincode}, members)

    # Made-up submissions: on day 1 two rank alike and differ in a name only.
    rows = [submission(0, "1", "Asha", "Ravi"), submission(1, "1", "Asha", "Ravi"), submission(1, "1", "Asha", "Mina"), submission(2, "2", "Asha", "Ravi")]
    schema = "household_id string, surveyed_at timestamp_ntz, received_at timestamp_ntz, location struct<pincode: string, village: string>, members array<struct<name: string>>"
    path = _fresh("history-ties")
    history.add_submissions(spark, spark.createDataFrame(rows, schema), path)
    found = history.read_history(spark, path).orderBy("valid_from").collect()
    assert [r.changed_fields for r in found] == [None, [], ["location"]]
    stored = dict(spark.read.parquet(f"{path}/versions").dtypes)
    assert (stored["members"], stored["location"]) == ("binary", "binary")
