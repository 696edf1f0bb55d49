"""Catalog comparison, forecasts, bottlenecks and double registrations on small
rows whose results are written out or found by brute force."""

import datetime
import os

import pytest
from pyspark.sql import functions as F
from rulescore.operators.review import criterion_obstacles, eligibility_changes, outcome_changes
from rulescore.operators.rules import CatalogError, Criterion, Rule, load_catalogs
from rulescore.plans.registrations import similar_members
from rulescore.plans.review import catalog_changes
from rulescore.sources.tables import read_table

ADULT = Criterion(1, "age_years >= 18", "dob")
CARD = Criterion(2, "card = true", "card")


@pytest.fixture(scope="module")
def people(spark):
    rows = [("a", datetime.date(2000, 5, 1), True), ("b", datetime.date(2010, 5, 1), True), ("c", datetime.date(1990, 5, 1), None), ("d", None, False)]
    frame = spark.createDataFrame(rows, "subject_id string, dob date, card boolean")
    return frame.withColumns({"age_years": F.lit(2026) - F.year("dob"), "as_of": F.lit("2026-01-01").cast("date")})


def rows_of(frame):
    return sorted(map(tuple, frame.collect()))


def test_edits_show_whose_outcome_changes(people):
    old = [Rule("grant", (ADULT, CARD)), Rule("same", (ADULT, CARD)), Rule("gone", (CARD,))]
    new = [Rule("grant", (ADULT,)), Rule("same", (Criterion(1, CARD.predicate, "card"), Criterion(2, ADULT.predicate, "dob")), rule_id="S-2")]
    found = rows_of(outcome_changes(people, old, new, "subject_id"))
    assert found == [
        ("a", "gone", True, False, 1.0, 0.0),
        ("b", "gone", True, False, 1.0, 0.0),
        ("c", "gone", False, False, 0.001, 0.0),
        ("c", "grant", False, True, 0.5005, 1.0),
        ("d", "grant", False, False, 0.0, 0.001),
    ]
    swapped = rows_of(outcome_changes(people, new, old, "subject_id"))
    assert swapped == [(s, r, b, a, y, x) for s, r, a, b, x, y in found]
    assert rows_of(outcome_changes(people, old, old, "subject_id")) == []


def test_catalog_changes_check_positions(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    rules = read_table(spark, base, "rule_criteria")
    assert catalog_changes(spark, base, rules, rules).count() == 0
    assert load_catalogs(rules.limit(0))["worker"] == []
    repeated = rules.withColumn("criterion_ord", F.lit(1))
    with pytest.raises(Exception, match="repeats a criterion position") as error:
        catalog_changes(spark, base, rules, repeated)
    assert not isinstance(error.value, (KeyError, CatalogError))


def test_obstacles(people):
    found = rows_of(criterion_obstacles(people, [Rule("grant", (ADULT, CARD)), Rule("card", (CARD,))]).groupBy("rule_name", "criterion_ord", "status", "sole_obstacle").count())
    assert found == [
        ("card", 2, "fail", True, 1), ("card", 2, "pass", False, 2), ("card", 2, "unknown", True, 1),
        ("grant", 1, "fail", True, 1), ("grant", 1, "pass", False, 2), ("grant", 1, "unknown", False, 1),
        ("grant", 2, "fail", False, 1), ("grant", 2, "pass", False, 2), ("grant", 2, "unknown", True, 1),
    ]


def test_time_alone_changes_outcomes(people):
    rule = Rule("young adult", (Criterion(1, "age_years BETWEEN 18 AND 19", "dob"), CARD))
    dates = [F.add_months(F.lit("2024-02-29").cast("date"), 12 * k) for k in range(8)]
    assert rows_of(eligibility_changes(people, [rule], dates, "subject_id")) == [
        ("b", "young adult", datetime.date(2028, 2, 29), True),
        ("b", "young adult", datetime.date(2030, 2, 28), False),
    ]


def test_similar_members_join_sends_no_side_whole(spark, capsys):
    members = spark.createDataFrame([("h1", 1, "asha", "1990-01-01", "1")], "household_id string, slot int, name string, dob string, pincode string")
    similar_members(members.filter("slot > 0").limit(1), 0.85).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_similar_members_shuffles_each_member_once(spark, capsys):
    members = spark.createDataFrame([("h1", 1, "asha", "1990-01-01", "1")], "household_id string, slot int, name string, dob string, pincode string")
    similar_members(members, 0.85).explain()
    plan = capsys.readouterr().out
    assert "Generate" not in plan and "hashpartitioning(dob" in plan


def test_similar_members_of_odd_rows(spark):
    rows = [
        ("h1", 1, "asha devi", "1990-01-01", "1"), ("h2", 1, "asha devi", "1990-01-01", "1"), ("h2", 1, "asha devi", "1990-01-01", "1"),
        ("h3", 1, None, "1990-01-01", "1"), ("h3", 2, "asha devi", None, "1"), ("h3", 3, "asha devi", "1990-01-01", None),
        ("h4", 1, "asha devi", "1990-01-01", "2"), (None, 1, "asha devi", "1990-01-01", "1"), ("h5", 1, "", "1990-01-01", "1"),
    ]
    members = spark.createDataFrame(rows, "household_id string, slot int, name string, dob string, pincode string")
    assert rows_of(similar_members(members, 0.85)) == [("h1", 1, "h2", 1, 1.0)] * 2
