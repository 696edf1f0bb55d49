"""Flat-table features equal the document features; helper columns; sentinel mode."""

import os

import pytest
from pyspark.sql import functions as F

from rulescore.operators import households as hh
from rulescore.operators.rules import Criterion, Rule
from rulescore.operators.scoring import score
from rulescore.sources.tables import read_table

FEATURES = ["parent_builder", "parent_unorganised", "father_builder", "father_card", "mother_card",
            "sibling_label", "child_label"]


def test_window_features_equal_array_features(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    latest = hh.latest_households(read_table(spark, base, "households"))
    people = hh.explode_people(hh.with_people(latest), ["household_id"])
    from_arrays = people.select("household_id", "slot", *FEATURES)
    flat = people.select(
        "household_id", "slot", "family_role", "gender", "dob", "has_bocw_card", "has_uow_card", "job_type"
    )
    from_windows = hh.flat_features(flat).select("household_id", "slot", *FEATURES)
    assert from_arrays.count() > 0
    assert from_arrays.exceptAll(from_windows).count() == 0
    assert from_windows.exceptAll(from_arrays).count() == 0


def test_household_join_drops_memberless_families(spark):
    members = spark.createDataFrame([("h1", 1), ("h1", 2)], "household_id string, slot int")
    families = spark.createDataFrame([("h1", "x"), ("h2", "y")], "household_id string, caste string")
    out = hh.household_join(members, families)
    assert sorted(r["household_id"] for r in out.collect()) == ["h1", "h1"]


def test_rule_scoped_helpers(spark):
    subjects = spark.createDataFrame([("a", 10, 20), ("b", 30, 5)], "id string, x int, y int")
    r1 = Rule(name="r1", criteria=(Criterion(1, "h > 15", "x"),), features=(("h", "x + 1"),))
    r2 = Rule(name="r2", criteria=(Criterion(1, "h > 15", "y"),), features=(("h", "y + 1"),))
    out = {(r["id"], r["rule_name"]): r["eligible"] for r in score(subjects, [r1, r2], ["id"]).collect()}
    assert out == {("a", "r1"): False, ("a", "r2"): True, ("b", "r1"): True, ("b", "r2"): False}


def test_helper_may_not_shadow_subject_column(spark):
    subjects = spark.createDataFrame([("a", 1)], "id string, x int")
    rule = Rule(name="r", criteria=(Criterion(1, "x > 0", None),), features=(("x", "2"),))
    with pytest.raises(ValueError):
        score(subjects, [rule], ["id"]).collect()


def test_sentinel_mode(spark):
    subjects = spark.createDataFrame(
        [("a", None, None)], "id string, income double, card_date date"
    )
    rule = Rule(
        name="r",
        criteria=(
            Criterion(1, "income < 500000", "income"),
            Criterion(2, "card_date < DATE '2000-01-01'", "card_date"),
        ),
    )
    null_mode = score(subjects, [rule], ["id"]).first()
    assert (null_mode["n_pass"], null_mode["n_unknown"]) == (0, 2)
    # Missing income reads as -19 and passes; a missing date reads as
    # 1857-08-30, passes, and its probe counts as known.
    sentinel = score(subjects, [rule], ["id"], unknowns="sentinel").first()
    assert sentinel["eligible"] and sentinel["score"] == 1.0
