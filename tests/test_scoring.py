"""Rule scoring: statuses, verdicts and the proximity score on hand-built rows."""

import re

import pytest
from pyspark.sql import Row

from rulescore.operators.rules import CatalogError, Criterion, Rule, load_rules
from rulescore.operators.scoring import criterion_statuses, score, verdicts

STUDY = Rule(
    name="study grant",
    criteria=(
        Criterion(1, "family_role = 'child'", "family_role"),
        Criterion(2, "parent_builder = true", None),
        Criterion(3, "in_educational_institute = true", "in_educational_institute"),
    ),
)
SCHEMA = "id string, family_role string, parent_builder boolean, in_educational_institute boolean"


def _subjects(spark):
    rows = [
        ("all_pass", "child", True, True),
        ("neutral_and_unknown", "child", False, None),
        ("failed", "mother", True, True),
        ("all_unknown", None, None, None),
        ("neutral_only", "child", None, True),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_score_values(spark):
    out = {r["id"]: r for r in score(_subjects(spark), [STUDY], ["id"]).collect()}
    assert out["all_pass"]["eligible"] and out["all_pass"]["score"] == 1.0
    # A child whose parents are not builders and whose schooling is unknown:
    # the parent criterion is neutral, so the score is 1.001 / 3.
    r = out["neutral_and_unknown"]
    assert (r["n_pass"], r["n_unknown"], r["n_fail"]) == (1, 1, 0)
    assert r["score"] == pytest.approx(1.001 / 3)
    assert out["failed"]["score"] == 0.0 and out["failed"]["n_fail"] == 1
    assert out["all_unknown"]["score"] == pytest.approx(0.002 / 3)
    assert out["neutral_only"]["score"] == pytest.approx(2 / 3)


def test_row_count_and_rule_id_fallback(spark):
    other = Rule(name="other", criteria=(Criterion(1, "parent_builder", None),), rule_id="R-2")
    out = score(_subjects(spark), [STUDY, other], ["id"])
    assert out.count() == 5 * 2
    ids = {(r["rule_name"], r["rule_id"]) for r in out.select("rule_name", "rule_id").distinct().collect()}
    assert ids == {("study grant", "study grant"), ("other", "R-2")}


def test_criterion_order_does_not_matter(spark):
    reordered = Rule(name=STUDY.name, criteria=tuple(reversed(STUDY.criteria)))
    a = sorted(score(_subjects(spark), [STUDY], ["id"]).select("id", "score").collect())
    b = sorted(score(_subjects(spark), [reordered], ["id"]).select("id", "score").collect())
    assert a == b


def test_statuses(spark):
    out = criterion_statuses(_subjects(spark), [STUDY], ["id"]).collect()
    got = {(r["id"], r["criterion_ord"]): r["status"] for r in out}
    assert got[("neutral_and_unknown", 2)] == "neutral"
    assert got[("neutral_and_unknown", 3)] == "unknown"
    assert got[("failed", 1)] == "fail"
    assert got[("all_pass", 1)] == "pass"


def test_verdict_null_is_not_true(spark):
    out = {r["id"]: r["verdict"] for r in verdicts(_subjects(spark), [STUDY], ["id"]).collect()}
    assert out == {"all_pass": 1, "neutral_and_unknown": 0, "failed": 0, "all_unknown": 0, "neutral_only": 0}


def test_exclusion_forces_zero(spark):
    rule = Rule(name="r", criteria=(Criterion(1, "true", None),), exclusion="family_role = 'mother'")
    out = {r["id"]: r for r in score(_subjects(spark), [rule], ["id"], apply_exclusions=True).collect()}
    assert out["failed"]["excluded"] and out["failed"]["score"] == 0.0 and not out["failed"]["eligible"]
    assert out["all_pass"]["score"] == 1.0


def _criteria(spark, rows):
    schema = (
        "rule_name string, rule_id string, catalog string, rule_ord int, criterion_ord int, "
        "predicate string, probe string, exclusion string, department string, description string"
    )
    return spark.createDataFrame(rows, schema)


def test_catalog_rejects_repeated_position(spark):
    rows = [
        ("a", None, "c", 1, 1, "true", None, None, "d", "x"),
        ("a", None, "c", 1, 1, "false", None, None, "d", "x"),
    ]
    with pytest.raises(Exception):
        load_rules(_criteria(spark, rows), "c")


def test_catalog_rejects_empty(spark):
    with pytest.raises(CatalogError):
        load_rules(_criteria(spark, []), "c")


def test_catalog_orders_criteria(spark):
    rows = [
        ("a", None, "c", 1, 2, "p2", "x", None, "d", "x"),
        ("a", None, "c", 1, 1, "p1", None, "1=0", "d", "x"),
    ]
    (rule,) = load_rules(_criteria(spark, rows), "c")
    assert [c.predicate for c in rule.criteria] == ["p1", "p2"]
    assert rule.exclusion == "1=0" and rule.key == "a"


def test_code_for_many_rules_stays_small_enough_to_compile(spark, capsys):
    rules = [Rule(f"{STUDY.name} {i}", STUDY.criteria) for i in range(8)]
    score(_subjects(spark), rules, ["id"]).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM never compiles a method of more than 8,000 bytes.
    assert sizes and max(sizes) < 8000


def _values(df):
    return sorted((tuple(r) for r in df.collect()), key=str)
