"""Jobs that explain, plan or date decisions.  People and rules are made up."""

import datetime
import itertools
import os
import random
import tempfile

from rulescore.operators.rules import Criterion, Rule, rules_from_rows
from rulescore.operators.scoring import criterion_statuses
from rulescore.plans import cohorts, likelihood, questions, versions
from rulescore.plans.households import SUBJECT_KEYS, household_rules, household_subjects


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=f"{prefix}-", dir="/tmp")


def _rules(criteria):
    rows = [{"rule_name": r, "rule_ord": 1, "criterion_ord": c, "predicate": p, "probe": probe} for r, c, p, probe in criteria]
    return rules_from_rows(rows)


def test_plans_settle_every_case_in_greedy_order():
    rng = random.Random(3)
    for _ in range(50):
        cases = [frozenset(rng.sample("abcdef", rng.randint(1, 3))) for _ in range(rng.randint(0, 30))]
        asked, want = set(), []
        while any(c - asked for c in cases):
            left = [c - asked for c in cases if c - asked]
            rank = lambda q: (-sum(c == {q} for c in left), -sum(q in c for c in left), q)
            best = min(set().union(*left), key=rank)
            asked.add(best)
            want.append((len(want) + 1, best, sum(c == {best} for c in left), sum(bool(c - asked) for c in cases)))
        assert list(questions.plan_questions({c: cases.count(c) for c in set(cases)})) == want


def test_cohorts_of_any_lists_equal_those_from_statuses(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    subjects, rules, path = household_subjects(spark, base, "2026-01-01"), household_rules(spark, base), _fresh("cohort")
    cohorts.store_criteria(subjects, rules, SUBJECT_KEYS, path)
    status = {}
    for r in criterion_statuses(subjects, rules, SUBJECT_KEYS).collect():
        status.setdefault((r.household_id, r.slot), {})[r.rule_name, r.criterion_ord] = r.status
    women, builders, cards = cohorts.WOMEN, cohorts.BUILDERS, cohorts.CARD_HOLDERS
    for meets, lacks in [([], []), ([women, women], [cards, builders]), ([women], [women]), ([("No such rule", 1)], []), ([women], [("No such rule", 1)]), ([], [cards])]:
        want = {
            (*k, all(s.get(c) != "unknown" for c in lacks)) for k, s in status.items()
            if all(s.get(c) == "pass" for c in meets) and all(s.get(c) != "pass" for c in lacks)
        }
        assert {tuple(r) for r in cohorts.cohort(spark, path, meets, lacks).collect()} == want


def test_criteria_that_rules_share_are_stored_once(spark):
    shared = [Criterion(1, "age > 17", "age"), Criterion(2, "tall", None)]
    rules = [Rule("a", tuple(shared)), Rule("b", (*shared, Criterion(3, "age > 17", None)))]
    subjects, path = spark.createDataFrame([(1, 20, True), (2, None, False)], "id int, age int, tall boolean"), _fresh("cohort")
    cohorts.store_criteria(subjects, rules, ["id"], path)
    # Who is over 17, for whom that is unknown, who is tall, and nobody.
    assert len(spark.read.parquet(f"{path}/flags").columns) == len(["id", "number"]) + 4
    assert {tuple(r) for r in cohorts.cohort(spark, path, [("b", 3)], [("a", 2)]).collect()} == set()
    assert {tuple(r) for r in cohorts.cohort(spark, path, [], [("b", 1)]).collect()} == {(2, False)}


def test_applications_keep_the_rules_of_their_day(spark):
    day = lambda text: datetime.date.fromisoformat(text)
    subjects = spark.createDataFrame(
        [("a", 1, day("2023-12-31"), 30), ("b", 1, day("2024-01-01"), 30), ("c", 1, day("2024-12-31"), 50), ("d", 2, day("2025-01-01"), 50)],
        "household_id string, slot int, survey_day date, age int",
    )
    columns = "rule_name string, catalog string, rule_ord int, criterion_ord int, predicate string, probe string, exclusion string, rule_id string, department string, rules_from date"
    rule = lambda name, predicate, since: (name, "household", 1, 1, predicate, "age", None, None, "d", day(since))
    old, new = rule("Grant", "age < 40", "2024-01-01"), rule("Grant", "age < 60", "2025-01-01")
    later = rule("Grant", "false", "2026-01-01")
    for table in ([old, new], [later, new, old]):
        found = versions.screening_by_version(subjects, spark.createDataFrame(table, columns), _fresh("versions")).collect()
        assert {(r.household_id, str(r.rules_from), r.eligible) for r in found} == {("b", "2024-01-01", True), ("c", "2024-01-01", False), ("d", "2025-01-01", True)}
    assert versions.screening_by_version(subjects, spark.createDataFrame([], columns), _fresh("versions")).count() == 0


def test_likelihoods_are_the_shares_among_people_with_answers(spark):
    rules = _rules([("Aid", 1, "sex = 'f'", "sex"), ("Aid", 2, "card OR trade = 'b'", "card"), ("Aid", 3, "age > 17", "age")])
    people = []
    # Of women of age, 3 in 4 without the trade hold the card; with the trade it doesn't matter.
    for i, (sex, trade, age) in enumerate(itertools.product("fm", "bx", (10, 20))):
        people += [(100 * i + k, sex, trade, k % 4 > 0 if trade == "x" else False, age) for k in range(80)]
    cases = [(9001, "f", "x", None, 20), (9002, "f", "b", None, 20), (9003, "m", "x", None, 20), (9004, "f", "x", None, None), (9005, None, "x", True, 20)]
    table = spark.createDataFrame(people + cases, "id int, sex string, trade string, card boolean, age int")
    found = {r.id: r.likelihood for r in likelihood.likelihoods(table, rules, ["id"]).collect()}
    # The person of 9001 lacks one answer, 9004 two and 9005 another one; the rest is decided.
    assert set(found) == {9001, 9004, 9005}
    assert abs(found[9001] - 0.75) < 0.02 and abs(found[9004] - 0.375) < 0.02 and abs(found[9005] - 0.5) < 0.02


def test_hidden_answers_are_judged_without_functions_over_lists(spark):
    rule = Rule("grant", (Criterion(1, "a = 1", "a"), Criterion(2, "b = 1 OR c = 1", "b"), Criterion(3, "c = 1", None)))
    people = spark.createDataFrame([(1, 1, 1), (1, 0, 0), (0, 1, 1), (1, 1, 0), (None, 1, 1)], "a int, b int, c int")
    found = likelihood.hidden_outcomes(people, [rule], ["a"], {})
    # Whoever fails b isn't undecided when a is hidden, and whoever didn't answer a is no example.
    assert {(r.n_pass, r.n_known, r.n_qualify) for r in found.collect()} == {(2, 2, 1), (1, 1, 0)}
    assert "lambda" not in found._jdf.queryExecution().optimizedPlan().toString()
