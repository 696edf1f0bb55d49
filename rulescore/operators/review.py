"""Compare rule outcomes: between two catalogs, over time, and between criteria.

Each function evaluates its rules in one projection per subject row and
returns only the rows that matter, so nothing is regrouped by subject.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescore.functions.dates import years_crossed
from rulescore.operators.rules import Rule
from rulescore.operators.scoring import holds, rule_result, with_flags


def _conditions(rule: Rule | None) -> list[tuple[str, str]]:
    """What decides a rule's outcome, whatever its id, texts and order are."""
    return sorted((c.predicate, c.probe or "") for c in rule.criteria) if rule else []


def outcome_changes(subjects: DataFrame, old: Sequence[Rule], new: Sequence[Rule], key: str, tolerance: float = 1e-9) -> DataFrame:
    """Subjects whose outcome under a rule differs between two catalog versions.

    Rules are matched by name; a missing one counts as not met, with score 0.
    Only rules whose conditions differ are evaluated.  Returns ``key``,
    rule_name, old_eligible, new_eligible, old_score and new_score.
    """
    versions = [{r.name: r for r in rules} for rules in (old, new)]
    edited = [n for n in sorted({*versions[0], *versions[1]}) if _conditions(versions[0].get(n)) != _conditions(versions[1].get(n))]
    staged, flags = with_flags(subjects, [v[n] for v in versions for n in edited if n in v], [key])
    absent = F.struct(F.lit(False).alias("eligible"), F.lit(0.0).alias("score"))

    def change(name: str) -> Column:
        before, after = (rule_result(v[name], flags) if name in v else absent for v in versions)
        return F.struct(
            F.lit(name).alias("rule_name"),
            before["eligible"].alias("old_eligible"), after["eligible"].alias("new_eligible"),
            before["score"].alias("old_score"), after["score"].alias("new_score"),
        )

    kind = "array<struct<rule_name:string,old_eligible:boolean,new_eligible:boolean,old_score:double,new_score:double>>"
    rows = staged.select(key, F.inline_outer(F.array(*map(change, edited)).cast(kind)))
    differs = (F.col("old_eligible") != F.col("new_eligible")) | (F.abs(F.col("old_score") - F.col("new_score")) > tolerance)
    return rows.filter(differs if edited else F.lit(False))


def eligibility_changes(subjects: DataFrame, rules: Sequence[Rule], dates: Sequence[Column], key: str) -> DataFrame:
    """When subjects start or stop meeting a rule, all answers staying the same.

    ``subjects`` has dob, age_years and as_of; the latter two are set anew for
    each of ``dates``.  Returns ``key``, rule_name, effective_date and eligible
    for every date at which the outcome differs from that at the date before.
    """
    for k, date in enumerate(dates):
        subjects = subjects.withColumns({"as_of": date, "age_years": years_crossed("dob", date)})
        met = [F.forall(F.array(*[holds(c.predicate) for c in r.criteria]), lambda held: held) for r in rules]
        subjects = subjects.withColumn(f"_met{k}", F.array(*met))
    changes = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            dates[k].alias("effective_date"),
            F.col(f"_met{k}")[i].alias("eligible"),
            (F.col(f"_met{k}")[i] != F.col(f"_met{k - 1}")[i]).alias("_changed"),
        )
        for i, rule in enumerate(rules)
        for k in range(1, len(dates))
    ]
    return subjects.select(key, F.inline_outer(F.array(*changes))).filter("_changed").drop("_changed")


def criterion_obstacles(subjects: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per subject and criterion: its status, and whether it alone keeps the
    subject from meeting the rule (``sole_obstacle``)."""
    staged, flags = with_flags(subjects, rules, [])
    entries = []
    for rule in rules:
        flags.scoped(rule)
        passed = sum((flags.passes(c).cast("int") for c in rule.criteria), F.lit(0))
        entries += [
            F.struct(
                F.lit(rule.name).alias("rule_name"),
                F.lit(c.ord).cast("int").alias("criterion_ord"),
                flags.status(c).alias("status"),
                (~flags.passes(c) & (passed == len(rule.criteria) - 1)).alias("sole_obstacle"),
            )
            for c in rule.criteria
        ]
    return staged.select(F.inline_outer(F.array(*entries)))
