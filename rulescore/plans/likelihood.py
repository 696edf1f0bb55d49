"""How likely undecided people are to qualify once their missing answers are known.

The chance is learned from people who gave the answers.  Their answers are
hidden in turn: whoever would then be undecided in the same way stands for the
cases, and the share of them that really qualifies is the likelihood.  So
criteria that depend on each other, and people who meet a criterion in another
way, are counted as they occur together.
"""

from __future__ import annotations

import datetime as _dt
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescore.operators.rules import Rule
from rulescore.operators.scoring import holds, nested_results, with_flags
from rulescore.plans.households import DEFAULT_AS_OF, SUBJECT_KEYS, household_rules, household_subjects
from rulescore.session import run_dir
from rulescore.sources.sinks import write_table

# Subject columns that follow from an answer and are missing with it.
DERIVED = {"dob": ("age_years",)}

# What makes cases alike: the rule, the answers they miss and the criteria they pass.
ALIKE = ["rule_name", "probes", "n_pass"]


def undecided(subjects: DataFrame, rules: Sequence[Rule], keep: Sequence[str]) -> DataFrame:
    """``keep``, rule_name, probes (the missing answers, sorted) and n_pass of
    every subject and rule without a failed but with an unknown criterion."""
    pairs = nested_results(subjects, rules, keep).select(*keep, F.inline_outer("results"))
    return pairs.filter((F.col("n_fail") == 0) & (F.size("probes") > 0)).select(*keep, "rule_name", F.array_sort("probes").alias("probes"), "n_pass")


def _all(tests: Iterable[Column]) -> Column:
    return reduce(Column.__and__, tests, F.lit(True))


def hidden_outcomes(subjects: DataFrame, rules: Sequence[Rule], probes: Sequence[str], derived: Mapping[str, Sequence[str]]) -> DataFrame:
    """For people who gave the answers ``probes``: the columns of ``ALIKE`` if the
    answers were hidden, how many people they describe, and how many qualify.

    A person would then miss just these answers for a rule if each of them leaves
    a criterion open and all criteria about other answers are met.
    """
    known = subjects.filter(" AND ".join(f"`{p}` IS NOT NULL" for p in probes))
    qualifies = {f"_q{i}": _all(holds(c.predicate) for c in rule.criteria) for i, rule in enumerate(rules)}
    types = dict(subjects.dtypes)
    hidden = {c: F.lit(None).cast(types[c]) for p in probes for c in (p, *derived.get(p, ())) if c in types}
    staged, flags = with_flags(known.withColumns(qualifies).withColumns(hidden), rules, list(qualifies))
    outcomes = []
    for rule, qualified in zip(rules, qualifies):
        flags.scoped(rule)
        others = [flags.passes(c) for c in rule.criteria if c.probe is not None and c.probe not in probes]
        left_open = [~_all(flags.passes(c) for c in rule.criteria if c.probe == p) for p in probes]
        n_pass = reduce(Column.__add__, [flags.passes(c).cast("int") for c in rule.criteria])
        outcomes.append(F.struct(F.lit(rule.name).alias("rule_name"), n_pass.alias("n_pass"), _all(others + left_open).alias("alike"), F.col(qualified).alias("qualifies")))
    found = staged.select(F.inline_outer(F.array(*outcomes))).filter("alike").withColumn("probes", F.array(*[F.lit(p) for p in sorted(probes)]))
    return found.groupBy(*ALIKE).agg(F.count(F.lit(1)).alias("n_known"), F.count_if("qualifies").alias("n_qualify"))


def likelihoods(subjects: DataFrame, rules: Sequence[Rule], keys: Sequence[str], derived: Mapping[str, Sequence[str]] = DERIVED) -> DataFrame:
    """keys, rule_name and likelihood of every undecided subject and rule.

    ``subjects`` is read once for each set of answers that cases miss, so it
    should be a written table.  A kind of case that nobody stands for has a
    likelihood of one half; few people pull it only part of the way.
    """
    if any(rule.features for rule in rules):
        raise ValueError("rules with helper columns of their own are not supported")
    cases = undecided(subjects, rules, keys)
    missing = defaultdict(list)
    # There are no more of these than the rules allow, however many cases there are.
    for row in cases.select("rule_name", "probes").distinct().collect():
        missing[tuple(row.probes)].append(row.rule_name)
    shares = []
    for probes, names in sorted(missing.items()):
        shares += hidden_outcomes(subjects, [r for r in rules if r.name in names], probes, derived).collect()
    learned = subjects.sparkSession.createDataFrame(
        [(r.rule_name, r.probes, r.n_pass, (r.n_qualify + 0.5) / (r.n_known + 1)) for r in shares],
        "rule_name string, probes array<string>, n_pass int, learned double",
    )
    return cases.join(learned, ALIKE, "left").select(*keys, "rule_name", F.coalesce("learned", F.lit(0.5)).alias("likelihood"))


def followup_likelihood(spark: SparkSession, base_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """How likely each undecided household member is to qualify for a rule."""
    out = out_dir or run_dir(spark, "followup_likelihood", base_dir)
    subjects = write_table(household_subjects(spark, base_dir, as_of), f"{out}/subjects")
    return likelihoods(subjects, household_rules(spark, base_dir), SUBJECT_KEYS)
