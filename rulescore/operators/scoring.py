"""Evaluate a whole rule catalog against every subject in one projection.

Each criterion gets a status:

    pass     the predicate is true
    neutral  not true, and the criterion names no probe column
    unknown  not true, and the subject's probe column is NULL
    fail     not true, and the probe column holds a value

A rule is met (eligible) when every criterion passes.  Its proximity score is
1 when eligible, 0 when any criterion fails, and otherwise
(passes + 0.001 x unknowns) / n: it measures how much evidence is still
missing, not how far the subject is from qualifying.

All rules are evaluated in a single ``select`` that builds one struct per
rule and ``inline``s the array, so the subject table is scanned once however
many rules there are, and no step leaves the JVM.  Catalyst evaluates a
predicate shared by several rules once per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescore.operators.rules import Criterion, Rule

UNKNOWN_CREDIT = 0.001

PASS, NEUTRAL, UNKNOWN, FAIL = "pass", "neutral", "unknown", "fail"


def holds(predicate: str) -> Column:
    """The predicate as a non-NULL boolean: NULL counts as not true."""
    return F.coalesce(F.expr(predicate), F.lit(False))


# Stand-ins for a missing answer in sentinel mode, by column type.
SENTINELS = {"string": "'unknown'", "date": "DATE '1857-08-30'"}
NUMBER_SENTINEL = "-19"
NUMERIC = ("double", "float", "int", "bigint", "smallint", "tinyint")


class _Flags:
    """Names of the per-row flag columns a catalog needs.

    Every distinct predicate and every distinct probe's NULL test is computed
    once, as its own boolean column, in a projection before the rule
    outcomes.  The outcome projection then only adds small integers, which
    keeps generated code small for large catalogs and evaluates a predicate
    shared by several rules once.  Predicates of a rule with its own helper
    columns are computed in that rule's scope.
    """

    def __init__(self, rules: Sequence[Rule]):
        self.pred: dict[tuple[str | None, str], str] = {}
        self.null: dict[str, str] = {}
        for rule in rules:
            scope = rule.name if rule.features else None
            for c in rule.criteria:
                self.pred.setdefault((scope, c.predicate), f"_p{len(self.pred)}")
                if c.probe is not None:
                    self.null.setdefault(c.probe, f"_n{len(self.null)}")
        self._scope: str | None = None

    def scoped(self, rule: Rule) -> "_Flags":
        self._scope = rule.name if rule.features else None
        return self

    def passes(self, c: Criterion) -> Column:
        return F.col(self.pred[(self._scope, c.predicate)])

    def unknown(self, c: Criterion) -> Column:
        return ~self.passes(c) & F.col(self.null[c.probe])

    def failed(self, c: Criterion) -> Column:
        return ~self.passes(c) & ~F.col(self.null[c.probe])

    def status(self, c: Criterion) -> Column:
        s = F.when(self.passes(c), F.lit(PASS))
        if c.probe is None:
            return s.otherwise(F.lit(NEUTRAL))
        return s.when(F.col(self.null[c.probe]), F.lit(UNKNOWN)).otherwise(F.lit(FAIL))


def _sentinel_view(subjects: DataFrame) -> dict[str, Column]:
    """Text, number and date columns with NULL replaced by the sentinels."""
    out = {}
    for name, dtype in subjects.dtypes:
        c = F.col(f"`{name}`")
        if dtype == "string":
            out[name] = F.coalesce(c, F.expr(SENTINELS["string"]))
        elif dtype == "date":
            out[name] = F.coalesce(c, F.expr(SENTINELS["date"]))
        elif dtype in NUMERIC:
            out[name] = F.coalesce(c, F.expr(NUMBER_SENTINEL).cast(dtype))
    return out


def with_flags(
    subjects: DataFrame,
    rules: Sequence[Rule],
    keep: Sequence[str],
    unknowns: str = "null",
) -> tuple[DataFrame, _Flags]:
    """``keep`` columns plus one flag column per distinct predicate and probe.

    ``unknowns="sentinel"`` makes predicates see missing text as 'unknown',
    missing numbers as -19 and missing dates as 1857-08-30 (booleans stay
    NULL), as intake systems that store sentinels do; probes still see the
    NULLs, except that a date probe always counts as known.
    """
    if unknowns not in ("null", "sentinel"):
        raise ValueError("unknowns is 'null' or 'sentinel'")
    flags = _Flags(rules)
    dtypes = dict(subjects.dtypes)
    kept = {k: f"_k{i}" for i, k in enumerate(keep)}
    null_cols = {
        n: (F.lit(False) if unknowns == "sentinel" and dtypes.get(p) == "date" else F.col(f"`{p}`").isNull())
        for p, n in flags.null.items()
    }
    base = subjects.withColumns({**{v: F.col(f"`{k}`") for k, v in kept.items()}, **null_cols})
    if unknowns == "sentinel":
        base = base.withColumns(_sentinel_view(subjects))
    shared = {n: holds(p) for (scope, p), n in flags.pred.items() if scope is None}
    base = base.withColumns(shared)
    for rule in rules:
        if not rule.features:
            continue
        helpers = dict(rule.features)
        clash = set(helpers) & set(subjects.columns)
        if clash:
            raise ValueError(f"helper columns of {rule.name} shadow subject columns: {sorted(clash)}")
        base = base.withColumns({h: F.expr(e) for h, e in helpers.items()})
        base = base.withColumns(
            {flags.pred[(rule.name, c.predicate)]: holds(c.predicate) for c in rule.criteria}
        ).drop(*helpers)
    flag_cols = list(flags.pred.values()) + list(flags.null.values())
    staged = base.select(*[F.col(v).alias(k) for k, v in kept.items()], *flag_cols)
    return staged, flags


def _count(flags: list[Column]) -> Column:
    total = F.lit(0)
    for f in flags:
        total = total + F.when(f, 1).otherwise(0)
    return total


def _counts(rule: Rule, flags: _Flags) -> dict[str, Column]:
    """How many of the rule's criteria pass, are unknown and fail for the current row."""
    flags.scoped(rule)
    probed = [c for c in rule.criteria if c.probe is not None]
    counted = {
        "n_pass": [flags.passes(c) for c in rule.criteria],
        "n_unknown": [flags.unknown(c) for c in probed],
        "n_fail": [flags.failed(c) for c in probed],
    }
    return {name: _count(found).cast("int") for name, found in counted.items()}


def _outcome(n: Column, n_pass: Column, n_unknown: Column, n_fail: Column, unknown_credit: float) -> tuple[Column, Column]:
    """eligible and score of a rule with ``n`` criteria, from its counts."""
    eligible = n_pass == n
    partial = (n_pass + F.lit(unknown_credit) * n_unknown) / n.cast("double")
    return eligible, F.when(eligible, F.lit(1.0)).when(n_fail > 0, F.lit(0.0)).otherwise(partial)


def _identity(rule: Rule) -> list[Column]:
    return [F.lit(rule.name).alias("rule_name"), F.lit(rule.key).alias("rule_id"), F.lit(rule.ord).cast("int").alias("rule_ord")]


def rule_result(rule: Rule, flags: _Flags, unknown_credit: float = UNKNOWN_CREDIT) -> Column:
    """Struct of one rule's outcome for the current row, from its flag columns."""
    counts = _counts(rule, flags)
    eligible, score = _outcome(F.lit(len(rule.criteria)), *counts.values(), unknown_credit)
    return F.struct(*_identity(rule), eligible.alias("eligible"), *[c.alias(name) for name, c in counts.items()], score.alias("score"))


def score(
    subjects: DataFrame,
    rules: Sequence[Rule],
    keys: Sequence[str],
    unknown_credit: float = UNKNOWN_CREDIT,
    apply_exclusions: bool = False,
    unknowns: str = "null",
) -> DataFrame:
    """One row per subject and rule: keys, rule_name, rule_id, rule_ord,
    eligible, n_pass, n_unknown, n_fail, score.

    Row count is subjects x rules.  With ``apply_exclusions`` each rule's
    exclusion condition is evaluated too (column ``excluded``) and forces
    eligible to false and the score to 0 where it holds.  ``unknowns``
    chooses how predicates see missing answers (see ``with_flags``).
    """
    exclusions = {}
    source = subjects
    if apply_exclusions:
        exclusions = {r.name: f"_x{i}" for i, r in enumerate(rules)}
        source = subjects.withColumns(
            {
                exclusions[r.name]: holds(r.exclusion) if r.exclusion else F.lit(False)
                for r in rules
            }
        )
    staged, flags = with_flags(source, rules, [*keys, *exclusions.values()], unknowns)
    # Only the counts are found for all rules at once.  What follows from them is
    # computed row by row afterwards: code for all rules together would be too
    # large for the JVM to compile, and run many times slower.
    results = []
    for rule in rules:
        fields = [F.lit(len(rule.criteria)).alias("_n"), *[c.alias(name) for name, c in _counts(rule, flags).items()]]
        if apply_exclusions:
            fields.append(F.col(exclusions[rule.name]).alias("excluded"))
        results.append(F.struct(*_identity(rule), *fields))
    out = staged.select(*[F.col(f"`{k}`") for k in keys], F.inline_outer(F.array(*results)))
    counts = ["n_pass", "n_unknown", "n_fail"]
    eligible, points = _outcome(F.col("_n"), *[F.col(c) for c in counts], unknown_credit)
    last = []
    if apply_exclusions:
        eligible, points = eligible & ~F.col("excluded"), F.when(F.col("excluded"), F.lit(0.0)).otherwise(points)
        last = ["excluded"]
    return out.select(
        *[F.col(f"`{k}`") for k in keys], "rule_name", "rule_id", "rule_ord", eligible.alias("eligible"), *counts, points.alias("score"), *last
    )


def unknown_probes(rule: Rule, flags: _Flags) -> Column:
    """Distinct probe columns of the rule's unknown criteria for the current row."""
    flags.scoped(rule)
    probes = [F.when(flags.unknown(c), F.lit(c.probe)) for c in rule.criteria if c.probe is not None]
    return F.array_distinct(F.filter(F.array(*probes).cast("array<string>"), lambda p: p.isNotNull()))


def nested_results(subjects: DataFrame, rules: Sequence[Rule], keep: Sequence[str]) -> DataFrame:
    """``keep`` columns and ``results``: all rule outcomes of a subject as one
    array in catalog order, each with its unknown ``probes``.

    Keeping the array unexploded needs no shuffle: nothing has to be regrouped
    by subject.
    """
    staged, flags = with_flags(subjects, rules, keep)
    results = [rule_result(r, flags).withField("probes", unknown_probes(r, flags)) for r in rules]
    return staged.select(*[F.col(f"`{k}`") for k in keep], F.array(*results).alias("results"))


def _as_text(c: Column) -> Column:
    return c.cast("string")


def criterion_statuses(
    subjects: DataFrame,
    rules: Sequence[Rule],
    keys: Sequence[str],
    extra: Sequence[str] = (),
    with_probe_value: bool = False,
) -> DataFrame:
    """One row per subject and criterion: keys, rule_name, criterion_ord,
    predicate, probe, status, flag (1 when the predicate holds) and any
    ``extra`` subject columns.

    With ``with_probe_value`` the subject's probe column is added as text
    (``probe_value``; dates as yyyy-MM-dd, booleans as true or false).
    """
    probes = sorted({c.probe for r in rules for c in r.criteria if c.probe}) if with_probe_value else []
    text = {p: f"_v{i}" for i, p in enumerate(probes)}
    source = subjects.withColumns({text[p]: _as_text(F.col(f"`{p}`")) for p in probes}) if probes else subjects
    staged, flags = with_flags(source, rules, [*keys, *extra, *text.values()])
    entries = []
    for rule in rules:
        for c in rule.criteria:
            flags.scoped(rule)
            fields = [
                F.lit(rule.name).alias("rule_name"),
                F.lit(c.ord).cast("int").alias("criterion_ord"),
                F.lit(c.predicate).alias("predicate"),
                F.lit(c.probe).cast("string").alias("probe"),
                flags.status(c).alias("status"),
                F.when(flags.passes(c), 1).otherwise(0).alias("flag"),
            ]
            if with_probe_value:
                value = F.col(text[c.probe]) if c.probe else F.lit(None).cast("string")
                fields.append(value.alias("probe_value"))
            entries.append(F.struct(*fields))
    return staged.select(
        *[F.col(f"`{k}`") for k in keys],
        *[F.col(f"`{e}`") for e in extra],
        F.inline_outer(F.array(*entries)),
    )


def verdicts(subjects: DataFrame, rules: Sequence[Rule], keys: Sequence[str]) -> DataFrame:
    """One row per subject and rule: 1 when every predicate holds, else 0."""
    staged, flags = with_flags(subjects, rules, keys)
    entries = []
    for rule in rules:
        flags.scoped(rule)
        all_hold = F.lit(True)
        for c in rule.criteria:
            all_hold = all_hold & flags.passes(c)
        entries.append(
            F.struct(
                F.lit(rule.name).alias("rule_name"),
                F.when(all_hold, 1).otherwise(0).alias("verdict"),
            )
        )
    return staged.select(*[F.col(f"`{k}`") for k in keys], F.inline_outer(F.array(*entries)))
