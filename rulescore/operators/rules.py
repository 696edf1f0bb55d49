"""Rule catalogs: one row per criterion in, validated rules out.

A rule is a list of ANDed criteria.  Each criterion is a Spark SQL boolean
over subject columns (``as_of`` included) plus an optional probe: the column
whose missing value makes an unmet criterion "unknown" rather than "failed".
Rule text is trusted code written by the catalog's owners.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F


class CatalogError(ValueError):
    """The rule table breaks a catalog invariant."""


@dataclass(frozen=True)
class Criterion:
    ord: int
    predicate: str
    probe: str | None = None


@dataclass(frozen=True)
class Rule:
    name: str
    criteria: tuple[Criterion, ...]
    rule_id: str | None = None
    ord: int = 0
    catalog: str | None = None
    exclusion: str | None = None
    department: str | None = None
    # Helper columns computed before this rule's criteria, as (name, SQL)
    # pairs.  They are scoped to the rule: two rules may define the same
    # helper name differently.
    features: tuple[tuple[str, str], ...] = ()

    @property
    def key(self) -> str:
        """The rule id, falling back to the rule name."""
        return self.rule_id if self.rule_id is not None else self.name


def catalog_rules(rule_criteria: DataFrame, catalog: str | None = None) -> DataFrame:
    """One row per rule with its criteria ordered by position.

    Fails, when the plan runs, if a rule repeats a criterion position: the
    check is a ``raise_error`` inside the aggregate, so it costs no extra pass.
    """
    rc = rule_criteria
    if catalog is not None:
        rc = rc.filter(F.col("catalog") == catalog)
    crit = F.struct("criterion_ord", "predicate", "probe", "exclusion", "rule_id", "department")
    grouped = rc.groupBy("catalog", "rule_name").agg(
        F.sort_array(F.collect_list(crit)).alias("_c"),
        F.min("rule_ord").alias("rule_ord"),
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct("criterion_ord").alias("_nd"),
        F.count("criterion_ord").alias("_nn"),
    )
    checked = F.when(
        (F.col("_n") != F.col("_nd")) | (F.col("_n") != F.col("_nn")),
        F.raise_error(
            F.concat(F.lit("rule repeats a criterion position: "), F.col("rule_name"))
        ),
    )
    first = F.col("_c")[0]
    exclusions = F.filter(F.col("_c"), lambda c: c["exclusion"].isNotNull())
    return grouped.select(
        "catalog",
        "rule_name",
        # The check leads a column every caller keeps: as a column of its own
        # it could be pruned away and never run.
        F.coalesce(checked.cast("string"), first["rule_id"], F.col("rule_name")).alias("rule_id"),
        "rule_ord",
        F.col("_n").cast("int").alias("n_criteria"),
        F.transform("_c", lambda c: c["predicate"]).alias("predicates"),
        F.transform("_c", lambda c: c["probe"]).alias("probes"),
        F.try_element_at(exclusions, F.lit(1))["exclusion"].alias("exclusion"),
        first["department"].alias("department"),
        F.transform("_c", lambda c: c["criterion_ord"]).alias("criterion_ords"),
    )


def _as_rule(row: Row) -> Rule:
    criteria = zip(row["criterion_ords"], row["predicates"], row["probes"])
    return Rule(
        name=row["rule_name"],
        criteria=tuple(Criterion(o, p, pr) for o, p, pr in criteria),
        rule_id=row["rule_id"],
        ord=row["rule_ord"],
        catalog=row["catalog"],
        exclusion=row["exclusion"],
        department=row["department"],
    )


def load_rules(rule_criteria: DataFrame, catalog: str | None = None) -> list[Rule]:
    """Read a catalog to the driver as ordered, validated rules.

    A catalog is code that its owners write: the driver needs all of it to
    build the scoring projection.
    """
    rows = catalog_rules(rule_criteria, catalog).orderBy("rule_ord", "rule_name").collect()
    rules = [_as_rule(r) for r in rows]
    validate(rules)
    return rules


def load_catalogs(rule_criteria: DataFrame) -> dict[str, list[Rule]]:
    """All catalogs of a rule table by name, each ordered and validated.

    A catalog without rules has an empty list, so that a version that drops a
    whole catalog can still be compared with another.
    """
    catalogs: dict[str, list[Rule]] = defaultdict(list)
    for row in catalog_rules(rule_criteria).orderBy("catalog", "rule_ord", "rule_name").collect():
        catalogs[row["catalog"]].append(_as_rule(row))
    for rules in catalogs.values():
        validate(rules)
    return catalogs


def validate(rules: list[Rule]) -> None:
    """Reject empty rules, repeated positions, blank predicates, repeated names."""
    if not rules:
        raise CatalogError("catalog has no rules")
    names = set()
    for rule in rules:
        if rule.name in names:
            raise CatalogError(f"rule name repeats: {rule.name}")
        names.add(rule.name)
        if not rule.criteria:
            raise CatalogError(f"rule has no criteria: {rule.name}")
        ords = [c.ord for c in rule.criteria]
        if len(set(ords)) != len(ords) or any(o is None for o in ords):
            raise CatalogError(f"rule repeats a criterion position: {rule.name}")
        for c in rule.criteria:
            if c.predicate is None or not c.predicate.strip():
                raise CatalogError(f"blank predicate in rule {rule.name}")


def rules_from_rows(rows: list[dict]) -> list[Rule]:
    """Build rules from plain criterion rows (used by the built-in catalogs)."""
    by_name: dict[str, list[dict]] = {}
    for r in rows:
        by_name.setdefault(r["rule_name"], []).append(r)
    rules = []
    for name, rs in by_name.items():
        rs = sorted(rs, key=lambda r: r["criterion_ord"])
        excl = next((r.get("exclusion") for r in rs if r.get("exclusion")), None)
        rules.append(
            Rule(
                name=name,
                criteria=tuple(Criterion(r["criterion_ord"], r["predicate"], r.get("probe")) for r in rs),
                rule_id=rs[0].get("rule_id"),
                ord=min(r["rule_ord"] for r in rs),
                catalog=rs[0].get("catalog"),
                exclusion=excl,
                department=rs[0].get("department"),
            )
        )
    rules.sort(key=lambda r: (r.ord, r.name))
    validate(rules)
    return rules


def display_labels(rule_criteria: DataFrame) -> DataFrame:
    """One label per rule: name, catalog, department and id joined by ' : '."""
    w = Window.partitionBy("catalog", "rule_name").orderBy("criterion_ord")
    first = rule_criteria.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    return first.select(
        "catalog",
        "rule_name",
        F.concat_ws(" : ", "rule_name", "catalog", "department", "rule_id").alias("label"),
    )
