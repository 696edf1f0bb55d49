"""Which missing answers to ask for first, so that few questions settle many open cases."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescore.operators.rules import load_catalogs
from rulescore.plans.households import DEFAULT_AS_OF
from rulescore.plans.reports import blocked_pairs
from rulescore.plans.review import DOCUMENTS, catalog_subjects
from rulescore.sources.tables import read_table

PLAN = "catalog string, step int, probe string, n_settled long, n_open long"


def plan_questions(cases: Mapping[frozenset[str], int]) -> Iterator[tuple[int, str, int, int]]:
    """Step, probe, cases it settles and cases still open, in the order of asking.

    ``cases`` counts the open cases by the set of answers they need.  Next
    comes the question that settles most cases together with those asked
    before; then the one that most cases need; then the smallest name.
    """
    open_cases, asked, step = {probes: n for probes, n in cases.items() if probes and n}, set(), 0
    while open_cases:
        settles, needed = {}, {}
        for probes, n in open_cases.items():
            missing = probes - asked
            for probe in missing:
                needed[probe] = needed.get(probe, 0) + n
                settles[probe] = settles.get(probe, 0) + (n if len(missing) == 1 else 0)
        best = min(needed, key=lambda probe: (-settles[probe], -needed[probe], probe))
        asked.add(best)
        step += 1
        open_cases = {probes: n for probes, n in open_cases.items() if probes - asked}
        yield step, best, settles[best], sum(open_cases.values())


def question_plan(spark: SparkSession, base_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """The order of questions for each catalog.

    Cases are counted by the answers they miss.  There are no more such sets
    than a catalog's rules allow, however many people there are, so the order
    is worked out from the counts alone.
    """
    catalogs = load_catalogs(read_table(spark, base_dir, "rule_criteria"))
    plan = []
    for catalog, table in DOCUMENTS.items():
        if not catalogs[catalog]:
            continue
        blocked = blocked_pairs(catalog_subjects(read_table(spark, base_dir, table), catalog, as_of), catalogs[catalog])
        counts = blocked.groupBy(F.array_sort("probes").alias("probes")).agg(F.count(F.lit(1)).alias("n")).collect()
        plan += [(catalog, *row) for row in plan_questions({frozenset(r.probes): r.n for r in counts})]
    return spark.createDataFrame(plan, PLAN)
