"""Jobs for catalog owners: what an edited catalog changes, which criteria hold
people back, and who gains or loses a benefit as time passes."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescore.functions.dates import as_of_column
from rulescore.operators import households as hh
from rulescore.operators import sectioned as sc
from rulescore.operators import workers as wk
from rulescore.operators.review import criterion_obstacles, eligibility_changes, outcome_changes
from rulescore.operators.rules import load_catalogs
from rulescore.operators.scoring import FAIL, NEUTRAL, PASS, UNKNOWN
from rulescore.plans.households import DEFAULT_AS_OF, MEMBER_INPUT
from rulescore.sources.tables import read_table

# The table that holds the documents of each catalog's subjects.
DOCUMENTS = {"household": "households", "worker": "workers", "sectioned": "sectioned_households"}


def catalog_subjects(documents: DataFrame, catalog: str, as_of: str | _dt.date | None) -> DataFrame:
    """Subject rows of a catalog from its latest documents, with a ``subject_id``:
    household_id:slot, worker_id, or request_id:section:position."""
    if catalog == "household":
        subjects, key = hh.subject_rows(hh.latest_households(documents.select(*MEMBER_INPUT)), as_of), ("household_id", "slot")
    elif catalog == "worker":
        subjects, key = wk.worker_subjects(documents, as_of), ("worker_id",)
    else:
        subjects, key = sc.subject_rows(sc.latest_requests(documents), as_of), ("request_id", "section", "position")
    return subjects.withColumn("subject_id", F.concat_ws(":", *key))


def _all_of(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def rule_catalog_diff(spark: SparkSession, base_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """Subjects whose outcome changes when the draft catalog replaces the current one."""
    return catalog_changes(spark, base_dir, read_table(spark, base_dir, "rule_criteria"), read_table(spark, base_dir, "rule_criteria_draft"), as_of)


def catalog_changes(spark: SparkSession, base_dir: str, old: DataFrame, new: DataFrame, as_of: str | _dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """Subjects whose outcome differs between two rule tables, over all catalogs.

    Fails if a rule of either table repeats a criterion position.
    """
    before, after = load_catalogs(old), load_catalogs(new)
    return _all_of([
        outcome_changes(catalog_subjects(read_table(spark, base_dir, table), catalog, as_of), before[catalog], after[catalog], "subject_id")
        .select(F.lit(catalog).alias("catalog"), "rule_name", "subject_id", "old_eligible", "new_eligible", "old_score", "new_score")
        for catalog, table in DOCUMENTS.items()
    ])


def criterion_bottlenecks(spark: SparkSession, base_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """Per criterion: subjects by status, and those whom it alone keeps from qualifying.

    Counts are combined in every task before the shuffle.  Each criterion also
    enters with a row of its own, so one without any subject is listed too.
    """
    catalogs = load_catalogs(read_table(spark, base_dir, "rule_criteria"))
    listed = [(catalog, r.name, c.ord) for catalog in DOCUMENTS for r in catalogs[catalog] for c in r.criteria]
    rows = [
        spark.createDataFrame(listed, "catalog string, rule_name string, criterion_ord int")
        .withColumns({"status": F.lit(None).cast("string"), "sole_obstacle": F.lit(False)})
    ]
    for catalog, table in DOCUMENTS.items():
        if catalogs[catalog]:
            subjects = catalog_subjects(read_table(spark, base_dir, table), catalog, as_of)
            rows.append(criterion_obstacles(subjects, catalogs[catalog]).withColumn("catalog", F.lit(catalog)))
    return _all_of(rows).groupBy("catalog", "rule_name", "criterion_ord").agg(
        *[F.count_if(F.col("status") == s).alias(f"n_{s}") for s in (PASS, UNKNOWN, FAIL, NEUTRAL)],
        F.count_if("sole_obstacle").alias("n_sole_obstacle"),
    )


def eligibility_forecast(spark: SparkSession, base_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF, years: int = 5) -> DataFrame:
    """People who gain or lose a benefit in the coming years because time passes.

    Compares each yearly date with the one before, for the catalogs whose
    subjects have a birth date.
    """
    catalogs = load_catalogs(read_table(spark, base_dir, "rule_criteria"))
    dates = [F.add_months(as_of_column(as_of), 12 * k) for k in range(years + 1)]
    return _all_of([
        eligibility_changes(catalog_subjects(read_table(spark, base_dir, DOCUMENTS[catalog]), catalog, as_of), catalogs[catalog], dates, "subject_id")
        .select(F.lit(catalog).alias("catalog"), "subject_id", "rule_name", "effective_date", "eligible")
        for catalog in ("household", "sectioned")
    ])
