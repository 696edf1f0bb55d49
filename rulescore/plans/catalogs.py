"""Scoring against the three built-in catalogs (see rulescore.catalogs)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from rulescore import catalogs
from rulescore.operators import households as hh
from rulescore.operators.scoring import score
from rulescore.plans import households as hp
from rulescore.plans import sectioned as sp
from rulescore.plans import workers as wp
from rulescore.plans.households import DEFAULT_AS_OF

OUTCOME = ["rule_name", "rule_id", "rule_ord", "eligible", "n_pass", "n_unknown", "n_fail", "score"]


def catalog_household(
    spark: SparkSession, base_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF
) -> DataFrame:
    """Kept members of each latest household scored against the built-in household catalog."""
    subjects = hh.subject_rows(
        hp.latest(spark, base_dir, hp.MEMBER_INPUT), as_of, extra=("father_card", "mother_card", "father_builder")
    )
    return score(subjects, catalogs.rules("household"), ["household_id", "slot"]).select(
        "household_id", "slot", *OUTCOME
    )


def catalog_worker(
    spark: SparkSession, base_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF
) -> DataFrame:
    """Each worker's latest record scored against the built-in worker catalog."""
    subjects = wp.worker_subjects(spark, base_dir, as_of)
    return score(subjects, catalogs.rules("worker"), ["worker_id"], apply_exclusions=True).select(
        "worker_id", *OUTCOME
    )


def catalog_sectioned(
    spark: SparkSession, base_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF
) -> DataFrame:
    """Members of each latest sectioned request scored against the built-in sectioned catalog."""
    subjects = sp.sectioned_subjects(spark, base_dir, as_of)
    return score(subjects, catalogs.rules("sectioned"), list(sp.KEYS)).select(*sp.KEYS, *OUTCOME)


def _catalog_sql(catalog: str, subjects_sql: str, keys: str, rows: list | None = None) -> str:
    """DuckDB text scoring a built-in catalog (its predicates read the same in
    both dialects unless ``rows`` gives translated ones) over the given
    subjects, with each rule's position."""
    from rulescore.plans.households import _scoring_sql

    rows = rows if rows is not None else catalogs.CATALOGS[catalog]
    rules = [(name, rule_id, criteria) for name, rule_id, _, criteria in rows]
    ords = ", ".join(f"('{name.replace(chr(39), chr(39) * 2)}', {i})" for i, (name, _, _, _) in enumerate(rows, start=1))
    return f"""
WITH scored AS ({_scoring_sql(subjects_sql, keys, rules)}), o(rule_name, rule_ord) AS (VALUES {ords})
SELECT {keys}, rule_name, rule_id, CAST(rule_ord AS INTEGER) AS rule_ord, eligible, n_pass, n_unknown, n_fail, score
FROM scored JOIN o USING (rule_name)
"""


CATALOG_WORKER_SQL = _catalog_sql("worker", wp.WORKER_SUBJECTS_SQL, "worker_id")
CATALOG_SECTIONED_SQL = _catalog_sql(
    "sectioned", sp.SECTIONED_SUBJECTS_SQL, "request_id, section, position, member_id"
)


def _household_catalog_sql() -> str:
    from rulescore.plans.households import HOUSEHOLD_SUBJECTS_SQL

    subjects = f"""
WITH s AS ({HOUSEHOLD_SUBJECTS_SQL}), c AS (
  SELECT *,
    CASE WHEN has_bocw_card THEN 2 WHEN has_bocw_card IS NULL THEN 1 ELSE 0 END AS card_code,
    CASE WHEN has_bocw_card OR job_type = 'bocw' THEN 2
         WHEN has_bocw_card IS NULL OR job_type IS NULL THEN 1 ELSE 0 END AS builder_code
  FROM s
), w AS (
  SELECT *,
    max(CASE WHEN family_role = 'father' THEN card_code END) OVER (PARTITION BY household_id) AS fc,
    max(CASE WHEN family_role = 'mother' THEN card_code END) OVER (PARTITION BY household_id) AS mc,
    max(CASE WHEN family_role = 'father' THEN builder_code END) OVER (PARTITION BY household_id) AS fb
  FROM c
)
SELECT *, CASE fc WHEN 2 THEN true WHEN 0 THEN false END AS father_card,
  CASE mc WHEN 2 THEN true WHEN 0 THEN false END AS mother_card,
  CASE fb WHEN 2 THEN true WHEN 0 THEN false END AS father_builder
FROM w
"""
    spark_day_gap = "datediff(as_of, bocw_card_issue_date)"
    duck_day_gap = "date_diff('day', bocw_card_issue_date, as_of)"
    translated = [
        (name, rule_id, dept, [(p.replace(spark_day_gap, duck_day_gap), probe) for p, probe in crit])
        for name, rule_id, dept, crit in catalogs.CATALOGS["household"]
    ]
    return _catalog_sql("household", subjects, "household_id, slot", translated)


CATALOG_HOUSEHOLD_SQL = _household_catalog_sql()
