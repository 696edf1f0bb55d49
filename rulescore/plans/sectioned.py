"""Sectioned jobs: requests with a household and three member lists."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescore.operators import sectioned as sc
from rulescore.operators.rules import load_rules
from rulescore.operators.scoring import score, verdicts
from rulescore.plans.households import DEFAULT_AS_OF
from rulescore.session import run_dir
from rulescore.sources.sinks import write_table
from rulescore.sources.tables import read_table

KEYS = ("request_id", "section", "position", "member_id")


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sectioned_households")


def sectioned_rules(spark: SparkSession, base_dir: str):
    return load_rules(read_table(spark, base_dir, "rule_criteria"), "sectioned")


def sectioned_union_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every entry of the three lists of every request, with the union of fields."""
    return sc.union_member_rows(_requests(spark, base_dir))


def sectioned_subjects(
    spark: SparkSession, base_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF
) -> DataFrame:
    """Members of each household's latest request, joined to their household."""
    return sc.subject_rows(sc.latest_requests(_requests(spark, base_dir)), as_of)


def sectioned_scores(
    spark: SparkSession, base_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF
) -> DataFrame:
    subjects = sectioned_subjects(spark, base_dir, as_of)
    return score(subjects, sectioned_rules(spark, base_dir), KEYS).select(
        *KEYS, "rule_name", "rule_id", "eligible", "n_pass", "n_unknown", "n_fail", "score"
    )


def sectioned_screening_batch(
    spark: SparkSession,
    base_dir: str,
    as_of: str | _dt.date | None = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Score members of each household's latest request; written as a table."""
    out = out_dir or run_dir(spark, "sectioned_screening_batch", base_dir)
    return write_table(sectioned_scores(spark, base_dir, as_of), f"{out}/results")


def rule_verdict(
    spark: SparkSession, base_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF
) -> DataFrame:
    """0/1 verdict per sectioned subject and rule; no row is filtered out."""
    subjects = sectioned_subjects(spark, base_dir, as_of)
    return verdicts(subjects, sectioned_rules(spark, base_dir), ["request_id", "section", "position"])


def sectioned_key_check(
    spark: SparkSession, base_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Members whose id repeats in their request or whose family is not the household."""
    out = out_dir or run_dir(spark, "sectioned_key_check", base_dir)
    return write_table(sc.key_rejects(_requests(spark, base_dir)), out)


def sectioned_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subjects per section and disadvantage tag (a tag repeated in one list counts once).

    The aggregate combines map-side, so a tag carried by most subjects is
    counted in every task before the shuffle.
    """
    subjects = sectioned_subjects(spark, base_dir, None)
    tags = subjects.select(
        "request_id", "section", "position", F.explode(F.array_distinct("dsw")).alias("tag")
    ).filter(F.col("tag").isNotNull())
    return tags.groupBy("section", "tag").agg(F.count(F.lit(1)).alias("n_members"))


# Expected-result SQL (DuckDB, tables as views) for the stacked member lists.
SECTIONED_UNION_MEMBERS_SQL = """
WITH b AS (
  SELECT request_id, 'bocw' AS section, unnest(bocw) AS m, generate_subscripts(bocw, 1) AS position
  FROM sectioned_households
), p AS (
  SELECT request_id, 'pmmvy' AS section, unnest(pmmvy) AS m, generate_subscripts(pmmvy, 1) AS position
  FROM sectioned_households
), r AS (
  SELECT request_id, 'rte' AS section, unnest(rte) AS m, generate_subscripts(rte, 1) AS position
  FROM sectioned_households
)
SELECT request_id, section, CAST(position AS INTEGER) AS position, m.id AS member_id, m.family_id, m.name, m.dob,
  CAST(NULL AS VARCHAR) AS gender, CAST(NULL AS VARCHAR) AS class,
  CAST([] AS VARCHAR[]) AS dsw, coalesce(m.received_benefits, CAST([] AS VARCHAR[])) AS received_benefits,
  0 AS n_dsw
FROM b
UNION ALL
SELECT request_id, section, CAST(position AS INTEGER), m.id, m.family_id, m.name, m.dob, m.gender, CAST(NULL AS VARCHAR),
  coalesce(m.dsw, CAST([] AS VARCHAR[])), coalesce(m.received_benefits, CAST([] AS VARCHAR[])),
  CAST(len(coalesce(m.dsw, CAST([] AS VARCHAR[]))) AS INTEGER)
FROM p
UNION ALL
SELECT request_id, section, CAST(position AS INTEGER), m.id, m.family_id, m.name, m.dob, m.gender, m.class,
  coalesce(m.dsw, CAST([] AS VARCHAR[])), CAST([] AS VARCHAR[]),
  CAST(len(coalesce(m.dsw, CAST([] AS VARCHAR[]))) AS INTEGER)
FROM r
"""

SECTIONED_SUBJECTS_SQL = r"""
WITH latest AS (
  SELECT * FROM sectioned_households
  QUALIFY row_number() OVER (PARTITION BY household.id ORDER BY received_at DESC, request_id DESC) = 1
), b AS (
  SELECT request_id, household, 'bocw' AS section, unnest(bocw) AS m, generate_subscripts(bocw, 1) AS position FROM latest
), p AS (
  SELECT request_id, household, 'pmmvy' AS section, unnest(pmmvy) AS m, generate_subscripts(pmmvy, 1) AS position FROM latest
), r AS (
  SELECT request_id, household, 'rte' AS section, unnest(rte) AS m, generate_subscripts(rte, 1) AS position FROM latest
), u AS (
  SELECT request_id, household, section, position, m.id, m.family_id, m.name, m.dob,
    CAST(NULL AS VARCHAR) AS gender, CAST(NULL AS VARCHAR) AS class, m.occupation, m.labour_card_status,
    m.marital_status, m.pregnancy_status, m.children_school, m.children_college, m.wife_or_cw_pregnant,
    m.have_children, CAST([] AS VARCHAR[]) AS dsw, coalesce(m.received_benefits, CAST([] AS VARCHAR[])) AS received_benefits
  FROM b
  UNION ALL
  SELECT request_id, household, section, position, m.id, m.family_id, m.name, m.dob, m.gender, NULL, NULL, NULL,
    NULL, m.pregnancy_status, NULL, NULL, NULL, NULL,
    coalesce(m.dsw, CAST([] AS VARCHAR[])), coalesce(m.received_benefits, CAST([] AS VARCHAR[]))
  FROM p
  UNION ALL
  SELECT request_id, household, section, position, m.id, m.family_id, m.name, m.dob, m.gender, m.class, NULL, NULL,
    NULL, NULL, NULL, NULL, NULL, NULL, coalesce(m.dsw, CAST([] AS VARCHAR[])), CAST([] AS VARCHAR[])
  FROM r
), c AS (
  SELECT *, CASE WHEN regexp_full_match(trim(dob), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z')
                 THEN try_cast(substr(trim(dob), 1, 10) AS DATE) END AS dob_date
  FROM u WHERE family_id = household.id
)
SELECT request_id, household.id AS household_id, section, CAST(position AS INTEGER) AS position, id AS member_id, name,
  dob_date AS dob,
  CASE WHEN lower(trim(gender)) IN ('male', 'female', 'transgender', 'other') THEN lower(trim(gender)) END AS gender,
  CASE WHEN trim(occupation) <> '' THEN trim(occupation) END AS occupation,
  CASE WHEN trim(labour_card_status) <> '' THEN trim(labour_card_status) END AS labour_card_status,
  CASE WHEN trim(marital_status) <> '' THEN trim(marital_status) END AS marital_status,
  CASE WHEN trim(pregnancy_status) <> '' THEN trim(pregnancy_status) END AS pregnancy_status,
  CASE WHEN trim(class) <> '' THEN trim(class) END AS class,
  CASE WHEN trim(children_school) <> '' THEN trim(children_school) END AS children_school,
  CASE WHEN trim(children_college) <> '' THEN trim(children_college) END AS children_college,
  CASE WHEN lower(trim(wife_or_cw_pregnant)) IN ('yes', 'true') THEN true WHEN lower(trim(wife_or_cw_pregnant)) IN ('no', 'false') THEN false END AS wife_or_cw_pregnant,
  CASE WHEN lower(trim(have_children)) IN ('yes', 'true') THEN true WHEN lower(trim(have_children)) IN ('no', 'false') THEN false END AS have_children,
  dsw, received_benefits,
  CASE WHEN trim(household.place_of_residence) <> '' THEN trim(household.place_of_residence) END AS por,
  household.annual_income AS annual_income,
  CAST(year(DATE '2026-01-01') - year(dob_date) AS INTEGER) AS age_years,
  DATE '2026-01-01' AS as_of
FROM c
"""

# The sectioned rules of the shipped rule table, in DuckDB's dialect.
_SECTIONED_TABLE_RULES = [
    ("Card enrolment drive", "SC-01", [
        ("age_years BETWEEN 18 AND 60", "dob"),
        ("por IN ('Delhi', 'UP')", "por"),
        ("labour_card_status = 'To be Applied'", "labour_card_status"),
    ]),
    ("Entry class seat, low income", "SC-02", [
        ("age_years BETWEEN 3 AND 7", "dob"),
        ("por IN ('Delhi', 'UP')", "por"),
        ("list_contains(dsw, 'ews')", None),
        ("annual_income < 400000", "annual_income"),
        ("class IN ('Nursery', 'KG', 'Class 1')", "class"),
    ]),
    ("Early pregnancy instalment", "SC-03", [
        ("gender = 'female'", "gender"),
        ("12 * (year(as_of) - year(dob)) + month(as_of) - month(dob) BETWEEN 220 AND 650", "dob"),
        ("pregnancy_status = '6 months (180 days) or more'", "pregnancy_status"),
    ]),
]


def _sectioned_screening_sql() -> str:
    from rulescore.plans.households import _scoring_sql

    return _scoring_sql(
        SECTIONED_SUBJECTS_SQL, "request_id, section, position, member_id", _SECTIONED_TABLE_RULES
    )


SECTIONED_SCREENING_BATCH_SQL = _sectioned_screening_sql()


def _sectioned_status_sql() -> str:
    from rulescore.plans.households import _status_sql

    return _status_sql(SECTIONED_SUBJECTS_SQL, "request_id, section, position, member_id", _SECTIONED_TABLE_RULES)


RULE_VERDICT_SQL = f"""
SELECT request_id, section, position, rule_name, CAST(CASE WHEN bool_and(flag = 1) THEN 1 ELSE 0 END AS INTEGER) AS verdict
FROM ({_sectioned_status_sql()})
GROUP BY request_id, section, position, member_id, rule_name
"""

SECTIONED_TAG_COUNTS_SQL = f"""
WITH s AS ({SECTIONED_SUBJECTS_SQL}), t AS (SELECT section, unnest(list_distinct(dsw)) AS tag FROM s)
SELECT section, tag, count(*) AS n_members FROM t WHERE tag IS NOT NULL GROUP BY section, tag
"""

SECTIONED_KEY_CHECK_SQL = f"""
WITH u AS ({SECTIONED_UNION_MEMBERS_SQL}), h AS (SELECT request_id, household.id AS hid FROM sectioned_households),
d AS (SELECT request_id, member_id, count(*) AS n FROM u WHERE member_id IS NOT NULL GROUP BY request_id, member_id),
r AS (
  SELECT u.request_id, u.section, u.position, u.member_id,
    list_sort(list_filter([
      CASE WHEN coalesce(d.n, 0) > 1 THEN 'duplicate_id' END,
      CASE WHEN u.family_id IS NULL OR u.family_id IS DISTINCT FROM h.hid THEN 'no_family' END
    ], lambda x: x IS NOT NULL)) AS reasons
  FROM u JOIN h USING (request_id) LEFT JOIN d ON d.request_id = u.request_id AND d.member_id = u.member_id
)
SELECT * FROM r WHERE len(reasons) > 0
"""
