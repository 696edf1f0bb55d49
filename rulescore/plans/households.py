"""Household jobs: cleaning, household features and household screening.

Every job reads ``<base_dir>/<table>.parquet`` with an explicit schema, keeps
each household's latest submission (one shuffle on household_id, combined
map-side) and derives the rest from each household's own members list.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescore.functions.dates import as_of_column, completed_years, days_between
from rulescore.functions.text import collapse_whitespace, sorted_reasons, number
from rulescore.functions.dates import survey_date
from rulescore.operators import households as hh
from rulescore.operators.arrays import explode_structs
from rulescore.operators.rules import load_rules
from rulescore.operators.scoring import criterion_statuses, score
from rulescore.session import run_dir
from rulescore.sources.sinks import write_table
from rulescore.sources.tables import read_table

# Reference date of screening runs unless a job is given one.  Rules compare
# ages and card dates against it, so a pinned date keeps reruns reproducible.
DEFAULT_AS_OF = "2026-01-01"

SUBJECT_KEYS = ("household_id", "slot")
VALID_GENDERS = ("male", "female", "other", "unknown")


MEMBER_INPUT = ("household_id", "received_at", "surveyed_at", "members")
FAMILY_INPUT = (
    "household_id", "received_at", "surveyed_at", "caste", "caste_category", "ration_card_type",
    "neighbourhood_phone", "location", *hh.FAMILY_TRISTATES,
)


def latest(spark: SparkSession, base_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Each household's latest submission, reading only ``columns`` (all when None).

    The latest row is picked with the row packed into one aggregate value,
    which the optimizer cannot prune through, so jobs name the columns they
    need and the scan reads only those.
    """
    rows = read_table(spark, base_dir, "households")
    if columns is not None:
        rows = rows.select(*columns)
    return hh.latest_households(rows)


def _people(spark: SparkSession, base_dir: str) -> DataFrame:
    return hh.explode_people(hh.with_people(latest(spark, base_dir, MEMBER_INPUT)), ["household_id"])


def household_members_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, cleaned member rows of each household's latest submission."""
    return hh.member_rows(latest(spark, base_dir, MEMBER_INPUT))


def household_families_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed family and location row per household's latest submission."""
    return hh.family_rows(latest(spark, base_dir, FAMILY_INPUT))


def member_role(spark: SparkSession, base_dir: str) -> DataFrame:
    """Family role of every kept member, respondent and spouses included."""
    return _people(spark, base_dir).select("household_id", "slot", "family_role")


def parent_builder_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best builder and unorganised-worker status of each household's parents."""
    return _people(spark, base_dir).select(
        "household_id", "slot", "parent_builder", "parent_unorganised"
    )


def parent_card_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """The builder-card answer of the household's father and of its mother."""
    return _people(spark, base_dir).select("household_id", "slot", "father_card", "mother_card")


def sibling_label_gendered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Role-and-gender letter plus birth-order rank, youngest first (such as g1)."""
    return _people(spark, base_dir).select("household_id", "slot", "sibling_label")


def sibling_label_child(spark: SparkSession, base_dir: str) -> DataFrame:
    """As sibling_label_gendered with 'c' for every child, still ranked per gender."""
    return _people(spark, base_dir).select("household_id", "slot", "child_label")


def household_subjects(
    spark: SparkSession, base_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF
) -> DataFrame:
    """Subject rows of the household catalog."""
    return hh.subject_rows(latest(spark, base_dir, MEMBER_INPUT), as_of)


def member_name_normalise(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every member name with white-space runs made one space, blank names included."""
    rows = latest(spark, base_dir, MEMBER_INPUT).select(
        "household_id", F.posexplode(F.col("members")).alias("_pos", "_m")
    )
    clean = collapse_whitespace(F.col("_m.name"))
    return rows.select(
        "household_id",
        (F.col("_pos") + 1).cast("int").alias("slot"),
        clean.alias("name_clean"),
        F.when(F.col("_m.name").isNotNull(), clean != F.col("_m.name")).alias("changed"),
    )


def member_id(household_id, slot):
    """Stable member id: a digest of household id and slot, the same on every run."""
    return F.sha2(F.concat_ws(":", household_id, slot.cast("string")), 256).substr(1, 32)


def member_surrogate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """A stable identifier for every kept member."""
    rows = household_members_clean(spark, base_dir)
    return rows.select("household_id", "slot", member_id(F.col("household_id"), F.col("slot")).alias("member_id"))


def completed_age(
    spark: SparkSession, base_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF
) -> DataFrame:
    """Age in completed years at as_of for every kept member."""
    rows = household_members_clean(spark, base_dir)
    return rows.select(
        "household_id",
        "slot",
        completed_years("dob", as_of_column(as_of)).cast("int").alias("age_completed"),
    )


def household_card_gap_days(
    spark: SparkSession, base_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF
) -> DataFrame:
    """Days from the builder card's issue to as_of, and whether that exceeds 90."""
    rows = household_members_clean(spark, base_dir)
    gap = days_between("bocw_card_issue_date", as_of_column(as_of))
    return rows.select(
        "household_id", "slot", gap.cast("int").alias("card_age_days"), (gap > 90).alias("card_over_90")
    )


def feature_term(spark: SparkSession, base_dir: str, term: str = "Construction") -> DataFrame:
    """Whether each kept member's raw job text contains ``term`` (case-sensitive)."""
    rows = latest(spark, base_dir, MEMBER_INPUT)
    people = explode_structs(rows, ["household_id", "members"], hh.kept_members(F.col("members")), "slot")
    job = F.get("members", F.col("slot") - 1)["job"]
    return people.select("household_id", "slot", job.contains(term).alias("has_term"))


def intake_rejects(latest_rows: DataFrame) -> DataFrame:
    """household_id, slot and sorted reasons for members or documents with bad values."""

    def bad_date(c):
        t = F.trim(c)
        return (t != "") & survey_date(c).isNull()

    def bad_marks(c):
        t = F.trim(c)
        v = number(c)
        ok = v.between(0, 100) | (v == -1)
        return (t != "") & ~F.coalesce(ok, F.lit(False))

    def reasons(m, i):
        g = F.lower(F.trim(m["gender"]))
        return F.struct(
            (i + 1).alias("slot"),
            sorted_reasons(
                (bad_date(m["dob"]), "bad_dob"),
                (bad_date(m["bocw_card_issue_date"]), "bad_bocw_card_issue_date"),
                (bad_date(m["uow_card_issue_date"]), "bad_uow_card_issue_date"),
                ((g != "") & ~g.isin(*VALID_GENDERS), "bad_gender"),
                (
                    bad_marks(m["tenth_percentage_marks"]) | bad_marks(m["twelfth_percentage_marks"]),
                    "bad_marks",
                ),
            ).alias("reasons"),
        )

    no_members = F.array(
        F.struct(
            F.lit(None).cast("int").alias("slot"),
            F.array(F.lit("no_members")).alias("reasons"),
        )
    )
    entries = F.when(F.col("members").isNull(), no_members).otherwise(
        F.transform("members", reasons)
    )
    return (
        explode_structs(latest_rows, ["household_id"], entries, "reasons")
        .filter(F.size("reasons") > 0)
    )


def household_intake_rejects(
    spark: SparkSession, base_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Members and documents of the latest submissions with bad values, and why.

    The rejects are written as a table; scoring still reads every member, with
    unparseable values as NULL (unknown).
    """
    out = out_dir or run_dir(spark, "household_intake_rejects", base_dir)
    return write_table(intake_rejects(latest(spark, base_dir, MEMBER_INPUT)), out)


def household_rules(spark: SparkSession, base_dir: str):
    return load_rules(read_table(spark, base_dir, "rule_criteria"), "household")


def household_scores(
    spark: SparkSession,
    base_dir: str,
    as_of: str | _dt.date | None = DEFAULT_AS_OF,
    latest_rows: DataFrame | None = None,
) -> DataFrame:
    """Scores of every kept member against the household catalog (not written).

    ``latest_rows`` reuses already deduplicated household rows.
    """
    rows = latest_rows if latest_rows is not None else latest(spark, base_dir, MEMBER_INPUT)
    subjects = hh.subject_rows(rows, as_of)
    return score(subjects, household_rules(spark, base_dir), SUBJECT_KEYS).select(
        "household_id", "slot", "rule_name", "rule_id", "eligible", "n_pass", "n_unknown", "n_fail", "score"
    )


def household_screening_batch(
    spark: SparkSession,
    base_dir: str,
    as_of: str | _dt.date | None = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Score every kept member of each latest household against the household catalog.

    Writes the rejects of the intake next to the results and returns the
    results table read back.  Both outputs come from one deduplication: the
    latest rows are kept (memory, then local disk) for the two writes, so the
    household table is scanned and shuffled once.  A lost executor only
    recomputes its own partitions.
    """
    out = out_dir or run_dir(spark, "household_screening_batch", base_dir)
    rows = latest(spark, base_dir, MEMBER_INPUT).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(intake_rejects(rows), f"{out}/rejects")
        return write_table(household_scores(spark, base_dir, as_of, rows), f"{out}/results")
    finally:
        rows.unpersist()


def criterion_status(
    spark: SparkSession, base_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF
) -> DataFrame:
    """Status of every household criterion for every subject."""
    subjects = household_subjects(spark, base_dir, as_of)
    return criterion_statuses(subjects, household_rules(spark, base_dir), SUBJECT_KEYS).select(
        "household_id", "slot", "rule_name", "criterion_ord", "status"
    )


def rule_helper_columns(
    spark: SparkSession, base_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF
) -> DataFrame:
    """The helper values each household rule uses, per subject, scoped by rule.

    The helper table is catalog metadata, like the rules: it is read to the
    driver and turned into one projection, so there is
    no join.
    """
    subjects = household_subjects(spark, base_dir, as_of)
    helpers = read_table(spark, base_dir, "rule_helpers").select("rule_name", "helper_name").distinct()
    pairs = sorted(
        (r["rule_name"], r["helper_name"])
        for r in helpers.collect()
        if r["helper_name"] in subjects.columns
    )
    entries = [
        F.struct(
            F.lit(rule).alias("rule_name"),
            F.lit(name).alias("helper_name"),
            F.col(name).cast("string").alias("value"),
        )
        for rule, name in pairs
    ]
    if not entries:
        return spark.createDataFrame(
            [], "household_id string, slot int, rule_name string, helper_name string, value string"
        )
    return subjects.select("household_id", "slot", F.inline_outer(F.array(*entries)))


def child_scholarship_screening(
    spark: SparkSession, base_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF
) -> DataFrame:
    """Which children qualify for the builder-children study grant, and who might."""
    from rulescore.operators.rules import Criterion, Rule

    rule = Rule(
        name="Child study grant",
        criteria=(
            Criterion(1, "family_role = 'child'", "family_role"),
            Criterion(2, "parent_builder = true", None),
            Criterion(3, "in_educational_institute = true", "in_educational_institute"),
        ),
    )
    subjects = household_subjects(spark, base_dir, as_of)
    return score(subjects, [rule], SUBJECT_KEYS).select(
        "household_id", "slot", "eligible", "n_pass", "n_unknown", "score"
    )


# Expected-result SQL (DuckDB, tables as views) for the family and location rows.
HOUSEHOLD_FAMILIES_CLEAN_SQL = """
WITH latest AS (
  SELECT * FROM households
  QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY received_at DESC, surveyed_at DESC) = 1
)
SELECT household_id,
  CASE WHEN trim(caste) <> '' THEN trim(caste) END AS caste,
  CASE WHEN trim(caste_category) <> '' THEN trim(caste_category) END AS caste_category,
  CASE WHEN trim(ration_card_type) <> '' THEN trim(ration_card_type) END AS ration_card_type,
  CASE WHEN lower(trim(pr_of_cg)) IN ('yes', 'true') THEN true WHEN lower(trim(pr_of_cg)) IN ('no', 'false') THEN false END AS pr_of_cg,
  CASE WHEN lower(trim(has_phone)) IN ('yes', 'true') THEN true WHEN lower(trim(has_phone)) IN ('no', 'false') THEN false END AS has_phone,
  CASE WHEN lower(trim(has_residence_certificate)) IN ('yes', 'true') THEN true WHEN lower(trim(has_residence_certificate)) IN ('no', 'false') THEN false END AS has_residence_certificate,
  CASE WHEN lower(trim(ptgo_or_pvtg)) IN ('yes', 'true') THEN true WHEN lower(trim(ptgo_or_pvtg)) IN ('no', 'false') THEN false END AS ptgo_or_pvtg,
  CASE WHEN lower(trim(are_forest_dwellers)) IN ('yes', 'true') THEN true WHEN lower(trim(are_forest_dwellers)) IN ('no', 'false') THEN false END AS are_forest_dwellers,
  coalesce(trim(neighbourhood_phone) <> '', false) AS has_neighbourhood_phone,
  CASE WHEN lower(trim(location.area_type)) IN ('rural', 'urban') THEN lower(trim(location.area_type)) END AS location_type,
  coalesce(CASE WHEN regexp_full_match(trim(location.pincode), '[+-]?[0-9]+') THEN try_cast(trim(location.pincode) AS INTEGER) END, 0) AS pincode,
  coalesce(CASE WHEN regexp_full_match(trim(location.ward_number), '[+-]?[0-9]+') THEN try_cast(trim(location.ward_number) AS INTEGER) END, 0) AS ward_number,
  CASE WHEN trim(location.village) <> '' THEN trim(location.village) END AS village
FROM latest
"""

# Each household's latest submission: the source rows of the member SQL.
_LATEST_MEMBERS = (
    "SELECT household_id, members FROM households "
    "QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY received_at DESC, surveyed_at DESC) = 1"
)

_HOUSEHOLD_MEMBERS_CLEAN_SQL_TEMPLATE = r"""
WITH latest AS (__LATEST__), entries AS (
  SELECT household_id, unnest(members) AS m, generate_subscripts(members, 1) AS slot FROM latest
), named AS (
  SELECT household_id, slot, m,
    trim(regexp_replace(m.name, '[\s\p{Z}\x{0085}\x{000B}]+', ' ', 'g')) AS clean_name
  FROM entries
)
SELECT household_id, CAST(slot AS INTEGER) AS slot, clean_name AS name,
  CASE WHEN lower(trim(m.gender)) IN ('male', 'female', 'other') THEN lower(trim(m.gender)) END AS gender,
  CASE WHEN regexp_full_match(trim(m.dob), '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(trim(m.dob), '%d-%m-%Y') AS DATE) END AS dob,
  m.relationship_with_respondent AS relationship,
  CASE WHEN lower(trim(m.pregnancy)) IN ('yes', 'true') THEN true WHEN lower(trim(m.pregnancy)) IN ('no', 'false') THEN false END AS pregnancy,
  CASE WHEN trim(m.job_type) <> '' AND lower(trim(m.job_type)) <> 'unknown' THEN lower(trim(m.job_type)) END AS job_type,
  CASE WHEN lower(trim(m.in_educational_institute)) IN ('yes', 'true') THEN true WHEN lower(trim(m.in_educational_institute)) IN ('no', 'false') THEN false END AS in_educational_institute,
  try_cast(trim(m.tenth_percentage_marks) AS DOUBLE) AS tenth_percentage_marks,
  try_cast(trim(m.twelfth_percentage_marks) AS DOUBLE) AS twelfth_percentage_marks,
  CASE WHEN lower(trim(m.has_bocw_card)) IN ('yes', 'true') THEN true WHEN lower(trim(m.has_bocw_card)) IN ('no', 'false') THEN false END AS has_bocw_card,
  CASE WHEN regexp_full_match(trim(m.bocw_card_issue_date), '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(trim(m.bocw_card_issue_date), '%d-%m-%Y') AS DATE) END AS bocw_card_issue_date,
  CASE WHEN lower(trim(m.has_uow_card)) IN ('yes', 'true') THEN true WHEN lower(trim(m.has_uow_card)) IN ('no', 'false') THEN false END AS has_uow_card,
  CASE WHEN regexp_full_match(trim(m.uow_card_issue_date), '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(trim(m.uow_card_issue_date), '%d-%m-%Y') AS DATE) END AS uow_card_issue_date
FROM named
WHERE clean_name IS NOT NULL AND clean_name <> '' AND lower(clean_name) <> 'unknown'
"""

HOUSEHOLD_MEMBERS_CLEAN_SQL = _HOUSEHOLD_MEMBERS_CLEAN_SQL_TEMPLATE.replace("__LATEST__", _LATEST_MEMBERS)


_MEMBER_ROLE_SQL_TEMPLATE = r"""
WITH latest AS (__LATEST__), entries AS (
  SELECT household_id, unnest(members) AS m, generate_subscripts(members, 1) AS slot FROM latest
), kept AS (
  SELECT household_id, slot, m.relationship_with_respondent AS r, m.family_role AS supplied,
    CASE WHEN lower(trim(m.gender)) IN ('male', 'female', 'other') THEN lower(trim(m.gender)) END AS g,
    trim(regexp_replace(m.name, '[\s\p{Z}\x{0085}\x{000B}]+', ' ', 'g')) AS clean_name
  FROM entries
), members AS (
  SELECT * FROM kept WHERE clean_name IS NOT NULL AND clean_name <> '' AND lower(clean_name) <> 'unknown'
), household AS (
  SELECT household_id,
    min(slot) FILTER (WHERE lower(trim(r)) = 'self') AS resp_slot,
    coalesce(bool_or(r IN ('father', 'mother')), false) AS parent_listed,
    max(slot) FILTER (WHERE r = 'wife') AS wife_slot,
    max(slot) FILTER (WHERE r = 'husband') AS husband_slot
  FROM members GROUP BY household_id
), with_resp AS (
  SELECT h.*, m.g AS resp_gender
  FROM household h LEFT JOIN members m ON m.household_id = h.household_id AND m.slot = h.resp_slot
)
SELECT m.household_id, CAST(m.slot AS INTEGER) AS slot,
  CASE
    WHEN m.slot = w.resp_slot THEN
      CASE WHEN w.parent_listed THEN 'child' WHEN w.resp_gender = 'male' THEN 'father' WHEN w.resp_gender = 'female' THEN 'mother' END
    WHEN m.r IS NULL THEN
      CASE WHEN lower(trim(m.supplied)) IN ('grandparent', 'father', 'mother', 'child', 'in-law', 'other') THEN lower(trim(m.supplied)) END
    WHEN m.r IN ('father', 'mother') THEN m.r
    WHEN m.r IN ('child', 'brother', 'sister', 'sibling') THEN 'child'
    WHEN lower(replace(m.r, '-', '')) LIKE '%inlaw%' THEN 'in-law'
    WHEN m.r IN ('', 'other') THEN 'other'
    WHEN NOT w.parent_listed AND w.resp_gender = 'male' AND m.slot = w.wife_slot THEN 'mother'
    WHEN NOT w.parent_listed AND w.resp_gender = 'female' AND m.slot = w.husband_slot THEN 'father'
  END AS family_role
FROM members m JOIN with_resp w USING (household_id)
"""

MEMBER_ROLE_SQL = _MEMBER_ROLE_SQL_TEMPLATE.replace("__LATEST__", _LATEST_MEMBERS)


def _subjects_sql(latest: str) -> str:
    """Household subjects (DuckDB) over the given source rows (household_id, members)."""
    members = _HOUSEHOLD_MEMBERS_CLEAN_SQL_TEMPLATE.replace("__LATEST__", latest)
    roles = _MEMBER_ROLE_SQL_TEMPLATE.replace("__LATEST__", latest)
    return f"""
WITH mc AS ({members}),
roles AS ({roles}),
m AS (
  SELECT mc.*, roles.family_role,
    CASE WHEN mc.has_bocw_card OR mc.job_type = 'bocw' THEN 2
         WHEN mc.has_bocw_card IS NULL OR mc.job_type IS NULL THEN 1 ELSE 0 END AS b_code,
    CASE WHEN mc.has_uow_card OR mc.job_type = 'uow' THEN 2
         WHEN mc.has_uow_card IS NULL OR mc.job_type IS NULL THEN 1 ELSE 0 END AS u_code
  FROM mc JOIN roles USING (household_id, slot)
), f AS (
  SELECT *,
    max(CASE WHEN family_role IN ('father', 'mother') THEN b_code END) OVER (PARTITION BY household_id) AS pb,
    max(CASE WHEN family_role IN ('father', 'mother') THEN u_code END) OVER (PARTITION BY household_id) AS pu,
    rank() OVER (PARTITION BY household_id, family_role, gender ORDER BY dob DESC NULLS LAST) AS rk
  FROM m
)
SELECT household_id, slot, name, gender, dob, relationship, pregnancy, job_type, in_educational_institute,
  tenth_percentage_marks, twelfth_percentage_marks, has_bocw_card, bocw_card_issue_date, has_uow_card,
  uow_card_issue_date, family_role,
  CASE pb WHEN 2 THEN true WHEN 0 THEN false END AS parent_builder,
  CASE pu WHEN 2 THEN true WHEN 0 THEN false END AS parent_unorganised,
  CASE WHEN family_role = 'mother' THEN 'm' WHEN family_role = 'father' THEN 'f'
       WHEN family_role = 'child' AND gender = 'female' THEN 'g'
       WHEN family_role = 'child' AND gender = 'male' THEN 'b' ELSE 'o' END || CAST(rk AS VARCHAR) AS sibling_label,
  CASE WHEN family_role = 'mother' THEN 'm' WHEN family_role = 'father' THEN 'f'
       WHEN family_role = 'child' THEN 'c' ELSE 'o' END || CAST(rk AS VARCHAR) AS child_label,
  CAST(year(DATE '{DEFAULT_AS_OF}') - year(dob) AS INTEGER) AS age_years,
  DATE '{DEFAULT_AS_OF}' AS as_of
FROM f
"""


HOUSEHOLD_SUBJECTS_SQL = _subjects_sql(_LATEST_MEMBERS)



def _scoring_sql(subjects_sql: str, keys: str, rules: list, missing=None) -> str:
    """DuckDB text scoring ``rules`` (name, id, [(predicate, probe)]) over subjects.

    ``missing(probe)`` gives the SQL test for a missing probe value
    (default ``<probe> IS NULL``).
    """
    missing = missing or (lambda probe: f"{probe} IS NULL")
    parts = []
    for name, rule_id, criteria in rules:
        n = len(criteria)
        passes = [f"CASE WHEN coalesce({p}, false) THEN 1 ELSE 0 END" for p, _ in criteria]
        unknowns = [
            f"CASE WHEN NOT coalesce({p}, false) AND {missing(probe)} THEN 1 ELSE 0 END"
            for p, probe in criteria if probe
        ] or ["0"]
        fails = [
            f"CASE WHEN NOT coalesce({p}, false) AND NOT ({missing(probe)}) THEN 1 ELSE 0 END"
            for p, probe in criteria if probe
        ] or ["0"]
        parts.append(
            f"SELECT {keys}, '{name}' AS rule_name, '{rule_id or name}' AS rule_id, "
            f"({' + '.join(passes)}) AS n_pass, ({' + '.join(unknowns)}) AS n_unknown, "
            f"({' + '.join(fails)}) AS n_fail, {n} AS n FROM s"
        )
    union = "\nUNION ALL\n".join(parts)
    return f"""
WITH s AS ({subjects_sql}), o AS ({union})
SELECT {keys}, rule_name, rule_id, n_pass = n AS eligible,
  CAST(n_pass AS INTEGER) AS n_pass, CAST(n_unknown AS INTEGER) AS n_unknown, CAST(n_fail AS INTEGER) AS n_fail,
  CASE WHEN n_pass = n THEN 1.0 WHEN n_fail > 0 THEN 0.0
       ELSE (n_pass + 0.001 * n_unknown) / n END::DOUBLE AS score
FROM o
"""


# The household rules of the shipped rule table, in DuckDB's dialect.
_HOUSEHOLD_TABLE_RULES = [
    ("Builder toolkit grant", "HH-01", [
        ("has_bocw_card = true OR job_type = 'bocw'", "has_bocw_card"),
        ("age_years BETWEEN 18 AND 55", "dob"),
    ]),
    ("Women workers bicycle aid", None, [
        ("gender = 'female'", "gender"),
        ("age_years BETWEEN 18 AND 45", "dob"),
        ("has_uow_card = true", "has_uow_card"),
    ]),
    ("Builder children study aid", "HH-03", [
        ("family_role = 'child'", "family_role"),
        ("parent_builder = true", None),
        ("in_educational_institute = true", "in_educational_institute"),
    ]),
    ("First daughters savings bond", "HH-04", [
        ("parent_builder = true", None),
        ("sibling_label IN ('g1', 'g2')", None),
        ("age_years BETWEEN 18 AND 22", "dob"),
    ]),
    ("Maternity support for builders", "HH-05", [
        ("gender IN ('female', 'other')", "gender"),
        ("pregnancy = true", "pregnancy"),
        ("has_bocw_card = true OR job_type = 'bocw'", "has_bocw_card"),
        ("date_diff('day', bocw_card_issue_date, as_of) > 90", "bocw_card_issue_date"),
    ]),
    ("High scorer award", None, [
        ("family_role = 'child'", "family_role"),
        ("parent_builder = true", None),
        ("tenth_percentage_marks >= 80 OR twelfth_percentage_marks >= 80", "tenth_percentage_marks"),
    ]),
]

HOUSEHOLD_SCREENING_BATCH_SQL = _scoring_sql(HOUSEHOLD_SUBJECTS_SQL, "household_id, slot", _HOUSEHOLD_TABLE_RULES)


def _status_sql(subjects_sql: str, keys: str, rules: list, extra: str = "") -> str:
    """DuckDB text giving every criterion's status (and 0/1 flag) per subject."""
    parts = []
    for name, _, criteria in rules:
        for ord_, (p, probe) in enumerate(criteria, start=1):
            if probe:
                status = (
                    f"CASE WHEN coalesce({p}, false) THEN 'pass' WHEN {probe} IS NULL THEN 'unknown' "
                    f"ELSE 'fail' END"
                )
            else:
                status = f"CASE WHEN coalesce({p}, false) THEN 'pass' ELSE 'neutral' END"
            probe_text = f"'{probe}'" if probe else "CAST(NULL AS VARCHAR)"
            parts.append(
                f"SELECT {keys}, '{name}' AS rule_name, {ord_} AS criterion_ord, {status} AS status, "
                f"CASE WHEN coalesce({p}, false) THEN 1 ELSE 0 END AS flag, {probe_text} AS probe{extra} FROM s"
            )
    union = "\nUNION ALL\n".join(parts)
    return f"WITH s AS ({subjects_sql}) SELECT * FROM ({union})"


CRITERION_STATUS_SQL = f"""
SELECT household_id, slot, rule_name, CAST(criterion_ord AS INTEGER) AS criterion_ord, status
FROM ({_status_sql(HOUSEHOLD_SUBJECTS_SQL, "household_id, slot", _HOUSEHOLD_TABLE_RULES)})
"""

PARENT_BUILDER_STATUS_SQL = f"""
SELECT household_id, slot, parent_builder, parent_unorganised FROM ({HOUSEHOLD_SUBJECTS_SQL})
"""

SIBLING_LABEL_GENDERED_SQL = f"SELECT household_id, slot, sibling_label FROM ({HOUSEHOLD_SUBJECTS_SQL})"

SIBLING_LABEL_CHILD_SQL = f"SELECT household_id, slot, child_label FROM ({HOUSEHOLD_SUBJECTS_SQL})"

PARENT_CARD_VALUE_SQL = f"""
WITH s AS ({HOUSEHOLD_SUBJECTS_SQL}), c AS (
  SELECT *, CASE WHEN has_bocw_card THEN 2 WHEN has_bocw_card IS NULL THEN 1 ELSE 0 END AS code FROM s
), b AS (
  SELECT *,
    max(CASE WHEN family_role = 'father' THEN code END) OVER (PARTITION BY household_id) AS fc,
    max(CASE WHEN family_role = 'mother' THEN code END) OVER (PARTITION BY household_id) AS mc
  FROM c
)
SELECT household_id, slot, CASE fc WHEN 2 THEN true WHEN 0 THEN false END AS father_card,
  CASE mc WHEN 2 THEN true WHEN 0 THEN false END AS mother_card
FROM b
"""

COMPLETED_AGE_SQL = f"""
WITH s AS ({HOUSEHOLD_MEMBERS_CLEAN_SQL}), d AS (SELECT *, DATE '{DEFAULT_AS_OF}' AS on_day FROM s)
SELECT household_id, slot, CAST(CASE
  WHEN dob IS NULL THEN NULL
  WHEN dob <= on_day THEN year(on_day) - year(dob)
    - CASE WHEN month(on_day) < month(dob) OR (month(on_day) = month(dob) AND day(on_day) < day(dob)) THEN 1 ELSE 0 END
  ELSE -(year(dob) - year(on_day)
    - CASE WHEN month(dob) < month(on_day) OR (month(dob) = month(on_day) AND day(dob) < day(on_day)) THEN 1 ELSE 0 END)
END AS INTEGER) AS age_completed
FROM d
"""

HOUSEHOLD_CARD_GAP_DAYS_SQL = f"""
SELECT household_id, slot,
  CAST(date_diff('day', bocw_card_issue_date, DATE '{DEFAULT_AS_OF}') AS INTEGER) AS card_age_days,
  date_diff('day', bocw_card_issue_date, DATE '{DEFAULT_AS_OF}') > 90 AS card_over_90
FROM ({HOUSEHOLD_MEMBERS_CLEAN_SQL})
"""

FEATURE_TERM_SQL = r"""
WITH latest AS (
  SELECT household_id, members FROM households
  QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY received_at DESC, surveyed_at DESC) = 1
), entries AS (
  SELECT household_id, unnest(members) AS m, generate_subscripts(members, 1) AS slot FROM latest
), named AS (
  SELECT household_id, slot, m.job AS job,
    trim(regexp_replace(m.name, '[\s\p{Z}\x{0085}\x{000B}]+', ' ', 'g')) AS clean_name
  FROM entries
)
SELECT household_id, CAST(slot AS INTEGER) AS slot, contains(job, 'Construction') AS has_term
FROM named WHERE clean_name IS NOT NULL AND clean_name <> '' AND lower(clean_name) <> 'unknown'
"""

MEMBER_NAME_NORMALISE_SQL = r"""
WITH latest AS (
  SELECT household_id, members FROM households
  QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY received_at DESC, surveyed_at DESC) = 1
), entries AS (
  SELECT household_id, unnest(members) AS m, generate_subscripts(members, 1) AS slot FROM latest
), c AS (
  SELECT household_id, slot, m.name AS name,
    trim(regexp_replace(m.name, '[\s\p{Z}\x{0085}\x{000B}]+', ' ', 'g')) AS name_clean
  FROM entries
)
SELECT household_id, CAST(slot AS INTEGER) AS slot, name_clean,
  CASE WHEN name IS NOT NULL THEN name_clean <> name END AS changed
FROM c
"""

CHILD_SCHOLARSHIP_SCREENING_SQL = f"""
SELECT household_id, slot, eligible, n_pass, n_unknown, score FROM ({_scoring_sql(
    HOUSEHOLD_SUBJECTS_SQL, "household_id, slot", [("Child study grant", None, [
        ("family_role = 'child'", "family_role"),
        ("parent_builder = true", None),
        ("in_educational_institute = true", "in_educational_institute"),
    ])])})
"""

RULE_HELPER_COLUMNS_SQL = f"""
WITH s AS ({HOUSEHOLD_SUBJECTS_SQL}), h AS (SELECT DISTINCT rule_name, helper_name FROM rule_helpers)
SELECT s.household_id, s.slot, h.rule_name, h.helper_name,
  CASE h.helper_name WHEN 'parent_builder' THEN CAST(s.parent_builder AS VARCHAR)
    WHEN 'parent_unorganised' THEN CAST(s.parent_unorganised AS VARCHAR)
    WHEN 'sibling_label' THEN s.sibling_label WHEN 'child_label' THEN s.child_label
    WHEN 'family_role' THEN s.family_role END AS value
FROM s CROSS JOIN h
WHERE h.helper_name IN ('parent_builder', 'parent_unorganised', 'sibling_label', 'child_label', 'family_role')
"""

HOUSEHOLD_INTAKE_REJECTS_SQL = r"""
WITH latest AS (
  SELECT household_id, members FROM households
  QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY received_at DESC, surveyed_at DESC) = 1
), e AS (
  SELECT household_id, unnest(members) AS m, generate_subscripts(members, 1) AS slot
  FROM latest WHERE members IS NOT NULL
), r AS (
  SELECT household_id, CAST(slot AS INTEGER) AS slot, list_sort(list_distinct(list_filter([
    CASE WHEN trim(m.dob) <> '' AND NOT coalesce(regexp_full_match(trim(m.dob), '[0-9]{2}-[0-9]{2}-[0-9]{4}')
      AND try_strptime(trim(m.dob), '%d-%m-%Y') IS NOT NULL, false) THEN 'bad_dob' END,
    CASE WHEN trim(m.bocw_card_issue_date) <> '' AND NOT coalesce(regexp_full_match(trim(m.bocw_card_issue_date), '[0-9]{2}-[0-9]{2}-[0-9]{4}')
      AND try_strptime(trim(m.bocw_card_issue_date), '%d-%m-%Y') IS NOT NULL, false) THEN 'bad_bocw_card_issue_date' END,
    CASE WHEN trim(m.uow_card_issue_date) <> '' AND NOT coalesce(regexp_full_match(trim(m.uow_card_issue_date), '[0-9]{2}-[0-9]{2}-[0-9]{4}')
      AND try_strptime(trim(m.uow_card_issue_date), '%d-%m-%Y') IS NOT NULL, false) THEN 'bad_uow_card_issue_date' END,
    CASE WHEN lower(trim(m.gender)) <> '' AND lower(trim(m.gender)) NOT IN ('male', 'female', 'other', 'unknown') THEN 'bad_gender' END,
    CASE WHEN (trim(m.tenth_percentage_marks) <> '' AND NOT coalesce(try_cast(trim(m.tenth_percentage_marks) AS DOUBLE) BETWEEN 0 AND 100
                 OR try_cast(trim(m.tenth_percentage_marks) AS DOUBLE) = -1, false))
           OR (trim(m.twelfth_percentage_marks) <> '' AND NOT coalesce(try_cast(trim(m.twelfth_percentage_marks) AS DOUBLE) BETWEEN 0 AND 100
                 OR try_cast(trim(m.twelfth_percentage_marks) AS DOUBLE) = -1, false)) THEN 'bad_marks' END
  ], lambda x: x IS NOT NULL))) AS reasons
  FROM e
)
SELECT * FROM r WHERE len(reasons) > 0
UNION ALL
SELECT household_id, CAST(NULL AS INTEGER), ['no_members'] FROM latest WHERE members IS NULL
"""


def household_screening_sentinel(
    spark: SparkSession, base_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF
) -> DataFrame:
    """Household screening with missing answers read as stored sentinels.

    Intake systems that store 'unknown', -19 and 1857-08-30 for missing
    answers let those values take part in comparisons (a missing income
    passes "income < 400000", a missing card date passes a tenure test).
    This scores the household catalog that way, for comparison with the
    default reading, where such criteria are unknown.
    """
    subjects = household_subjects(spark, base_dir, as_of)
    return score(subjects, household_rules(spark, base_dir), SUBJECT_KEYS, unknowns="sentinel").select(
        "household_id", "slot", "rule_name", "rule_id", "eligible", "n_pass", "n_unknown", "n_fail", "score"
    )


# Every submitted row scored on its own: each row gets an id of its own, so
# the per-household windows above run per row.  Exact copies may swap ids,
# which changes nothing since their results are identical.
_ROW_ID = "row_number() OVER (ORDER BY household_id, received_at, surveyed_at, hash(h))"
HOUSEHOLD_STREAM_SCREENING_SQL = f"""
WITH ids AS (SELECT CAST({_ROW_ID} AS VARCHAR) AS rid, household_id, received_at FROM households h),
scored AS ({_scoring_sql(
    _subjects_sql(f"SELECT CAST({_ROW_ID} AS VARCHAR) AS household_id, members FROM households h"),
    "household_id, slot",
    _HOUSEHOLD_TABLE_RULES,
)})
SELECT ids.household_id, ids.received_at, scored.slot, scored.rule_name, scored.eligible, scored.score
FROM scored JOIN ids ON scored.household_id = ids.rid
"""


# Sentinel reading: predicates see missing text as 'unknown', numbers as -19
# and dates as 1857-08-30; probes see the NULLs, and a date probe is known.
_SENTINEL_TEXT = ("name", "gender", "relationship", "job_type", "family_role", "sibling_label", "child_label")
_SENTINEL_NUMBER = ("tenth_percentage_marks", "twelfth_percentage_marks", "age_years")
_SENTINEL_DATE = ("dob", "bocw_card_issue_date", "uow_card_issue_date")
_SENTINEL_PROBES = ("has_bocw_card", "gender", "has_uow_card", "family_role", "in_educational_institute",
                    "pregnancy", "tenth_percentage_marks")
HOUSEHOLD_SCREENING_SENTINEL_SQL = _scoring_sql(
    f"""SELECT household_id, slot, pregnancy, in_educational_institute, has_bocw_card, has_uow_card,
      parent_builder, parent_unorganised, as_of,
      {", ".join(f"coalesce({c}, 'unknown') AS {c}" for c in _SENTINEL_TEXT)},
      {", ".join(f"coalesce({c}, -19) AS {c}" for c in _SENTINEL_NUMBER)},
      {", ".join(f"coalesce({c}, DATE '1857-08-30') AS {c}" for c in _SENTINEL_DATE)},
      {", ".join(f"{c} IS NULL AS missing_{c}" for c in _SENTINEL_PROBES)}
    FROM ({HOUSEHOLD_SUBJECTS_SQL})""",
    "household_id, slot",
    _HOUSEHOLD_TABLE_RULES,
    missing=lambda probe: "false" if probe in _SENTINEL_DATE else f"missing_{probe}",
)

MEMBER_SURROGATE_KEYS_SQL = f"""
SELECT household_id, slot, substr(sha256(household_id || ':' || CAST(slot AS VARCHAR)), 1, 32) AS member_id
FROM ({HOUSEHOLD_MEMBERS_CLEAN_SQL})
"""
