"""Reports over screening results: outcome summaries, follow-up lists, rollups.

Aggregates here group by a rule, a household or a postal code.  All of them
use combinable aggregates (counts, sums, max, sketches), so a hot group such
as the postal code that holds a tenth of all households is pre-aggregated in
every map task and never lands whole in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescore.operators.arrays import explode_structs
from rulescore.operators.households import pincode_text
from rulescore.operators.latest import row_fingerprint
from rulescore.operators.rules import Rule, catalog_rules, display_labels
from rulescore.operators.scoring import nested_results, score
from rulescore.operators.snapshots import compact_snapshot, read_snapshot, upsert
from rulescore.plans import households as hp
from rulescore.plans import sectioned as sp
from rulescore.plans import workers as wp
from rulescore.operators import households as hh
from rulescore.plans.households import DEFAULT_AS_OF
from rulescore.session import run_dir, table_dir
from rulescore.sources.sinks import write_table
from rulescore.sources.tables import read_table

SUBMISSION_ORDER = ("received_at", "surveyed_at")


def _outcome_counts(scores: DataFrame, groups: list[str]) -> DataFrame:
    s = F.col("score")
    return scores.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n_subjects"),
        F.count(F.when(s == 1, 1)).alias("n_eligible"),
        F.count(F.when((s > 0) & (s < 1), 1)).alias("n_partial"),
        F.count(F.when(s == 0, 1)).alias("n_zero"),
        F.avg(s).alias("mean_score"),
    )


def rule_outcome_summary(
    spark: SparkSession, base_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF
) -> DataFrame:
    """Per catalog and rule: how many subjects qualify, might qualify, or are ruled out."""
    parts = [
        hp.household_scores(spark, base_dir, as_of).select(F.lit("household").alias("catalog"), "rule_name", "score"),
        wp.worker_scores(spark, base_dir, as_of).select(F.lit("worker").alias("catalog"), "rule_name", "score"),
        sp.sectioned_scores(spark, base_dir, as_of).select(F.lit("sectioned").alias("catalog"), "rule_name", "score"),
    ]
    scores = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return _outcome_counts(scores, ["catalog", "rule_name"])


def blocked_pairs(subjects: DataFrame, rules: list[Rule]) -> DataFrame:
    """Held-back subject-rule pairs (no failed criterion, some unknown) and their
    unknown probe columns: rule_name, probes."""
    pairs = nested_results(subjects, rules, []).select(F.inline_outer("results"))
    return pairs.filter((F.col("n_fail") == 0) & (F.size("probes") > 0)).select("rule_name", "probes")


def missing_answer_impact(
    spark: SparkSession, base_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF
) -> DataFrame:
    """Missing answers ranked by how many subject-rule pairs they hold back."""
    parts = []
    for catalog, subjects, rules in (
        ("household", hp.household_subjects(spark, base_dir, as_of), hp.household_rules(spark, base_dir)),
        ("worker", wp.worker_subjects(spark, base_dir, as_of), wp.worker_rules(spark, base_dir)),
        ("sectioned", sp.sectioned_subjects(spark, base_dir, as_of), sp.sectioned_rules(spark, base_dir)),
    ):
        blocked = blocked_pairs(subjects, rules)
        parts.append(
            blocked.select(F.lit(catalog).alias("catalog"), "rule_name", F.explode("probes").alias("probe"))
        )
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("catalog", "rule_name", "probe").agg(F.count(F.lit(1)).alias("n_blocked"))


def followup_question_list(
    spark: SparkSession,
    base_dir: str,
    as_of: str | _dt.date | None = DEFAULT_AS_OF,
    threshold: float = 0.3,
) -> DataFrame:
    """Per household member who might qualify, the missing answers to collect.

    Computed per subject row from the rule outcomes and unknown probes of the
    same projection: no regrouping is needed.
    """
    subjects = hp.household_subjects(spark, base_dir, as_of)
    rules = hp.household_rules(spark, base_dir)
    staged = nested_results(subjects, rules, ["household_id", "slot"])
    near = F.filter(
        "results",
        lambda o: (o["score"] < 1) & (o["score"] >= threshold) & (o["n_fail"] == 0),
    )
    staged = staged.select("household_id", "slot", near.alias("_near"))
    follow_up = F.struct(
        F.size("_near").cast("int").alias("n_rules"),
        F.array_max(F.transform("_near", lambda o: o["score"])).alias("best_score"),
        F.array_sort(F.array_distinct(F.flatten(F.transform("_near", lambda o: o["probes"])))).alias("questions"),
    )
    # A filter on _near itself would be pushed below the scoring and score every member twice.
    return explode_structs(staged, ["household_id", "slot"], F.array(follow_up), "n_rules").filter("n_rules > 0")


def household_benefit_counts(
    spark: SparkSession, base_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF
) -> DataFrame:
    """Per household: kept members, eligible pairs, rules reached, best partial score.

    Both aggregates group by household_id (first with the rule), and the
    scores come out of household rows already hash-partitioned by
    household_id, so neither needs a shuffle of its own.  Every rule scores
    every kept member, so a rule's row count is the member count.
    """
    scores = hp.household_scores(spark, base_dir, as_of)
    s = F.col("score")
    per_rule = scores.groupBy("household_id", "rule_name").agg(
        F.count(F.lit(1)).alias("_members"),
        F.count(F.when(s == 1, 1)).alias("_eligible"),
        F.max(F.when((s > 0) & (s < 1), s)).alias("_partial"),
    )
    return per_rule.groupBy("household_id").agg(
        F.max("_members").cast("int").alias("n_members"),
        F.sum("_eligible").cast("int").alias("n_eligible_pairs"),
        F.count(F.when(F.col("_eligible") > 0, 1)).cast("int").alias("n_rules_reached"),
        F.max("_partial").alias("best_partial"),
    )


def pincode_rule_rollup(
    spark: SparkSession, base_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF
) -> DataFrame:
    """Household rule outcomes rolled up by postal code."""
    latest = hp.latest(spark, base_dir, (*hp.MEMBER_INPUT, "location")).withColumn(
        "pincode", pincode_text(F.col("location"))
    )
    subjects = hh.subject_rows(latest, as_of, keep=("household_id", "pincode"))
    scores = score(subjects, hp.household_rules(spark, base_dir), ["pincode"])
    out = _outcome_counts(scores, ["pincode", "rule_name"])
    return out.select("pincode", "rule_name", "n_subjects", "n_eligible", "n_partial", "mean_score")


def approx_score_quantiles(
    spark: SparkSession, base_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF
) -> DataFrame:
    """Median and 90th percentile of household rule scores per rule (sketched)."""
    scores = hp.household_scores(spark, base_dir, as_of)
    q = F.percentile_approx("score", [0.5, 0.9], 10000)
    return scores.groupBy("rule_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "rule_name", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_households_per_pincode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct households per postal code over all submissions (HyperLogLog++)."""
    rows = read_table(spark, base_dir, "households").select(
        pincode_text(F.col("location")).alias("pincode"), "household_id"
    )
    return rows.groupBy("pincode").agg(
        F.approx_count_distinct("household_id", 0.01).cast("double").alias("n_households_est"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def household_latest_snapshot(
    spark: SparkSession, base_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge household submissions into a one-row-per-household snapshot table."""
    out = out_dir or table_dir(spark, "household_latest_snapshot", base_dir)
    return upsert_households(spark, read_table(spark, base_dir, "households"), out)


def upsert_households(spark: SparkSession, rows: DataFrame, path: str, version: int | None = None) -> DataFrame:
    """Merge household rows into the snapshot at ``path``; older rows never win.

    Of rows with the same times, the one with most members wins, then the one
    with the greatest postal code.
    """
    batch = rows.select(
        "household_id",
        row_fingerprint(rows).alias("fp"),
        "received_at",
        "surveyed_at",
        F.when(F.col("members").isNull(), 0).otherwise(F.size("members")).cast("int").alias("n_members"),
        pincode_text(F.col("location")).alias("pincode"),
    )
    return read_households(spark, path, upsert(spark, path, batch, "household_id", SUBMISSION_ORDER, version))


def read_households(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The household snapshot at ``path``, one row per household."""
    snapshot = read_snapshot(spark, path, "household_id", SUBMISSION_ORDER, "n_submissions", version)
    return snapshot.select("household_id", "received_at", "surveyed_at", "n_submissions", "n_members", "pincode")


def compact_households(spark: SparkSession, path: str) -> None:
    """Merge the versions of the household snapshot, so that reading it stays cheap."""
    compact_snapshot(spark, path, "household_id", SUBMISSION_ORDER)


def household_tables_export(
    spark: SparkSession, base_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store locations, families and members of the latest submissions; count them back."""
    out = out_dir or run_dir(spark, "household_tables_export", base_dir)
    # Kept for two writes, so that the submissions are read and compared once.
    families = hp.household_families_clean(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    location_cols = ["location_type", "pincode", "ward_number", "village"]
    locations = families.select("household_id", *location_cols)
    family_only = families.drop(*location_cols)
    people = hh.explode_people(
        hh.with_people(hp.latest(spark, base_dir, hp.MEMBER_INPUT)), ["household_id"]
    )
    members = people.select(
        hp.member_id(F.col("household_id"), F.col("slot")).alias("member_id"),
        "household_id",
        "slot",
        *hh.MEMBER_COLUMNS,
        "family_role",
    )
    try:
        written = {
            "locations": (write_table(locations, f"{out}/locations"), "household_id"),
            "families": (write_table(family_only, f"{out}/families"), "household_id"),
        }
    finally:
        families.unpersist()
    written["members"] = (write_table(members, f"{out}/members"), "member_id")
    counts = [
        t.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"), F.count_distinct(k).alias("n_keys"))
        for name, (t, k) in written.items()
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def rule_catalog_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ordered rule per row; fails when a rule repeats a criterion position."""
    return catalog_rules(read_table(spark, base_dir, "rule_criteria")).select(
        "catalog", "rule_name", "rule_id", "rule_ord", "n_criteria", "predicates", "probes", "exclusion"
    )


def rule_display_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """A one-line display label for every rule."""
    return display_labels(read_table(spark, base_dir, "rule_criteria"))


# Expected-result SQL (DuckDB, tables as views) for the catalog views.
RULE_DISPLAY_LABELS_SQL = """
SELECT catalog, rule_name, concat_ws(' : ', rule_name, catalog, department, rule_id) AS label
FROM rule_criteria
QUALIFY row_number() OVER (PARTITION BY catalog, rule_name ORDER BY criterion_ord) = 1
"""

RULE_CATALOG_LOAD_SQL = """
SELECT catalog, rule_name,
  coalesce(first(rule_id ORDER BY criterion_ord), rule_name) AS rule_id,
  CAST(min(rule_ord) AS INTEGER) AS rule_ord,
  CAST(count(*) AS INTEGER) AS n_criteria,
  list(predicate ORDER BY criterion_ord) AS predicates,
  list(probe ORDER BY criterion_ord) AS probes,
  first(exclusion ORDER BY criterion_ord) FILTER (WHERE exclusion IS NOT NULL) AS exclusion
FROM rule_criteria
GROUP BY catalog, rule_name
"""

HOUSEHOLD_LATEST_SNAPSHOT_SQL = """
WITH counts AS (
  SELECT household_id, count(DISTINCT h) AS n_submissions FROM households h GROUP BY household_id
), submissions AS (
  SELECT household_id, received_at, surveyed_at, CAST(coalesce(len(members), 0) AS INTEGER) AS n_members,
    CASE WHEN trim(location.pincode) <> '' THEN trim(location.pincode) END AS pincode
  FROM households
), latest AS (
  SELECT * FROM submissions QUALIFY row_number() OVER (
    PARTITION BY household_id ORDER BY received_at DESC, surveyed_at DESC, n_members DESC, pincode DESC NULLS LAST) = 1
)
SELECT household_id, received_at, surveyed_at, n_submissions, n_members, pincode
FROM latest JOIN counts USING (household_id)
"""


def _report_sql():
    from rulescore.plans.households import (
        HOUSEHOLD_SCREENING_BATCH_SQL,
        HOUSEHOLD_SUBJECTS_SQL,
        _HOUSEHOLD_TABLE_RULES,
        _status_sql,
    )
    from rulescore.plans.sectioned import (
        SECTIONED_SCREENING_BATCH_SQL,
        SECTIONED_SUBJECTS_SQL,
        _SECTIONED_TABLE_RULES,
    )
    from rulescore.plans.workers import (
        WORKER_SCREENING_BATCH_SQL,
        WORKER_SUBJECTS_SQL,
        _WORKER_TABLE_RULES,
    )

    benefit = f"""
WITH b AS ({HOUSEHOLD_SCREENING_BATCH_SQL})
SELECT household_id, CAST(count(DISTINCT slot) AS INTEGER) AS n_members,
  CAST(count(*) FILTER (WHERE score = 1) AS INTEGER) AS n_eligible_pairs,
  CAST(count(DISTINCT rule_name) FILTER (WHERE score = 1) AS INTEGER) AS n_rules_reached,
  max(score) FILTER (WHERE score > 0 AND score < 1) AS best_partial
FROM b GROUP BY household_id
"""
    rollup = f"""
WITH b AS ({HOUSEHOLD_SCREENING_BATCH_SQL}), p AS (
  SELECT household_id, CASE WHEN trim(location.pincode) <> '' THEN trim(location.pincode) END AS pincode
  FROM households
  QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY received_at DESC, surveyed_at DESC) = 1
)
SELECT pincode, rule_name, count(*) AS n_subjects, count(*) FILTER (WHERE score = 1) AS n_eligible,
  count(*) FILTER (WHERE score > 0 AND score < 1) AS n_partial, avg(score) AS mean_score
FROM b JOIN p USING (household_id) GROUP BY pincode, rule_name
"""
    summary = f"""
WITH a AS (
  SELECT 'household' AS catalog, rule_name, score FROM ({HOUSEHOLD_SCREENING_BATCH_SQL})
  UNION ALL SELECT 'worker', rule_name, score FROM ({WORKER_SCREENING_BATCH_SQL})
  UNION ALL SELECT 'sectioned', rule_name, score FROM ({SECTIONED_SCREENING_BATCH_SQL})
)
SELECT catalog, rule_name, count(*) AS n_subjects, count(*) FILTER (WHERE score = 1) AS n_eligible,
  count(*) FILTER (WHERE score > 0 AND score < 1) AS n_partial, count(*) FILTER (WHERE score = 0) AS n_zero,
  avg(score) AS mean_score
FROM a GROUP BY catalog, rule_name
"""
    statuses = [
        ("household", _status_sql(HOUSEHOLD_SUBJECTS_SQL, "household_id || ':' || slot AS subject", _HOUSEHOLD_TABLE_RULES)),
        ("worker", _status_sql(WORKER_SUBJECTS_SQL, "worker_id AS subject", _WORKER_TABLE_RULES)),
        ("sectioned", _status_sql(SECTIONED_SUBJECTS_SQL, "request_id || ':' || section || ':' || position AS subject", _SECTIONED_TABLE_RULES)),
    ]
    union = "\nUNION ALL\n".join(f"SELECT '{c}' AS catalog, subject, rule_name, status, probe FROM ({q})" for c, q in statuses)
    impact = f"""
WITH st AS ({union}), pair AS (
  SELECT catalog, subject, rule_name FROM st GROUP BY catalog, subject, rule_name
  HAVING NOT bool_or(status = 'fail') AND bool_or(status = 'unknown')
), blocked AS (
  SELECT DISTINCT st.catalog, st.subject, st.rule_name, st.probe
  FROM st JOIN pair USING (catalog, subject, rule_name) WHERE st.status = 'unknown'
)
SELECT catalog, rule_name, probe, count(*) AS n_blocked FROM blocked GROUP BY catalog, rule_name, probe
"""
    hh_status = _status_sql(HOUSEHOLD_SUBJECTS_SQL, "household_id, slot", _HOUSEHOLD_TABLE_RULES)
    followup = f"""
WITH b AS ({HOUSEHOLD_SCREENING_BATCH_SQL}), st AS ({hh_status}),
near AS (SELECT * FROM b WHERE score < 1 AND score >= 0.3 AND n_fail = 0),
q AS (
  SELECT household_id, slot, list_sort(list(DISTINCT st.probe)) AS questions
  FROM st JOIN near USING (household_id, slot, rule_name) WHERE st.status = 'unknown'
  GROUP BY household_id, slot
)
SELECT household_id, slot, CAST(count(*) AS INTEGER) AS n_rules, max(score) AS best_score,
  coalesce(any_value(q.questions), CAST([] AS VARCHAR[])) AS questions
FROM near LEFT JOIN q USING (household_id, slot) GROUP BY household_id, slot
"""
    return benefit, rollup, summary, impact, followup


(
    HOUSEHOLD_BENEFIT_COUNTS_SQL,
    PINCODE_RULE_ROLLUP_SQL,
    RULE_OUTCOME_SUMMARY_SQL,
    MISSING_ANSWER_IMPACT_SQL,
    FOLLOWUP_QUESTION_LIST_SQL,
) = _report_sql()


def stored_tables_screening(
    spark: SparkSession,
    base_dir: str,
    as_of: str | _dt.date | None = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Score households from the stored locations, families and members tables.

    Writes the three tables (members carry their inferred family role),
    reads them back, joins members to their family and derives the household
    features with windows over household_id (one shuffle serves the join and
    every window), then scores the household catalog.  The result equals household_screening_batch; this is the path
    for intake that is kept as flat tables rather than documents.
    """
    out = out_dir or run_dir(spark, "stored_tables_screening", base_dir)
    household_tables_export(spark, base_dir, out)
    members = spark.read.parquet(f"{out}/members")
    families = spark.read.parquet(f"{out}/families")
    joined = hh.household_join(members, families.select("household_id"))
    from rulescore.functions.dates import as_of_column, years_crossed

    subjects = hh.flat_features(joined).select(
        "household_id",
        "slot",
        *hh.MEMBER_COLUMNS,
        *hh.FEATURE_COLUMNS,
        years_crossed("dob", as_of_column(as_of)).alias("age_years"),
        as_of_column(as_of).alias("as_of"),
    )
    return score(subjects, hp.household_rules(spark, base_dir), ["household_id", "slot"]).select(
        "household_id", "slot", "rule_name", "rule_id", "eligible", "n_pass", "n_unknown", "n_fail", "score"
    )

HOUSEHOLD_TABLES_EXPORT_SQL = r"""
WITH latest AS (
  SELECT household_id, members FROM households
  QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY received_at DESC, surveyed_at DESC) = 1
), entries AS (
  SELECT household_id, unnest(members) AS m, generate_subscripts(members, 1) AS slot FROM latest
), kept AS (
  SELECT household_id, slot FROM entries
  WHERE trim(regexp_replace(m.name, '[\s\p{Z}\x{0085}\x{000B}]+', ' ', 'g')) NOT IN ('')
    AND lower(trim(regexp_replace(m.name, '[\s\p{Z}\x{0085}\x{000B}]+', ' ', 'g'))) <> 'unknown'
)
SELECT 'locations' AS table_name, count(*) AS n_rows, count(DISTINCT household_id) AS n_keys FROM latest
UNION ALL SELECT 'families', count(*), count(DISTINCT household_id) FROM latest
UNION ALL SELECT 'members', count(*), count(DISTINCT household_id || ':' || slot) FROM kept
"""
