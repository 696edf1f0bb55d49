"""Worker jobs: flat worker records, each worker's latest record, worker rules."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescore.functions.dates import days_between, months_crossed, years_crossed
from rulescore.functions.text import blank_to_null
from rulescore.operators import workers as wk
from rulescore.operators.latest import row_fingerprint
from rulescore.operators.rules import load_rules
from rulescore.operators.scoring import criterion_statuses, nested_results, score
from rulescore.operators.snapshots import read_snapshot, upsert
from rulescore.plans.households import DEFAULT_AS_OF
from rulescore.session import run_dir, table_dir
from rulescore.sources.schemas import RULE_CRITERIA, WORKERS
from rulescore.sources.sinks import write_json_lines, write_table
from rulescore.sources.tables import read_table

SALTS = 16
KEYS = ("worker_id",)
SCORE_COLUMNS = ["worker_id", "rule_name", "rule_id", "eligible", "n_pass", "n_unknown", "n_fail", "score"]
PROGRAM = "array<struct<rule_id:string,rule_name:string,score:double>>"
PROGRAM_JSON = (
    "worker_id string, "
    "programEligibility array<struct<programName:string,programUuid:string,proximityScore:double>>"
)


def worker_rules(spark: SparkSession, base_dir: str):
    return load_rules(read_table(spark, base_dir, "rule_criteria"), "worker")


def worker_subjects(
    spark: SparkSession, base_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF
) -> DataFrame:
    """Each worker's latest record cleaned into a typed subject row."""
    return wk.worker_subjects(read_table(spark, base_dir, "workers"), as_of)


def worker_scores(
    spark: SparkSession,
    base_dir: str,
    as_of: str | _dt.date | None = DEFAULT_AS_OF,
    latest_rows: DataFrame | None = None,
) -> DataFrame:
    """Scores of each worker's latest record (``latest_rows`` reuses deduplicated rows)."""
    if latest_rows is None:
        subjects = worker_subjects(spark, base_dir, as_of)
    else:
        subjects = wk.clean_workers(latest_rows, as_of)
    return score(subjects, worker_rules(spark, base_dir), KEYS).select(*SCORE_COLUMNS)


def worker_intake_rejects(
    spark: SparkSession, base_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Latest worker records with malformed dates or out-of-domain values, and why."""
    out = out_dir or run_dir(spark, "worker_intake_rejects", base_dir)
    latest = wk.latest_workers(read_table(spark, base_dir, "workers"))
    return write_table(wk.worker_rejects(latest), out)


def worker_screening_batch(
    spark: SparkSession,
    base_dir: str,
    as_of: str | _dt.date | None = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Score each worker's latest record against the worker catalog; written as a table.

    Rejects and results come from one deduplication of the worker table,
    kept (memory, then local disk) for the two writes.
    """
    out = out_dir or run_dir(spark, "worker_screening_batch", base_dir)
    rows = wk.latest_workers(read_table(spark, base_dir, "workers")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(wk.worker_rejects(rows), f"{out}/rejects")
        return write_table(worker_scores(spark, base_dir, as_of, rows), f"{out}/results")
    finally:
        rows.unpersist()


def criterion_flags(
    spark: SparkSession, base_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF
) -> DataFrame:
    """A 0/1 flag per worker, worker rule and criterion."""
    subjects = worker_subjects(spark, base_dir, as_of)
    return criterion_statuses(subjects, worker_rules(spark, base_dir), KEYS).select(
        "worker_id", "rule_name", "criterion_ord", "flag"
    )


def rule_exclusion(
    spark: SparkSession, base_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF
) -> DataFrame:
    """Worker scores with each rule's exclusion condition applied."""
    subjects = worker_subjects(spark, base_dir, as_of)
    return score(subjects, worker_rules(spark, base_dir), KEYS, apply_exclusions=True).select(
        "worker_id", "rule_name", "excluded", "eligible", "score"
    )


def worker_results_nested(
    spark: SparkSession, base_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF
) -> DataFrame:
    """Per worker, one list of rule results in catalog order, zeros included.

    The list is built in the scoring projection itself, so no regrouping
    shuffle is needed.
    """
    nested = nested_results(worker_subjects(spark, base_dir, as_of), worker_rules(spark, base_dir), KEYS)
    programs = F.transform(
        "results",
        lambda r: F.struct(
            r["rule_id"].alias("rule_id"), r["rule_name"].alias("rule_name"), r["score"].alias("score")
        ),
    )
    return nested.select("worker_id", programs.cast(PROGRAM).alias("programs"))


def flatten_results(nested: DataFrame) -> DataFrame:
    """Nested results back to one row per subject and rule, with list position."""
    return nested.select("worker_id", F.posexplode("programs").alias("_pos", "_p")).select(
        "worker_id",
        F.col("_p.rule_id").alias("rule_id"),
        F.col("_p.rule_name").alias("rule_name"),
        (F.col("_pos") + 1).cast("int").alias("rule_ord"),
        F.col("_p.score").alias("score"),
    )


def worker_results_flat(
    spark: SparkSession, base_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF
) -> DataFrame:
    """Flattened nested worker results: one row per worker and rule."""
    return flatten_results(worker_results_nested(spark, base_dir, as_of))


def results_json_export(
    spark: SparkSession,
    base_dir: str,
    as_of: str | _dt.date | None = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Write nested worker results as JSON Lines with explicit nulls; read them back."""
    out = out_dir or run_dir(spark, "results_json_export", base_dir)
    nested = worker_results_nested(spark, base_dir, as_of)
    docs = nested.select(
        "worker_id",
        F.transform(
            "programs",
            lambda p: F.struct(
                p["rule_name"].alias("programName"),
                p["rule_id"].alias("programUuid"),
                F.when(~F.isnan(p["score"]), p["score"]).alias("proximityScore"),
            ),
        ).alias("programEligibility"),
    )
    write_json_lines(docs, out)
    return spark.read.schema(PROGRAM_JSON).json(out)


def subject_audit(
    spark: SparkSession,
    base_dir: str,
    as_of: str | _dt.date | None = DEFAULT_AS_OF,
    worker_ids: Iterable[str] | DataFrame | None = None,
) -> DataFrame:
    """Every criterion of every worker rule for the chosen workers (all when None):
    its text, status and the probed value."""
    subjects = worker_subjects(spark, base_dir, as_of)
    if isinstance(worker_ids, DataFrame):
        subjects = subjects.join(worker_ids.select("worker_id").distinct(), "worker_id", "left_semi")
    elif worker_ids is not None:
        subjects = subjects.filter(F.col("worker_id").isin(list(worker_ids)))
    return criterion_statuses(
        subjects, worker_rules(spark, base_dir), KEYS, with_probe_value=True
    ).select("worker_id", "rule_name", "criterion_ord", "predicate", "probe", "status", "probe_value")


def worker_tenure_calendar(
    spark: SparkSession, base_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF
) -> DataFrame:
    """Card tenure in calendar years, calendar months and days up to as_of."""
    s = worker_subjects(spark, base_dir, as_of)
    r = F.col("bocw_card_registration_date")
    return s.select(
        "worker_id",
        years_crossed(r, "as_of").cast("int").alias("tenure_years"),
        months_crossed(r, "as_of").cast("int").alias("tenure_months"),
        days_between(r, "as_of").cast("int").alias("tenure_days"),
    )


def feature_flag(
    spark: SparkSession, base_dir: str, source: str = "health_status", value: str = "Deceased"
) -> DataFrame:
    """A worker column turned into 0/1 by equality with ``value`` (NULL stays NULL)."""
    s = worker_subjects(spark, base_dir)
    c = F.col(source)
    return s.select("worker_id", F.when(c.isNotNull(), (c == value).cast("int")).alias("flag"))


def feature_tenure(
    spark: SparkSession, base_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF, k: float = 3
) -> DataFrame:
    """Whether each worker's card is at least ``k`` years old, in days / 365.25."""
    s = worker_subjects(spark, base_dir, as_of)
    years = days_between("bocw_card_registration_date", "as_of") / F.lit(365.25)
    return s.select(
        "worker_id",
        years.cast("double").alias("tenure_years_exact"),
        (years >= k).alias("tenure_ok"),
    )


def worker_latest_snapshot(
    spark: SparkSession, base_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert worker records into a current table, one row per worker, latest winning."""
    out = out_dir or table_dir(spark, "worker_latest_snapshot", base_dir)
    return upsert_workers(spark, read_table(spark, base_dir, "workers"), out)


def upsert_workers(spark: SparkSession, rows: DataFrame, path: str, version: int | None = None) -> DataFrame:
    """Merge worker rows into the snapshot at ``path``; older rows never win."""
    batch = rows.select(
        "worker_id",
        row_fingerprint(rows).alias("fp"),
        "received_at",
        blank_to_null("health_status").alias("health_status"),
        "age",
    )
    merged = upsert(spark, path, batch, "worker_id", ["received_at"], version)
    return read_snapshot(spark, path, "worker_id", ["received_at"], "n_records", merged).select("worker_id", "received_at", "health_status", "age", "n_records")


def resubmission_eligibility_changes(
    spark: SparkSession, base_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF
) -> DataFrame:
    """Worker rule outcomes that changed between the previous and latest record.

    Exact copies are dropped first (a shuffle on the whole row, which also
    spreads a worker with very many rows).  The latest record comes from a
    map-side combined aggregate; the previous one is the greatest record older
    than it.
    """
    workers = read_table(spark, base_dir, "workers").dropDuplicates()
    latest = wk.latest_workers(workers)
    cutoff = latest.select("worker_id", F.col("received_at").alias("_latest_at"))
    # A worker with very many rows is dealt to SALTS tasks; the other side has
    # one small row per worker, repeated for each.
    salted = workers.withColumn("_salt", F.pmod(F.xxhash64(*workers.columns), F.lit(SALTS)))
    cutoff = cutoff.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    older = salted.join(cutoff, ["worker_id", "_salt"]).filter(F.col("received_at") < F.col("_latest_at"))
    previous = wk.latest_workers(older.drop("_latest_at", "_salt"))
    rules = worker_rules(spark, base_dir)
    tagged = latest.withColumn("_which", F.lit("latest")).unionByName(
        previous.withColumn("_which", F.lit("previous"))
    )
    subjects = wk.clean_workers(tagged, as_of, keep=("received_at", "_which"))
    scored = score(subjects, rules, ["worker_id", "received_at", "_which"])

    def pick(which: str, c: str):
        return F.max_by(F.col(c), F.when(F.col("_which") == which, 1).otherwise(0))

    both = scored.groupBy("worker_id", "rule_name").agg(
        F.count(F.lit(1)).alias("_n"),
        pick("previous", "received_at").alias("previous_received_at"),
        pick("latest", "received_at").alias("latest_received_at"),
        pick("previous", "score").alias("previous_score"),
        pick("latest", "score").alias("latest_score"),
        pick("previous", "eligible").alias("previous_eligible"),
        pick("latest", "eligible").alias("latest_eligible"),
    )
    changed = (F.col("previous_score") != F.col("latest_score")) | (
        F.col("previous_eligible") != F.col("latest_eligible")
    )
    return both.filter((F.col("_n") == 2) & changed).drop("_n")


# Of a worker's records the latest counts; ties go by the other columns in table order.
_LATEST_FIRST = ", ".join(f"{c} DESC NULLS LAST" for c in WORKERS.names[1:])


# Expected-result SQL (DuckDB, tables as views, as_of 2026-01-01) for the worker
# subject rows and the features derived from them.
def _worker_subjects_sql(source: str, extra: str = "") -> str:
    """DuckDB text cleaning the worker rows of ``source`` (one subject per row)."""
    return f"""
WITH latest AS ({source})
SELECT worker_id, {extra}age, number_of_children,
  CASE WHEN lower(trim(gender)) IN ('male', 'female', 'other') THEN lower(trim(gender)) END AS gender,
  CASE WHEN trim(occupation) <> '' AND lower(trim(occupation)) <> 'unknown' THEN trim(occupation) END AS occupation,
  CASE WHEN trim(marital_status) <> '' AND lower(trim(marital_status)) <> 'unknown' THEN trim(marital_status) END AS marital_status,
  CASE WHEN trim(pregnancy_status) <> '' AND lower(trim(pregnancy_status)) <> 'unknown' THEN trim(pregnancy_status) END AS pregnancy_status,
  CASE WHEN trim(health_status) <> '' AND lower(trim(health_status)) <> 'unknown' THEN trim(health_status) END AS health_status,
  CASE WHEN trim(children_school_or_college) <> '' AND lower(trim(children_school_or_college)) <> 'unknown' THEN trim(children_school_or_college) END AS children_school_or_college,
  CASE WHEN trim(children_married) <> '' AND lower(trim(children_married)) <> 'unknown' THEN trim(children_married) END AS children_married,
  CASE WHEN trim(occupation_of_surviving_spouse) <> '' AND lower(trim(occupation_of_surviving_spouse)) <> 'unknown' THEN trim(occupation_of_surviving_spouse) END AS occupation_of_surviving_spouse,
  CASE WHEN trim(home_ownership_status) <> '' AND lower(trim(home_ownership_status)) <> 'unknown' THEN trim(home_ownership_status) END AS home_ownership_status,
  CASE WHEN regexp_full_match(trim(bocw_card_registration_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]+)?Z')
       THEN try_cast(substr(trim(bocw_card_registration_date), 1, 10) AS DATE) END AS bocw_card_registration_date,
  CASE WHEN lower(trim(spouse_alive)) IN ('yes', 'true') THEN true WHEN lower(trim(spouse_alive)) IN ('no', 'false') THEN false END AS spouse_alive,
  CASE WHEN lower(trim(receiving_pension)) IN ('yes', 'true') THEN true WHEN lower(trim(receiving_pension)) IN ('no', 'false') THEN false END AS receiving_pension,
  CASE WHEN lower(trim(receiving_government_aid)) IN ('yes', 'true') THEN true WHEN lower(trim(receiving_government_aid)) IN ('no', 'false') THEN false END AS receiving_government_aid,
  DATE '2026-01-01' AS as_of
FROM latest
"""


WORKER_SUBJECTS_SQL = _worker_subjects_sql(
    f"SELECT * FROM workers QUALIFY row_number() OVER (PARTITION BY worker_id ORDER BY {_LATEST_FIRST}) = 1"
)

WORKER_TENURE_CALENDAR_SQL = f"""
WITH s AS ({WORKER_SUBJECTS_SQL})
SELECT worker_id,
  CAST(year(as_of) - year(bocw_card_registration_date) AS INTEGER) AS tenure_years,
  CAST(12 * (year(as_of) - year(bocw_card_registration_date)) + month(as_of) - month(bocw_card_registration_date) AS INTEGER) AS tenure_months,
  CAST(date_diff('day', bocw_card_registration_date, as_of) AS INTEGER) AS tenure_days
FROM s
"""

FEATURE_FLAG_SQL = f"""
WITH s AS ({WORKER_SUBJECTS_SQL})
SELECT worker_id, CASE WHEN health_status IS NOT NULL THEN CAST(health_status = 'Deceased' AS INTEGER) END AS flag
FROM s
"""

FEATURE_TENURE_SQL = f"""
WITH s AS ({WORKER_SUBJECTS_SQL})
SELECT worker_id,
  date_diff('day', bocw_card_registration_date, as_of) / 365.25 AS tenure_years_exact,
  date_diff('day', bocw_card_registration_date, as_of) / 365.25 >= 3 AS tenure_ok
FROM s
"""

WORKER_LATEST_SNAPSHOT_SQL = """
WITH counts AS (
  SELECT worker_id, count(DISTINCT w) AS n_records FROM workers w GROUP BY worker_id
), latest AS (
  SELECT * FROM workers
  QUALIFY row_number() OVER (PARTITION BY worker_id ORDER BY received_at DESC) = 1
)
SELECT l.worker_id, l.received_at,
  CASE WHEN trim(l.health_status) <> '' THEN trim(l.health_status) END AS health_status,
  l.age, c.n_records
FROM latest l JOIN counts c USING (worker_id)
"""

# The worker rules of the shipped rule table, in DuckDB's dialect.
_WORKER_TABLE_RULES = [
    ("Worker maternity payment", "WK-01", [
        ("(gender = 'male' AND age >= 21) OR (gender = 'female' AND age >= 18)", "gender"),
        ("occupation = 'Construction worker'", "occupation"),
        ("marital_status = 'Married'", "marital_status"),
        ("pregnancy_status IN ('Delivered first child', 'Delivered second child')", "pregnancy_status"),
        ("number_of_children BETWEEN 1 AND 2", "number_of_children"),
        ("year(as_of) - year(bocw_card_registration_date) >= 0", "bocw_card_registration_date"),
    ]),
    ("Worker hospital cover", "WK-02", [
        ("occupation = 'Construction worker'", "occupation"),
        ("health_status IN ('Hospitalised for more than 5 days', 'In plaster at residence')", "health_status"),
        ("year(as_of) - year(bocw_card_registration_date) >= 1", "bocw_card_registration_date"),
    ]),
    ("Senior worker pension", "WK-03", [
        ("age > 60", "age"),
        ("occupation = 'Construction worker'", "occupation"),
        ("health_status NOT IN ('Deceased')", "health_status"),
        ("year(as_of) - year(bocw_card_registration_date) >= 3", "bocw_card_registration_date"),
    ]),
    ("Survivor allowance", "WK-04", [
        ("occupation = 'Construction worker'", "occupation"),
        ("health_status = 'Deceased'", "health_status"),
        ("spouse_alive = true", "spouse_alive"),
        ("occupation_of_surviving_spouse = 'Pensioner'", "occupation_of_surviving_spouse"),
    ]),
    ("Housing advance", "WK-05", [
        ("age < 50", "age"),
        ("occupation = 'Construction worker'", "occupation"),
        ("home_ownership_status IN ('Home Owner', 'Going to Purchase')", "home_ownership_status"),
        ("year(as_of) - year(bocw_card_registration_date) >= 5", "bocw_card_registration_date"),
    ]),
]


def _worker_screening_sql() -> str:
    from rulescore.plans.households import _scoring_sql

    return _scoring_sql(WORKER_SUBJECTS_SQL, "worker_id", _WORKER_TABLE_RULES)


WORKER_SCREENING_BATCH_SQL = _worker_screening_sql()


def _worker_status_sql() -> str:
    from rulescore.plans.households import _status_sql

    return _status_sql(WORKER_SUBJECTS_SQL, "worker_id", _WORKER_TABLE_RULES)


CRITERION_FLAGS_SQL = f"""
SELECT worker_id, rule_name, CAST(criterion_ord AS INTEGER) AS criterion_ord, CAST(flag AS INTEGER) AS flag
FROM ({_worker_status_sql()})
"""

RULE_EXCLUSION_SQL = f"""
WITH s AS ({WORKER_SUBJECTS_SQL}), b AS ({WORKER_SCREENING_BATCH_SQL}),
x AS (
  SELECT b.worker_id, b.rule_name, b.eligible, b.score,
    CASE WHEN b.rule_name = 'Housing advance' THEN coalesce(s.health_status = 'Deceased', false) ELSE false END AS excluded
  FROM b JOIN s USING (worker_id)
)
SELECT worker_id, rule_name, excluded, eligible AND NOT excluded AS eligible,
  CASE WHEN excluded THEN 0.0 ELSE score END AS score
FROM x
"""

_WORKER_RULE_ORDS = ", ".join(
    f"('{name}', {i})" for i, (name, _, _) in enumerate(_WORKER_TABLE_RULES, start=1)
)

WORKER_RESULTS_FLAT_SQL = f"""
WITH b AS ({WORKER_SCREENING_BATCH_SQL}), o(rule_name, rule_ord) AS (VALUES {_WORKER_RULE_ORDS})
SELECT worker_id, rule_id, rule_name, CAST(rule_ord AS INTEGER) AS rule_ord, score FROM b JOIN o USING (rule_name)
"""

WORKER_RESULTS_NESTED_SQL = f"""
WITH f AS ({WORKER_RESULTS_FLAT_SQL})
SELECT worker_id, list({{'rule_id': rule_id, 'rule_name': rule_name, 'score': score}} ORDER BY rule_ord) AS programs
FROM f GROUP BY worker_id
"""

RESULTS_JSON_EXPORT_SQL = f"""
WITH f AS ({WORKER_RESULTS_FLAT_SQL})
SELECT worker_id,
  list({{'programName': rule_name, 'programUuid': rule_id, 'proximityScore': score}} ORDER BY rule_ord) AS programEligibility
FROM f GROUP BY worker_id
"""

WORKER_INTAKE_REJECTS_SQL = r"""
WITH latest AS (
  SELECT * FROM workers
  QUALIFY row_number() OVER (PARTITION BY worker_id ORDER BY received_at DESC) = 1
), r AS (
  SELECT worker_id, list_sort(list_distinct(list_filter([
    CASE WHEN trim(bocw_card_registration_date) <> '' AND NOT coalesce(
      regexp_full_match(trim(bocw_card_registration_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z')
      AND try_cast(substr(trim(bocw_card_registration_date), 1, 10) AS DATE) IS NOT NULL, false)
      THEN 'bad_registration_date' END,
    CASE WHEN age < 0 OR age > 120 THEN 'bad_age' END,
    CASE WHEN number_of_children < 0 OR number_of_children <> floor(number_of_children) THEN 'bad_children' END,
    CASE WHEN trim(gender) <> '' AND trim(gender) NOT IN ('male', 'female', 'other', 'unknown') THEN 'bad_gender' END,
    CASE WHEN trim(marital_status) <> '' AND trim(marital_status) NOT IN ('Married', 'Single', 'Divorced', 'Separated', 'Widowed', 'Unmarried', 'unknown') THEN 'bad_marital_status' END,
    CASE WHEN trim(pregnancy_status) <> '' AND trim(pregnancy_status) NOT IN ('Pregnant', 'Delivered first child', 'Delivered second child', 'Twins', 'Miscarriage/ Still born', 'No pregnancy', 'unknown') THEN 'bad_pregnancy_status' END,
    CASE WHEN trim(health_status) <> '' AND trim(health_status) NOT IN ('Deceased', 'Hospitalised for more than 5 days', 'In plaster at residence', 'Permanent disability as per disability certificate', 'None', 'unknown') THEN 'bad_health_status' END,
    CASE WHEN trim(home_ownership_status) <> '' AND trim(home_ownership_status) NOT IN ('Home Owner', 'Tenant', 'Going to Purchase', 'unknown') THEN 'bad_home_ownership_status' END
  ], lambda x: x IS NOT NULL))) AS reasons
  FROM latest
)
SELECT worker_id, reasons FROM r WHERE len(reasons) > 0
"""


def _stream_and_change_sql() -> tuple[str, str]:
    from rulescore.plans.households import _scoring_sql

    keys = "worker_id, received_at"
    every_row = _scoring_sql(
        _worker_subjects_sql("SELECT * FROM workers", "received_at, "), keys, _WORKER_TABLE_RULES
    )
    stream = f"SELECT worker_id, received_at, rule_name, eligible, score FROM ({every_row})"
    distinct = "(SELECT DISTINCT * FROM workers)"
    latest_src = (
        f"SELECT * FROM {distinct} QUALIFY row_number() OVER (PARTITION BY worker_id ORDER BY {_LATEST_FIRST}) = 1"
    )
    previous_src = (
        f"SELECT d.* FROM {distinct} d JOIN (SELECT worker_id, max(received_at) AS m FROM workers GROUP BY worker_id) x "
        "USING (worker_id) WHERE d.received_at < x.m "
        "QUALIFY row_number() OVER (PARTITION BY d.worker_id ORDER BY d.received_at DESC) = 1"
    )
    latest = _scoring_sql(_worker_subjects_sql(latest_src, "received_at, "), keys, _WORKER_TABLE_RULES)
    previous = _scoring_sql(_worker_subjects_sql(previous_src, "received_at, "), keys, _WORKER_TABLE_RULES)
    changes = f"""
WITH a AS ({latest}), b AS ({previous})
SELECT a.worker_id, a.rule_name, b.received_at AS previous_received_at, a.received_at AS latest_received_at,
  b.score AS previous_score, a.score AS latest_score, b.eligible AS previous_eligible, a.eligible AS latest_eligible
FROM a JOIN b USING (worker_id, rule_name)
WHERE a.score <> b.score OR a.eligible <> b.eligible
"""
    return stream, changes


WORKER_STREAM_SCREENING_SQL, RESUBMISSION_ELIGIBILITY_CHANGES_SQL = _stream_and_change_sql()


def _audit_sql() -> str:
    from rulescore.plans.households import _status_sql

    parts = []
    for name, _, criteria in _WORKER_TABLE_RULES:
        rule = [(name, None, [c]) for c in criteria]
        for ord_, (sub, c) in enumerate(zip(rule, criteria), start=1):
            p, probe = c
            value = f"CAST({probe} AS VARCHAR)" if probe else "CAST(NULL AS VARCHAR)"
            text = p.replace("'", "''")
            parts.append(
                f"SELECT worker_id, rule_name, CAST({ord_} AS INTEGER) AS criterion_ord, '{text}' AS predicate, "
                f"probe, status, probe_value FROM ("
                f"{_status_sql(WORKER_SUBJECTS_SQL, 'worker_id, ' + value + ' AS probe_value', [sub])})"
            )
    return "\nUNION ALL\n".join(parts)


SUBJECT_AUDIT_SQL = _audit_sql()
