"""Structured Streaming jobs over arriving intake files.

Each job reads a folder (or file pattern) of Parquet intake as a stream with
an explicit schema, so new files are picked up as they land.  Screening
streams score every row on its own with the batch code: household features
come from the row's own members list, so no state and no shuffle is needed,
and results are appended to a file sink whose checkpoint makes a restart
neither lose nor repeat rows.  Snapshot and report streams merge each micro
batch into a versioned table keyed by the batch id, so a replayed batch
rewrites its own version instead of counting twice.

``trigger_once=True`` (the default) processes everything available and
stops, which is how scheduled jobs and tests run; pass False to keep a query
running.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rulescore.operators import households as hh
from rulescore.operators import workers as wk
from rulescore.operators.rules import load_rules
from rulescore.operators.scoring import score
from rulescore.operators.snapshots import read_brought, read_latest, read_replaced, replace_by_key, upsert
from rulescore.plans.households import DEFAULT_AS_OF
from rulescore.plans.reports import SUBMISSION_ORDER, read_households, upsert_households
from rulescore.session import table_dir
from rulescore.sources.schemas import HOUSEHOLDS, WORKERS
from rulescore.sources.tables import read_table, table_path

LATE_AFTER = "7 days"


def stream_source(base_dir: str, name: str) -> str:
    """File pattern of a table's arriving files: a single Parquet file or a
    folder of them.  A pattern (rather than a plain path) lets the stream
    source accept either."""
    return f"{table_path(base_dir, name)}*"


def _stream(spark: SparkSession, path: str, schema, files_per_batch: int | None) -> DataFrame:
    """Arriving files as a stream, at most ``files_per_batch`` at a time (None: all there are)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def scores_dir(folder: str, as_of, rules) -> str:
    """Folder for scores at one date by one version of the rules.

    A checkpoint remembers which files were scored, not how, so another date or
    an edited catalog starts afresh.
    """
    return f"{folder}/scores-{hashlib.sha1(repr((str(as_of), rules)).encode()).hexdigest()[:12]}"


def run_stream(writer, trigger_once: bool) -> StreamingQuery:
    """Start a stream; with ``trigger_once``, process what has arrived and wait."""
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def household_stream_scores(stream: DataFrame, rules, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per row, kept member and rule: household_id, received_at, slot, rule_name,
    eligible, score.  Each document is scored alone, without deduplication."""
    people = hh.with_people(stream)
    subjects = hh.subject_rows(people.drop("people"), as_of, keep=("household_id", "received_at"))
    scored = score(subjects, rules, ["household_id", "received_at", "slot"])
    return scored.select("household_id", "received_at", "slot", "rule_name", "eligible", "score")


def household_stream_screening(
    spark: SparkSession,
    base_dir: str,
    as_of: str | _dt.date | None = DEFAULT_AS_OF,
    out_dir: str | None = None,
    trigger_once: bool = True,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score household documents as they arrive; append results to a file sink."""
    out = out_dir or table_dir(spark, "household_stream_screening", base_dir)
    rules = load_rules(read_table(spark, base_dir, "rule_criteria"), "household")
    out = scores_dir(out, as_of, rules)
    stream = _stream(spark, stream_source(base_dir, "households"), HOUSEHOLDS, files_per_batch)
    results = household_stream_scores(stream, rules, as_of)
    writer = (
        results.writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .option("path", f"{out}/results")
        .outputMode("append")
    )
    run_stream(writer, trigger_once)
    return spark.read.schema(results.schema).parquet(f"{out}/results")


def worker_stream_scores(stream: DataFrame, rules, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per input row and worker rule: worker_id, received_at, rule_name, eligible, score."""
    subjects = wk.clean_workers(stream, as_of, keep=("received_at",))
    scored = score(subjects, rules, ["worker_id", "received_at"])
    return scored.select("worker_id", "received_at", "rule_name", "eligible", "score")


def worker_stream_screening(
    spark: SparkSession,
    base_dir: str,
    as_of: str | _dt.date | None = DEFAULT_AS_OF,
    out_dir: str | None = None,
    trigger_once: bool = True,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score worker records as they arrive; append results to a file sink."""
    out = out_dir or table_dir(spark, "worker_stream_screening", base_dir)
    rules = load_rules(read_table(spark, base_dir, "rule_criteria"), "worker")
    out = scores_dir(out, as_of, rules)
    stream = _stream(spark, stream_source(base_dir, "workers"), WORKERS, files_per_batch)
    results = worker_stream_scores(stream, rules, as_of)
    writer = (
        results.writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .option("path", f"{out}/results")
        .outputMode("append")
    )
    run_stream(writer, trigger_once)
    return spark.read.schema(results.schema).parquet(f"{out}/results")


def household_snapshot_stream(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    trigger_once: bool = True,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the one-row-per-household snapshot current from a stream of submissions."""
    out = out_dir or table_dir(spark, "household_snapshot_stream", base_dir)
    stream = _stream(spark, stream_source(base_dir, "households"), HOUSEHOLDS, files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_households(batch.sparkSession, batch, f"{out}/snapshot", version=batch_id)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{out}/_checkpoint")
    run_stream(writer, trigger_once)
    return read_households(spark, f"{out}/snapshot")


def late_counts(stream: DataFrame) -> DataFrame:
    """Running per-day counts of submissions, late arrivals and the largest delay."""
    delay_us = F.expr("timestampdiff(MICROSECOND, surveyed_at, received_at)")
    late = F.col("received_at") > F.col("surveyed_at") + F.expr(f"INTERVAL {LATE_AFTER}")
    return stream.groupBy(F.to_date("surveyed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.max(delay_us / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )


def late_submission_report(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    trigger_once: bool = True,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Submissions per survey day and how many arrived late, as a running report.

    The per-day state lives in the stream's checkpoint (no watermark: a row is
    counted however late it comes); each batch's updated days replace their
    rows in the report table.
    """
    out = out_dir or table_dir(spark, "late_submission_report", base_dir)
    stream = _stream(spark, stream_source(base_dir, "households"), HOUSEHOLDS, files_per_batch)
    counts = late_counts(stream)

    def merge(batch: DataFrame, batch_id: int) -> None:
        replace_by_key(batch.sparkSession, f"{out}/report", batch.persist(), "day", batch_id)
        batch.unpersist()

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", f"{out}/_checkpoint")
    )
    run_stream(writer, trigger_once)
    return read_replaced(spark, f"{out}/report", "day").select("day", "n_rows", "n_late", "max_delay_hours")


# Expected-result SQL (DuckDB, tables as views): the report over all rows read.
LATE_SUBMISSION_REPORT_SQL = """
SELECT CAST(surveyed_at AS DATE) AS day,
  count(*) AS n_rows,
  count(*) FILTER (WHERE received_at > surveyed_at + INTERVAL 7 DAY) AS n_late,
  max(date_diff('microsecond', surveyed_at, received_at) / 3600000000.0) AS max_delay_hours
FROM households
GROUP BY 1
"""


def household_stream_latest_screening(
    spark: SparkSession,
    base_dir: str,
    as_of: str | _dt.date | None = DEFAULT_AS_OF,
    out_dir: str | None = None,
    trigger_once: bool = True,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep latest-wins household scores current from a stream of submissions.

    Each micro batch is merged into a snapshot of whole latest rows; the
    households the batch touched are read from their key buckets and re-scored, and
    replace their previous scores.  Only touched households are re-scored,
    and the final table equals screening the latest submission of every
    household read so far.
    """
    out = out_dir or table_dir(spark, "household_stream_latest_screening", base_dir)
    rules = load_rules(read_table(spark, base_dir, "rule_criteria"), "household")
    out = scores_dir(out, as_of, rules)
    stream = _stream(spark, stream_source(base_dir, "households"), HOUSEHOLDS, files_per_batch).select(
        "household_id", "received_at", "surveyed_at", "members"
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        version = upsert(session, f"{out}/snapshot", batch, "household_id", SUBMISSION_ORDER, batch_id)
        households = read_brought(session, f"{out}/snapshot", version).select("household_id")
        touched = read_latest(session, f"{out}/snapshot", "household_id", SUBMISSION_ORDER, version, only=households)
        subjects = hh.subject_rows(touched, as_of)
        scores = score(subjects, rules, ["household_id", "slot"]).select(
            "household_id", "slot", "rule_name", "rule_id", "eligible", "n_pass", "n_unknown", "n_fail", "score"
        )
        replace_by_key(session, f"{out}/scores", scores, "household_id", batch_id, touched=households)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{out}/_checkpoint")
    run_stream(writer, trigger_once)
    return read_replaced(spark, f"{out}/scores", "household_id")
