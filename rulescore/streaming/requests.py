"""JSON requests as they arrive: readable ones are scored, all are accounted for.

A request comes as a line of JSON with its ``request_id`` and ``body``, the text
that was sent.  Every micro batch is one version of the tables requests, scores
and rejects, committed at once.  A batch that is replayed after a failure
writes its own version again, so no request is lost or counted twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescore.operators.rules import load_rules
from rulescore.operators.scoring import score
from rulescore.operators.sectioned import subject_rows
from rulescore.operators.snapshots import append_version, current_version, read_part
from rulescore.plans.households import DEFAULT_AS_OF
from rulescore.sources.tables import parse_request
from rulescore.streaming.jobs import run_stream, scores_dir

REQUEST = "request_id string, body string"
SUBJECT = ["request_id", "document", "section", "position"]


def take_in(requests: DataFrame, rules, path: str, batch_id: int, as_of: str | _dt.date | None = DEFAULT_AS_OF) -> None:
    """Score one batch of requests and store it as version ``batch_id``.

    A request is rejected, with its body, unless that is a JSON object with a
    ``beneficiaries`` list.
    """
    found = parse_request(F.col("body"), "sectioned_households")
    parsed = requests.select("request_id", "body", found.alias("found")).select("request_id", "body", "found.documents").persist()
    try:
        status = F.when(F.col("documents").isNull(), "rejected").otherwise("scored")
        documents = parsed.select("request_id", F.posexplode("documents").alias("document", "found")).filter("found IS NOT NULL")
        # The id is that of the request, whatever its documents say.
        documents = documents.select("document", F.col("found").withField("request_id", F.col("request_id")).alias("found")).select("document", "found.*")
        scores = score(subject_rows(documents, as_of, ("request_id", "document")), rules, SUBJECT)
        parts = {
            "requests": parsed.select("request_id", status.alias("status")),
            "scores": scores.select(*SUBJECT, "rule_name", "eligible", "score"),
            "rejects": parsed.filter("documents IS NULL").select("request_id", "body"),
        }
        append_version(requests.sparkSession, path, parts, batch_id)
    finally:
        parsed.unpersist()


def request_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """One row per request so far: status, subjects and eligible subject-rule pairs."""
    version = current_version(spark, path)
    requests, scores = (read_part(spark, path, name, version).drop("version") for name in ("requests", "scores"))
    counts = scores.groupBy("request_id").agg(
        F.count_distinct("document", "section", "position").alias("n_subjects"), F.count_if("eligible").alias("n_eligible")
    )
    return requests.join(counts, "request_id", "left").select(
        "request_id", "status", F.coalesce("n_subjects", F.lit(0)).cast("long").alias("n_subjects"), F.coalesce("n_eligible", F.lit(0)).cast("long").alias("n_eligible")
    )


def request_stream(
    spark: SparkSession,
    folder: str,
    rule_criteria: DataFrame,
    out_dir: str,
    as_of: str | _dt.date | None = DEFAULT_AS_OF,
    trigger_once: bool = True,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Take in the requests that arrive in ``folder`` and return what became of each."""
    rules = load_rules(rule_criteria, "sectioned")
    out = scores_dir(out_dir, as_of, rules)
    reader = spark.readStream.schema(REQUEST)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        take_in(batch, rules, out, batch_id, as_of)

    run_stream(reader.json(folder).writeStream.foreachBatch(merge).option("checkpointLocation", f"{out}/_checkpoint"), trigger_once)
    return request_outcomes(spark, out)
