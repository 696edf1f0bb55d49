"""Screening of JSON requests, the form in which live intake arrives."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescore.operators.rules import load_catalogs
from rulescore.operators.scoring import score
from rulescore.plans.households import DEFAULT_AS_OF
from rulescore.plans.review import DOCUMENTS, catalog_subjects
from rulescore.sources.sinks import write_table
from rulescore.sources.tables import read_json_requests


def request_documents(requests: DataFrame) -> DataFrame:
    """The documents of readable requests, one a row."""
    # For explode, Spark infers a filter on the list and parses every request again for it.
    return requests.select(F.explode_outer("documents").alias("document")).filter("document IS NOT NULL").select("document.*")


def request_screening(
    spark: SparkSession, folders: dict[str, str], rule_criteria: DataFrame, out_dir: str, as_of: str | _dt.date | None = DEFAULT_AS_OF
) -> DataFrame:
    """Score the latest documents in JSON requests against their catalogs.

    ``folders`` names the folder of requests for each of the catalogs
    household, worker and sectioned.  Unreadable requests are kept in a table
    under ``out_dir`` and don't stop the others.  Returns catalog, subject_id,
    rule_name, eligible and score, one row per subject and rule.
    """
    catalogs = load_catalogs(rule_criteria)
    rejects, scores = [], []
    for catalog, folder in folders.items():
        requests = read_json_requests(spark, folder, DOCUMENTS[catalog])
        rejects.append(requests.filter("NOT readable").select(F.lit(catalog).alias("catalog"), "request"))
        found = score(catalog_subjects(request_documents(requests), catalog, as_of), catalogs[catalog], ["subject_id"])
        scores.append(found.select(F.lit(catalog).alias("catalog"), "subject_id", "rule_name", "eligible", "score"))
    write_table(reduce(DataFrame.unionByName, rejects), f"{out_dir}/rejects")
    return write_table(reduce(DataFrame.unionByName, scores), f"{out_dir}/results")
