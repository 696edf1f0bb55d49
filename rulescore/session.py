"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings a screening job wants on any cluster: adaptive execution re-plans
# joins and coalesces small shuffle partitions, skew join splits hot keys, and
# a UTC session time zone keeps date parts of timestamps stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs rely on."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``).  Jobs never fall back to a
    machine-local temporary folder: on a cluster that would lose data when an
    executor goes away.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running rulescore jobs"
        )
    return folder.rstrip("/")


def table_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Folder of a named output table under the shared folder.

    With ``source`` (the input folder) the folder is keyed by it too, so a
    stream checkpoint or a snapshot built from one input is never resumed or
    merged with another input's rows.
    """
    folder = f"{shared_dir(spark)}/rulescore/{name}"
    if source is not None:
        folder = f"{folder}/src-{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:12]}"
    return folder


def run_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """A new folder for one run's output of a job that rewrites its tables.

    Results that an earlier run returned stay readable.
    """
    return f"{table_dir(spark, name, source)}/run-{uuid.uuid4().hex}"
