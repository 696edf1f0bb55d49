"""Exact duplicates: equal texts up to white space.

Texts are grouped by a 128-bit content hash together with the text itself, so
rows count as copies only if their bytes agree and a hash collision never joins
two texts.  Copies are combined before the shuffle, so a text that makes up a
third of all rows is one row per task by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescore.llm.texts import read


def normalised(text: Column) -> Column:
    """Text with every run of ASCII white space as one space; NULL becomes empty.

    The pattern leaves out single spaces, which need no change.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def digests(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id, normalised text, its 128-bit hash and its SHA-256 of every row."""
    return documents.select(F.col(id_col).alias("_id"), normalised(F.col(text_col)).alias("_text")).select(
        "_id", "_text", F.unhex(F.md5("_text")).alias("_hash"), F.sha2("_text", 256).alias("_sha256")
    )


def text_groups(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row for each different text: its hashes, smallest id and number of rows.

    A group whose ids are all NULL has a NULL smallest id.
    """
    groups = (
        digests(documents, id_col, text_col)
        .groupBy("_hash", "_text")
        .agg(F.min("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    return groups.select("_hash", F.sha2("_text", 256).alias("_sha256"), "keep_id", "group_size")


def find_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: the id that stays of its group of equal texts.

    Returns ``id_col``, keep_id, group_size, kept and text_sha256, one row for
    each input row.  Rows that repeat both text and smallest id all count as
    kept here; ``drop_copies`` leaves one of them.
    """
    rows = digests(documents, id_col, text_col).select("_id", "_hash", "_sha256")
    found = rows.join(text_groups(documents, id_col, text_col), ["_hash", "_sha256"])
    return found.select(
        F.col("_id").alias(id_col), "keep_id", "group_size", F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("_sha256").alias("text_sha256")
    )


def drop_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``documents`` without copies: of equal texts, the row with the
    smallest id stays (one of them, if several rows share it), with all its columns.
    """
    text = normalised(F.col(text_col))
    packed = documents.select(
        F.struct("*").alias("_row"), F.col(id_col).alias("_id"), F.unhex(F.md5(text)).alias("_hash"), F.sha2(text, 256).alias("_sha256")
    )
    keep = text_groups(documents, id_col, text_col).select("_hash", "_sha256", F.col("keep_id").alias("_keep"))
    same = (packed["_hash"] == keep["_hash"]) & (packed["_sha256"] == keep["_sha256"]) & packed["_id"].eqNullSafe(keep["_keep"])
    once = packed.join(keep, same, "left_semi").dropDuplicates(["_hash", "_sha256", "_id"])
    return once.select("_row.*")


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return find_copies(read(spark, base_dir, "documents"))


# The same result over tables registered as views, for comparison.
DOCUMENT_COPIES_SQL = r"""
WITH t AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS norm FROM documents
), g AS (
    SELECT norm, min(doc_id) AS keep_id, count(*) AS group_size FROM t GROUP BY norm
)
SELECT doc_id, keep_id, group_size, doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(norm) AS text_sha256
FROM t JOIN g USING (norm)
"""
