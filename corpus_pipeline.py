"""Corpus pipeline: from raw documents to token ids, in stages.

Each stage takes the documents that the one before kept and returns a table
with the columns of documents; the last one adds their token ids.  ``run``
writes every stage's result and reads it again, so a lost executor never costs
more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescore.llm import bpe, contamination, exact, simhash, toxicity
from rulescore.llm.texts import fold, materialise, read


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity under one half."""
    weights = toxicity.fit(docs, read(spark, sf_dir, "labels").filter(fold("doc_id", 5) > 0))
    return docs.filter(toxicity.toxicity_column(F.col("text"), weights) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts with close fingerprints."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return contamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def add_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids, packed as unsigned 32-bit integers."""
    return bpe.encode(docs, bpe.open_codec(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_copies),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("tokens", add_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the table of documents."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
