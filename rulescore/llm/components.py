"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescore.llm.texts import materialise


def least_of(rows: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Smallest ``value`` of each ``key``, to be joined to the rows of the key.

    The second grouping column follows from the key.  It only keeps the result
    from being partitioned by the key alone: the join then shuffles both sides,
    and Spark can split a key that very many rows share.
    """
    return rows.groupBy(key, F.xxhash64(key).alias("_apart")).agg(F.min(value).alias(name)).drop("_apart")


def star(edges: DataFrame, larger: bool) -> DataFrame:
    """One step of star contraction over edges (a, b).

    Every node links its neighbours that are larger than itself (or those that
    are smaller, and itself) to the smallest node it knows.  The smallest
    neighbour is an aggregate and the rest a join, so a node with very many
    neighbours is split over tasks.
    """
    if larger:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = least_of(around, "a", F.least("a", "b"), "least")
    joined = around.join(least, "a")
    linked = joined.filter(F.col("b") > F.col("a")) if larger else joined
    linked = linked.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        linked = linked.union(least.select("a", F.col("least").alias("b")))
    return linked.filter("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Smallest node of its component, ``root``, for every ``node`` that has an
    edge and is not that smallest node itself.

    ``edges`` has two columns of one orderable type.  Large and small star
    steps alternate until every node links to its root; the number of rounds
    grows with the logarithm of the graph.
    """
    edges = materialise(edges.toDF("a", "b").filter("a != b").distinct(), "component_edges")
    digest = [F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    before = edges.agg(*digest).first()
    while before[0]:
        edges = materialise(star(star(edges, True), False), "component_edges")
        now = edges.agg(*digest).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
