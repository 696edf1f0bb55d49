"""What each of several document filters adds to the others.

Filters overlap, so how much one removes depends on those that ran before it.
Documents are counted once by the set of filters they fail.  From these counts
follows how many documents every coalition of filters removes, and differences
between coalitions give the steps of every order.  The Shapley value of a
filter, its mean share over all orders, solves a least-squares problem over the
coalitions: weighted by the Shapley kernel, under the constraint that the
shares add up to what all filters remove.  It is solved in exact fractions.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescore.llm.texts import materialise, read

# Too short, repetitive, capitals, symbols, copy of an earlier document.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_failures(text: Column) -> Column:
    """The filters A to D that a text fails, as bits; NULL counts as empty."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    failed = [
        F.size(words) < 50,
        100 * F.size(F.array_distinct(words)).cast("long") < 65 * F.size(words).cast("long"),
        100 * (F.length(text) - F.length(F.translate(text, CAPITALS, ""))).cast("long") > 5 * F.length(text).cast("long"),
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failed)), F.lit(0))


def failures(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """id, part and failed (filters as bits) of every document.

    A document fails E if a smaller id has the same text, anywhere in the
    table.  Rows that repeat an id are not copies of each other, and rows
    without an id never fail E.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("text"))
    rows = materialise(rows.select("id", "part", text_failures(F.col("text")).alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest")), "filter_failures")
    # Joined by digest and id, so that copies of one text are spread over tasks.
    first = rows.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    copy = F.col("id").isNotNull() & F.col("first").isNull()
    return rows.join(first, ["digest", "id"], "left").select("id", "part", (F.col("failed") + F.when(copy, COPY).otherwise(0)).alias("failed"))


def shapley(removed: list[int]) -> list[Fraction]:
    """Shapley value of each filter from what every coalition (as bits) removes."""
    n = len(removed).bit_length() - 1
    # Normal equations of the weighted least squares, bordered by the constraint.
    rows = [[Fraction(0)] * (n + 2) for _ in range(n + 1)]
    for coalition in range(1, len(removed) - 1):
        size = coalition.bit_count()
        weight = Fraction(n - 1, comb(n, size) * size * (n - size))
        inside = [i for i in range(n) if coalition >> i & 1]
        for i in inside:
            rows[i][n + 1] += weight * removed[coalition]
            for j in inside:
                rows[i][j] += weight
    for i in range(n):
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][n + 1] = Fraction(removed[-1])
    for i in range(n + 1):
        pivot = next(k for k in range(i, n + 1) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k in range(n + 1):
            if k != i and rows[k][i]:
                rows[k] = [x - rows[k][i] * y for x, y in zip(rows[k], rows[i])]
    return [row[n + 1] for row in rows[:n]]


def coalition_removals(counts: list[int]) -> list[int]:
    """Documents that each coalition removes, from the numbers by failed filters."""
    return [sum(n for failed, n in enumerate(counts) if failed & coalition) for coalition in range(len(counts))]


def step_rows(documents: list[int], good: list[int], toxic: list[int]) -> Iterator[tuple]:
    """filter_order, step, kept, removed, redundant, unique_fails, good_lost,
    toxic_lost and shapley for every step of every order."""
    total, full = sum(documents), len(documents) - 1
    removed, good_lost, toxic_lost = map(coalition_removals, (documents, good, toxic))
    orders = factorial(len(FILTERS))
    shares = [int(orders * share) for share in shapley(removed)]
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here = removed[after] - removed[before]
            yield (
                "".join(FILTERS[k] for k in order), step, total - removed[after], here, removed[1 << i] - here, removed[full] - removed[full ^ 1 << i],
                good_lost[after] - good_lost[before], toxic_lost[after] - toxic_lost[before], shares[i],
            )
            before = after


STEP_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def audit(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts for every part, order of filters and step, zeros included.

    ``failed`` has id, part and failed; ``labels`` has doc_id, quality and
    toxic (a document counts as good or toxic if any of its rows says 1).
    ``shapley`` is a filter's share summed over all orders, a whole number.
    A table without documents has no parts, so it gives no rows.
    """
    known = labels.filter("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic")
    )
    counts = failed.join(known, "id", "left").groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")
    )
    tables = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "documents", "good", "toxic")).alias("counts"))

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, counts in zip(batch["part"], batch["counts"]):
                sums = [[0] * (1 << len(FILTERS)) for _ in range(3)]
                for count in counts:
                    for of, name in zip(sums, ("documents", "good", "toxic")):
                        of[count["failed"]] = int(count[name])
                yield pd.DataFrame([(part, *row) for row in step_rows(*sums)], columns=[c.split()[0] for c in STEP_SCHEMA.split(", ")])

    return tables.mapInPandas(steps, STEP_SCHEMA)


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How five filters share their work on the documents of each source."""
    return audit(failures(read(spark, base_dir, "documents")), read(spark, base_dir, "labels"))
