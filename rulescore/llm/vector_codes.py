"""Vectors compressed to short codes: one codebook entry for each part of a vector.

A vector is cut into equal parts.  Each part position has a codebook that a few
rounds of k-means fit to all vectors, and a code names the nearest entry of
every part.  All arithmetic is in whole numbers, so the result doesn't depend
on how rows are spread over tasks.

Orchard's search finds the nearest entry: each entry has a list of the others by
their distance to it.  The search walks along the list of the best entry so far
and jumps to the list of a better one.  It ends where the list is more than
twice as far away as the best entry, since by the triangle inequality none of
the rest can be as near.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescore.llm.texts import materialise, read

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
LIMIT = 1 << 15


def squared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.square(left - right).sum(axis=-1)


def nearest(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of ``book`` for each point, the lowest of equally near ones,
    and its squared distance.  All points search in step."""
    between = squared(book[:, None], book[None])
    others = np.argsort(between, axis=1, kind="stable")
    others = others[others != np.arange(len(book))[:, None]].reshape(len(book), -1)
    apart = np.take_along_axis(between, others, axis=1)
    best, error = np.zeros(len(points), np.int64), squared(points, book[0])
    visited = np.zeros((len(points), len(book)), bool)
    visited[:, 0] = True
    place, todo = np.zeros(len(points), np.int64), np.arange(len(points))
    while True:
        todo = todo[place[todo] < others.shape[1]]
        # Twice the distance is four times its square.
        todo = todo[apart[best[todo], place[todo]] <= 4 * error[todo]]
        if not len(todo):
            return best, error
        entry = others[best[todo], place[todo]]
        place[todo] += 1
        new = ~visited[todo, entry]
        at, entry = todo[new], entry[new]
        visited[at, entry] = True
        distance = squared(points[at], book[entry])
        better = (distance < error[at]) | ((distance == error[at]) & (entry < best[at]))
        at = at[better]
        best[at], error[at], place[at] = entry[better], distance[better], 0


def matrix(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors of one length as an array (vector, part, position)."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(len(column), parts, -1)


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """id, label and cells (scaled whole numbers) of the rows that can be coded."""
    usable = F.col(vector_col).isNotNull() & ~F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    too_large = F.raise_error(F.lit(f"vector components must lie within {LIMIT}"))
    cells = F.transform(vector_col, lambda x: F.when(F.abs(x) <= LIMIT, F.floor(x.cast("double") * scale)).otherwise(too_large.cast("long")).cast("int"))
    return vectors.filter(usable).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), cells.alias("cells"))


def part_sums(cells: DataFrame, books: np.ndarray) -> DataFrame:
    """Component sums and numbers of the parts nearest to each entry.

    ``slot`` counts through an array (part, entry, position) whose last
    position holds the number.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            points = matrix(batch["cells"], len(books))
            for part, book in enumerate(books):
                entry, _ = nearest(points[:, part], book)
                np.add.at(total[part], entry, np.insert(points[:, part], book.shape[1], 1, axis=1))
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["slot", "total"])

    return cells.select("cells").mapInArrow(sums, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total"))


def fit(cells: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, position) for ``cells`` (id, cells).

    They start as the vectors with the smallest ids.  In every round each task
    sums up its vectors by part and entry, and only these sums are shuffled.
    """
    first = cells.filter("id IS NOT NULL").orderBy("id", "cells").limit(entries).select("cells").collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = np.array([r.cells for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)

    for _ in range(rounds):
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for row in part_sums(cells, books).collect():
            total.ravel()[row.slot] = row.total
        count = total[..., -1:]
        books = np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)
    return books


def code_column(cells: Column, books: np.ndarray) -> Column:
    """Code (two hex digits for each part) and squared error of each vector."""

    @F.arrow_udf("struct<code:string,error:long>")
    def encode(column: pa.Array) -> pa.Array:
        points = matrix(column, len(books))
        found = [nearest(points[:, part], book) for part, book in enumerate(books)]
        digits = np.column_stack([entry for entry, _ in found]).astype(np.uint8).tobytes().hex()
        codes = [digits[i : i + 2 * len(books)] for i in range(0, len(digits), 2 * len(books))]
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(sum(error for _, error in found))], ["code", "error"])

    return encode(cells)


def compress(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """``id_col``, label, code and error of every vector, and the codebooks.

    Rows whose vector is NULL or holds a NULL or a non-finite component are
    left out, and so are vectors of another length than that of the smallest
    id.  That length must be a multiple of ``parts``.  Components may be up to
    32768 in size.  Rows that repeat an id are coded each; those without one
    take part but start no codebook.
    """
    cells = materialise(whole_vectors(vectors, id_col, vector_col, label_col, scale), "vector_cells")
    smallest = cells.filter("id IS NOT NULL").orderBy("id", "cells").select(F.size("cells").alias("n")).first()
    cells = cells.filter(F.size("cells") == (smallest.n if smallest else 0))
    if smallest is None:
        # Without any id there is nothing to start a codebook from.
        cells = cells.limit(0)
    elif smallest.n % parts or not smallest.n:
        raise ValueError(f"vectors of {smallest.n} components can't be cut into {parts} equal parts")
    books = fit(cells.select("id", "cells"), parts, entries, rounds)
    return cells.select(F.col("id").alias(id_col), "label", code_column(F.col("cells"), books).alias("found")).select(id_col, "label", "found.*"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of all embeddings, their errors, and the summed error of each label."""
    codes, books = compress(read(spark, base_dir, "embeddings"))
    codes = materialise(codes, "vector_codes")
    # Written first, so that Spark knows its size and can split a label with very many vectors.
    totals = materialise(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label_errors")
    joined = codes.join(totals, codes["label"].eqNullSafe(totals["of"]))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
