"""Benchmark decontamination: find passages of test items in training texts.

All windows of ``size`` consecutive words of the test items form a hash set
that every task holds.  A training text is scanned once: stretches of words
that occur in the items at all are hashed window by window, and a window whose
hash is in the set is compared word by word before it counts.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescore.llm.texts import flat_bytes, materialise, read

WINDOW = 10
BLOCK_BYTES = 16 << 20

# Words are digits, letters and anything outside ASCII, with A-Z lower-cased.
TO_WORDS = bytes(
    c if 48 <= c < 58 or 97 <= c < 123 or c >= 128 else c + 32 if 65 <= c < 91 else 32 for c in range(256)
)
FOUND = "struct<n_words:long,hits:array<int>,items:array<string>>"


class Windows:
    """The set of word windows of test items."""

    def __init__(self, items: list[tuple[str, str]], size: int):
        self.numbers: dict[bytes, int] = {}
        self.items: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = np.array([self.numbers.setdefault(w, len(self.numbers)) for w in text.encode().translate(TO_WORDS).split()], np.int64)
            length = min(size, len(words))
            for k in range(len(words) - length + 1 if length else 0):
                self.items[length][words[k : k + length].tobytes()].add(item)
        self.items = {length: dict(found) for length, found in self.items.items()}
        self.hashes = {length: np.unique([self.hashed(np.frombuffer(w, np.int64), length)[0] for w in found]) for length, found in self.items.items()}

    @staticmethod
    def hashed(words: np.ndarray, length: int) -> np.ndarray:
        """Hash of each window of ``length`` words."""
        total = np.zeros(len(words) - length + 1, np.uint64)
        for k in range(length):
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(total)].astype(np.uint64) + np.uint64(1)
        return total

    def scan(self, text: bytes) -> tuple[int, np.ndarray, set[str]]:
        """Number of words, places of those that are hit, and items found."""
        words = text.translate(TO_WORDS).split()
        numbers = np.fromiter((self.numbers.get(w, -1) for w in words), np.int64, len(words))
        unknown = np.append(0, np.cumsum(numbers < 0))
        hit = np.zeros(len(words), bool)
        items: set[str] = set()
        for length, found in self.items.items():
            if len(words) < length:
                continue
            possible = np.flatnonzero(unknown[length:] == unknown[:-length])
            if len(possible) == 0:
                continue
            possible = possible[np.isin(self.hashed(numbers, length)[possible], self.hashes[length])]
            for k in possible:
                of = found.get(numbers[k : k + length].tobytes())
                if of:
                    hit[k : k + length] = True
                    items |= of
        return len(words), np.flatnonzero(hit), items


def overlap_column(text: Column, windows: Windows) -> Column:
    """Struct (n_words, hits, items): which words of a text lie in test windows."""

    @F.arrow_udf(FOUND)
    def scan(column: pa.Array) -> pa.Array:
        data, bounds = flat_bytes(column)
        whole = data.tobytes()
        found = [windows.scan(whole[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        return pa.StructArray.from_arrays(
            [
                pa.array([f[0] for f in found], pa.int64()),
                pa.array([f[1] for f in found], pa.list_(pa.int32())),
                pa.array([sorted(f[2]) for f in found], pa.list_(pa.string())),
            ],
            ["n_words", "hits", "items"],
        )

    return scan(text)


def with_overlap(documents: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text: str = "text", size: int = WINDOW) -> DataFrame:
    """``documents`` with a column ``overlap``: n_words, hits (places of hit words,
    from 0) and items (ids as text) of each row.

    An item of fewer than ``size`` words is one window, and NULL texts have no
    words.  Items of more than about ``BLOCK_BYTES`` of text are searched in
    blocks, one after the other, so that a task never holds more than one.
    """
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(item_text).alias("text")).filter("text IS NOT NULL")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    if blocks == 1:
        return documents.withColumn("overlap", overlap_column(F.col(text_col), Windows([tuple(r) for r in items.collect()], size)))
    # Written once, each row keeps its number for all blocks.
    numbered = materialise(documents.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("document")), "numbered_texts")
    found = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        scan = overlap_column(F.col("document")[text_col], Windows([tuple(r) for r in rows], size))
        hits = materialise(numbered.select("number", scan.alias("overlap")), "benchmark_hits")
        # The first block also brings the number of words of texts without hits.
        found.append(hits if block == 0 else hits.filter(F.size("overlap.hits") > 0))
    merge = lambda part: F.array_sort(F.array_distinct(F.flatten(F.collect_list(f"overlap.{part}")))).alias(part)
    overlap = F.struct(F.max("overlap.n_words").alias("n_words"), merge("hits"), merge("items")).alias("overlap")
    joined = numbered.join(reduce(DataFrame.union, found).groupBy("number").agg(overlap), "number")
    return joined.select(*[F.col("document")[c].alias(c) for c in documents.columns if c != "overlap"], "overlap")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text_col: str = "text", size: int = WINDOW) -> DataFrame:
    """The rows of ``documents`` that hold no window of a test item."""
    packed = documents.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return with_overlap(packed, benchmark, size=size).filter(F.size("overlap.hits") == 0).select("row.*")


def cut_contaminated(documents: DataFrame, benchmark: DataFrame, text_col: str = "text", size: int = WINDOW) -> DataFrame:
    """``documents`` with the hit words cut from their texts, and all else kept."""

    @F.arrow_udf("string")
    def cut(column: pa.Array, hits: pa.Array) -> pa.Array:
        return pa.array([without_words(t, h) if h else t for t, h in zip(column.to_pylist(), hits.to_pylist())], pa.string())

    packed = documents.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    found = with_overlap(packed, benchmark, size=size).withColumn("text", cut(F.col("text"), F.col("overlap.hits")))
    return found.select(*[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in documents.columns])


def without_words(text: str, places: list[int]) -> str:
    """``text`` without the words at ``places`` and what stands between two of them."""
    data = text.encode()
    inside = np.frombuffer(data.translate(TO_WORDS), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    keep, last = bytearray(), 0
    runs = np.split(np.array(places), np.flatnonzero(np.diff(places) > 1) + 1)
    for run in runs:
        keep += data[last : edges[2 * run[0]]]
        last = edges[2 * run[-1] + 1]
    return (keep + data[last:]).decode()


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = with_overlap(read(spark, base_dir, "documents").select("doc_id", "text"), read(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "overlap.n_words",
        F.size("overlap.hits").cast("long").alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        (F.size("overlap.hits") > 0).alias("contaminated"),
    )
