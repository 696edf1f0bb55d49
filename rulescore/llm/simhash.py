"""Near-duplicates by SimHash fingerprints, found with vantage-point trees.

Each text gets a 64-bit fingerprint of its word shingles.  Texts whose
fingerprints differ in few bits are linked, and linked texts form components.

A vantage-point tree splits the different fingerprints by their Hamming
distance to chosen ones.  By the triangle inequality two fingerprints within
``radius`` bits lie within ``radius`` of each other in that distance too, so
only fingerprints just beyond a split need a copy on its near side for every
pair to meet in a shard.  The top of the tree deals fingerprints to shards and
each shard continues it down to small leaves, where all pairs are compared.  A
leaf returns a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import ceil, comb, log

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescore.llm.components import components, least_of
from rulescore.llm.texts import bounded_sample, flat_bytes, materialise, read

SAMPLE = 20_000
SHARD = 1_000
DEPTH = 14
LEAF = 1_000
MIDDLE = 31

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: bytes, words: int) -> int:
    """Bits set in over half the XXH64 hashes of all shingles of ``words`` words.

    A text with fewer words is one shingle, and one without words gives 0.
    """
    tokens = text.translate(LOWER).split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*[tokens[i:] for i in range(words)])) if len(tokens) >= words else [b" ".join(tokens)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k : k + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint_column(text: Column, words: int) -> Column:
    """The fingerprint as a (signed) long; 0 for NULL."""

    @F.arrow_udf("long")
    def fingerprints(column: pa.Array) -> pa.Array:
        data, bounds = flat_bytes(column)
        whole = data.tobytes()
        found = [fingerprint(whole[a:b], words) for a, b in zip(bounds[:-1], bounds[1:])]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprints(text)


@dataclass(frozen=True)
class Split:
    """Fingerprints within ``limit`` bits of ``point`` go ``near``, others ``far``."""

    point: np.uint64
    limit: int
    near: "Split | None" = None
    far: "Split | None" = None


def best_split(points: np.ndarray, radius: int) -> Split | None:
    """The split that copies fewest points while no side gets over 70 % of them.

    None if the points lie too close together to be split.
    """
    best, cost = None, 0.9 * len(points)
    for point in points[:: max(1, len(points) // 8)][:8]:
        counts = np.bincount(np.bitwise_count(points ^ point), minlength=65 + radius).cumsum()
        for limit in range(64):
            near, far = counts[limit + radius], len(points) - counts[limit]
            if max(near, far) < cost:
                best, cost = Split(point, limit), max(near, far)
    return best


def grow(points: np.ndarray, radius: int, size: float, depth: int) -> Split | None:
    """A tree over ``points`` whose leaves hold about ``size`` of them."""
    split = best_split(points, radius) if depth and len(points) > size else None
    if split is None:
        return None
    distance = np.bitwise_count(points ^ split.point)
    return Split(
        split.point, split.limit,
        grow(points[distance <= split.limit + radius], radius, size, depth - 1),
        grow(points[distance > split.limit], radius, size, depth - 1),
    )


def shards(tree: Split | None, points: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of point number and shard number: all shards in which a point looks
    for others.  Two points within ``radius`` bits share one at least."""
    found, todo = [], [(tree, np.arange(len(points)), 1)]
    while todo:
        node, at, name = todo.pop()
        if node is None:
            found.append((at, np.full(len(at), name)))
            continue
        distance = np.bitwise_count(points[at] ^ node.point)
        todo.append((node.near, at[distance <= node.limit + radius], 2 * name))
        todo.append((node.far, at[distance > node.limit], 2 * name + 1))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def more_levels(excess: float, radius: int) -> int:
    """How many splits at the middle distance make shards ``excess`` times smaller.

    None, if ``radius`` is so wide that each side would get nearly all.
    """
    near = sum(comb(64, bits) for bits in range(min(MIDDLE + radius, 64) + 1)) / 2**64
    return max(0, ceil(log(excess) / -log(near))) if near < 0.9 else 0


def split_further(point: np.ndarray, shard: np.ndarray, levels: int, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints, their row numbers and shards after ``levels`` more splits.

    Each shard has a vantage point of its own, which follows from its number,
    so these splits need no sample and can be as many as a table needs.
    """
    row = np.arange(len(point))
    for _ in range(levels):
        vantage = shard.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        vantage = (vantage ^ (vantage >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        distance = np.bitwise_count(point ^ vantage ^ (vantage >> np.uint64(32)))
        near, far = distance <= MIDDLE + radius, distance > MIDDLE
        shard = np.concatenate([2 * shard[near], 2 * shard[far] + 1])
        point, row = np.concatenate([point[near], point[far]]), np.concatenate([row[near], row[far]])
    return point, row, shard


def forest(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest node number reachable from each of ``size`` nodes."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[left], root[right])
        after = root.copy()
        np.minimum.at(after, left, least)
        np.minimum.at(after, right, least)
        np.minimum.at(after, root[left], least)
        np.minimum.at(after, root[right], least)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def close_links(points: np.ndarray, radius: int) -> np.ndarray:
    """Links (n, 2) that connect all of ``points`` within ``radius`` bits of each other."""
    found, todo = [np.zeros((0, 2), points.dtype)], [points]
    while todo:
        part = todo.pop()
        split = best_split(part, radius) if len(part) > LEAF else None
        if split is not None:
            distance = np.bitwise_count(part ^ split.point)
            todo += [part[distance <= split.limit + radius], part[distance > split.limit]]
            continue
        root = np.arange(len(part))
        for k in range(0, len(part), 256):
            left, right = np.nonzero(np.bitwise_count(part[k : k + 256, None] ^ part[None, k:]) <= radius)
            apart = left < right
            if apart.any():
                # Links found so far and those of this block, as one forest.
                linked = np.flatnonzero(root != np.arange(len(part)))
                root = forest(len(part), np.append(linked, left[apart] + k), np.append(root[linked], right[apart] + k))
        linked = root != np.arange(len(part))
        found.append(np.column_stack([part[linked], part[root[linked]]]))
    return np.concatenate(found)


def fingerprint_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits.

    ``fingerprints`` has one column, of different longs.  The tree that deals
    them to shards comes from a sample of at most ``SAMPLE`` of them; it only
    sets the balance of shards, since every fingerprint is dealt and compared.
    Where the sample is too small for shards of about ``SHARD``, they are split
    further without one, so shards don't grow with the table.
    """
    (name,) = fingerprints.columns
    total = fingerprints.count()
    sample = bounded_sample(fingerprints, name, SAMPLE).toPandas()[name].to_numpy(np.int64).view(np.uint64)
    size = SHARD * len(sample) / max(total, 1)
    tree = grow(sample, radius, max(8, size), DEPTH)
    levels = more_levels(max(8, size) / size, radius) if total > SHARD else 0

    @F.arrow_udf("array<long>")
    def deal(column: pa.Array) -> pa.Array:
        points = column.to_numpy(zero_copy_only=False).view(np.uint64)
        point, shard = shards(tree, points, radius)
        _, row, shard = split_further(points[point], shard, levels, radius)
        point = point[row]
        order = np.argsort(point, kind="stable")
        ends = np.searchsorted(point[order], np.arange(len(points) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(shard[order]))

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(close_links(shard["point"].to_numpy(np.int64).view(np.uint64), radius).view(np.int64), columns=["a", "b"])

    dealt = fingerprints.select(F.col(name).alias("point"), F.explode(deal(F.col(name))).alias("shard"))
    return dealt.groupBy("shard").applyInPandas(link, "a long, b long")


def components_of_prints(documents: DataFrame, id_col: str, text_col: str, words: int, radius: int) -> DataFrame:
    """id, fingerprint, component_id and root, the component's smallest fingerprint, of every row."""
    prints = materialise(documents.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), words).alias("fingerprint")), "fingerprints")
    # Copies of a fingerprint count once, with their smallest id.
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    roots = components(fingerprint_links(distinct.select("fingerprint"), radius))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "id", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.join(least_of(rooted, "root", F.col("id"), "component_id"), "root").select("fingerprint", "root", "component_id")
    return prints.join(named, "fingerprint")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, radius: int = 2) -> DataFrame:
    """Fingerprint and component of every row.

    Returns ``id_col``, fingerprint (long) and component_id, the smallest id
    that can be reached over links.  NULL and wordless texts have fingerprint
    0 and are linked like any other; NULL ids take part but name no component.
    """
    found = components_of_prints(documents, id_col, text_col, words, radius)
    return found.select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, radius: int = 2) -> DataFrame:
    """One row of each component stays, that with the smallest id, with all its
    columns.  Rows that repeat an id stay or go together, save exact repeats.
    If no row of a component has an id, one with its smallest fingerprint stays.
    """
    found = components_of_prints(documents, id_col, text_col, words, radius)
    chosen = (F.col("id") == F.col("component_id")) | (F.col("component_id").isNull() & (F.col("fingerprint") == F.col("root")))
    keep = materialise(found.filter(chosen).select("id", "fingerprint"), "kept_fingerprints")
    ids = keep.filter("id IS NOT NULL").groupBy(F.col("id").alias("_keep")).agg(F.count(F.lit(1)).alias("_times"))
    packed = documents.select(F.struct("*").alias("row"), F.col(id_col).alias("_id"))
    single = packed.join(ids.filter("_times = 1"), F.col("_id") == F.col("_keep"), "left_semi").select("row.*")
    # Only ids that repeat can belong to exact repeats, told by a digest of all columns.
    several = packed.join(ids.filter("_times > 1"), F.col("_id") == F.col("_keep"), "left_semi")
    several = several.withColumn("_digest", F.sha2(F.to_json("row"), 256)).dropDuplicates(["_id", "_digest"]).select("row.*")
    named = single.union(several)
    nameless = documents.filter(F.col(id_col).isNull()).select(F.struct("*").alias("row"), fingerprint_column(F.col(text_col), words).alias("fingerprint"))
    nameless = nameless.join(keep.filter("id IS NULL").select("fingerprint"), "fingerprint", "left_semi").dropDuplicates(["fingerprint"])
    return named.union(nameless.select("row.*"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicates among all documents, fingerprints as 16 hex digits."""
    found = near_duplicates(read(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
