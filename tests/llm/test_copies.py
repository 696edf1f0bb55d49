"""Exact and near copies against brute force."""

import hashlib
import os
import random
import re

import numpy as np
import xxhash
from duck import compare
from pyspark.sql import functions as F
from rulescore.llm import exact, simhash
from rulescore.llm.components import components, least_of


def test_copies_match_brute_force(documents, odd):
    rows = [(i, t) for i, t in [(9, "a b"), (3, "a\n\tb"), (7, "a b "), (8, "A b"), (3, "a  b"), (None, "a b"), (4, " "), (5, None), (6, "")]]
    for table in (documents(rows), odd):
        texts = [(r.doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")) for r in table.collect()]
        want = []
        for i, t in texts:
            same = [j for j, u in texts if u == t]
            keep = min((j for j in same if j is not None), default=None)
            want.append((i, keep, len(same), i == keep, hashlib.sha256(t.encode()).hexdigest()))
        assert sorted(map(tuple, exact.find_copies(table).collect()), key=repr) == sorted(want, key=repr)


def test_copies_match_their_sql(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    same, message = compare(exact.document_copies(spark, base), exact.DOCUMENT_COPIES_SQL, base)
    assert same, message


def test_one_row_of_each_text_stays_with_its_columns(documents, odd):
    table = documents([(2, "x  y"), (1, "x y"), (1, "x y"), (3, "z"), (None, "x y"), (None, "n"), (None, "n")])
    kept = exact.drop_copies(table)
    assert kept.columns == table.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == [(1, "x y"), (3, "z"), (None, "n")]
    assert exact.drop_copies(odd.limit(0)).count() == 0


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reference_components(prints, radius):
    root = {p: p for p in prints}
    todo = sorted(prints)
    for p in todo:
        group = {root[q] for q in prints if (p ^ q).bit_count() <= radius}
        for q in prints:
            if root[q] in group:
                root[q] = min(group)
    return root


def test_near_duplicates_match_brute_force(documents, odd):
    random.seed(5)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(60):
        text = random.choices(words, k=400)
        rows += [(len(rows) + k, " ".join(text[: 400 - k] + ["x"] * k)) for k in range(3)]
    for table in (documents(rows + [(500, rows[7][1].upper())]), odd):
        texts = table.select("doc_id", "text").collect()
        prints = [reference_fingerprint(t) for _, t in texts]
        root = reference_components(set(prints), 2)
        first = {}
        for (i, _), p in zip(texts, prints):
            if i is not None:
                first[root[p]] = min(i, first.get(root[p], i))
        want = [(i, p - (p >> 63 << 64), first.get(root[p])) for (i, _), p in zip(texts, prints)]
        assert sorted(map(tuple, simhash.near_duplicates(table).collect()), key=repr) == sorted(want, key=repr)
        assert len(set(first.values())) < len(set(prints)) or table is odd


def test_tree_finds_every_close_pair():
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    flipped = seeds[:900] ^ (np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64))
    crowd = np.uint64(12345) ^ (np.uint64(1) << rng.integers(0, 64, 800).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 800).astype(np.uint64))
    points = np.unique(np.concatenate([seeds, flipped, crowd]))
    close = np.bitwise_count(points[:, None] ^ points) <= 2
    want = simhash.forest(len(points), *np.nonzero(close))

    tree = simhash.grow(points, 2, 200, 14)
    point, shard = simhash.shards(tree, points, 2)
    links = np.concatenate([simhash.close_links(points[point[shard == s]], 2) for s in np.unique(shard)])
    got = simhash.forest(len(points), np.searchsorted(points, links[:, 0]), np.searchsorted(points, links[:, 1]))
    assert (got == want).all()
    assert len(np.unique(shard)) > 8 and len(links) < len(point)


def test_further_splits_find_every_close_pair_in_smaller_shards():
    rng = np.random.default_rng(2)
    seeds = rng.integers(0, 1 << 63, 4000, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (2, 4000)).astype(np.uint64)
    points = np.unique(np.concatenate([seeds, seeds ^ flips[0] ^ flips[1]]))
    levels = simhash.more_levels(4, 2)
    point, row, shard = simhash.split_further(points, np.ones(len(points), int), levels, 2)
    assert (points[row] == point).all() and levels > 2
    assert np.bincount(shard).max() < len(points) / 3
    shards = {}
    for p, s in zip(point.tolist(), shard.tolist()):
        shards.setdefault(p, set()).add(s)
    assert all(shards[p] & shards[q] for p, q in zip(seeds.tolist(), (seeds ^ flips[0] ^ flips[1]).tolist()))
    assert simhash.more_levels(1, 2) == simhash.more_levels(100, 20) == 0


def test_a_node_with_very_many_edges_is_split_over_tasks(spark, tmp_path):
    spark.range(200_000).selectExpr("if(id % 3 = 0, 0, id) AS a", "id + 1000000 AS b").write.parquet(f"{tmp_path}/edges")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100000",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        edges = spark.read.parquet(f"{tmp_path}/edges")
        joined = edges.join(least_of(edges, "a", F.col("b"), "least"), "a")
        assert joined.filter("a = 0 AND least = 1000000").collect()[0].least == 1_000_000
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_components_of_chains_stars_and_nothing(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1300)] + [(5000, 4000), (7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 201)} | {i: 1000 for i in range(1001, 1300)} | {5000: 4000}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_row_of_each_component_stays(documents, odd):
    table = documents([(4, "a b c d"), (2, "A b c d"), (9, "something else entirely"), (None, "a b c d")])
    kept = simhash.drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 9]
    nameless = documents([(1, "a b c d"), (None, "a b c d"), (None, "no id here at all"), (None, "No id here at all"), (None, "no id here at all"), (None, None)])
    assert sorted((r.text or "").lower() for r in simhash.drop_near_duplicates(nameless).collect()) == ["", "a b c d", "no id here at all"]
    assert simhash.drop_near_duplicates(odd.limit(0)).count() == 0
    mapped = documents([(1, "a b c d"), (1, "a b c d"), (2, "A b c d"), (3, "z")]).withColumn("tags", F.create_map(F.lit("k"), F.col("text")))
    assert sorted((r.doc_id, r.tags["k"]) for r in simhash.drop_near_duplicates(mapped).collect()) == [(1, "a b c d"), (3, "z")]
