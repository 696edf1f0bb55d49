"""Vector codes against a plain k-means over all entries.  All vectors are made up."""

import math

import numpy as np
import pytest
from rulescore.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, cells string, code string"


def plain(rows, parts, entries, rounds):
    """Codes, errors and codebooks by trying every entry in Python's whole numbers."""
    cells = {i: [math.floor(4096 * x) for x in v] for i, v in rows}
    width = len(next(iter(cells.values()))) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda v, book: min((distance(v, e), k) for k, e in enumerate(book))
    books = [[cut(cells[i], p) for i in sorted(cells)[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            at = {i: near(cut(v, p), book)[1] for i, v in cells.items()}
            for k in range(len(book)):
                mine = [cut(cells[i], p) for i in cells if at[i] == k]
                if mine:
                    book[k] = [sum(x) // len(mine) for x in zip(*mine)]
    found = {i: [near(cut(v, p), books[p]) for p in range(parts)] for i, v in cells.items()}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("grid", [0.25, 0.001])
def test_codes_equal_those_of_a_plain_search(spark, grid):
    rng = np.random.default_rng(4)
    # A coarse grid gives many equal vectors and ties.
    good = [(int(i), [float(np.float32(x)) for x in np.round(rng.normal(0, 0.4, 8) / grid) * grid]) for i in rng.permutation(300)]
    bad = [(1000, None), (1001, [None] + [0.0] * 7), (1002, [float("nan")] * 8), (-5, [float("-inf")] * 8), (1003, [0.5] * 4), (1004, [])]
    table = spark.createDataFrame([(i, v, None if i % 3 else i % 2, "c", "d") for i, v in good + bad], SCHEMA).repartition(5)
    codes, books = vector_codes.compress(table, parts=4, entries=6, rounds=3)
    want, want_books = plain(good, 4, 6, 3)
    assert books.tolist() == want_books
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == want


def test_nearest_takes_the_lowest_of_equal_entries():
    rng = np.random.default_rng(6)
    book, points = rng.integers(-3, 4, (16, 2)), rng.integers(-4, 5, (500, 2))
    best, error = vector_codes.nearest(points, book)
    distances = vector_codes.squared(points[:, None], book[None])
    assert (best == distances.argmin(axis=1)).all() and (error == distances.min(axis=1)).all()


def test_tables_without_usable_vectors_or_ids(spark):
    rows = [(None, [0.1] * 8, 1, "", ""), (3, None, 1, "", "")]
    for table in (spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], SCHEMA)):
        assert vector_codes.compress(table)[0].count() == 0
    single = [(7, [0.1] * 8, None, "", ""), (7, [0.1] * 8, None, "", ""), (None, [0.2] * 8, 1, "", "")]
    codes = vector_codes.compress(spark.createDataFrame(single, SCHEMA))[0].collect()
    # Two entries start alike; the first takes all vectors and moves between them.
    assert sorted((r.vec_id or 0, r.code) for r in codes) == [(0, "00" * 8), (7, "01" * 8), (7, "01" * 8)]
