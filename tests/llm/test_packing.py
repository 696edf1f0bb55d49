"""Packing: every id lands once, in order, in few sequences.  All texts are made up."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from rulescore.llm import bpe, packing
from tokenizers import Tokenizer

random.seed(5)


def test_pieces_give_back_the_ids_of_every_text(spark, odd, documents):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    table = odd.union(documents([(100 + i, " ".join(random.choices(["plain", "words", "über", "12", "!?"], k=random.randint(0, 90)))) for i in range(60)]))
    packed = packing.pack(packing.cut(table, bpe.open_codec(spark, folder), capacity=64), capacity=64, group=500)
    rows = packed.collect()
    assert {r.length for r in rows if r.piece} == {64} and all(1 <= r.length == len(r.ids) // 4 <= 64 for r in rows)
    # Rows with an id of their own, piece by piece.
    for doc_id, text in {(r.doc_id, r.text) for r in table.collect() if r.doc_id not in (None, 5)}:
        mine = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in mine), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in mine] == [sum(p.length for p in mine[:k]) for k in range(len(mine))]
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length, r.ids))
    for found in places.values():
        found.sort()
        assert [f[0] for f in found] == [sum(g[1] for g in found[:k]) for k in range(len(found))] and sum(f[1] for f in found) <= 64
    assert {r.sequence_id: r.ids for r in packing.sequences(packed).collect()} == {k: b"".join(f[2] for f in v) for k, v in places.items()}


@pytest.mark.parametrize("lengths", ["mixed", "over half", "equal"])
def test_few_sequences_have_room_left(spark, lengths):
    rng = np.random.default_rng(1)
    sizes = {"mixed": rng.geometric(0.01, 5000).clip(1, 256), "over half": rng.integers(129, 257, 3000), "equal": np.full(3000, 64)}[lengths]
    packed = packing.pack(spark.createDataFrame([(int(s),) for s in sizes], "length long"), capacity=256, group=1000)
    least = len(sizes) if lengths == "over half" else -(-int(sizes.sum()) // 256)
    assert packed.count() == len(sizes) and packed.agg(F.count_distinct("sequence_id")).first()[0] <= 1.01 * least + 1


def test_a_piece_goes_where_squares_add_up_to_least():
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 13, 400)
    sequence, offset, gaps = packing.place(lengths, 12)
    room = {}
    for size, at, begin in zip(lengths, sequence, offset):
        squares = lambda rooms: sum(rooms.count(g) ** 2 for g in range(1, 12))
        before = list(room.values())
        assert room.get(at, 12) == 12 - begin
        choices = [squares([*before, 12 - size])] + [squares([*before[:k], g - size, *before[k + 1 :]]) for k, g in enumerate(before) if g >= size]
        room[at] = 12 - begin - size
        assert squares(list(room.values())) == min(choices)
    assert [room[i] for i in range(len(gaps))] == gaps.tolist()


def test_an_empty_table_gives_no_sequences(spark, odd):
    assert packing.pack(packing.cut(odd.limit(0), bpe.open_codec(spark))).count() == 0
