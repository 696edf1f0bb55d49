"""Documents packed into training sequences of a fixed length, few of them unfilled.

Every document becomes its token ids and an end mark.  A longer one than a
sequence is cut so that all pieces but the first fill a sequence of their own.
Sum-of-squares placement packs the others: a piece goes where the squared
numbers of open sequences, counted by the room they have left, then add up to
least.  That keeps every size of gap at hand without many of any one size, so
later pieces close sequences exactly.

Placement only needs lengths.  Pieces are dealt to groups of bounded size that
are packed in parallel; what groups leave in unfilled sequences is dealt and
packed again, in ever fewer groups, until one group holds the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from rulescore.llm import bpe
from rulescore.llm.texts import materialise, read

CAPACITY = 2048
GROUP = 8192
END_ID = 0


def cut(documents: DataFrame, codec: bpe.Codec, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token ids of every document in pieces of at most ``capacity``.

    Returns ``id_col``, piece (from 0), start (ids of the document before the
    piece), length and ids (packed as little-endian unsigned 32-bit integers).
    NULL and empty texts are one piece with the end mark alone.
    """
    tokens = bpe.encode(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), codec)
    ids = F.concat("token_ids", F.lit(bytearray(end_id.to_bytes(4, "little"))))
    whole = tokens.select("id", ids.alias("ids"), (F.octet_length("token_ids") / 4 + 1).cast("long").alias("total"))
    # Outer, because Spark otherwise filters by the size of the list, which runs the tokenizer again.
    numbered = whole.select("*", F.explode_outer(F.sequence(F.lit(0), ((F.col("total") - 1) / capacity).cast("int"))).alias("piece"))
    first = (F.col("total") - 1) % capacity + 1
    start = F.when(F.col("piece") == 0, 0).otherwise(first + (F.col("piece") - 1) * capacity)
    length = F.when(F.col("piece") == 0, first).otherwise(capacity)
    placed = numbered.select("id", "piece", start.cast("long").alias("start"), length.cast("long").alias("length"), "ids")
    return placed.select(F.col("id").alias(id_col), "piece", "start", "length", F.expr("substring(ids, int(4 * start + 1), int(4 * length))").alias("ids"))


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, in the given order, and the gap of each sequence.

    Of equally good places, the one that leaves the smallest gap is taken.
    """
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    gaps: list[int] = []
    having: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)
    for i, size in enumerate(lengths.tolist()):
        # change[g]: growth of the sum of squares if the piece leaves gap g.
        before = count[size:]
        change = 2 * (count[: len(before)] - before) + 2
        change[before == 0] = np.iinfo(np.int64).max
        change[-1] = 2 * count[capacity - size] + 1
        change[0] -= before[0] > 0
        gap = int(change.argmin())
        if gap + size == capacity:
            at = len(gaps)
            gaps.append(gap)
        else:
            at = having[gap + size].pop()
            count[gap + size] -= 1
            gaps[at] = gap
        if gap:
            having[gap].append(at)
            count[gap] += 1
        sequence[i], offset[i] = at, capacity - gap - size
    return sequence, offset, np.array(gaps, np.int64)


def pack_group(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and whether its sequence has room left.

    Pieces of unfilled sequences are placed again, longest first, for as long
    as that saves sequences.
    """
    sequence, offset, gaps = place(lengths, capacity)
    while True:
        again = np.flatnonzero(gaps[sequence] > 0)
        again = again[np.argsort(-lengths[again], kind="stable")]
        new_sequence, new_offset, new_gaps = place(lengths[again], capacity)
        if len(new_gaps) >= (gaps > 0).sum():
            return sequence, offset, gaps[sequence] > 0
        sequence[again], offset[again] = new_sequence + len(gaps), new_offset
        gaps = np.append(np.where(gaps > 0, 0, gaps), new_gaps)


def pack_groups(pieces: DataFrame, groups: int, capacity: int, level: int) -> DataFrame:
    """``pieces``, dealt evenly to ``groups`` and packed there, with sequence_id,
    offset and _open.  No two levels share a sequence number."""
    added = StructType().add("sequence_id", LongType()).add("offset", LongType()).add("_open", BooleanType())
    schema = StructType(pieces.schema.fields + added.fields)
    names = schema.names

    def packed(key: tuple, table: pa.Table) -> pa.Table:
        sequence, offset, room = pack_group(table["length"].to_numpy(), capacity)
        number = ((level << 36) + key[0].as_py() << 20) + sequence
        return pa.table([*table.drop_columns("_group").columns, pa.array(number), pa.array(offset), pa.array(room)], names=names)

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(packed, schema)


def pack(pieces: DataFrame, capacity: int = CAPACITY, group: int = GROUP) -> DataFrame:
    """``pieces`` with sequence_id and offset, the place in their sequence.

    ``pieces`` has a ``length`` of 1 to ``capacity`` and any other columns,
    save those two.  Every piece gets one place; a sequence is filled from
    offset 0 without gaps and may have room only at its end.  Equal and
    repeated rows each get a place of their own.
    """
    todo, done, level = materialise(pieces, "packing_pieces"), [], 0
    while True:
        rows = todo.count()
        groups = max(1, -(-rows // group))
        packed = materialise(pack_groups(todo, groups, capacity, level), "packed_pieces")
        left = packed.filter("_open")
        # Pieces that hardly ever fill a sequence, such as many just over half of one, would come back for ever.
        if groups == 1 or 2 * left.count() > rows:
            done.append(packed)
            break
        done.append(packed.filter("NOT _open"))
        todo, level = left.select(*pieces.columns), level + 1
    found = done[0]
    for part in done[1:]:
        found = found.union(part)
    return found.drop("_open")


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: sequence_id and its token ids, from packed pieces with their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.reduce(parts, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"])).alias("ids"))


def document_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document's pieces in training sequences, with a checksum of their ids."""
    pieces = cut(read(spark, base_dir, "documents"), bpe.open_codec(spark))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
