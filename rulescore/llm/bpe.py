"""Byte-level BPE encoding and decoding with the ranks of a given vocabulary.

Texts of up to ``CHUNK`` characters are encoded as they are.  Longer ones are
cut into overlapping chunks that are split into pre-tokens in parallel.  Two
neighbouring chunks agree on all pre-tokens behind the first boundary that both
find in their overlap, so the text can be cut there without changing its
tokens.  Boundaries behind white space don't count: how a run of white space is
split depends on what follows it.  The pieces are then encoded in parallel and
put together again.
Decoding concatenates the bytes of the tokens.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from rulescore.llm.texts import materialise, read

CHUNK = 1 << 16
OVERLAP = 1 << 11
RANK_FILE = "byte_bpe_50k.tiktoken"

# The pattern that splits a text into pre-tokens, as published with the ranks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The tokenizer library cannot split texts with very long runs of white space.
LONG_SPACE = re.compile(r"\s{10000}")


def read_ranks(path: str) -> bytes:
    """Content of a rank file: a line for each token, base64 and rank."""
    with open(path, "rb") as file:
        return file.read()


class Codec:
    """Encoder and decoder for one rank file, built when first used in a process."""

    def __init__(self, ranks: Broadcast):
        self.ranks, self.ready = ranks, False

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "ready": False}

    def load(self) -> None:
        if self.ready:
            return
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.ranks.value.splitlines())}
        self.encoder = tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.one_piece = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        # \s of the tokenizer library is the Unicode property.
        self.split = regex.compile(PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\S", r"\P{White_Space}").replace(r"\s", r"\p{White_Space}"))
        self.solid = regex.compile(r"\P{White_Space}")
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)
        self.ready = True

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if LONG_SPACE.search(text):
            ids = [i for piece in self.split.findall(text) for i in self.one_piece.encode_ordinary(piece)]
        else:
            ids = self.encoder.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        """Bytes of all tokens, one behind the other."""
        tokens = np.frombuffer(ids, "<u4")
        lengths = self.lengths[tokens]
        offsets = np.repeat(self.starts[tokens] - (np.cumsum(lengths) - lengths), lengths)
        return self.bytes[offsets + np.arange(len(offsets))].tobytes()

    def boundaries(self, text: str, last: bool) -> np.ndarray:
        """Ends of the pre-tokens of a chunk that don't end in white space.  The
        one at the end of the chunk counts only if the text ends there too."""
        ends = np.fromiter((m.end() for m in self.split.finditer(text) if self.solid.match(text, m.end() - 1)), np.int64)
        return ends if last else ends[ends < len(text)]


def encode_column(text: Column, codec: Codec) -> Column:
    """Packed token ids of a text; empty for NULL."""

    @F.arrow_udf("binary")
    def encode(column: pa.Array) -> pa.Array:
        codec.load()
        return pa.array([codec.encode(t) if t else b"" for t in column.to_pylist()], pa.binary())

    return encode(text)


def decode_column(ids: Column, codec: Codec) -> Column:
    """UTF-8 bytes of packed token ids."""

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        codec.load()
        return pa.array([codec.decode(i) if i else b"" for i in column.to_pylist()], pa.binary())

    return decode(ids)


def cut_places(texts: DataFrame, codec: Codec, chunk: int, overlap: int) -> DataFrame:
    """Where each text (``row``, ``text``) can be cut: columns row and cuts.

    Boundaries of a chunk are known to be right only while every chunk before
    it met the next one, so the text stays whole behind the first overlap
    without a common boundary.
    """

    @F.arrow_udf("struct<head:array<long>,tail:array<long>>")
    def overlaps(part: pa.Array, last: pa.Array) -> pa.Array:
        codec.load()
        ends = [codec.boundaries(t, e) for t, e in zip(part.to_pylist(), last.to_pylist())]
        sides = [[e[e <= overlap] for e in ends], [e[e >= chunk] - chunk for e in ends]]
        return pa.StructArray.from_arrays([pa.array(s, pa.list_(pa.int64())) for s in sides], ["head", "tail"])

    starts = F.posexplode(F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk))).alias("number", "start")
    chunks = texts.select("row", F.length("text").alias("length"), "text", starts).select(
        "row", "number", "start", F.expr(f"substring(text, start + 1, {chunk + overlap})").alias("part"), (F.col("start") + chunk + overlap >= F.col("length")).alias("last")
    )
    # Chunks of one text go to different tasks.
    sides = chunks.repartition("row", "number").select("row", "number", "start", overlaps("part", "last").alias("side"))
    order = Window.partitionBy("row").orderBy("number")
    before = F.lag("side.tail").over(order)
    meeting = sides.select("row", "number", (F.col("start") + F.array_min(F.array_intersect("side.head", before))).alias("cut"))
    missed = F.max((F.col("cut").isNull() & (F.col("number") > 0)).cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return meeting.withColumn("missed", missed).groupBy("row").agg(F.sort_array(F.collect_set(F.when(F.col("missed") == 0, F.col("cut")))).alias("cuts"))


def encode_long(texts: DataFrame, codec: Codec, chunk: int, overlap: int) -> DataFrame:
    """Packed token ids of long texts (``row``, ``text``), encoded in pieces."""
    cuts = F.concat(F.array(F.lit(0).cast("long")), "cuts")
    pieces = (
        texts.join(cut_places(texts, codec, chunk, overlap), "row")
        .select("row", "text", F.posexplode(cuts).alias("number", "start"), cuts.alias("all"))
        .select("row", "number", F.expr("substring(text, int(start) + 1, int(coalesce(get(all, number + 1), length(text)) - start))").alias("piece"))
    )
    encoded = pieces.repartition("row", "number").select("row", "number", encode_column(F.col("piece"), codec).alias("ids"))
    parts = F.sort_array(F.collect_list(F.struct("number", "ids")))
    # Joined as hex digits: adding one piece at a time would copy all before it.
    return encoded.groupBy("row").agg(F.unhex(F.array_join(F.transform(parts, lambda part: F.hex(part["ids"])), "")).alias("ids"))


def encode(documents: DataFrame, codec: Codec, text_col: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``documents`` with ``token_ids``: ids packed as little-endian unsigned
    32-bit integers, empty for NULL and empty texts."""
    columns = [c for c in documents.columns if c != "token_ids"]
    size = F.coalesce(F.length(text_col), F.lit(0))
    short = documents.filter(size <= chunk).select(*columns, encode_column(F.col(text_col), codec).alias("token_ids"))
    # Long texts are few; written once, each keeps its row number.
    long = materialise(documents.filter(size > chunk).select(F.monotonically_increasing_id().alias("row"), F.struct(*columns).alias("document")), "long_texts")
    ids = encode_long(long.select("row", F.col("document")[text_col].alias("text")), codec, chunk, overlap)
    whole = long.join(ids, "row").select(*[F.col("document")[c].alias(c) for c in columns], F.col("ids").alias("token_ids"))
    return short.unionByName(whole)


def open_codec(spark: SparkSession, folder: str | None = None) -> Codec:
    """The codec of the rank file in ``folder`` (default: $TOKENIZER_DIR)."""
    return Codec(spark.sparkContext.broadcast(read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of what they decode to."""
    codec = open_codec(spark)
    found = encode(read(spark, base_dir, "documents").select("doc_id", "text"), codec)
    return found.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(decode_column(F.col("token_ids"), codec), 256).alias("decoded_sha256"),
    )
