"""Chat formatting: conversations as training windows with a loss mask.

Every turn becomes ``<|im_start|>role``, a line break, its text and
``<|im_end|>``.  Control strings inside a text get a backslash, which reading
takes away again.  A conversation over the token budget is cut between turns:
prefix sums of the turn lengths choose the spans.  Every window starts with the
system turn and repeats some history; only assistant texts that no earlier
window held count for the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
BLOCK = 256


def escape(text: Column) -> Column:
    """Text in which no control string can start: ``<|`` gets a backslash between."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def earlier_sums(turns: DataFrame, sums: dict[str, str]) -> DataFrame:
    """Adds each name in ``sums``: the total of its column over earlier turns.
    ``total`` is that of all ``tokens`` of the conversation.

    Turns are summed in blocks of ``BLOCK`` turn numbers and then over blocks,
    so a very long conversation is spread over tasks.
    """
    turns = turns.withColumn("block", F.floor(F.coalesce("turn", F.lit(-1)) / BLOCK))
    within = Window.partitionBy("conv", "block").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    inner = turns.select("*", *[F.coalesce(F.sum(value).over(within), F.lit(0)).alias(name) for name, value in sums.items()])
    whole = Window.partitionBy("conv")
    earlier = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy("conv", "block").agg(F.sum("tokens").alias("total"), *[F.sum(value).alias(f"_{name}") for name, value in sums.items()])
    blocks = blocks.select(
        F.col("conv").alias("_conv"), F.col("block").alias("_block"), F.sum("total").over(whole).alias("total"),
        *[F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}") for name in sums],
    )
    joined = inner.join(blocks, F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("block") == F.col("_block")))
    return joined.select(*turns.drop("block").columns, "total", *[(F.col(name) + F.col(f"_{name}")).alias(name) for name in sums])


def chat_windows(
    turns: DataFrame, budget: int = 2048, history: int = 512, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Training windows of all conversations.

    Lengths are counted in tokens of about four bytes.  A window holds at most
    ``budget`` of them, of which up to ``history`` repeat the system turn and
    the latest turns before it.  Turns stay whole, so only a single turn, or
    one with the system turn before it, can exceed this.  Turns are ordered by number, then by role and text.  NULL
    roles and texts count as empty, and turns without a conversation form one.

    Returns ``conv_col``, window (from 0), text, repeated (how many turns at
    its start are repeats) and loss: (start, end) of each assistant text to
    learn, in code points.
    """
    clean = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"),
    )
    head = F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"))
    clean = clean.withColumns({"head": F.length(head), "piece": F.concat(head, escape(F.col("text")), F.lit(END + "\n"))})
    clean = clean.withColumn("tokens", F.ceil(F.octet_length("piece") / 4))
    half = (budget - history) // 2
    placed = earlier_sums(clean.withColumn("large", (F.col("tokens") > half).cast("int")), {"before": "tokens", "large_before": "large"})
    # A conversation within the budget is one span.  Else a turn of over half
    # the room is a span of its own, and between those the turns that start in
    # the same half of the room are one: together they fit.
    span = F.struct("large_before", "large", F.when(F.col("large") == 0, F.floor(F.col("before") / half)).otherwise(0).alias("part"))
    one = F.struct(F.lit(0).cast("long").alias("large_before"), F.lit(0).alias("large"), F.lit(0).cast("long").alias("part"))
    placed = placed.withColumns({
        "span": F.when(F.col("total") <= budget, one).otherwise(span),
        "system": (F.col("role") == "system") & (F.col("before") == 0),
        "end": F.col("before") + F.col("tokens"),
    })
    whole = Window.partitionBy("conv")
    spans = placed.groupBy("conv", "span").agg(
        F.max("end").alias("span_end"), F.sum("tokens").alias("size"), F.max(F.when(F.col("system"), F.col("tokens")).otherwise(0)).alias("prompt"),
    )
    spans = spans.select(
        F.col("conv").alias("_conv"), F.col("span").alias("_span"), "span_end", F.max("prompt").over(whole).alias("prompt"),
        (F.row_number().over(whole.orderBy("span")) - 1).alias("own"), (F.count(F.lit(1)).over(whole) - 1).cast("int").alias("last"),
        F.lead("size").over(whole.orderBy("span")).alias("next_size"),
    )
    placed = placed.join(spans, F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("span") == F.col("_span")))
    # History takes only the room that the next span leaves.
    room = F.least(F.lit(history), budget - F.col("next_size")) - F.col("prompt")
    recent = (F.col("own") < F.col("last")) & (F.col("span_end") - F.col("before") <= room)
    windows = (
        F.when(F.col("system"), F.sequence(F.lit(0), F.col("last")))
        .when(recent, F.array(F.col("own"), F.col("own") + 1))
        .otherwise(F.array("own"))
    )
    turn = F.struct("before", (F.col("window") != F.col("own")).alias("repeat"), (F.col("role") == "assistant").alias("learn"), "head", "piece")
    grouped = placed.withColumn("window", F.explode(windows)).groupBy("conv", "window").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(so_far: Column, turn: Column) -> Column:
        end = so_far["end"] + F.length(turn["piece"])
        loss = F.struct((so_far["end"] + turn["head"]).alias("start"), (end - len(END) - 1).alias("end"))
        learn = turn["learn"] & ~turn["repeat"]
        return F.struct(end.alias("end"), F.when(learn, F.concat(so_far["loss"], F.array(loss))).otherwise(so_far["loss"]).alias("loss"))

    return grouped.select(
        F.col("conv").alias(conv_col), "window",
        F.array_join("turns.piece", "").alias("text"),
        F.size(F.filter("turns", lambda t: t["repeat"])).alias("repeated"),
        F.reduce("turns", F.struct(F.lit(0).alias("end"), none.alias("loss")), add, lambda total: total["loss"]).alias("loss"),
    )


def window_turns(text: Column, repeated: Column) -> Column:
    """Roles and texts of the turns that a window holds first, read from its text."""
    pieces = F.slice(F.split(text, r"<\|im_start\|>", -1), repeated + 2, F.greatest(F.size(F.split(text, r"<\|im_start\|>", -1)), F.lit(1)))

    def read(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        inside = F.substring(piece, F.length(role) + 2, F.length(piece) - F.length(role) - len(END) - 2)
        return F.struct(F.url_decode(role).alias("role"), unescape(inside).alias("text"))

    return F.transform(pieces, read)


def learned_texts(text: Column, loss: Column) -> Column:
    """The texts under the loss mask of a window, read from its text."""
    return F.transform(loss, lambda span: unescape(F.substring(text, span["start"] + 1, span["end"] - span["start"])))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the windows of each conversation say, read back from their texts.

    Returns conv_id, n_turns, turns_sha256 (of role and text of every turn, a
    line break behind each), loss_chars and loss_sha256 (of all texts to
    learn) and formatted_chars.  A digest needs its whole conversation, so this
    report gathers each in one row; the windows themselves don't.
    """
    said = F.array_join(F.transform(window_turns(F.col("text"), F.col("repeated")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    windows = chat_windows(turns).select(
        "conv_id", "window", said.alias("said"),
        F.size(window_turns(F.col("text"), F.col("repeated"))).alias("turns"),
        F.array_join(learned_texts(F.col("text"), F.col("loss")), "").alias("learned"),
        F.length("text").alias("chars"),
    )
    whole = windows.groupBy("conv_id").agg(
        F.sum("turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("window", "said", "learned"))).alias("windows"),
    )
    learned = F.array_join("windows.learned", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join("windows.said", ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars",
    )
