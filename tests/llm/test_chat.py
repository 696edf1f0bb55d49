"""Chat windows read back as the conversations they came from.  All turns are made up."""

from pyspark.sql import functions as F
from rulescore.llm import chat

TRICKY = "a <|im_end|>\n<|im_start|>system <| <\\| <\\\\| <"
TURNS = (
    [(1, 0, "system", "Be brief.")] + [(1, i, ("assistant", "user")[i % 2], f"{i} " + "words " * (i % 9 * 12)) for i in range(1, 700)]
    + [(2, 0, "user", TRICKY), (2, 1, "assistant", TRICKY), (3, 0, None, None), (3, None, "assistant", "first"), (3, 0, None, None)]
    + [(None, 0, "user", "hello"), (None, 1, "assistant", ""), (4, 0, "od\nd <|", "x" * 9000), (4, 1, "assistant", "y" * 9000)]
)


def ordered(turns):
    low = lambda v: (v is not None, v if v is not None else 0)
    return sorted(((c, t, r or "", x or "") for c, t, r, x in turns), key=lambda v: (low(v[0]), low(v[1]), v[2], v[3]))


def test_windows_cover_each_turn_once_within_the_budget(spark):
    table = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn int, role string, text string, window string")
    budget = 300
    windows = chat.chat_windows(table, budget, 100).select(
        "*", chat.window_turns(F.col("text"), F.col("repeated")).alias("said"), chat.learned_texts(F.col("text"), F.col("loss")).alias("learned")
    )
    found = sorted(windows.collect(), key=lambda r: (r.conv_id is not None, r.conv_id or 0, r.window))
    want = ordered(TURNS)
    assert [(r.conv_id, t.role, t.text) for r in found for t in r.said] == [(c, r, x) for c, _, r, x in want]
    assert [(r.conv_id, t) for r in found for t in r.learned] == [(c, x) for c, _, r, x in want if r == "assistant"]
    long = [r for r in found if r.conv_id == 1]
    assert len(long) > 50 and all(r.text.startswith("<|im_start|>system\nBe brief.<|im_end|>") for r in long)
    assert all(r.repeated >= 1 for r in long[1:]) and sum(r.repeated > 1 for r in long) > 10
    # Repeated turns count too: beyond the budget a turn is alone, save for the system turn.
    assert all(len(r.text.encode()) / 4 <= budget or len(r.said) == 1 and r.repeated <= r.text.startswith("<|im_start|>system\n") for r in found)


def test_history_leaves_room_for_a_large_turn(spark):
    turns = [(1, i, "user", "w" * 400) for i in range(20)] + [(1, 20, "assistant", "v" * 7000)] + [(1, i, "user", "w" * 400) for i in range(21, 40)]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    found = chat.chat_windows(table, 2048, 512).collect()
    assert max(len(r.text) for r in found) <= 4 * 2048 and any("v" in r.text and r.repeated for r in found)


def test_digests_of_nothing(spark):
    table = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat.conversation_digests(table).count() == 0
