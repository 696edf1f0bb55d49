"""Toxicity scores from a bidirectional gated recurrent network with attention.

A text is read as words.  Each word enters the network as the sum of the
embeddings of its character 4-grams (so unseen inflections of a known stem are
recognised) next to an embedding of the word itself.  The network scores every
overlapping window of ``WINDOW`` words, weighing the words by attention, and a
text is as toxic as its worst window, however long it is.

Labels describe whole texts, not windows.  Training therefore starts from
random windows and then repeats: score all sampled windows, keep the worst of
each toxic text as its example, and contrast it with windows of clean texts,
the most suspicious first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescore.llm import gru
from rulescore.llm.texts import bounded_sample, flat_bytes, fold, read

WINDOW = 32
STRIDE = 16
HIDDEN = 8
EMBEDDING = 8
GRAM_BITS = 15
BATCH = 1024
BLOCK = 1 << 20

# Lower-cased value of a byte that belongs to a word; 0 for all others.
WORD_BYTE = np.zeros(256, np.uint32)
WORD_BYTE[[*range(48, 58), *range(97, 123), *range(128, 256)]] = [*range(48, 58), *range(97, 123), *range(128, 256)]
WORD_BYTE[65:91] = range(97, 123)


class Words:
    """The words of several texts: where each starts in ``grams``, and hashes."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        lengths = np.diff(bounds)
        # One zero behind each text keeps the words of neighbours apart.
        apart = np.zeros(len(data) + len(lengths) + 4, np.uint32)
        apart[np.arange(len(data)) + np.repeat(np.arange(len(lengths)), lengths)] = WORD_BYTE[data]
        inside = apart != 0
        at = np.flatnonzero(inside)
        first = np.flatnonzero(~inside[at - 1])
        second = apart[at + 1]
        third = apart[at + 2] * (second != 0)
        fourth = apart[at + 3] * (third != 0)
        mixed = (apart[at] * np.uint32(0x9E3779B1)) ^ (second * np.uint32(0x85EBCA77)) ^ (third * np.uint32(0xC2B2AE3D)) ^ (fourth * np.uint32(0x27D4EB2F))
        self.grams = (mixed * np.uint32(0x165667B1) >> np.uint32(32 - GRAM_BITS)).astype(np.intp)
        self.first = first
        sizes = np.diff(np.append(first, len(at)))
        within = np.arange(len(at)) - np.repeat(first, sizes)
        whole = np.add.reduceat(mixed * (2 * within + 1).astype(np.uint32), first, dtype=np.uint32) if len(first) else mixed
        self.hashes = whole * np.uint32(0x9E3779B1)
        text_ends = bounds[1:] + np.arange(len(lengths))
        self.bounds = np.append(0, np.searchsorted(at[first], text_ends))

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, end and text number of every window."""
        counts = np.diff(self.bounds)
        number = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
        text = np.repeat(np.arange(len(counts)), number)
        within = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
        starts = self.bounds[:-1][text] + within * STRIDE
        return starts, np.minimum(starts + WINDOW, self.bounds[1:][text]), text


def known(weights: dict, hashes: np.ndarray) -> np.ndarray:
    """Column of each word in the word embeddings; column 0 stands for rare words."""
    vocabulary = weights["vocabulary"]
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at, 0)


def embedded(weights: dict, words: Words, low: int, high: int) -> np.ndarray:
    """Inputs (2 * EMBEDDING, words) of the words ``low`` to ``high``."""
    byte_low = words.first[low]
    byte_high = words.first[high] if high < len(words.first) else len(words.grams)
    grams = np.take(weights["grams"], words.grams[byte_low:byte_high], axis=1)
    return np.concatenate(
        [np.add.reduceat(grams, words.first[low:high] - byte_low, axis=1), np.take(weights["words"], known(weights, words.hashes[low:high]), axis=1)]
    )


def window_scores(weights: dict, words: Words, starts: np.ndarray, ends: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """Toxicity logit of each window; windows are in the order of their words."""
    low, high = int(starts[0]), int(ends.max())
    inputs = embedded(weights, words, low, high)
    sums = np.zeros((6 * HIDDEN, high - low + 1), np.float32)
    np.matmul(weights["input"], inputs, out=sums[:, :-1])
    sums[:, :-1] += weights["input_bias"][:, None]
    order = starts - low + np.arange(WINDOW)[:, None]
    real = order < ends - low
    order = np.where(real, order, high - low)
    gates = np.empty((WINDOW, 2, 3 * HIDDEN, len(starts)), np.float32)
    for t in range(WINDOW):
        np.take(sums[: 3 * HIDDEN], order[t], axis=1, out=gates[t, 0], mode="clip")
        np.take(sums[3 * HIDDEN :], order[WINDOW - 1 - t], axis=1, out=gates[t, 1], mode="clip")
    kept: list | None = [] if keep is not None else None
    at = gru.by_position(gru.run(gates, weights["recurrent"], kept))
    attention = np.matmul(weights["attention"], at)
    attention[~real] = -1e9
    attention = np.exp(attention - attention.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention[:, None] * at).sum(axis=0)
    if keep is not None:
        keep |= {"low": low, "high": high, "inputs": inputs, "order": order, "kept": kept, "at": at, "attention": attention, "pooled": pooled}
    return weights["out"] @ pooled + weights["bias"][0]


def gradients(weights: dict, words: Words, keep: dict, grad: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of all weights for the gradient of the window logits."""
    at, attention, size = keep["at"], keep["attention"], keep["high"] - keep["low"]
    grad_pooled = weights["out"][:, None] * grad
    grad_at = attention[:, None] * grad_pooled
    towards = (at * grad_pooled).sum(axis=1)
    grad_attention = attention * (towards - (attention * towards).sum(axis=0))
    grad_at += weights["attention"][:, None] * grad_attention[:, None]
    grad_gates, grad_recurrent = gru.back(gru.by_step(grad_at), weights["recurrent"], keep["kept"])
    grad_sums = np.zeros((6 * HIDDEN, size + 1), np.float32)
    for direction, order in ((0, keep["order"]), (1, keep["order"][::-1])):
        flat = order.ravel()
        for row in range(3 * HIDDEN):
            grad_sums[direction * 3 * HIDDEN + row] = np.bincount(flat, grad_gates[:, direction, row].ravel(), size + 1)
    grad_sums = grad_sums[:, :-1]
    grad_inputs = weights["input"].T @ grad_sums
    first = np.append(words.first, len(words.grams))[keep["low"] : keep["high"] + 1]
    of_byte = np.repeat(np.arange(size), np.diff(first))
    grams, hashes = words.grams[first[0] : first[-1]], known(weights, words.hashes[keep["low"] : keep["high"]])
    return {
        "grams": weights["common_grams"] * np.stack([np.bincount(grams, g[of_byte], 1 << GRAM_BITS) for g in grad_inputs[:EMBEDDING]]).astype(np.float32),
        "words": np.stack([np.bincount(hashes, g, len(weights["vocabulary"])) for g in grad_inputs[EMBEDDING:]]).astype(np.float32),
        "input": grad_sums @ keep["inputs"].T,
        "input_bias": grad_sums.sum(axis=1),
        "recurrent": grad_recurrent,
        "attention": np.einsum("tb,thb->h", grad_attention, at),
        "out": keep["pooled"] @ grad,
        "bias": np.array([grad.sum()], np.float32),
    }


def last_words(data: np.ndarray, low: int, end: int) -> int:
    """Where the last ``WINDOW`` words between ``low`` and ``end`` begin."""
    reach = 16 * WINDOW
    while True:
        start = max(low, end - reach)
        inside = WORD_BYTE[data[start:end]] != 0
        begins = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        if len(begins) >= WINDOW:
            return start + int(begins[-WINDOW])
        if start == low:
            return low
        reach *= 2


def blocks(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, Words]]:
    """Words of about ``BLOCK`` bytes of text at a time, and their first text's number.

    A longer text comes in several blocks that share the words of a window.
    """
    text = 0
    while text < len(bounds) - 1:
        low, high = bounds[text], bounds[text + 1]
        if high - low > BLOCK:
            for start in range(low, high, BLOCK):
                start, end = last_words(data, low, start), min(start + BLOCK, high)
                yield text, Words(data[start:end], np.array([0, end - start]))
            text += 1
        else:
            after = int(np.searchsorted(bounds, low + BLOCK, "right")) - 1
            yield text, Words(data[low : bounds[after]], bounds[text : after + 1] - low)
            text = after


def worst_windows(weights: dict, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Highest window logit of each text; minus infinity for one without words."""
    worst = np.full(len(bounds) - 1, -np.inf)
    for first, words in blocks(data, bounds):
        starts, ends, text = words.windows()
        for k in range(0, len(starts), BATCH):
            part = slice(k, k + BATCH)
            np.maximum.at(worst, first + text[part], window_scores(weights, words, starts[part], ends[part]))
    return worst


def common_inputs(data: np.ndarray, bounds: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, and which 4-grams, that enough texts contain.

    The others would only be learned by heart.  The stretches of a text lie next
    to each other, so each text is counted as it passes.
    """
    ends = np.append(np.flatnonzero(np.diff(texts)) + 1, len(texts))
    words_seen, grams_seen = {}, np.zeros(1 << GRAM_BITS, np.int64)
    for low, high in zip(np.append(0, ends[:-1]), ends):
        words = Words(data[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low])
        grams_seen[np.unique(words.grams)] += 1
        for value in np.unique(words.hashes).tolist():
            words_seen[value] = words_seen.get(value, 0) + 1
    least = max(3, len(ends) // 60)
    hashes = sorted(value for value, count in words_seen.items() if count >= least)
    return np.append(0, hashes).astype(np.uint32), (grams_seen >= least).astype(np.float32)


def train(windows: list[bytes], texts: np.ndarray, labels: np.ndarray, rounds: int = 4, steps: int = 180, seed: int = 7) -> dict[str, np.ndarray]:
    """Weights from sampled windows, the text each is from and its label.

    None are learned unless there are toxic and clean texts.
    """
    toxic, clean = np.flatnonzero(labels == 1), np.flatnonzero(labels != 1)
    if not len(toxic) or not len(clean):
        return {}
    rng = np.random.default_rng(seed)
    normal = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
    data, bounds = np.frombuffer(b"".join(windows), np.uint8), np.cumsum([0, *map(len, windows)])
    vocabulary, common = common_inputs(data, bounds, texts)
    trained = {
        "grams": normal(0.05, EMBEDDING, 1 << GRAM_BITS) * common, "words": np.zeros((EMBEDDING, len(vocabulary)), np.float32),
        "input": normal(0.3, 6 * HIDDEN, 2 * EMBEDDING), "input_bias": np.zeros(6 * HIDDEN, np.float32),
        "recurrent": normal(0.3, 2, 3 * HIDDEN, HIDDEN), "attention": normal(0.3, 2 * HIDDEN),
        "out": normal(0.3, 2 * HIDDEN), "bias": np.zeros(1, np.float32),
    }
    adam = gru.Adam(trained, 0.01)
    weights = trained | {"vocabulary": vocabulary, "common_grams": common}
    for turn in range(rounds):
        examples, suspicious = toxic, clean
        if turn:
            worst = worst_windows(weights, data, bounds)
            ranked = toxic[np.lexsort((-worst[toxic], texts[toxic]))]
            examples = ranked[np.append(True, np.diff(texts[ranked]) != 0)]
            suspicious = clean[np.argsort(-worst[clean], kind="stable")][: max(64, len(clean) // 50)]
        for step in range(steps):
            pick = np.concatenate([rng.choice(examples, 48), rng.choice(suspicious, 32), rng.choice(clean, 48)])
            chosen = [windows[i] for i in pick]
            words = Words(np.frombuffer(b"".join(chosen), np.uint8), np.cumsum([0, *map(len, chosen)]))
            starts, ends, which = words.windows()
            keep: dict = {}
            found = gru.sigmoid(window_scores(weights, words, starts, ends, keep))
            grad = ((found - labels[pick][which]) / len(starts)).astype(np.float32)
            adam.step(gradients(weights, words, keep, grad), scale=1 - (turn * steps + step) / (rounds * steps))
    # A long text has many windows, any of which may look slightly suspicious,
    # so the cut lies midway between nearly all toxic and nearly all clean texts.
    worst = np.full(texts.max() + 1, -np.inf)
    np.maximum.at(worst, texts, worst_windows(weights, data, bounds))
    toxic_text = np.zeros(len(worst), bool)
    toxic_text[texts[toxic]] = True
    scored = np.isfinite(worst)
    if (scored & toxic_text).any() and (scored & ~toxic_text).any():
        weights["bias"] -= (np.quantile(worst[scored & toxic_text], 0.02) + np.quantile(worst[scored & ~toxic_text], 0.998)) / 2
    return weights


def text_scores(weights: dict, column: pa.Array) -> np.ndarray:
    """Toxicity from 0 to 1 of each text; 0 without words, or if nothing was learned."""
    data, bounds = flat_bytes(column)
    if not weights:
        return np.zeros(len(bounds) - 1)
    return gru.sigmoid(worst_windows(weights, data, bounds))


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = 3000, sample_windows: int = 12) -> dict:
    """Learn from at most ``sample_rows`` toxic and as many clean labelled texts.

    Label rows are chosen by a hash of their ``doc_id``.  Up to
    ``sample_windows`` stretches of each text, wherever they lie, stand for it.
    Rows without a label or text are left out.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).filter("doc_id IS NOT NULL")
    # Bounded by sample_rows, so every task can hold it.
    chosen = [bounded_sample(known.filter(F.col("label") == v), "doc_id", sample_rows) for v in (0, 1)]
    size = WINDOW * 7
    parts = [
        F.substring("text", 1 + F.pmod(F.xxhash64("doc_id", F.lit(i)), F.greatest(F.length("text") - size + 1, F.lit(1))).cast("int"), F.lit(size))
        for i in range(sample_windows)
    ]
    sample = (
        documents.select("doc_id", "text")
        .filter(F.length("text") > 0)
        .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
        .select("label", F.array_distinct(F.array(*parts)).alias("parts"), F.xxhash64("doc_id").alias("rank"))
        .collect()
    )
    sample.sort(key=lambda r: (r.rank, r.label, r.parts))
    found = [(p.encode(), i, r.label) for i, r in enumerate(sample) for p in r.parts]
    return train([f[0] for f in found], np.array([f[1] for f in found], int), np.array([f[2] for f in found], int))


def toxicity_column(text: Column, weights: dict) -> Column:
    """Toxicity of a text from 0 to 1; 0 for NULL, empty and wordless texts."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(text_scores(weights, column))

    return score(text)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document.

    A fifth of the documents (by a hash of the id) is held out from learning,
    so that the result also shows how well unseen rows are told.
    """
    documents = read(spark, base_dir, "documents").select("doc_id", "text")
    weights = fit(documents, read(spark, base_dir, "labels").filter(fold("doc_id", 5) > 0))
    found = documents.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), toxicity_column(F.col("text"), weights).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
