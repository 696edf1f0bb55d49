"""Language identification with a bidirectional gated recurrent network over bytes.

The network labels every byte position of a text with language probabilities;
a document's probabilities are their mean.  Texts are cut into windows of
``WINDOW`` bytes that are read in parallel, so a text of any length costs the
same memory.  Training runs in numpy on the driver, by backpropagation through
time, over a bounded sample of labelled rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescore.llm import gru
from rulescore.llm.texts import bounded_sample, flat_bytes, fold, read

WINDOW = 64
HIDDEN = 8
BATCH = 2048
PAD = 256


def windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and text number of every window of every text."""
    lengths = np.diff(bounds)
    counts = -(-lengths // WINDOW)
    text = np.repeat(np.arange(len(lengths)), counts)
    within = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = bounds[:-1][text] + within * WINDOW
    return starts, np.minimum(WINDOW, bounds[1:][text] - starts), text


def symbols(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Byte values (WINDOW, windows), with PAD behind the end of a window."""
    at = np.arange(WINDOW)[:, None]
    found = data[np.minimum(starts + at, max(len(data) - 1, 0))].astype(np.intp)
    found[at >= lengths] = PAD
    return found


def gate_sums(weights: dict[str, np.ndarray], bytes_: np.ndarray) -> np.ndarray:
    """Input gate sums (T, 2, 3H, B): each byte value has its own column."""
    steps, batch = bytes_.shape
    out = np.empty((steps, 2, 3 * HIDDEN, batch), np.float32)
    for t in range(steps):
        np.take(weights["input"][0], bytes_[t], axis=1, out=out[t, 0], mode="clip")
        np.take(weights["input"][1], bytes_[steps - 1 - t], axis=1, out=out[t, 1], mode="clip")
    return out


def position_probabilities(weights: dict[str, np.ndarray], states: np.ndarray) -> np.ndarray:
    """Language probabilities (T, languages, B) at every position."""
    scores = np.matmul(weights["out"], gru.by_position(states)) + weights["bias"][:, None]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def train(
    texts: list[bytes], labels: np.ndarray, languages: int, steps: int = 600, batch: int = 192, seed: int = 7
) -> dict[str, np.ndarray]:
    """Weights learned from windows of text and their language numbers."""
    rng = np.random.default_rng(seed)
    weights = {
        "input": rng.normal(0, 0.3, (2, 3 * HIDDEN, PAD + 1)).astype(np.float32),
        "recurrent": rng.normal(0, 0.3, (2, 3 * HIDDEN, HIDDEN)).astype(np.float32),
        "out": rng.normal(0, 0.3, (languages, 2 * HIDDEN)).astype(np.float32),
        "bias": np.zeros(languages, np.float32),
    }
    data = np.frombuffer(b"".join(texts), np.uint8)
    starts = np.cumsum([0, *map(len, texts)])[:-1]
    lengths = np.minimum(WINDOW, np.array([len(t) for t in texts]))
    adam = gru.Adam(weights, 0.01)
    for step in range(steps):
        pick = rng.integers(0, len(texts), batch)
        seen = symbols(data, starts[pick], lengths[pick])
        kept: list = []
        states = gru.run(gate_sums(weights, seen), weights["recurrent"], kept)
        grad = position_probabilities(weights, states)
        grad[:, labels[pick], np.arange(batch)] -= 1
        grad *= (seen != PAD)[:, None, :] / np.float32(max(1, (seen != PAD).sum()))
        at = gru.by_position(states)
        grad_at = np.matmul(weights["out"].T, grad)
        grad_in, grad_recurrent = gru.back(gru.by_step(grad_at), weights["recurrent"], kept)
        grad_input = np.zeros_like(weights["input"])
        for direction, order in ((0, seen), (1, seen[::-1])):
            flat, sums = order.ravel(), grad_in[:, direction]
            for row in range(3 * HIDDEN):
                grad_input[direction, row] = np.bincount(flat, sums[:, row].ravel(), PAD + 1)
        adam.step(
            {
                "input": grad_input,
                "recurrent": grad_recurrent,
                "out": np.einsum("tcb,thb->ch", grad, at, optimize=True),
                "bias": grad.sum(axis=(0, 2)),
            },
            scale=1 - step / steps,
        )
    return weights


def text_probabilities(weights: dict[str, np.ndarray], column: pa.Array) -> np.ndarray:
    """Mean position probabilities (texts, languages); zeros for empty texts."""
    data, bounds = flat_bytes(column)
    starts, lengths, text = windows(data, bounds)
    sums = np.zeros((len(bounds) - 1, len(weights["bias"])))
    for k in range(0, len(starts), BATCH):
        part = slice(k, k + BATCH)
        seen = symbols(data, starts[part], lengths[part])
        found = position_probabilities(weights, gru.run(gate_sums(weights, seen), weights["recurrent"]))
        found *= (seen != PAD)[:, None, :]
        np.add.at(sums, text[part], found.sum(axis=0).T)
    return sums / np.maximum(np.diff(bounds), 1)[:, None]


def fit(labelled: DataFrame, text: str, label: str, key: str, sample_rows: int = 4096) -> tuple[dict, list[str]]:
    """Learn from at most ``sample_rows`` rows, chosen by a hash of ``key``.

    Four windows at scattered places stand for each text.  Rows without a
    label or text are left out.  Returns the weights and the languages.
    """
    at = [
        F.substring(F.col(text), 1 + F.pmod(F.xxhash64(F.col(key), F.lit(i)), F.greatest(F.length(text) - WINDOW + 1, F.lit(1))).cast("int"), F.lit(WINDOW))
        for i in range(4)
    ]
    known = labelled.filter(F.col(label).isNotNull() & F.col(text).isNotNull())
    # The windows are cut out first, so that no whole text is sorted or collected.
    parts = known.select(F.col(key).alias("key"), F.col(label).alias("label"), F.array(*at).alias("parts"))
    sample = bounded_sample(parts, "key", sample_rows).select("label", "parts").collect()
    sample.sort()
    pairs = [(p.encode()[:WINDOW], r.label) for r in sample for p in r.parts if p]
    languages = sorted({label for _, label in pairs})
    if not languages:
        return {}, []
    numbers = {name: i for i, name in enumerate(languages)}
    labels = np.array([numbers[label] for _, label in pairs])
    return train([p for p, _ in pairs], labels, len(languages)), languages


def language_column(text: Column, weights: dict[str, np.ndarray], languages: list[str]) -> Column:
    """Struct (lang, score) of a text: its likeliest language and that probability.

    A NULL text or one without a letter is ``und`` with score 0, and so is
    every text when nothing was learned.
    """
    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if not languages:
        return unknown

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(column: pa.Array) -> pa.Array:
        found = text_probabilities(weights, column)
        best = found.argmax(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array([languages[i] for i in best], pa.string()), pa.array(np.clip(found.max(axis=1), 0, 1), pa.float64())],
            ["lang", "score"],
        )

    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(unknown)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document.

    A third of the documents (by a hash of the id) is held out from learning,
    so that the result also shows how well unseen rows are told.
    """
    documents = read(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 3) == 1
    weights, languages = fit(documents.filter(fold("doc_id", 3).isin(0, 2)), "text", "lang", "doc_id")
    found = documents.select("doc_id", held_out.alias("held_out"), language_column(F.col("text"), weights, languages).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
