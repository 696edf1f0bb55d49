"""Quality scores: kernel ridge regression on document statistics.

Random Fourier features approximate a Gaussian kernel over a few statistics of
each text (letter case, symbols, repeated words and lines).  Every partition
sums its share of the normal equations, so all labelled rows count and only
sums of the model's size reach the driver.  Isotonic regression on a fold that
the ridge fit did not see turns its output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescore.llm.texts import flat_bytes, fold, materialise, read

FEATURES = 128
BINS = 1000

# Class of each byte: white space, lower case, upper case, digit, sentence mark,
# other symbol, part of a character outside ASCII.
BYTE_CLASS = np.full(256, 5, np.int64)
BYTE_CLASS[[*range(9, 14), 32]] = 0
BYTE_CLASS[97:123] = 1
BYTE_CLASS[65:91] = 2
BYTE_CLASS[48:58] = 3
BYTE_CLASS[[*b".,;:?'\"()-"]] = 4
BYTE_CLASS[128:] = 6
STATISTICS = 11


def statistics(column: pa.Array) -> np.ndarray:
    """Statistics (texts, STATISTICS) of whole texts; zeros for empty ones."""
    data, bounds = flat_bytes(column)
    lengths = np.diff(bounds)
    found = np.zeros((len(lengths), STATISTICS))
    for i, text in enumerate(column.to_pylist()):
        if text:
            words, lines = text.split(), text.split("\n")
            found[i, :4] = np.log1p(len(words)), len(text) / (len(words) + 1), len(set(words)) / (len(words) or 1), len(set(lines)) / len(lines)
            part = np.bincount(BYTE_CLASS[data[bounds[i] : bounds[i + 1]]], minlength=7)
            found[i, 4:] = part / lengths[i]
    return found


def statistics_column(text: Column) -> Column:
    """Array of document statistics."""

    @F.arrow_udf("array<double>")
    def measure(column: pa.Array) -> pa.Array:
        found = statistics(column)
        return pa.ListArray.from_arrays(np.arange(0, found.size + 1, STATISTICS, dtype=np.int32), pa.array(found.ravel()))

    return measure(text)


def as_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


class Kernel:
    """Random Fourier features of standardised statistics, with a constant."""

    def __init__(self, centre: np.ndarray, spread: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.centre, self.spread = centre, np.where(spread > 1e-9, spread, 1.0)
        self.directions = rng.normal(0, 1 / np.sqrt(STATISTICS), (STATISTICS, FEATURES))
        self.phases = rng.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.centre) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(stats), 1))])


def ridge(labelled: DataFrame, kernel: Kernel, penalty: float = 1e-3) -> np.ndarray:
    """Weights that fit ``label`` from ``stats``, from sums over partitions."""
    size = FEATURES + 1

    def partition_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            waves = kernel(as_matrix(batch.column("stats")))
            total += waves.T @ np.column_stack([waves, batch.column("label").to_numpy(zero_copy_only=False)])
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    sums = labelled.select("stats", F.col("label").cast("double")).mapInArrow(partition_sums, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    total = np.zeros(size * (size + 1))
    for cell, value in sums:
        total[cell] = value
    total = total.reshape(size, size + 1)
    return np.linalg.solve(total[:, :-1] + penalty * max(1.0, total[-1, -2]) * np.eye(size), total[:, -1])


def isotonic(positions: np.ndarray, means: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The non-decreasing values closest to ``means`` in order of ``positions``."""
    blocks: list[list[float]] = []
    for i in np.argsort(positions):
        blocks.append([means[i], counts[i], 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            value, weight, size = blocks.pop()
            last = blocks[-1]
            last[0] = (last[0] * last[1] + value * weight) / (last[1] + weight)
            last[1] += weight
            last[2] += size
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


class Model:
    """Calibrated scores from statistics."""

    def __init__(self, kernel: Kernel, weights: np.ndarray):
        self.kernel, self.weights = kernel, weights
        self.positions, self.values = np.array([0.0, 1.0]), np.array([0.0, 1.0])

    def column(self, stats: Column, calibrated: bool = True) -> Column:
        @F.arrow_udf("double")
        def score(column: pa.Array) -> pa.Array:
            raw = self.kernel(as_matrix(column)) @ self.weights
            return pa.array(np.clip(np.interp(raw, self.positions, self.values), 0, 1) if calibrated else raw)

        return score(stats)


def fit(labelled: DataFrame, calibration: Column) -> Model:
    """Fit ``label`` (0 or 1) from ``stats``; rows where ``calibration`` holds
    calibrate the scores and the others fit them.

    Without any labelled row every score is 0.
    """
    moments = labelled.agg(
        *[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(STATISTICS)]
    ).first()
    moments = np.array([m or 0.0 for m in moments], float)
    kernel = Kernel(moments[:STATISTICS], moments[STATISTICS:])
    model = Model(kernel, ridge(labelled.filter(~calibration), kernel))
    # Scores lie near 0 to 1; BINS bins a unit bound what is collected.
    place = F.round(F.greatest(F.least(model.column(F.col("stats"), False), F.lit(2.0)), F.lit(-1.0)) * BINS)
    bins = labelled.filter(calibration).groupBy(place.alias("place")).agg(F.avg("label"), F.count("label")).collect()
    if bins:
        positions, means, counts = np.array([tuple(b) for b in bins], float).T
        model.values = isotonic(positions, means, counts)
        model.positions = np.sort(positions) / BINS
    return model


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document.

    A fifth of the documents (by a hash of the id) is held out from learning,
    so that the result also shows how well unseen rows are told.
    """
    documents = read(spark, base_dir, "documents")
    stats = materialise(documents.select("doc_id", statistics_column(F.col("text")).alias("stats")), "document_statistics")
    labels = read(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit(stats.join(labels.filter(F.col("label").isin(0, 1) & (fold("doc_id", 5) > 0)), "doc_id"), fold("doc_id", 5) == 1)
    found = stats.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), model.column(F.col("stats")).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
