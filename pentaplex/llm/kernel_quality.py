"""A quality classifier on document statistics, with a Gaussian kernel at linear cost.

Each text becomes a few statistics: its length, the kinds of its characters, and how its words
repeat. Random Fourier features, cosines of random projections, turn the Gaussian kernel
between two documents into a plain dot product. Ridge regression on them needs only sums over rows,
the normal equations, which each task adds up for itself. Isotonic regression on the training
scores then turns a prediction into the share of good documents at that level.

All labelled rows are used. What reaches the Spark driver is of fixed size: the summed equations and
at most ``BINS`` rows of score counts. Null texts count as empty and get a score too. Labels that
are null, or whose document is missing, are left out. Repeated labels count once each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pentaplex.llm.batches import map_texts, words_of, written

FEATURES = 160
RIDGE = 1e-3
BINS = 1000
SEED = 7

_CLASSES = {
    "upper": range(65, 91), "digit": range(48, 58), "symbol": b"#$%&*|<>^~@=+_{}[]\\",
    "mark": b"!?", "stop": b".,;:", "quote": b"\"'()-/", "line": b"\n", "high": range(128, 256),
}
_IN_CLASS = {name: np.isin(np.arange(256), list(chars)) for name, chars in _CLASSES.items()}


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text, each of them 0 for an empty one."""
    bounds, codes, words = words_of(texts)
    n_words = np.diff(bounds)
    data = texts.cast(pa.large_binary())
    ends = np.frombuffer(data.buffers()[1], np.int64)[data.offset:][:len(data) + 1]
    raw = np.frombuffer(data.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    size, count = np.maximum(np.diff(ends), 1), np.maximum(n_words, 1)
    shares = [summed(flags[raw], ends) / size for flags in _IN_CLASS.values()]
    row = np.repeat(np.arange(len(texts)), n_words)
    order = np.argsort(row * (len(words) + 1) + codes, kind="stable")
    keys = (row * (len(words) + 1) + codes)[order]
    firsts = np.flatnonzero(np.diff(keys, prepend=-1))
    times = np.diff(firsts, append=len(keys))
    distinct = np.bincount(row[order][firsts], minlength=len(texts)) / count
    top = np.zeros(len(texts))
    np.maximum.at(top, row[order][firsts], times)
    again = np.zeros(len(codes))
    again[1:] = (codes[1:] == codes[:-1]) & (row[1:] == row[:-1])
    return np.column_stack([np.log1p(np.diff(ends)), np.log1p(n_words), np.diff(ends) / count, *shares,
                            distinct * (n_words > 0), top / count, summed(again, bounds) / count])


def summed(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.float64)])[bounds])


@dataclass
class Model:
    """Everything a score needs; a few hundred numbers."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    levels: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features, and a constant."""
        projected = np.clip((stats - self.mean) / self.scale, -8, 8) @ self.directions + self.phases
        return np.column_stack([np.sqrt(2 / len(self.phases)) * np.cos(projected), np.ones(len(stats))])

    def predict(self, stats: np.ndarray) -> np.ndarray:
        raw = self.features(stats) @ self.weights
        return raw if self.levels is None else np.clip(np.interp(raw, *self.levels), 0, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ``stats``."""

    def measure(part: pa.RecordBatch) -> pa.RecordBatch:
        stats = statistics(part.column("text"))
        bounds = np.arange(len(stats) + 1, dtype=np.int32) * stats.shape[1]
        return pa.record_batch([part.column("id"), pa.ListArray.from_arrays(
            pa.array(bounds), pa.array(stats.ravel()))], ["id", "stats"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, {"id": id_col, "text": text_col}, f"id {kind}, stats array<double>",
                     measure).withColumnRenamed("id", id_col)


def fit(rows: DataFrame) -> Model:
    """Fit on ``rows`` with ``stats`` and a ``label`` of 0 or 1. Without rows, every score is 0.5."""
    width = statistics(pa.array([""])).shape[1]
    sums = rows.agg(*[f(F.col("stats")[i]) for f in (F.mean, F.stddev_pop) for i in range(width)]).first()
    moments = np.array([value or 0.0 for value in sums])
    rng = np.random.default_rng(SEED)
    # Directions as long as the inverse kernel width: the root of the number of statistics.
    model = Model(moments[:width], np.maximum(moments[width:], 1e-6),
                  rng.normal(size=(width, FEATURES)) / np.sqrt(width), rng.uniform(0, 2 * np.pi, FEATURES))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                z = model.features(_matrix(batch.column("stats")))
                label = batch.column("label").to_numpy(zero_copy_only=False)
                total += z.T @ np.column_stack([z, label])
        yield pa.record_batch([pa.array([total.tobytes()])], ["sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1) * (FEATURES + 2))
        for batch in batches:
            for sums in batch.column("sums").to_pylist():
                total += np.frombuffer(sums)
        yield pa.record_batch([pa.array([total.tobytes()])], ["sums"])

    parts = rows.select("stats", "label").mapInArrow(equations, "sums binary").repartition(8).mapInArrow(
        add, "sums binary").collect()
    total = sum(np.frombuffer(part.sums) for part in parts).reshape(FEATURES + 1, FEATURES + 2)
    n = max(total[-1, -2], 1.0)
    penalty = RIDGE * n * np.eye(FEATURES + 1)
    penalty[-1, -1] = 1e-9
    model.weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])
    model.levels = calibrate(rows, model)
    return model


def calibrate(rows: DataFrame, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression of the labels on the predictions, as points to interpolate between."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = model.predict(_matrix(batch.column("stats"))) if batch.num_rows else np.empty(0)
            bins = np.clip(np.floor((raw + 0.5) * BINS / 2), 0, BINS - 1).astype(np.int32)
            yield pa.record_batch([pa.array(bins), pa.array(raw), batch.column("label")],
                                  ["bin", "raw", "label"])

    bins = rows.select("stats", F.col("label").cast("double").alias("label")).mapInArrow(
        predict, "bin int, raw double, label double").groupBy("bin").agg(
        F.mean("raw").alias("raw"), F.mean("label").alias("label"), F.count("*").alias("n")).toPandas()
    if not len(bins):
        return np.array([0.0]), np.array([0.5])
    return isotonic(*bins.sort_values("raw")[["raw", "label", "n"]].to_numpy(np.float64).T)


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbours of ascending ``x`` until the weighted means of ``y`` ascend too."""
    pools: list[list[float]] = []
    for pool in zip(x * weight, y * weight, weight):
        pools.append(list(pool))
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    sums = np.array(pools)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def score_documents(docs: DataFrame, labels: DataFrame, train: Column, threshold: float = 0.3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ``score``, the chance that its label is 1, and ``predicted``, which is 1 from
    ``threshold`` on. ``labels`` holds ``id_col`` and ``label``; ``train``, a condition on
    ``id_col``, says which of them may be learned from.
    """
    stats = written(docs.sparkSession, text_statistics(docs, id_col, text_col), "text-statistics")
    rows = stats.filter(train).join(labels.filter(F.col("label").isNotNull()).select(
        id_col, F.col("label").cast("double").alias("label")), id_col).select("stats", "label")
    model = fit(written(docs.sparkSession, rows, "labelled-statistics"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.predict(_matrix(batch.column("stats"))) if batch.num_rows else np.empty(0)
            yield pa.record_batch([batch.column("id"), pa.array(found),
                                   pa.array((found >= threshold).astype(np.int32))],
                                  ["id", "score", "predicted"])

    kind = docs.schema[id_col].dataType.simpleString()
    return stats.withColumnRenamed(id_col, "id").mapInArrow(
        score, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_col)
