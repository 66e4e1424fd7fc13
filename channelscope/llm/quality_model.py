"""Text quality scores from kernel ridge regression on document statistics.

Random Fourier features approximate a Gaussian kernel over a few statistics of
a text (Rahimi and Recht, 2007).  Each partition sums its share of the normal
equations, so a ridge fit over any number of labelled texts sends the driver one
small matrix.  Isotonic regression then turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.llm.storage import id_bucket, read_table, stored

FEATURES = 256
RIDGE = 1e-3
SCORE_BINS = 1000
GOOD_FROM = 0.3

# Kinds of bytes whose shares describe a text; bytes above 127 are kind 10.
_KINDS = [b" \t\r\v\f", b"\n", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
          b"0123456789", b".", b",;:", b"!?", b"|", b"#*$%&<>"]
_KIND_OF = np.full(256, len(_KINDS) + 1)
for _kind, _bytes in enumerate(_KINDS):
    _KIND_OF[list(_bytes)] = _kind
_KIND_OF[128:] = len(_KINDS)

STATISTICS = len(_KINDS) + 2 + 5


def text_statistics(text: str | None) -> list[float]:
    """Shares of byte kinds, then size, word length, and how much words,
    neighbouring words and lines repeat.  All zero for a text without words."""
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * STATISTICS
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    shares = np.bincount(_KIND_OF[data], minlength=len(_KINDS) + 2) / len(data)
    lines = [x for x in text.split("\n") if x]
    return [
        *np.sqrt(shares),
        np.log1p(len(words)),
        np.log1p(len(data) / len(words)),
        len(set(words)) / len(words),
        len(set(zip(words, words[1:]))) / max(1, len(words) - 1),
        len(set(lines)) / max(1, len(lines)),
    ]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the text's statistics in the column ``stats``, which replaces
    any column of that name."""

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(x) for x in texts], dtype=object)

    return docs.withColumn("stats", measure("text"))


def _summed(rows: DataFrame, width: int, share: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``share(stats, labels)`` over all batches of ``rows``: one vector of
    ``width`` numbers per partition, added up on the executors in a tree."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(width)
        for batch in batches:
            if len(batch):
                total += share(np.stack(batch["stats"]), batch["label"].to_numpy(float))
        yield pd.DataFrame({"total": [total.tobytes()]})

    parts = rows.select("stats", "label").mapInPandas(partial, "total binary").rdd
    return parts.map(lambda row: np.frombuffer(row[0])).treeAggregate(np.zeros(width), np.add, np.add)


def pooled(totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Isotonic regression: the non-decreasing means nearest to totals / counts,
    by pooling neighbours that are out of order.  Empty bins lie on the line between
    the bins around them; without any count all are 0.5."""
    filled = np.flatnonzero(counts)
    if not len(filled):
        return np.full(len(counts), 0.5)
    blocks: list[list[float]] = []
    for total, count in zip(totals[filled], counts[filled]):
        blocks.append([total, count, 1])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    levels = np.concatenate([np.full(int(width), total / count) for total, count, width in blocks])
    return np.interp(np.arange(len(counts)), filled, levels)


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    levels: np.ndarray | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos((stats - self.mean) / self.scale @ self.directions + self.phases)
        return np.hstack((waves * np.sqrt(2 / len(self.phases)), np.ones((len(stats), 1))))

    def bins(self, stats: np.ndarray) -> np.ndarray:
        """Bin of the raw ridge score; scores outside 0 to 1 fall in the end bins."""
        return np.clip(self.features(stats) @ self.weights * SCORE_BINS, 0, SCORE_BINS - 1).astype(int)

    def scores(self, stats: np.ndarray) -> np.ndarray:
        return self.levels[self.bins(stats)]


def fit_quality(labelled: DataFrame, features: int = FEATURES, ridge: float = RIDGE, seed: int = 7) -> QualityModel:
    """A model of ``label`` (0 or 1) from ``stats``; all rows with a label count.

    Without any labelled row every score is 0.5.
    """
    labelled = labelled.where(F.col("label").isin(0, 1))
    sums = _summed(labelled, 2 * STATISTICS + 1, lambda x, _: np.concatenate((x.sum(0), (x * x).sum(0), [len(x)])))
    n = max(1.0, sums[-1])
    mean = sums[:STATISTICS] / n
    scale = np.sqrt(np.maximum(sums[STATISTICS:-1] / n - mean**2, 1e-4))
    rng = np.random.default_rng(seed)
    model = QualityModel(
        mean, scale,
        directions=rng.normal(size=(STATISTICS, features)) / np.sqrt(STATISTICS),
        phases=rng.uniform(0, 2 * np.pi, features),
    )
    size = features + 1

    def equations(stats: np.ndarray, label: np.ndarray) -> np.ndarray:
        z = model.features(stats)
        return np.concatenate(((z.T @ z).ravel(), z.T @ label))

    normal = _summed(labelled, size * size + size, equations)
    gram = normal[: size * size].reshape(size, size) + ridge * n * np.eye(size)
    model.weights = np.linalg.solve(gram + 1e-9 * np.eye(size), normal[size * size:])

    def histogram(stats: np.ndarray, label: np.ndarray) -> np.ndarray:
        bins = model.bins(stats)
        return np.concatenate((np.bincount(bins, label, SCORE_BINS), np.bincount(bins, minlength=SCORE_BINS)))

    seen = _summed(labelled, 2 * SCORE_BINS, histogram)
    model.levels = pooled(seen[:SCORE_BINS], seen[SCORE_BINS:])
    return model


def score_quality(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``measured`` with ``score``, the probability that a text is good, and
    ``predicted``, 1 from a score of 0.3.  Texts without words are scored too."""

    @F.pandas_udf("double")
    def score(stats: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(stats)) if len(stats) else [], dtype=float)

    return (
        measured.withColumn("score", score("stats"))
        .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
        .drop("stats")
    )


def learned_quality(measured: DataFrame, labels: DataFrame) -> QualityModel:
    """A model of ``labels.quality``, learned from the four fifths of the
    documents not held out."""
    marks = labels.select(F.col("doc_id").alias("_id"), F.col("quality").alias("label"))
    known = measured.select("doc_id", "stats").where(id_bucket("doc_id", 5) > 0)
    # The fit reads these rows three times.
    return fit_quality(stored(known.join(marks, F.col("doc_id") == F.col("_id")).select("stats", "label"), "quality"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document; a fifth of them is held out of learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    measured = stored(with_statistics(docs).drop("text"), "statistics")
    scored = score_quality(measured, learned_quality(measured, read_table(spark, root, "labels")))
    return scored.select("doc_id", (id_bucket("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
