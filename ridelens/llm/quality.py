"""Text quality on a graded scale, by ordinal regression.

One weight per text feature, shared by all grades, gives a document's
position; ordered thresholds cut that line into grades:
P(grade <= k) = logistic(threshold_k - position).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.common import trigram_buckets

BITS = 14
#: After the trigram buckets: the share of words that repeat the word before, in tenths.
WIDTH = (1 << BITS) + 11


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and values of a text: the shares of its character trigrams, case
    and punctuation kept, and how much it stutters."""
    grams, counts = np.unique(trigram_buckets(text or "", BITS), return_counts=True)
    words = (text or "").split()
    repeats = sum(map(str.__eq__, words, words[1:])) / max(len(words) - 1, 1)
    return np.append(grams, (1 << BITS) + int(10 * repeats)), np.append(counts / counts.sum(), 0.1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


@dataclass
class QualityModel:
    """Grades in rising order, feature weights, and one threshold between each
    two neighbouring grades."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, position: np.ndarray) -> np.ndarray:
        """P(grade >= k) for each grade but the lowest, one row per position."""
        return _sigmoid(position[:, None] - self.thresholds)

    def position(self, text: str | None) -> float:
        at, values = text_features(text)
        return float(self.weights[at] @ values)


def fit_quality(docs: DataFrame, ratings: DataFrame, max_rated: int = 8_000, steps: int = 300) -> QualityModel:
    """Learn from `ratings` (doc_id, grade) of `docs` (doc_id, text).

    At most `max_rated` rated documents, chosen by a hash of the id, are
    learned from; their features are gathered in the session, some 10 KB each.
    Several ratings of a document count as their highest; rows without an id or
    grade are skipped. Ratings with fewer than two grades leave nothing to tell
    apart, and every document gets the one grade, or 0.
    """
    chosen = ratings.select("doc_id", "grade").dropna().groupBy("doc_id").agg(F.max("grade").cast("double").alias("grade"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rated)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "grade")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "grade": batch["grade"],
                "at": pa.array([x[0] for x in found], pa.list_(pa.int32())),
                "value": pa.array([x[1] for x in found], pa.list_(pa.float32())),
            })

    table = rows.mapInArrow(features, "grade double, at array<int>, value array<float>").toArrow()
    grades, y = np.unique(table["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades if len(grades) else np.zeros(1), np.zeros(WIDTH), np.zeros(0))
    lists = table["at"].combine_chunks()
    at, value = lists.flatten().to_numpy(), table["value"].combine_chunks().flatten().to_numpy()
    doc = np.repeat(np.arange(len(y)), np.diff(lists.offsets.to_numpy()))
    # Weights per spread of their feature, so that rare features can speak up.
    spread = np.sqrt(np.bincount(at, value**2, WIDTH) / len(y)) + 1e-4
    value = value / spread[at]

    n = len(grades) - 1
    above = np.array([(y > k).mean() for k in range(n)])
    start = np.log((1 - above) / above)
    # The first threshold, then the logs of the steps between them, keep them in order.
    params = np.concatenate([np.zeros(WIDTH), start[:1], np.log(np.maximum(np.diff(start), 0.05))])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        w, gaps = params[:WIDTH], np.exp(params[WIDTH + 1 :])
        cuts = params[WIDTH] + np.concatenate([[0.0], np.cumsum(gaps)])
        position = np.bincount(doc, w[at] * value, len(y))
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        upper, lower = _sigmoid(edges[y + 1] - position), _sigmoid(edges[y] - position)
        p = np.maximum(upper - lower, 1e-12)
        pull = (1 - upper - lower) / len(y)  # of the loss, by position
        by_cut = np.array([
            ((y == k + 1) * lower * (1 - lower) / p - (y == k) * upper * (1 - upper) / p).sum() for k in range(n)
        ]) / len(y)
        slope = np.concatenate([
            np.bincount(at, pull[doc] * value, WIDTH) + 1e-4 * w, [by_cut.sum()], by_cut[::-1].cumsum()[::-1][1:] * gaps,
        ])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        params = params - 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    cuts = params[WIDTH] + np.concatenate([[0.0], np.cumsum(np.exp(params[WIDTH + 1 :]))])
    return QualityModel(grades, (params[:WIDTH] / spread).astype(np.float32), cuts)


def grade_documents(docs: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """`docs` with expected_grade, tail (the probability of grade `least` or
    better) and keep (that it is likelier than not), from the whole `text`.
    A NULL text is graded as an empty one. Columns of these names are replaced."""
    first = int(np.searchsorted(model.grades, least))

    @F.pandas_udf("expected double, tail double")
    def grade(texts: pd.Series) -> pd.DataFrame:
        tails = model.tails(np.array([model.position(text) for text in texts]))
        expected = model.grades[0] + tails @ np.diff(model.grades)
        sure = np.full(len(texts), float(first < len(model.grades)))
        return pd.DataFrame({"expected": expected, "tail": tails[:, first - 1] if 0 < first <= tails.shape[1] else sure})

    return (
        docs.withColumn("_grade", grade("text"))
        .withColumns({"expected_grade": F.col("_grade.expected"), "tail": F.col("_grade.tail"), "keep": F.col("_grade.tail") >= 0.5})
        .drop("_grade")
    )


def document_quality(docs: DataFrame, ratings: DataFrame, least: float) -> DataFrame:
    """Grade every document of `docs` with a model learned from `ratings`."""
    docs = docs.select("doc_id", "text")
    return grade_documents(docs, fit_quality(docs, ratings), least).drop("text")
