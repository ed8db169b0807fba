"""Quality scores learned from preference pairs (Bradley-Terry model).

The chance that one document is preferred to another is the logistic function
of the difference of their scores, and a score is a weighted sum of features
of the text. Pairs of a good and a bad labelled document teach the weights:
the logistic loss on feature differences is minimised by Newton steps. The
share of bad documents among the labels then picks the score quantile below
which a document counts as bad.

Features are the shares of byte values, and how much of a text is words that
repeat the word before, lines that occur before, and distinct words. They are
made for whole texts in array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.llm.text_arrays import SPACE, span_hashes, text_slices, word_spans

# Labelled documents and preference pairs that the weights are learned from, at most.
SAMPLE_ROWS = 20_000
PAIRS = 60_000
RIDGE = 1e-3
NEWTON_STEPS = 12
# A document is predicted good from this score on.
GOOD_SCORE = 0.3
FOLDS = 5

BYTE_GROUPS = 129  # each ASCII value, and all bytes beyond
N_FEATURES = BYTE_GROUPS + 5
NOT_NEWLINE = np.arange(256) != ord("\n")


def _repeats(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For every text, how many of its hashes occur earlier in it."""
    return np.array([b - a - len(np.unique(hashes[a:b])) for a, b in zip(first[:-1], first[1:])])


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Feature rows of consecutive slices of texts; NULL counts as empty."""
    for _, data, offsets in text_slices(texts):
        n, sizes = len(offsets) - 1, np.diff(offsets)
        text = np.repeat(np.arange(n), sizes)
        shares = np.bincount(text * BYTE_GROUPS + np.minimum(data, BYTE_GROUPS - 1), minlength=n * BYTE_GROUPS)
        shares = np.sqrt(shares.reshape(n, BYTE_GROUPS) / np.maximum(sizes, 1)[:, None])
        starts, ends, first = word_spans(data, offsets, ~SPACE)
        words, count = span_hashes(data, starts, ends), np.maximum(np.diff(first), 1)
        same = np.zeros(len(words) + 1, np.int64)
        same[2:] = np.cumsum(words[1:] == words[:-1]) if len(words) > 1 else 0
        echoes = same[first[1:]] - same[np.minimum(first[:-1] + 1, first[1:])]
        line_starts, line_ends, first_line = word_spans(data, offsets, NOT_NEWLINE)
        lines = span_hashes(data, line_starts, line_ends)
        yield np.column_stack([
            shares, echoes / count, _repeats(words, first) / count,
            _repeats(lines, first_line) / np.maximum(np.diff(first_line), 1),
            np.log1p(np.diff(first)) / 10, np.minimum(sizes / count, 30) / 30])


@dataclass(frozen=True)
class PreferenceModel:
    """Weights, and the raw score that counts as the limit of good."""

    weights: np.ndarray
    limit: float
    spread: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Score from 0 to 1; ``GOOD_SCORE`` at the limit."""
        raw = (features @ self.weights - self.limit) / self.spread + np.log(GOOD_SCORE / (1 - GOOD_SCORE))
        return 1 / (1 + np.exp(-np.clip(raw, -500, 500)))


def fit_preferences(features: np.ndarray, good: np.ndarray) -> PreferenceModel:
    """Learn from a feature table and its labels. Without both kinds of label
    there are no pairs, and every document gets the same score of a half or more."""
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(better) or not len(worse):
        return PreferenceModel(np.zeros(features.shape[1]), -2.0, 1.0)
    random = np.random.default_rng(5)
    pairs = min(PAIRS, len(better) * len(worse))
    gap = features[random.choice(better, pairs)] - features[random.choice(worse, pairs)]
    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        miss = 1 / (1 + np.exp(np.clip(gap @ weights, -500, 500)))
        slope = gap.T @ miss / pairs - RIDGE * weights
        curve = (gap * (miss * (1 - miss))[:, None]).T @ gap / pairs + RIDGE * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    raw = np.sort(features @ weights)
    cut = min(len(worse), len(raw) - 1)
    return PreferenceModel(weights, float(raw[cut - 1] + raw[cut]) / 2, max(float(np.std(raw)), 1e-9) / 3)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: one id in five, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame) -> PreferenceModel:
    """Fit on at most ``SAMPLE_ROWS`` rows of ``labels`` (``doc_id``,
    ``quality``) outside the held-out fold, chosen by a hash of the id."""
    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        rows = [row for table in text_features(texts) for row in table]
        return pa.array(rows, pa.list_(pa.float64()))

    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
                    .groupBy("doc_id").agg(F.min("quality").alias("quality"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                .select("doc_id", "quality", features("text").alias("features")).toArrow().sort_by("doc_id"))
    table = np.array(rows["features"].to_pylist(), float).reshape(-1, N_FEATURES)
    return fit_preferences(table, rows["quality"].to_numpy() == 1)


def quality_score(text: Column, model: PreferenceModel) -> Column:
    """Score of a text column, from 0 (bad) to 1 (good)."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *map(model.score, text_features(texts))]))
    return score(text)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and predicted label of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
                .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int")))
