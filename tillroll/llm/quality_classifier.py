"""Quality classifier: random-indexing word vectors, pooled for each document, and a small network.

A text is split where the kind of character changes (lower case, capitals,
digits, signs), so odd punctuation and shouting are words of their own.  Every
word has a fixed sparse random vector; its word vector adds those of the words
that stood beside it in the training sample.  A document is the mean of its word
vectors, with its length and how much it repeats itself.  A two-layer network
scores it, and one temperature, fitted on rows kept aside, makes the scores
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.samples import LONGEST, balanced_ids, is_held_out
from tillroll.llm.texts import chunks, prefix_sums, span_hashes
from tillroll.sources.tables import read_table

#: Training documents for each label.
SAMPLE = 3000
#: Scores from here on predict label 1.
THRESHOLD = 0.3
_WORD_BITS, _DIMENSIONS, _HIDDEN = 15, 32, 32

_KIND = np.full(256, 4, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[ord("a"):ord("z") + 1] = _KIND[128:] = 1
_KIND[ord("A"):ord("Z") + 1] = 2
_KIND[ord("0"):ord("9") + 1] = 3


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers (hashes of runs of one kind) and the number of words in each text."""
    kind = _KIND[data]
    border = np.ones(len(data) + 1, bool)
    border[1:-1] = kind[1:] != kind[:-1]
    border[offsets] = True
    at = np.flatnonzero(border)
    starts, ends = at[:-1], at[1:]
    worded = kind[starts] != 0
    starts, ends = starts[worded], ends[worded]
    hashes = span_hashes(prefix_sums(data), starts, ends) >> np.uint64(64 - _WORD_BITS)
    return hashes.astype(np.int64), np.diff(np.searchsorted(starts, offsets))


class Classifier:
    """Word vectors and network; ``fit`` learns both from an Arrow string column and 0/1 labels."""

    def __init__(self, seed: int = 11):
        self.random = np.random.default_rng(seed)
        shape = 1 << _WORD_BITS, _DIMENSIONS
        self.vectors = self.random.choice(np.array([-1, 0, 0, 1], np.float32), shape)

    def _pooled(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros((len(texts), _DIMENSIONS + 2), np.float32)
        for part in chunks(texts, 1 << 20):
            words, n = _words(part.data, part.offsets)
            full, rows = np.flatnonzero(n), out[part.first:part.first + part.n]
            if len(full):
                first = (np.cumsum(n) - n)[full]
                rows[full, :-2] = np.add.reduceat(self.vectors[words], first, axis=0) / n[full, None]
            rows[:, -2] = np.log1p(n)
            rows[:, -1] = np.log1p((rows[:, :-2] ** 2).sum(1))  # long if few words make up the text
        return out

    def _learn_vectors(self, texts: pa.Array) -> None:
        index, size = self.vectors.copy(), 1 << _WORD_BITS
        context = np.zeros_like(index)
        for part in chunks(texts, 1 << 20):
            words, _ = _words(part.data, part.offsets)
            for a, b in ((words[1:], words[:-1]), (words[:-1], words[1:])):
                for d in range(_DIMENSIONS):
                    context[:, d] += np.bincount(a, index[b, d], size)
        self.vectors = index + context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-6)

    def _logits(self, x: np.ndarray) -> np.ndarray:
        hidden = np.maximum((x - self.mean) / self.scale @ self.w1 + self.b1, 0)
        return hidden @ self.w2 + self.b2

    def fit(self, texts: pa.Array, labels: np.ndarray, epochs: int = 60) -> Classifier:
        self._learn_vectors(texts)
        x, y = self._pooled(texts), labels.astype(np.float32)
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-3
        n = x.shape[1]
        self.w1 = self.random.normal(0, (2 / n) ** 0.5, (n, _HIDDEN)).astype(np.float32)
        self.w2 = self.random.normal(0, (1 / _HIDDEN) ** 0.5, _HIDDEN).astype(np.float32)
        self.b1, self.b2 = np.zeros(_HIDDEN, np.float32), np.zeros(1, np.float32)
        order = self.random.permutation(len(x))
        aside, order = order[:len(x) // 5], order[len(x) // 5:]
        moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (self.w1, self.b1, self.w2, self.b2)]
        step = 0
        for _ in range(epochs):
            self.random.shuffle(order)
            for rows in np.array_split(order, max(1, len(order) // 64)):
                step += 1
                z = (x[rows] - self.mean) / self.scale
                hidden = np.maximum(z @ self.w1 + self.b1, 0)
                error = (_probability(hidden @ self.w2 + self.b2) - y[rows]) / max(1, len(rows))
                back = error[:, None] * self.w2 * (hidden > 0)
                grads = z.T @ back + 1e-4 * self.w1, back.sum(0), hidden.T @ error, error.sum(keepdims=True)
                for p, g, (m, v) in zip((self.w1, self.b1, self.w2, self.b2), grads, moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= 2e-3 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        logits, truth = self._logits(x[aside]), y[aside]
        losses = {t: np.mean(np.logaddexp(0, np.where(truth > 0, -logits, logits) / t)) for t in 2.0 ** np.arange(-2, 5, 0.25)}
        self.temperature = min(losses, key=losses.get) if len(aside) else 1.0
        return self

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _probability(self._logits(self._pooled(texts)) / self.temperature).astype(np.float64)


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE) -> Classifier | None:
    """Learn from up to ``per_label`` documents for each value of ``quality``; None without both of them."""
    known = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("label"))
    chosen = balanced_ids(known, per_label)  # its limit bounds what is broadcast
    sample = (documents.select("doc_id", "text").filter(F.coalesce(F.octet_length("text"), F.lit(0)) <= LONGEST)
              .join(F.broadcast(chosen), "doc_id").select("label", "text").toArrow())
    truth = np.array(sample["label"].to_pylist())
    return Classifier().fit(sample["text"].combine_chunks(), truth) if len(set(truth)) == 2 else None


def score_quality(documents: DataFrame, classifier: Classifier | None) -> DataFrame:
    """doc_id, score and predicted (1 from the threshold on) for every row, from its text alone.

    Without a classifier, every score is 0.5.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            s = classifier.scores(batch.column(1)) if classifier else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(s)], ["doc_id", "score"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(score, "doc_id long, score double").withColumn(
        "predicted", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0))


def quality_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, having learned from the labels of four in five."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    classifier = fit(documents, labels.filter(~is_held_out(F.col("doc_id"))))
    return score_quality(documents, classifier).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
