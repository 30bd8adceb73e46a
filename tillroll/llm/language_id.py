"""Language identification by prediction by partial matching.

For each language, a tree of byte contexts up to three bytes deep is learned
from a sample and then frozen.  A text's code length under a tree is exact: each
byte is coded in the longest known context that has seen it, after an escape from every longer
known one (method C: with N bytes of D kinds seen in a context, a byte seen c
times costs log2((N + D) / c) bits, an escape log2((N + D) / D)).  The language
with the shortest code wins.

With frozen statistics, the cost of a byte depends only on itself and the three
bytes before it, so costs are looked up by four-byte groups in a cache.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.samples import LONGEST, balanced_ids, is_held_out
from tillroll.llm.texts import chunks, distinct
from tillroll.sources.tables import read_table

ORDER = 3
#: Training documents for each language.
SAMPLE = 500
UNKNOWN = "und"
_SLOTS = 21


def _groups(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte, itself in the low byte and the three before it above; zeros before a text begins."""
    out = data.astype(np.uint32)
    starts = offsets[:-1][np.diff(offsets) > 0]
    for back in range(1, ORDER + 1):
        before = np.zeros(len(data), np.uint32)
        before[back:] = data[:-back] if back < len(data) else 0
        for k in range(back):
            at = starts + k
            before[at[at < len(data)]] = 0  # a shorter text's excess is the next one's start, which is cleared as well
        out |= before << np.uint32(8 * back)
    return out


class ContextTrees:
    """Frozen context trees of all languages, as sorted arrays with a column for each language."""

    def __init__(self, texts: dict[str, pa.Array]):
        self.languages = sorted(texts)
        n = len(self.languages)
        grams = {name: np.concatenate([_groups(c.data, c.offsets) for c in chunks(column)] or [np.zeros(0, np.uint32)])
                 for name, column in texts.items()}
        self.levels = []
        for order in range(ORDER + 1):
            mask = np.uint32((1 << 8 * (order + 1)) - 1)
            seen = [np.unique(grams[name] & mask, return_counts=True) for name in self.languages]
            codes = distinct(*(s[0] for s in seen))
            counts = np.zeros((len(codes) + 1, n))  # the last row: never seen
            for k, (code, count) in enumerate(seen):
                counts[np.searchsorted(codes, code), k] = count
            contexts, first = np.unique(codes >> np.uint32(8), return_index=True)
            rows = counts[:-1]
            total, kinds = (np.vstack([np.add.reduceat(x, first), np.zeros(n)]) if len(first) else np.zeros((1, n))
                            for x in (rows, (rows > 0).astype(float)))
            self.levels.append((mask, codes, counts, contexts, total, kinds))

    def costs(self, groups: np.ndarray) -> np.ndarray:
        """Bits for the last byte of each group under each language."""
        bits = np.zeros((len(groups), len(self.languages)))
        coded = np.zeros(bits.shape, bool)
        for mask, codes, counts, contexts, total, kinds in reversed(self.levels):
            c = counts[_find(codes, groups & mask)]
            at = _find(contexts, (groups & mask) >> np.uint32(8))
            n, d = total[at], kinds[at]
            known = ~coded & (n > 0)
            bits += np.where(known, np.log2(np.maximum(n + d, 1) / np.where(c > 0, c, np.maximum(d, 1))), 0)
            coded |= known & (c > 0)
        return bits + 8.0 * ~coded


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Indexes of the wanted keys; those that aren't there get the index after the last."""
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return np.where(keys[at] == wanted, at, len(keys)) if len(keys) else at


class CodeLengths:
    """Code lengths of whole texts, with the costs of recent four-byte groups at hand."""

    def __init__(self, trees: ContextTrees):
        self.trees = trees
        self.keys = np.full(1 << _SLOTS, 0, np.uint32)
        self.bits = np.zeros((1 << _SLOTS, len(trees.languages)), np.float32)
        self.bits[:] = trees.costs(np.zeros(1, np.uint32))

    def of(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        groups = _groups(data, offsets)
        slots = (groups * np.uint32(0x9E3779B1)) >> np.uint32(32 - _SLOTS)
        missed = np.flatnonzero(self.keys[slots] != groups)
        if len(missed):
            new, back = np.unique(groups[missed], return_inverse=True)
            costs = self.trees.costs(new)
            places = (new * np.uint32(0x9E3779B1)) >> np.uint32(32 - _SLOTS)
            self.keys[places], self.bits[places] = new, costs
        bits = self.bits[slots]
        if len(missed):
            bits[missed] = costs[back]
            clashed = np.flatnonzero(self.keys[slots] != groups)  # pushed out just now by another group
            if len(clashed):
                bits[clashed] = self.trees.costs(groups[clashed])
        out = np.zeros((len(offsets) - 1, bits.shape[1]))
        full = np.flatnonzero(np.diff(offsets))
        if len(full):
            out[full] = np.add.reduceat(bits, offsets[full], axis=0, dtype=np.float64)
        return out


def fit(documents: DataFrame, per_language: int = SAMPLE) -> ContextTrees | None:
    """Learn a tree for each ``lang`` from up to ``per_language`` documents; None if there are none to learn from."""
    known = documents.filter(F.col("text").isNotNull() & F.col("lang").isNotNull() & (F.octet_length("text") <= LONGEST))
    ids = balanced_ids(known.select("doc_id", F.col("lang").alias("label"), "text"), per_language)
    sample = ids.select("label", "text").toArrow()
    labels = np.array(sample["label"].to_pylist(), dtype=object)
    texts = sample["text"].combine_chunks()
    if not len(labels):
        return None
    return ContextTrees({name: texts.filter(pa.array(labels == name)) for name in sorted(set(labels))})


def identify(documents: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """doc_id, lang_pred and score for every row of ``documents``, from its text alone.

    The score is the probability of the language if all are equally likely
    beforehand.  Texts that are null or have no letter are ``und`` with score 0;
    so is everything if nothing was learned.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = CodeLengths(trees) if trees else None
        names = np.array([*(trees.languages if trees else []), UNKNOWN], dtype=object)
        for batch in batches:
            worded = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            best, sure = np.full(len(worded), len(names) - 1), np.zeros(len(worded))
            for part in chunks(batch.column(1)) if trees else ():
                bits = lengths.of(part.data, part.offsets)
                rows = slice(part.first, part.first + part.n)
                best[rows] = bits.argmin(1)
                sure[rows] = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            best[~worded], sure[~worded] = len(names) - 1, 0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[best], pa.string()), pa.array(sure)],
                                             ["doc_id", "lang_pred", "score"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"),
                            F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("worded"))
    return rows.mapInArrow(score, "doc_id long, lang_pred string, score double")


def language_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document, having learned from four in five."""
    documents = read_table(spark, tables_dir, "documents")
    trees = fit(documents.filter(~is_held_out(F.col("doc_id"))))
    return identify(documents, trees).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
