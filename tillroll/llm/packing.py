"""Pack tokenised documents into training sequences of fixed length.

Documents longer than a sequence are cut into full sequences and a rest.  What
is left to pack is known from the histogram of lengths alone, so the plan is
made over the histogram (shortest-pack-first): lengths are placed longest
first, each into the packs with the most room left, and only counts of equal packs are
updated.  Pieces then find their place by their rank among pieces of the same length.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.texts import (Chunk, chunks, distinct, frozen, lower_ascii, repeat_ranges, word_hashes,
                                word_spans)
from tillroll.sources.tables import read_table

SEQUENCE = 4096
#: Ends every document.
END_ID = 2
TOKENIZER = "word_bpe_49k.json"

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_SIGN = np.zeros(256, bool)  # ASCII punctuation but the apostrophe, which can belong to the letters after it
_SIGN[33:48] = _SIGN[58:65] = _SIGN[91:97] = _SIGN[123:127] = True
_SIGN[39] = False


class WordTokens:
    """Token ids of whole texts, put together from those of their words.

    The tokenizer drops white space and never joins what stands on both sides
    of it, nor letters with the signs beside them, and it ignores case.  So each
    distinct word is encoded once and its ids are kept, up to ``most`` words.
    """

    def __init__(self, tokenizer_json: str, most: int = 3_000_000):
        from tokenizers import Tokenizer
        self.tokenizer, self.most = Tokenizer.from_str(tokenizer_json), most
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.keys, self.starts, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint16 if len(self.ends_word) <= 1 << 16 else np.uint32), 0

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after another, and how many each has."""
        # Letters alone stay one word, so exactly one of their ids ends a word.
        plain = np.array([w.isalpha() and (w.isascii() or w.lower().isalpha() and is_normalized("NFC", w)) for w in words], bool)
        lengths, parts = np.zeros(len(words), np.int64), [None, None]
        letters = [w for w, p in zip(words, plain) if p]
        lines = [" ".join(letters[k:k + 1000]) for k in range(0, len(letters), 1000)]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)]
        parts[1] = np.concatenate([np.array(x, np.int64) for x in ids] or [np.zeros(0, np.int64)])
        lengths[plain] = np.diff(np.flatnonzero(self.ends_word[parts[1]]), prepend=-1)
        other = [e.ids for e in self.tokenizer.encode_batch_fast(
            [w for w, p in zip(words, plain) if not p], add_special_tokens=False)]
        parts[0] = np.array([i for x in other for i in x], np.int64)
        lengths[~plain] = [len(x) for x in other]
        out = np.zeros(int(lengths.sum()), np.int64)
        of_plain = np.repeat(plain, lengths)
        out[of_plain], out[~of_plain] = parts[1], parts[0]
        return out, lengths

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        if len(self.keys) + len(keys) > self.most:
            self._forget()
        ids, lengths = self._encode(words)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + len(ids)] = ids
        at = np.searchsorted(self.keys, keys)
        self.starts = np.insert(self.starts, at, self.used + np.cumsum(lengths) - lengths)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.keys = np.insert(self.keys, at, keys)
        self.used += len(ids)

    def of(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of the chunk, one after another, and how many each text has."""
        data, raw = chunk.data, chunk.data.tobytes()
        starts, ends, _ = word_spans(chunk)
        if b"<|" not in raw:  # else it may hold a special token, which is one word as it stands
            data = lower_ascii(data)
            inner = np.flatnonzero((_LETTER[data[:-1]] & _SIGN[data[1:]]) | (_SIGN[data[:-1]] & _LETTER[data[1:]])) + 1
            starts, ends = distinct(starts, inner), distinct(ends, inner)
        first = np.searchsorted(starts, chunk.offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(chunk.n, np.int64)
        keys, where, back = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        # If this chunk's words don't fit beside the known ones, start over with just them.
        if len(self.keys) + len(keys) > self.most:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        if not known.all():
            new = where[~known]
            self._learn(keys[~known], [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[new], ends[new])])
            at = np.searchsorted(self.keys, keys)
        lengths = self.lengths[at][back]
        ids = self.ids[repeat_ranges(self.starts[at][back], lengths)].astype(np.uint32)
        before = np.concatenate([[0], np.cumsum(lengths)])
        return ids, np.diff(before[first])


_TOKENS: dict[int, WordTokens] = {}


def word_tokens(tokenizer_json: str) -> WordTokens:
    """The tokenizer of this Python worker, which keeps its words from task to task."""
    key = hash(tokenizer_json)
    if key not in _TOKENS:
        _TOKENS.clear()
        _TOKENS[key] = WordTokens(tokenizer_json)
    return _TOKENS[key]


def pieces(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenise every document and cut it: doc_id, start, length, ids_crc32, doc_tokens for each piece."""
    with open(tokenizer, encoding="utf-8") as f:
        content = documents.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(content.value)
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                ids, n = tokens.of(chunk)
                at = np.cumsum(n) - n
                total = n + 1
                count = -(-total // SEQUENCE)
                text = np.repeat(np.arange(chunk.n), count)
                start = repeat_ranges(np.zeros(chunk.n, np.int64), count) * SEQUENCE
                length = np.minimum(total[text] - start, SEQUENCE)
                last = start + length == total[text]
                end = np.array([END_ID], np.uint32).tobytes()
                crc = [zlib.crc32(end, zlib.crc32(ids[a:b])) if z else zlib.crc32(ids[a:b]) for a, b, z in zip(
                    (at[text] + start).tolist(), (at[text] + start + length - last).tolist(), last.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(chunk.first + text)), *map(pa.array, (
                        start, length, np.array(crc, np.int64), total[text]))],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack_histogram(histogram: dict[int, int], size: int = SEQUENCE) -> tuple[np.ndarray, int]:
    """Place ``histogram[length]`` pieces of each length into packs of ``size``.

    Returns the number of packs and an array with a row for each placement:
    length, first rank, first sequence, offset.  Pieces of that length from this
    rank on go to sequences from this one on, one each, at this offset.
    """
    room: list[tuple[int, int, int]] = []  # (-room left, first sequence, sequences) of equal packs in a row
    placed, packs = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if room and -room[0][0] >= length:
                free, first, n = heapq.heappop(room)
                if n > left:
                    heapq.heappush(room, (free, first + left, n - left))
                    n = left
            else:
                free, first, n = -size, packs, left
                packs += n
            placed.append((length, rank, first, size + free))
            rank, left = rank + n, left - n
            if free + length:
                heapq.heappush(room, (free + length, first, n))
    return np.array(placed, np.int64).reshape(-1, 4), packs


def pack(cut: DataFrame) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces; ``cut`` must be a table that reads the same each time.

    The histogram has at most as many rows as a sequence has tokens, so the plan
    stays small whatever the number of documents.
    """
    spark = cut.sparkSession
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = cut.withColumn("salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(salts)).cast("int"))
    counts = salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r.n for r in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan, _ = pack_histogram(histogram)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    plan = spark.sparkContext.broadcast(plan)

    # Ranks are counted within salts, so that a frequent length is no single task's work.
    before = counts.select("length", "salt", F.coalesce(F.sum("n").over(
        Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "start")) - 1
    ranked = (salted.withColumn("within", within).join(before, ["length", "salt"])
              .withColumn("rank", F.col("before") + F.col("within")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = plan.value
        keys = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "rank"))
            row = table[np.searchsorted(keys, length << 48 | rank, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return ranked.select(*names, "rank").mapInArrow(
        place, ", ".join(f"{c} long" for c in [*names, "sequence_id", "offset"]))


def pack_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack every row of ``documents`` (a null text is empty); one row for each piece.

    ``tokenizer`` is a tokenizer file; by default the one of the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack(frozen(pieces(documents, path), "pieces"))


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents of the table."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
