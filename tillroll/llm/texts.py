"""Helpers that the corpus operators share: frozen tables, let-bindings, texts as byte arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import scratch_path

#: White space between words: space and the control characters 9 to 13.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[ \t-\r]+"

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_BYTES = 1 << 21


def frozen(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and return it as read back.

    Later steps read the files, so a lost executor costs a re-read and not the
    work that led to them.  The shuffle files of that work are removed once it
    is written.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    before = spark.conf.get(_REMOVE_SHUFFLES)
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


class Chunk(NamedTuple):
    """Some consecutive texts: ``data`` holds their bytes, text i from offsets[i] to offsets[i+1]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n(self) -> int:
        return len(self.offsets) - 1


def chunks(column: pa.Array, limit: int = _CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut an Arrow string column into chunks of about ``limit`` bytes; null counts as empty.

    A text is never cut, so a single longer one makes a chunk of its own.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield Chunk(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


class _Powers:
    """Powers of the hash base and their inverses modulo 2^64, grown as needed."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, _CHUNK_BYTES + 1)
            inverse = np.uint64(pow(int(_HASH_BASE), -1, 1 << 64))
            cls.up, cls.down = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, b)]), dtype=np.uint64)
                                for b in (_HASH_BASE, inverse))
        return cls.up[:n], cls.down[:n]


_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums from which :func:`span_hashes` reads the hash of any span."""
    up, _ = _Powers.to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans; equal bytes have equal hashes wherever they stand."""
    _, down = _Powers.to(len(sums))
    return mixed((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of words of any length.

    Long words with a regular pattern can be made up whose sums are equal, so
    those above 64 bytes are digested one by one.
    """
    hashes = span_hashes(prefix_sums(data), starts, ends)
    long = np.flatnonzero(ends - starts > 64)
    if len(long):
        hashes[long] = [int.from_bytes(blake2b(data[a:b].tobytes(), digest_size=8).digest(), "little")
                        for a, b in zip(starts[long].tolist(), ends[long].tolist())]
    return hashes


def distinct(*arrays: np.ndarray) -> np.ndarray:
    """The distinct values of all arrays in order, by a plain sort (faster here than a hash table)."""
    x = np.sort(np.concatenate(arrays))
    return x[np.append(True, x[1:] != x[:-1])] if len(x) else x


_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[[ord(c) for c in BLANKS]] = True


def word_spans(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word (n + 1 values)."""
    word = np.zeros(len(chunk.data) + 2, np.int8)
    word[1:-1] = ~_IS_BLANK[chunk.data]
    starts = np.flatnonzero((word[1:-1] == 1) & (word[:-2] == 0))
    ends = np.flatnonzero((word[1:-1] == 1) & (word[2:] == 0)) + 1
    # A word that runs over the border of two texts is two words.
    borders = distinct(chunk.offsets[1:-1])
    borders = borders[(borders > 0) & (borders < len(chunk.data))]
    cut = borders[(word[borders] == 1) & (word[borders + 1] == 1)]
    if len(cut):
        starts, ends = np.sort(np.append(starts, cut)), np.sort(np.append(ends, cut))
    return starts, ends, np.searchsorted(starts, chunk.offsets)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A to Z in lower case; every other byte as it is."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def repeat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all ranges starts[i] .. starts[i] + lengths[i], one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
