"""Fill-in-the-middle training texts, cut from compressed texts that can be entered anywhere.

A text is stored as independent zstandard frames, each with the units and
characters before it.  To cut a text at some unit, only the frame that holds
the unit is decompressed; all others move to the output as they are.  Frames
that follow one another are a valid zstandard file, so the output is its frames
joined, and its digest comes from reading them in order.

A unit is a run of the letters A to Z and a to z, or any other character.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import chunks
from tillroll.sources.tables import read_table

#: Marks before the first part, the last part and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

#: Bytes of text in a frame, but for a few that complete its last character.
FRAME = 1 << 16
_LEVEL = 1

_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(65, 91), *range(97, 123)]] = True


class Frame(NamedTuple):
    """``data`` decompresses to a part of the text; ``units`` start and ``chars`` lie in the frames before it."""

    units: int
    chars: int
    data: bytes


def _unit_starts(data: np.ndarray, after_letter: bool) -> np.ndarray:
    """Where in the UTF-8 bytes a unit starts; ``after_letter`` tells that a letter comes before them."""
    letter = _IS_LETTER[data]
    inside = np.append(after_letter, letter[:-1])
    return np.flatnonzero(((data & 0xC0) != 0x80) & ~(letter & inside))


class FramedText:
    """A text held as compressed frames."""

    def __init__(self, frames: list[Frame], n_units: int, n_chars: int):
        self.frames, self.n_units, self.n_chars = frames, n_units, n_chars

    @classmethod
    def of(cls, data: bytes, size: int = FRAME) -> FramedText:
        """Compress UTF-8 text in frames of about ``size`` bytes."""
        frames, units, chars, at, after_letter = [], 0, 0, 0, False
        packer = zstandard.ZstdCompressor(level=_LEVEL)
        while at < len(data):
            to = at + size
            while to < len(data) and data[to] & 0xC0 == 0x80:
                to += 1
            part = np.frombuffer(data[at:to], np.uint8)
            frames.append(Frame(units, chars, packer.compress(part)))
            units += len(_unit_starts(part, after_letter))
            chars += int(np.count_nonzero((part & 0xC0) != 0x80))
            after_letter, at = bool(_IS_LETTER[part[-1]]), to
        return cls(frames, units, chars)

    def cut(self, unit: int) -> tuple[int, int, int]:
        """The place before unit number ``unit``: its frame, the byte in that frame, and the characters before it."""
        if unit >= self.n_units:
            return len(self.frames), 0, self.n_chars
        i = int(np.searchsorted([f.units for f in self.frames], unit, "right")) - 1
        part = np.frombuffer(zstandard.decompress(self.frames[i].data), np.uint8)
        after_letter = i > 0 and bool(_IS_LETTER[zstandard.decompress(self.frames[i - 1].data)[-1]])
        byte = int(_unit_starts(part, after_letter)[unit - self.frames[i].units])
        return i, byte, self.frames[i].chars + int(np.count_nonzero((part[:byte] & 0xC0) != 0x80))

    def between(self, start: tuple[int, int, int], end: tuple[int, int, int]) -> list[bytes]:
        """The frames of the text from one cut to another; only frames with a cut in them are compressed anew."""
        (a, low, _), (b, high, _) = start, end
        if (a, low) >= (b, high):
            return []
        if a == b:
            return [zstandard.compress(zstandard.decompress(self.frames[a].data)[low:high], _LEVEL)]
        found = [zstandard.compress(zstandard.decompress(self.frames[a].data)[low:], _LEVEL) if low else self.frames[a].data]
        found += [f.data for f in self.frames[a + 1:b]]
        if high:
            found.append(zstandard.compress(zstandard.decompress(self.frames[b].data)[:high], _LEVEL))
        return found


def read_frames(data: bytes) -> Iterator[bytes]:
    """The text of joined frames, piece by piece."""
    reader = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True)
    while piece := reader.read(1 << 20):
        yield piece


def restored(output: bytes, form: str) -> bytes:
    """The text from which :func:`fill_in_middle` made ``output`` (joined frames) in this form."""
    text = b"".join(read_frames(output))
    if form == "plain":
        return text
    if form == "psm":
        prefix, rest = text.removeprefix(PREFIX).split(SUFFIX)
        suffix, middle = rest.split(MIDDLE)
    else:
        suffix, rest = text.removeprefix(SUFFIX).split(PREFIX)
        prefix, middle = rest.split(MIDDLE)
    return prefix + middle + suffix


def _draws(doc_id: int | None, seed: int) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def fill_in_middle(documents: DataFrame, percent: int = 90, suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    """One row per row of ``documents``: doc_id, n_units, form, prefix_chars, middle_chars and ``output``.

    ``percent`` of the documents are cut at two units drawn from a hash of ``seed``
    and doc_id, and their middle moves to the end.  ``form`` is ``psm`` when the
    output gives prefix, suffix and middle, ``spm`` when the suffix comes first, which is so for
    ``suffix_first_percent`` of them, and ``plain`` when the text is left as it is: always
    if it is null, empty or already holds one of the marks.  ``output`` is zstandard
    data.  Lengths are in characters, and null for plain texts.  Equal rows give equal rows;
    those without a doc_id are all cut by the same draw.
    """
    marks = {m: zstandard.compress(m, _LEVEL) for m in (PREFIX, SUFFIX, MIDDLE)}

    def transform(doc_id: int | None, data: bytes) -> tuple[int, str, int | None, int | None, bytes]:
        text = FramedText.of(data)
        one, two, cut, order = _draws(doc_id, seed)
        if not data or any(m in data for m in marks) or cut % 100 >= percent:
            return text.n_units, "plain", None, None, b"".join(f.data for f in text.frames)
        low, high = (text.cut(u) for u in sorted((one % (text.n_units + 1), two % (text.n_units + 1))))
        prefix, middle, suffix = (text.between(*c) for c in (((0, 0, 0), low), (low, high), (high, text.cut(text.n_units))))
        spm = order % 100 < suffix_first_percent
        parts = ([marks[SUFFIX], *suffix, marks[PREFIX], *prefix] if spm else [marks[PREFIX], *prefix, marks[SUFFIX], *suffix])
        return text.n_units, "spm" if spm else "psm", low[2], high[2] - low[2], b"".join([*parts, marks[MIDDLE], *middle])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                ids = batch.column(0).slice(chunk.first, chunk.n)
                rows = [transform(i, chunk.data[a:b].tobytes())
                        for i, a, b in zip(ids.to_pylist(), chunk.offsets[:-1].tolist(), chunk.offsets[1:].tolist())]
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, zip(*rows), kinds)], names)

    names = ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"]
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        read, "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output binary")


def with_digests(transformed: DataFrame) -> DataFrame:
    """Replace ``output`` by the SHA-256 digests of its text and of the text restored from it."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests: tuple[list[str], list[str]] = [], []
            for form, output in zip(batch.column("form").to_pylist(), batch.column("output")):
                data, digest = output.as_py(), hashlib.sha256()
                for piece in read_frames(data):
                    digest.update(piece)
                digests[0].append(digest.hexdigest())
                digests[1].append(hashlib.sha256(restored(data, form)).hexdigest())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, digests)],
                                             [*batch.schema.names[:-1], "output_sha256", "restored_sha256"])

    return transformed.mapInArrow(read, "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, "
                                  "output_sha256 string, restored_sha256 string")


def fill_in_middle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-in-the-middle forms of all documents, with digests of the output and of the text restored from it."""
    return with_digests(fill_in_middle(read_table(spark, tables_dir, "documents"))).withColumnRenamed("n_units", "n")
