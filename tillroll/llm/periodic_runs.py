"""Periodic runs of words: stretches in which a phrase follows itself again and again.

A run repeats its first ``period`` words at least four times and has six words
or more.  Runs are found without suffix arrays:

1. A run of period q covers four neighbours of the grid 0, q, 2q, ... at least,
   and they hold the same word.  Over all periods the grids have n log n points.
2. The sequence is compressed into a run-length grammar: blocks of one symbol
   become a symbol, then chosen pairs do, in turns, until one symbol is left.
   Equal stretches are compressed alike but for their ends.
3. The grammar tells how far two places agree by climbing over whole symbols,
   so a few steps extend a grid candidate exactly, to both sides.

Only texts with a candidate are compressed.  Words are compared as they are, not by hash.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import chunks, mixed

#: A run has at least so many words, and repeats its period so many times.
LEAST_WORDS = 6
LEAST_REPEATS = 4

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Grammar:
    """A run-length grammar of a sequence whose last symbol occurs nowhere else in it."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, bool]] = []
        names = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
        blocks = True
        while len(names) > 1:
            starts = np.ones(len(names), bool)
            if blocks:
                starts[1:] = names[1:] != names[:-1]
            else:
                side = mixed(names.astype(np.uint64) + np.uint64(len(self.levels) << 40)) & np.uint64(1) == 1
                pairs = side[:-1] & ~side[1:], side[1:] & ~side[:-1]
                starts[1:] = ~max(pairs, key=np.count_nonzero)
            first = np.flatnonzero(starts)
            lengths = np.diff(first, append=len(names))
            self.levels.append((names, np.append(first, len(names)), np.cumsum(starts) - 1, blocks))
            second = lengths if blocks else np.where(lengths > 1, names[np.minimum(first + 1, len(names) - 1)] + 1, 0)
            names = np.unique(names[first] * (len(symbols) + 2) + second, return_inverse=True)[1].astype(np.int64)
            blocks = not blocks

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from places ``a`` on equal those from ``b`` on; a[i] differs from b[i]."""
        x, y = a.copy(), b.copy()
        height = np.full(len(x), -1)
        climbing = np.arange(len(x))
        for level, (_, first, above, _) in enumerate(self.levels):
            inside = climbing[(first[above[x[climbing]]] != x[climbing]) | (first[above[y[climbing]]] != y[climbing])]
            height[inside[self._pass(level, x, y, inside)]] = level
            climbing = climbing[height[climbing] < 0]
            x[climbing], y[climbing] = above[x[climbing]], above[y[climbing]]
        for level in range(len(self.levels) - 2, -1, -1):
            down = np.flatnonzero(height > level)
            first = self.levels[level][1]
            x[down], y[down] = first[x[down]], first[y[down]]
            self._pass(level, x, y, down)
        return x - a

    def _pass(self, level: int, x: np.ndarray, y: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Step over the symbols that both places share up to the border above; true where they then differ."""
        names, first, above, blocks = self.levels[level]
        equal = names[x[at]] == names[y[at]]
        same = at[equal]
        ends = first[above[x[same]] + 1] - x[same], first[above[y[same]] + 1] - y[same]
        step = np.minimum(*ends) if blocks else 1
        x[same] += step
        y[same] += step
        differ = ~equal
        if blocks:
            differ[equal] = ends[0] != ends[1]
        return differ


def _candidates(words: np.ndarray, text: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods where four neighbours of a period's grid hold one word of one text."""
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for q in range(1, longest // LEAST_REPEATS + 1):
        grid = words[::q]
        equal = grid[1:] == grid[:-1]
        found = np.flatnonzero(equal[:-2] & equal[1:-1] & equal[2:]) * q
        if len(found):
            found = found[text[found] == text[found + 3 * q]]
            places.append(found)
            periods.append(np.full(len(found), q))
    return np.concatenate(places), np.concatenate(periods)


def find_runs(texts: list[list[int]]) -> list[list[tuple[int, int, int]]]:
    """The runs (start, length, period) of each text, given as word numbers from 0; by start, then period."""
    sizes = np.array([len(t) for t in texts], np.int64)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]

    def joined(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All words with a symbol of its own before, between and after texts; the text of each; where each begins."""
        begins = 1 + np.cumsum(sizes[chosen] + 1) - sizes[chosen] - 1
        words = -1 - np.arange(int(sizes[chosen].sum()) + len(chosen) + 1)
        text = np.full(len(words), -1)
        for i, at in zip(chosen.tolist(), begins.tolist()):
            words[at:at + len(texts[i])] = texts[i]
            text[at:at + len(texts[i])] = i
        return words, text, begins

    words, text, begins = joined(np.arange(len(texts)))
    places, periods = _candidates(words, text, int(sizes.max(initial=0)))
    if not len(places):
        return found
    chosen = np.unique(text[places])
    offsets = places - begins[text[places]]
    home = np.searchsorted(chosen, text[places])
    words, text, begins = joined(chosen)
    places = begins[home] + offsets
    ahead, back = Grammar(words), Grammar(words[::-1])
    last = len(words) - 1

    def extended(i: np.ndarray, q: np.ndarray) -> np.ndarray:
        """Start, length and period of the stretches around the candidates."""
        before = back.common(last - (i - 1), last - (i + q - 1))
        return np.stack([i - before, before + q + ahead.common(i, i + q), q], 1)

    # Neighbours on a grid are mostly of one run, so the first of them speaks for those that its run covers.
    leads = np.append(True, (np.diff(periods) != 0) | (np.diff(places) != periods[1:]))
    runs = [extended(places[leads], periods[leads])]
    led = runs[0][np.cumsum(leads) - 1]
    rest = np.flatnonzero(places + periods >= led[:, 0] + led[:, 1])
    runs += [extended(places[part], periods[part]) for part in np.split(rest, range(1 << 20, len(rest), 1 << 20))]
    runs = np.concatenate(runs)
    runs = np.unique(runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_REPEATS * runs[:, 2])], axis=0)
    # A run is also periodic in multiples of its period; the smallest comes first.
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))] if len(runs) else runs
    owner = text[runs[:, 0]]
    runs[:, 0] -= begins[np.searchsorted(chosen, owner)]
    for i, run in sorted(zip(owner.tolist(), map(tuple, runs.tolist())), key=lambda r: (r[0], r[1][0], r[1][2])):
        found[i].append(run)
    return found


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that no run contains after its first period, joined by a space."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [w for w, covered in zip(words, np.cumsum(change).tolist()) if not covered]
    return b" ".join(words)


def collapse_runs(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: doc_id, n_words, ``runs`` and ``collapsed``.

    Words are what spaces and the control characters 9 to 13 separate.  ``runs``
    lists every run (start, length, period) in words, by start and then period:
    a stretch of at least four times its smallest period and six words that no
    neighbouring word extends.  ``collapsed`` is the text with each run cut
    down to its first period, and one space between words.  A null or empty
    text has no words, no runs and an empty ``collapsed``.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                number: defaultdict[bytes, int] = defaultdict(count().__next__)
                data = chunk.data.tobytes()
                words = [data[a:b].split() for a, b in zip(chunk.offsets[:-1].tolist(), chunk.offsets[1:].tolist())]
                runs = find_runs([list(map(number.__getitem__, w)) for w in words])
                rows = [[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, chunk.n), pa.array([len(w) for w in words], pa.int64()),
                     pa.array(rows, pa.list_(_RUN)),
                     pa.array(map(_without_repeats, words, runs), pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        read, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_summary(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` with its longest run and digests of all runs and of the collapsed text.

    doc_id, n_runs; start, length, period and exponent_milli (1000 times length by
    period, rounded down) of the longest run, at a tie the first and then that of the
    smaller period, null without runs; runs_sha256 of one line ``start,length,period`` per
    run; collapsed_sha256.  Null and empty texts have no runs and the digests of empty texts.
    """
    found = collapse_runs(documents)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"),
                                                                 r["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))), "")
    return (found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                         F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", F.col("longest.start").alias("start"), (-F.col("longest.shorter")).alias("length"),
                    F.col("longest.period").alias("period"),
                    F.expr("-longest.shorter * 1000 div longest.period").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
