"""Find passages that occur earlier in a corpus, with suffix arrays.

A byte is repeated if a string of 100 bytes that covers it also starts earlier,
in the same document or in one with a smaller id.

Every string of 100 bytes is labelled by its least hashed 32-byte part, so equal
strings have equal labels, and neighbouring strings with the same label travel
together as one segment.  A string can only repeat where its label does, so
the segments with such labels are all that is searched.  They are dealt by label into shards of
about a megabyte.  Each shard gets a suffix array (prefix doubling after
Larsson and Sadakane) and the common prefixes of its neighbours (Kasai), which
show the equal strings; all but the earliest are repeats.  A label with very many
segments is spread over several shards.  The strings that these don't find repeated are
searched again together if one shard can hold them, and else by a label of 66 bytes, which far
fewer of them share.  What labels spread over several shards leave over then is labelled by an 88-byte part, and what still
shares a label by a 98-byte part.  Most of it stands at the edge of a common passage, and
so has a label of its own now.  The others are dealt by a digest of all their bytes, so
equal ones meet and no label is too large for a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.texts import chunks, frozen, prefix_sums, repeat_ranges, span_hashes
from tillroll.sources.tables import read_table

LENGTH = 100
#: Bytes of the part that labels a string, of the one for a second search, and of those that label what is left over then.
_PART, _SECOND_PART, _LONG_PARTS = 32, 66, (88, 98)
#: Segments of a label that go to one shard, and strings in a segment.
SHARD_SEGMENTS, SEGMENT_STRINGS = 1024, 512
_SHARD_BYTES = 1 << 20


def segments(data: np.ndarray, offsets: np.ndarray, part: int = _PART) -> tuple[np.ndarray, ...]:
    """Label, text, start in the text and number of strings of every segment, and how often its label part is in it.

    A periodic text can repeat itself within a segment; its label part is then there twice.
    """
    n = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    if not n.any():
        return tuple(np.zeros(0, t) for t in (np.uint64, *[np.int64] * 4))
    starts = np.arange(len(data) - part + 1)
    parts = span_hashes(prefix_sums(data), starts, starts + part)
    # The place of a part in the low bits tells two equal parts apart; equal strings hold them in one order.
    low = np.uint64((1 << 32) - 1)
    least = parts & ~low | starts.astype(np.uint64)
    width = 1
    while width < LENGTH - part + 1:
        step = min(width, LENGTH - part + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = repeat_ranges(offsets[:-1], n)
    text = np.repeat(np.arange(len(n)), n)
    within = at - offsets[:-1][text]
    least = least[at]
    moved = np.flatnonzero(np.append(True, least[1:] != least[:-1]) | (within % SEGMENT_STRINGS == 0))
    label, text, within = parts[(least[moved] & low).astype(np.int64)], text[moved], within[moved]
    first = np.flatnonzero(np.append(True, (label[1:] != label[:-1]) | (text[1:] != text[:-1])) | (within % SEGMENT_STRINGS == 0))
    return (label[first], text[first], within[first], np.diff(np.append(moved[first], len(at))),
            np.diff(np.append(first, len(moved))))


def suffix_array(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in order; the suffix at i ends at ends[i], and of two equal ones the earlier comes first.

    ``text`` holds fewer than 2^21 bytes.  A round doubles the length by which the
    suffixes are sorted and touches only those that are still tied.  Keys carry
    the position in their low bits, so a plain sort does.
    """
    n = len(text)
    bits = np.uint64(21)
    low = (np.uint64(1) << bits) - np.uint64(1)
    letters = np.zeros(256, np.uint64)
    used = np.flatnonzero(np.bincount(text, minlength=256))
    letters[used] = np.arange(1, len(used) + 1)
    size = int(len(used)).bit_length()
    depth = max(1, 42 // size)
    position = np.arange(n)
    left = ends - position
    # The first letters of every suffix, twice as many in each step; none stand after its end.
    key, width = letters[text], 1
    while width < depth:
        step = min(width, depth - width)
        more = np.zeros(n, np.uint64)
        more[:max(n - width, 0)] = key[width:] >> np.uint64((width - step) * size)
        more[left <= width] = 0
        key = key << np.uint64(step * size) | more
        width += step
    key = np.sort(key << bits | position.astype(np.uint64))
    order = (key & low).astype(np.int64)
    rank = np.zeros(n, np.int64)

    def ranked(places: np.ndarray, keys: np.ndarray, ended: np.ndarray | bool = False) -> np.ndarray:
        """Give tied suffixes the place of their first; return which places are tied."""
        fresh = np.append(True, keys[1:] != keys[:-1]) | ended
        first = np.flatnonzero(fresh)
        rank[order[places]] = places[first][np.cumsum(fresh) - 1]
        alone = fresh & np.append(fresh[1:], True)
        return places[~alone]

    tied = ranked(position, key >> bits)
    while len(tied):
        at = order[tied]
        beyond = at + depth
        # A suffix that has ended is smaller than all that go on; ended ones follow by position.
        second = np.where(beyond < ends[at], rank[np.minimum(beyond, n - 1)] + 1, 0)
        key = np.sort((rank[at] << 42 | second << 21 | at).astype(np.uint64))
        order[tied] = (key & low).astype(np.int64)
        key >>= bits
        tied = ranked(tied, key, key & low == 0)
        depth *= 2
    return order


def common_prefixes(text: np.ndarray, ends: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place in the suffix array, the length of the prefix that its suffix shares with the one before.

    Where the characters before two neighbours are equal too, the length is one
    less than at the position before (Kasai); only the others are compared.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    position = np.arange(n)
    starts = np.append(True, ends[1:] != ends[:-1])
    follows = (before > 0) & ~starts & ~starts[before]
    follows[follows] = text[position[follows] - 1] == text[before[follows] - 1]
    open_ = np.flatnonzero(~follows & (before >= 0))
    most = np.minimum(ends[open_] - open_, ends[before[open_]] - before[open_])
    words = np.ndarray(n + 1, "<u8", np.concatenate([text, np.zeros(8, np.uint8)]).tobytes(), strides=(1,))
    shared = np.zeros(n, np.int64)
    going, at = np.arange(len(open_)), 0
    while len(going):
        a = open_[going]
        differ = words[np.minimum(a + at, n)] ^ words[np.minimum(before[a] + at, n)]
        same = differ == 0
        bit = differ & (~differ + np.uint64(1))
        length = np.where(same, 8, np.log2(np.maximum(bit, 1).astype(np.float64)).astype(np.int64) // 8) + at
        shared[a] = np.minimum(length, most[going])
        at += 8
        going = going[same & (most[going] > at)]
    last = np.maximum.accumulate(np.where(follows, 0, position))
    return (shared[last] - (position - last))[order]


def _runs(flags: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and index after the last of each run of set flags that has one owner."""
    same = np.append(False, owner[1:] == owner[:-1])
    first = flags & ~(np.append(False, flags[:-1]) & same)
    last = flags & ~(np.append(flags[1:], False) & np.append(same[1:], False))
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def _with_twins(texts: list[bytes]) -> np.ndarray:
    """Which texts hold a string of 100 bytes whose hash occurs twice in all of them."""
    size = np.array([len(t) for t in texts])
    n = size - LENGTH + 1
    starts = repeat_ranges(np.cumsum(size) - size, n)
    hashes = span_hashes(prefix_sums(np.frombuffer(b"".join(texts), np.uint8)), starts, starts + LENGTH)
    order = np.argsort(hashes)
    equal = hashes[order[1:]] == hashes[order[:-1]]
    found = np.zeros(len(texts), bool)
    owner = np.repeat(np.arange(len(texts)), n)
    found[owner[order[1:][equal]]] = found[owner[order[:-1][equal]]] = True
    return found


def _search(doc: np.ndarray, start: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Search one shard: repeated or not for each string, with its segment and place; segments are in corpus order.

    Two kinds of segments stay out of the suffix array: one that equals an earlier
    segment as a whole has its strings there, and one whose strings all have
    hashes of their own repeats nothing.
    """
    known: dict[bytes, int] = {}
    copy_of = np.array([known.setdefault(t, i) for i, t in enumerate(texts)])
    new = np.flatnonzero(copy_of == np.arange(len(texts)))
    twins = _with_twins([texts[i] for i in new.tolist()])
    alone, new = new[~twins], new[twins]
    parts = [_search_distinct(doc[new], start[new], [texts[i] for i in new.tolist()])] if len(new) else []
    parts = [(repeated, string, new[owner], place) for repeated, string, owner, place in parts]
    copies = np.flatnonzero((copy_of != np.arange(len(texts))) & ((doc != doc[copy_of]) | (start != start[copy_of])))
    for chosen, repeated in ((copies, True), (alone, False)):
        n = np.array([len(texts[i]) - LENGTH + 1 for i in chosen.tolist()], np.int64)
        every = np.ones(int(n.sum()), bool)
        parts.append((every & repeated, every, np.repeat(chosen, n), repeat_ranges(np.zeros(len(n), np.int64), n)))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _search_distinct(doc: np.ndarray, start: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, ...]:
    size = np.array([len(t) for t in texts])
    text = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.repeat(np.cumsum(size), size)
    owner = np.repeat(np.arange(len(texts)), size)
    order = suffix_array(text, ends)
    group = np.cumsum(common_prefixes(text, ends, order) < LENGTH) - 1
    earliest = np.minimum.reduceat(order, np.flatnonzero(np.append(True, group[1:] != group[:-1])))[group]
    first = np.empty_like(order)
    first[order] = earliest
    place = np.arange(len(text)) - (np.cumsum(size) - size)[owner]
    string = place + LENGTH <= size[owner]
    at = start[owner] + place
    # A row that stands in the table twice is no repeat of itself.
    repeated = string & ((doc[owner] != doc[owner[first]]) | (at != at[first]))
    return repeated, string, owner, place


_FOUND = "doc_id long, start long, stop long, label long, text binary"


def _found(doc: np.ndarray, start: np.ndarray, label: np.ndarray, texts: list[bytes], spread: np.ndarray) -> pa.RecordBatch:
    """Spans that repeat, and of spread labels the strings that don't (with label and text)."""
    by = np.lexsort((start, doc))
    doc, start, label, spread, texts = doc[by], start[by], label[by], spread[by], [texts[i] for i in by]
    repeated, string, owner, place = _search(doc, start, texts)
    a, b = _runs(repeated, owner)
    c, d = _runs(string & ~repeated & spread[owner], owner)
    left = [texts[o][p:p + n + LENGTH - 1] for o, p, n in zip(owner[c].tolist(), place[c].tolist(), (d - c).tolist())]
    first, n = np.concatenate([a, c]), np.concatenate([b - a, d - c])
    begin = start[owner[first]] + place[first]
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[owner[first]]), pa.array(begin), pa.array(begin + n + LENGTH - 1),
         pa.array(label[owner[first]]), pa.array([None] * len(a) + left, pa.binary())],
        ["doc_id", "start", "stop", "label", "text"])


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str], least: int) -> Iterator[dict]:
    """Columns of consecutive rows: whole groups of equal keys, together until their texts have ``least`` bytes."""
    held: list[pa.RecordBatch] = []
    size, last = 0, None

    def joined() -> dict:
        table = pa.Table.from_batches(held)
        return {c: table[c].to_pylist() if c == "text" else table[c].to_numpy() for c in table.column_names}

    for batch in batches:
        if not len(batch):
            continue
        values = np.stack([batch.column(batch.schema.get_field_index(k)).to_numpy() for k in keys])
        borders = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1).tolist(), len(batch)]
        length = np.cumsum(np.append(0, pc.binary_length(batch.column(batch.schema.get_field_index("text"))).to_numpy()))
        taken = 0
        for a, b in zip(borders[:-1], borders[1:]):
            if size + length[a] - length[taken] >= least and (held or a > taken) and not (
                    a == 0 and last == tuple(values[:, 0])):
                if a > taken:
                    held.append(batch.slice(taken, a - taken))
                yield joined()
                held, size, taken = [], 0, a
        held.append(batch.slice(taken))
        size += int(length[-1] - length[taken])
        last = tuple(values[:, -1])
    if held:
        yield joined()


def _list_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column(1)):
            label, text, start, n, times = segments(chunk.data, chunk.offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(chunk.first + text)), pa.array(label.view(np.int64)),
                 *(pa.array(x.astype(np.int32)) for x in (start, n, times))], ["doc_id", "label", "start", "n", "times"])


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted segments with their text, spread over shards if their label has many."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("label", pa.int64()), ("shard", pa.int64()),
                        ("shards", pa.int64()), ("text", pa.binary())])
    for batch in batches:
        out: list[tuple] = []
        for doc, text, wanted in zip(*(batch.column(i) for i in range(3))):
            if not wanted.is_valid:
                continue
            data, doc = text.as_buffer().to_pybytes(), doc.as_py()
            columns = wanted.values
            for label, a, n, shards in zip(*(columns.field(i).to_pylist() for i in range(4))):
                out.append((doc, a, label, hash((doc, a)) % shards, shards, data[a:a + n + LENGTH - 1]))
        # Equal texts side by side take little room in the shuffle, as it is compressed.
        out.sort(key=itemgetter(2, 5))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema) if out \
            else pa.RecordBatch.from_arrays([pa.array([], t) for t in schema.types], schema=schema)


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for g in _groups(batches, ["label", "shard"], _SHARD_BYTES):
        yield _found(g["doc_id"], g["start"], g["label"], g["text"], g["shards"] > 1)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of the texts with its 128-bit digest, as two numbers."""
    for batch in batches:
        for part in (batch.slice(at, 1024) for at in range(0, len(batch), 1024)):
            doc, start = (part.column(i).to_numpy() for i in range(2))
            texts = part.column(2).to_pylist()
            n = np.array([len(t) - LENGTH + 1 for t in texts])
            digests = b"".join(hashlib.blake2b(t[i:i + LENGTH], digest_size=16).digest()
                               for t in texts for i in range(len(t) - LENGTH + 1))
            high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(doc, n)), pa.array(repeat_ranges(start, n)), pa.array(high),
                                              pa.array(low)], ["doc_id", "start", "high", "low"])


def _label_again(batches: Iterator[pa.RecordBatch], part: int) -> Iterator[pa.RecordBatch]:
    """Segments of the texts by a longer label part, each with its own text."""
    for batch in batches:
        for chunk in chunks(batch.column(2)):
            label, text, within, n, times = segments(chunk.data, chunk.offsets, part)
            size = n + LENGTH - 1
            data = chunk.data[repeat_ranges(chunk.offsets[text] + within, size)]
            texts = pa.Array.from_buffers(pa.binary(), len(n), [
                None, pa.py_buffer(np.append(0, np.cumsum(size)).astype(np.int32)), pa.py_buffer(data)])
            rows = pa.array(chunk.first + text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), pa.array(batch.column(1).take(rows).to_numpy() + within), texts,
                 pa.array(label.view(np.int64)), pa.array(times)], ["doc_id", "start", "text", "label", "times"])


def _labelled(left: DataFrame, part: int) -> DataFrame:
    return frozen(left.select("doc_id", "start", "text").mapInArrow(
        partial(_label_again, part=part), "doc_id long, start long, text binary, label long, times long"), "left-over-segments")


def _shared_labels(listed: DataFrame) -> DataFrame:
    """Labels that occur twice, with the number of shards for their segments."""
    return (listed.groupBy("label").agg(F.sum("times").alias("times")).filter("times > 1")
            .select("label", F.ceil(F.col("times") / SHARD_SEGMENTS).alias("shards")))


def _searched(cut: DataFrame) -> DataFrame:
    return frozen(cut.repartition("label", "shard").sortWithinPartitions("label", "shard")
                  .mapInArrow(_search_shards, _FOUND), "repeats")


def search_again(left: DataFrame) -> DataFrame:
    """Search the strings that several shards left over (doc_id, start, text, label) once more.

    Those of a label that one shard can hold now stay together; the others get a longer label.
    """
    # Only labels with more segments than a shard holds leave strings over, so they are few; rows of one label stay spread.
    counted = left.join(F.broadcast(left.groupBy("label").agg(F.count("*").alias("n")).filter("n > 1")), "label")
    few = counted.filter(F.col("n") <= SHARD_SEGMENTS).withColumn("shards", F.lit(1).cast("long"))
    again = _labelled(counted.filter(F.col("n") > SHARD_SEGMENTS), _SECOND_PART)
    shard = F.pmod(F.xxhash64("doc_id", "start"), F.col("shards")).alias("shard")
    columns = ["doc_id", "start", "label", shard, "shards", "text"]
    return _searched(few.select(*columns).union(again.join(_shared_labels(again), "label").select(*columns)))


def alike_segments(left: DataFrame) -> DataFrame:
    """Segments (doc_id, start, text) of the left-over strings that share all their longer labels with others."""
    for part in _LONG_PARTS:
        again = _labelled(left, part)
        shared = again.groupBy("label").agg(F.sum("times").alias("n")).filter("n > 1").select("label")
        left = again.join(shared, "label").select("doc_id", "start", "text")
    return left


def merged_spans(left: DataFrame) -> DataFrame:
    """Of strings left over by several shards (doc_id, start, text), those that another has earlier."""
    strings = alike_segments(left).mapInArrow(_digests, "doc_id long, start long, high long, low long")
    # A row that stands in the table twice has equal ranks, so it is no repeat of itself.
    place = F.rank().over(Window.partitionBy("high", "low").orderBy("doc_id", "start"))
    return (strings.withColumn("place", place).filter("place > 1")
            .select("doc_id", "start", (F.col("start") + LENGTH).alias("stop")))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """doc_id, start and stop (bytes of the UTF-8 text) of strings that occur earlier; spans may overlap.

    ``doc_id`` must tell documents apart; rows without one are not searched, and a
    repeated row doesn't count as a repetition.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    listed = texts.filter("doc_id is not null").mapInArrow(_list_segments, "doc_id long, label long, start int, n int, times int")
    wanted = frozen(listed.join(_shared_labels(listed).hint("shuffle_hash"), "label").groupBy("doc_id")
                    .agg(F.collect_list(F.struct("label", "start", "n", "shards")).alias("wanted")), "wanted-segments")
    cut = texts.join(wanted, "doc_id").mapInArrow(
        _cut_segments, "doc_id long, start long, label long, shard long, shards long, text binary")
    found = _searched(cut)
    again = search_again(found.filter("text is not null"))
    merged = merged_spans(again.filter("text is not null"))
    return found.union(again).filter("text is null").select("doc_id", "start", "stop").union(merged)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, spans in zip(*(batch.column(i) for i in range(3))):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            kept, at, removed, n = hashlib.sha256(), 0, 0, 0
            stop = -1
            for a, b in sorted((s["start"], s["stop"]) for s in spans.as_py() or ()):
                if a > stop:
                    n += 1
                    kept.update(data[at:a])
                removed += max(0, b - max(a, stop))
                at = stop = max(stop, b)
            kept.update(data[at:])
            rows.append((doc.as_py(), len(data), removed, n, kept.hexdigest()))
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
        kinds = [pa.int64()] * 4 + [pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, kinds)], names)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Per document: its bytes, how many are repeated and in how many spans, and a digest of the others.

    A null text counts as empty; a document shorter than 100 bytes repeats nothing.
    """
    spans = repeated_spans(documents).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(spans, "doc_id", "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the repeated passages of all documents of the table."""
    return remove_repeats(read_table(spark, tables_dir, "documents"))
