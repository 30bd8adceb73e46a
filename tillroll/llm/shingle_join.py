"""Exact similarity join of documents on word shingles by a token-group matrix.

Two documents link if the Jaccard similarity of their sets of word shingles
reaches a threshold.  Links are found without comparing all pairs:

1. In an order that all sets have in common, two sets that link share some of their
   first shingles.  Those are a set's tokens.
2. A set gives a few more tokens than it needs, so it can leave out as many:
   those that most sets have, which are passages that unrelated documents quote.
3. Sets that share one of the other tokens, directly or through others, form a
   group.  No link leads out of a group.
4. A group is stored in blocks.  All sets of a block are compared with each other
   and with a few representatives of the group, which connects copies of one text
   whatever their number.
5. Sets of different blocks that are not connected by now are compared only if
   they can link: the union of each block's tokens is stored, and a set goes to
   the blocks whose union has one of its tokens from a larger family.
   The smaller family moves, so the bulk of a group stays where it is.

Within a task, a set is opened only if enough of its shingles are in the union of
the others'.  Equal sets are one set throughout, so copies cost nothing beyond the first step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.texts import Chunk, chunks, frozen, lower_ascii, mixed, repeat_ranges, word_hashes, word_spans
from tillroll.sources.tables import read_table

#: Sets in a block of a group; a task compares the sets of a block, or of two.
BLOCK = 2048
#: Sets of a group that meet all its blocks.
REPRESENTATIVES = 8


def shingle_sets(chunk: Chunk, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text in order, one text after another, and how many each has.

    A to Z count as lower case.  A text with fewer words than a shingle has one
    shingle of all its words; one without words has none.
    """
    starts, ends, first = word_spans(chunk)
    word = word_hashes(lower_ascii(chunk.data), starts, ends)
    n = np.diff(first)
    count = np.where(n > 0, np.maximum(n - words + 1, 1), 0)
    text = np.repeat(np.arange(chunk.n), count)
    at = first[:-1][text] + np.arange(len(text)) - (np.cumsum(count) - count)[text]
    shingles = np.zeros(len(text), np.uint64)
    for k in range(words):
        inside = at + k < first[1:][text]
        value = word[np.minimum(at + k, max(len(word) - 1, 0))] if len(word) else shingles
        shingles = np.where(inside, mixed(shingles + value + np.uint64(k + 1)), shingles)
    borders = np.concatenate([[0], np.cumsum(count)])
    for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()):
        shingles[a:b].sort()
    fresh = np.ones(len(shingles), bool)
    fresh[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[fresh], np.bincount(text[fresh], minlength=chunk.n)


def spare_tokens(sizes: np.ndarray) -> np.ndarray:
    """How many of its tokens a set may leave out."""
    return sizes // 8


def token_counts(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many of its first shingles a set gives as tokens.

    A set of n shingles has ``least`` in common with any that it links with, so
    the first n - least + 1 of both hold a common one, and k more hold k more.
    The partner may leave out more than this set does, as it may be larger.
    """
    if not 70 <= percent <= 100:
        raise ValueError("the threshold must be from 70 to 100 percent")
    least = -(-sizes * percent // 100)
    return np.where(sizes > 0, sizes - least + 1 + spare_tokens(sizes * 100 // percent), 0)


def document_sets(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, ``key`` (equal for equal sets), ``spare`` and the tokens of each document.

    A task gives the tokens of equal sets only once.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for chunk in chunks(batch.column(1), 1 << 20):
                shingles, sizes = shingle_sets(chunk, words)
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(shingles), dtype=np.uint64)])
                borders = np.concatenate([[0], np.cumsum(sizes)])
                keys = mixed(sums[borders[1:]] - sums[borders[:-1]] + sizes.astype(np.uint64))
                count = token_counts(sizes, percent)
                for i, key in enumerate(keys.tolist()):
                    if key in seen:
                        count[i] = 0
                    seen.add(key)
                tokens = shingles[repeat_ranges(borders[:-1], count)].view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(count)]), pa.int32()), pa.array(tokens))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, chunk.n), pa.array(sizes.astype(np.int64)), pa.array(keys.view(np.int64)),
                     pa.array(spare_tokens(sizes).astype(np.int32)), lists], ["doc_id", "n_shingles", "key", "spare", "tokens"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(read, "doc_id long, n_shingles long, key long, spare int, tokens array<long>")


def _shuffled(table: DataFrame) -> DataFrame:
    """A table that grows with the documents, which is never broadcast, however small it is today."""
    return table.hint("merge")


def rare_tokens(sets: DataFrame) -> DataFrame:
    """``key`` and ``token`` for the tokens that sets share, without the most common ones of each set."""
    tokens = sets.select("key", "spare", F.explode("tokens").alias("token"))
    common = frozen(tokens.groupBy("token").agg(F.min("key").alias("low"), F.max("key").alias("high"), F.count("*").alias("n"))
                    .filter("low <> high").select("token", "n"), "shared-tokens")
    # Tokens of one set only come after all others in the order, so they need no place in it.
    place = F.dense_rank().over(Window.partitionBy("key").orderBy(F.desc("n"), "token"))
    return tokens.join(_shuffled(common), "token").withColumn("place", place).filter("place > spare").select("key", "token").distinct()


def near_sets(rare: DataFrame) -> DataFrame:
    """Pairs (key, low) that connect all sets that share a token of ``rare``.

    A set is tied to one neighbour, and that one to the set's others, which are few and
    the same for many sets.
    """
    first = rare.groupBy("token").agg(F.min("key").alias("low"))
    lows = rare.join(first, "token").groupBy("key").agg(F.collect_set("low").alias("lows"))
    nearest = F.array_min("lows")
    return (lows.select(F.explode(F.array_union(F.array(F.struct("key", nearest.alias("low"))),
                                                F.transform("lows", lambda x: F.struct(nearest.alias("key"), x.alias("low")))))
                        .alias("pair")).select("pair.key", "pair.low").filter("key <> low").distinct())


def _linked(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of two blocks link, as a matrix; sets are sorted arrays."""
    links = np.zeros((len(left), len(right)), bool)

    def against(rows: list[np.ndarray], union: np.ndarray) -> np.ndarray:
        """Rows that may link with some set whose shingles are all in ``union``."""
        n = np.array([len(x) for x in rows])
        at = np.searchsorted(union, np.concatenate(rows))
        at[at == len(union)] = 0
        overlap = np.add.reduceat(union[at] == np.concatenate(rows), np.cumsum(n) - n, dtype=np.int64)
        return np.flatnonzero(overlap * 100 >= n * percent)

    a = against(left, np.unique(np.concatenate(right), return_index=True)[0])
    if not len(a):
        return links
    b = against(right, np.unique(np.concatenate([left[i] for i in a]), return_index=True)[0])
    if not len(b):
        return links
    some, others = [left[i] for i in a], [right[i] for i in b]
    sizes = np.array([len(x) for x in some])[:, None], np.array([len(x) for x in others])[None]
    values, column = np.unique(np.concatenate([*some, *others]), return_inverse=True)
    row = np.repeat(np.arange(len(a) + len(b)), np.concatenate([sizes[0][:, 0], sizes[1][0]]))
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(a), len(b)), np.float32)  # exact up to 2^24 shingles
    width = max(64, min(4096, (1 << 22) // (len(a) + len(b))))
    for low in range(0, len(values), width):
        part = slice(*np.searchsorted(column, [low, low + width]))
        has = np.zeros((len(a) + len(b), width), np.float32)
        has[row[part], column[part] - low] = 1
        common += has[:len(a)] @ has[len(a):].T
    common = common.astype(np.int64)
    links[np.ix_(a, b)] = common * 100 >= (sizes[0] + sizes[1] - common) * percent
    return links


def _forest(links: np.ndarray) -> list[tuple[int, int]]:
    """Pairs (row, column) that connect whatever the links of the matrix connect, at most one for each row and column."""
    pairs, rows = [], set(range(len(links)))
    columns = np.ones(links.shape[1], bool)
    while rows:
        start = rows.pop()
        todo = [start]
        while todo:
            i = todo.pop()
            new = np.flatnonzero(links[i] & columns)
            columns[new] = False
            pairs += [(i, j) for j in new.tolist()]
            for j in new.tolist():
                near = [k for k in np.flatnonzero(links[:, j]).tolist() if k in rows]
                rows.difference_update(near)
                pairs += [(k, j) for k in near]
                todo += near
    return pairs


def compare_sets(tasks: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (key, other) between the sets of each task, as a forest that connects the same sets.

    ``tasks`` has ``root``, ``block`` and ``part``, which name a task, and ``key`` and ``visits`` of its sets.
    Without visiting sets all are compared with each other, else the visiting ones with the rest.
    """
    def compare(table: pa.Table) -> pa.Table:
        keys, visits = table["key"].to_numpy(), table["visits"].to_numpy()
        sets: list[np.ndarray] = []
        for chunk in chunks(table["text"].combine_chunks()):
            shingles, n = shingle_sets(chunk, words)
            sets += np.split(shingles, np.cumsum(n)[:-1])
        b = np.flatnonzero(~visits)
        a = np.flatnonzero(visits) if visits.any() else b
        pairs = _forest(_linked([sets[i] for i in a], [sets[j] for j in b], percent)) if len(a) and len(b) else []
        found = [(keys[a[i]], keys[b[j]]) for i, j in pairs if a[i] != b[j]]
        return pa.table({n: pa.array([f[c] for f in found], pa.int64()) for c, n in enumerate(("key", "other"))})

    return (texts.join(_shuffled(tasks), "key").select("root", "block", "part", "key", "visits", "text")
            .groupBy("root", "block", "part").applyInArrow(compare, "key long, other long"))


def _part(of: str, parts: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(of), parts).cast("int")


def links_in_blocks(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links within the blocks of each group, and with the group's representatives."""
    chosen = (members.filter("blocks > 1").groupBy("root", _part("doc_id", F.lit(REPRESENTATIVES)).alias("slot"))
              .agg(F.min(F.struct("key", "block", "blocks")).alias("set")).select("root", "set.*"))
    guests = (chosen.withColumn("host", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).filter("host <> block")
              .select("root", F.col("host").alias("block"), "key"))
    tasks = members.select("root", "block", "key").union(guests)
    return compare_sets(tasks.withColumn("part", F.lit(0)).withColumn("visits", F.lit(False)), texts, words, percent)


def links_between_blocks(members: DataFrame, rare: DataFrame, links: DataFrame, texts: DataFrame,
                         words: int, percent: int) -> DataFrame:
    """Links between sets of different blocks that ``links`` doesn't connect yet."""
    families = connected_components(links).toDF("key", "family")
    known = members.filter("blocks > 1").join(families, "key", "left").withColumn("family", F.coalesce("family", "key"))
    sizes = known.groupBy("family").agg(F.count("*").alias("size"))
    # Families in an order by size; of two that share a token, the lesser one's sets move.
    known = frozen(known.join(sizes, "family").withColumn("rank", F.struct("size", "family")), "families")
    tokens = rare.join(known.select("key", "root", "block", "rank"), "key")
    unions = frozen(tokens.groupBy("token", "block").agg(F.max("rank").alias("highest")), "token-unions")
    highest = unions.groupBy("token").agg(F.max("highest").alias("top"))
    movers = tokens.join(highest, "token").filter("rank < top").select("token", "key", "root", "rank", F.col("block").alias("home"))
    visits = frozen(movers.join(unions, "token").filter("rank < highest AND home <> block")
                    .select("root", "block", "key").distinct(), "visits")
    parts = visits.groupBy("root", "block").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    hosts = (known.select("root", "block", "key").join(parts, ["root", "block"])
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("visits", F.lit(False)))
    guests = visits.join(parts, ["root", "block"]).withColumn("part", _part("key", F.col("parts"))).withColumn("visits", F.lit(True))
    return compare_sets(hosts.unionByName(guests), texts, words, percent)


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``documents``: doc_id, n_shingles, component_id.

    Two documents link if their common shingles are at least ``percent`` percent
    of those that either has.  ``component_id`` is the smallest doc_id reachable
    over links, the document's own included.  A null or empty text has no
    shingles and no links.  Rows without a doc_id take part only as copies of others.
    """
    sets = frozen(document_sets(documents, words, percent), "sets")
    rare = frozen(rare_tokens(sets), "rare-tokens")
    groups = connected_components(near_sets(rare)).withColumnRenamed("node", "key")
    distinct = frozen(sets.filter("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("doc_id")), "distinct-sets")
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = frozen(distinct.join(groups, "key").join(sizes, "root").withColumn("block", _part("key", F.col("blocks"))), "groups")
    texts = frozen(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                   .join(_shuffled(members.select("doc_id", "key")), "doc_id").select("key", "text"), "member-texts")
    links = frozen(links_in_blocks(members, texts, words, percent), "similar-sets")
    if not members.filter("blocks > 1").isEmpty():
        links = links.union(frozen(links_between_blocks(members, rare, links, texts, words, percent), "similar-sets"))

    roots = connected_components(links).withColumnRenamed("node", "key")
    smallest = distinct.join(roots, "key").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    by_set = distinct.join(roots.join(smallest, "root"), "key", "left").select("key", F.coalesce("component_id", "doc_id").alias("component_id"))
    return (sets.select("doc_id", "n_shingles", "key").join(by_set, "key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def drop_similar_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that have a smaller doc_id in their component; all columns stay.

    Null and empty texts stay.
    """
    similar = similar_documents(documents, words, percent)
    dropped = similar.filter("doc_id <> component_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    return documents.join(dropped, documents["doc_id"] == dropped["dropped_id"], "left_anti")


def shingle_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link the documents of the table whose sets of three-word shingles are 90 percent alike."""
    return similar_documents(read_table(spark, tables_dir, "documents"), words=3, percent=90)
