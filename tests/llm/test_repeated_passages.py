import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.llm.rows import ODD_TEXTS, documents
from tillroll.llm import repeated_passages as repeats


def plain_result(texts):
    seen, out = set(), {}
    for doc in sorted(texts):
        data = (texts[doc] or "").encode()
        removed = np.zeros(len(data) + 2, bool)
        for i in range(len(data) - 99):
            s = data[i:i + 100]
            if s in seen:
                removed[i + 1:i + 101] = True
            seen.add(s)
        runs = int((removed[1:] & ~removed[:-1]).sum())
        kept = bytes(b for b, r in zip(data, removed[1:-1]) if not r)
        out[doc] = (len(data), int(removed.sum()), runs, hashlib.sha256(kept).hexdigest())
    return out


def made_up(seed):
    """Texts with shared passages, exact copies, near copies and long periodic parts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 8)))
    passages = [" ".join(word() for _ in range(rng.randrange(10, 60))) for _ in range(5)]
    texts = list(ODD_TEXTS) + ["x" * 3000, "x" * 99, "x" * 100, "ab" * 700, "ab" * 700 + "\0" * 300, "\0" * 250]
    for _ in range(60):
        texts.append(" ".join(rng.choice(passages) if rng.random() < 0.4 else word() for _ in range(rng.randrange(1, 40))))
    return texts + texts[-10:]


@pytest.mark.parametrize("shard", [1024, 3])
def test_matches_a_plain_search(spark, monkeypatch, shard):
    monkeypatch.setattr(repeats, "SHARD_SEGMENTS", shard)  # few segments a shard, so that shards are merged
    docs = documents(spark, made_up(shard)).selectExpr("*", "1 as start", "2 as label")
    got = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(docs).collect()}
    assert got == plain_result({r.doc_id: r.text for r in docs.collect()})


def test_matches_a_plain_search_of_a_table(spark):
    docs = spark.read.parquet(data_dir("odd") + "/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(docs).collect()}
    assert got == plain_result({r.doc_id: r.text for r in docs.collect()})


def test_suffix_order_and_prefixes():
    rng = np.random.default_rng(3)
    for _ in range(50):
        sizes = rng.integers(1, 40, rng.integers(1, 8))
        text = rng.integers(97, 97 + rng.integers(1, 4), sizes.sum()).astype(np.uint8)
        ends = np.repeat(np.cumsum(sizes), sizes)
        suffixes = sorted((text[i:ends[i]].tobytes(), i) for i in range(len(text)))
        order = repeats.suffix_array(text, ends)
        assert order.tolist() == [i for _, i in suffixes]
        shared = [0] + [next((k for k in range(min(len(a), len(b))) if a[k] != b[k]), min(len(a), len(b)))
                        for (a, _), (b, _) in zip(suffixes, suffixes[1:])]
        assert repeats.common_prefixes(text, ends, order).tolist() == shared


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, [" ".join(map(str, range(60)))])
    assert {r.n_removed for r in repeats.remove_repeats(docs.union(docs)).collect()} == {0}
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_strings_of_one_label_are_merged_by_many_tasks(spark):
    texts = [(doc, 7, 1, bytearray(f"{doc % 500:064d}".encode() * 2)) for doc in range(1000)]  # each stands in two documents
    left = spark.createDataFrame(texts, "doc_id long, start long, label long, text binary")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = repeats.merged_spans(left).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    second = {(doc, 7 + i, 107 + i) for doc in range(500, 1000) for i in range(29)}
    assert second <= {(r.doc_id, r.start, r.stop) for r in rows}
    assert len({r.task for r in rows}) > 1


def test_few_strings_at_the_edge_of_a_common_passage_are_compared_singly(spark):
    rng = random.Random(7)
    common = rng.randbytes(99)  # made-up bytes: every string of 100 holds one of the document's own
    left = spark.createDataFrame([(doc, 0, bytearray(rng.randbytes(99) + common)) for doc in range(200)],
                                 "doc_id long, start long, text binary")
    strings = sum(len(r.text) - 99 for r in repeats.alike_segments(left).collect())
    assert strings <= 4 * 200


def test_copies_left_over_by_several_shards_are_searched_together(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_SEGMENTS", 50)
    single = []
    alike = repeats.alike_segments
    monkeypatch.setattr(repeats, "alike_segments", lambda left: single.append(left.count()) or alike(left))
    rng = random.Random(8)
    common, *own = ("".join(rng.choice("abcdefgh") for _ in range(200)) for _ in range(6))  # made-up letters
    docs = documents(spark, [own[i % 5] + common + own[i % 5] for i in range(200)])
    got = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(docs).collect()}
    assert got == plain_result({r.doc_id: r.text for r in docs.collect()})
    assert single == [0]
