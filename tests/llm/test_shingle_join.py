import random
import re
from itertools import combinations

import pytest

import corpus_pipeline
from tests.conftest import data_dir
from tests.llm.rows import ODD_TEXTS, documents
from tillroll.llm import shingle_join


def plain_set(text, k):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + k]) for i in range(max(len(words) - k + 1, 1))} if words else set()


def plain_join(texts, k, percent):
    sets = {i: plain_set(t, k) for i, t in texts.items()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) * 100 >= len(sets[a] | sets[b]) * percent:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def near_copies(seed, words=60, copies=40):
    """Made-up texts and copies of them with a few words changed."""
    rng = random.Random(seed)
    texts = list(ODD_TEXTS)
    for _ in range(6):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(4, words * 4))]
        for _ in range(copies // 4):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(50)}"
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize(("k", "percent", "block", "representatives"), [(3, 90, 1024, 8), (5, 80, 3, 1), (3, 75, 2, 1)])
def test_matches_all_pairs(spark, monkeypatch, k, percent, block, representatives):
    monkeypatch.setattr(shingle_join, "BLOCK", block)  # small blocks, so that groups are split
    monkeypatch.setattr(shingle_join, "REPRESENTATIVES", representatives)
    docs = documents(spark, near_copies(k)).selectExpr("*", "1 as key", "2 as root", "3 as dropped_id")
    got = {r.doc_id: tuple(r)[1:] for r in shingle_join.similar_documents(docs, k, percent).collect()}
    assert got == plain_join({r.doc_id: r.text for r in docs.collect()}, k, percent)


def test_matches_all_pairs_of_a_table(spark):
    docs = spark.read.parquet(data_dir("odd") + "/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in shingle_join.similar_documents(docs, 5, 80).collect()}
    assert got == plain_join({r.doc_id: r.text for r in docs.collect()}, 5, 80)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(map(str, range(50)))
    docs = documents(spark, [None, text, "", text, text + " more", "other"])
    assert sorted(r.doc_id for r in shingle_join.drop_similar_documents(docs).collect()) == [0, 1, 2, 5]
    assert shingle_join.drop_similar_documents(docs.limit(0)).count() == 0


def test_near_copies_from_80_percent_on_are_dropped(spark):
    words = [f"w{i}" for i in range(204)]  # 200 shingles of five words
    fewer = ["x" if i in (40, 80, 120, 160) else w for i, w in enumerate(words)]  # 180 of 220, 81 percent
    docs = documents(spark, [" ".join(x) for x in (words, fewer, words[:100])])
    assert sorted(r.doc_id for r in shingle_join.drop_similar_documents(docs).collect()) == [0, 2]
    assert sorted(r.doc_id for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()) == [0, 2]


def test_a_quoted_passage_does_not_chain_unrelated_texts(spark):
    rng = random.Random(5)
    quote = [f"q{i}" for i in range(30)]
    texts = [" ".join([f"w{rng.randrange(10 ** 6)}" for _ in range(300)] + quote) for _ in range(60)]
    sets = shingle_join.document_sets(documents(spark, texts), 5, 80)
    assert shingle_join.near_sets(shingle_join.rare_tokens(sets)).count() == 0


def test_long_patterned_words_are_told_apart(spark):
    pattern = "a"  # Thue-Morse: a word and its mirror have equal polynomial sums modulo powers of two
    for _ in range(11):
        pattern += pattern.translate(str.maketrans("ab", "ba"))
    docs = documents(spark, [pattern, pattern.translate(str.maketrans("ab", "ba"))])
    assert [r.component_id for r in shingle_join.similar_documents(docs).orderBy("doc_id").collect()] == [0, 1]


def test_repeated_rows_and_colliding_columns(spark):
    text = " ".join(map(str, range(50)))
    docs = documents(spark, [text, text + " more", "other"]).selectExpr("*", "7 as dropped_id", "8 as component_id")
    kept = shingle_join.drop_similar_documents(docs.union(docs)).collect()
    assert sorted(r.doc_id for r in kept) == [0, 0, 2, 2] and kept[0].dropped_id == 7


def test_work_in_a_group_of_near_copies_grows_with_its_size(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", 32)
    for n in (100, 300):
        rng = random.Random(n)
        texts = [" ".join(f"x{rng.random()}" if rng.random() < .002 else f"w{i}" for i in range(200)) for _ in range(n)]
        docs = documents(spark, texts)
        sets = shingle_join.document_sets(docs, 3, 90)
        assert shingle_join.near_sets(shingle_join.rare_tokens(sets)).count() < 2 * n
        assert shingle_join.similar_documents(docs, 3, 90).select("component_id").distinct().count() < 5
