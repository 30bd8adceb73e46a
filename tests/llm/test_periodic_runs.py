"""Periodic runs against a search that tries every period at every word."""

import random

from tests.llm.rows import ODD_TEXTS, documents
from tillroll.llm.periodic_runs import collapse_runs, find_runs, run_summary


def by_trying(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            if length >= max(6, 4 * q):
                found.setdefault((start, length), q)
            i += 1
    return sorted(((*where, q) for where, q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_random_texts():
    draw = random.Random(3)
    for _ in range(150):
        texts = []
        for _ in range(draw.randint(0, 6)):
            words = []
            for _ in range(draw.randint(0, 12)):
                phrase = [draw.randint(0, 3) for _ in range(draw.randint(1, 9))]
                words += phrase * draw.randint(1, 7)
            texts.append(words)
        assert find_runs(texts) == [by_trying(t) for t in texts]


def test_nested_and_long_runs():
    phrase = [1] * 8 + [2]
    assert find_runs([phrase * 5]) == [by_trying(phrase * 5)]
    assert find_runs([[7] * 100_000, list(range(50)) * 2000]) == [[(0, 100_000, 1)], [(0, 100_000, 50)]]


def test_collapsed_texts(spark):
    texts = [*ODD_TEXTS, "so it goes  on and on and on and on\tand on end", "la la la la la", "la la la la la la",
             "a b a b a b a b a b a b"]
    rows = {r.doc_id: r for r in collapse_runs(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i].n_words == len((text or "").encode().split())
    start = len(ODD_TEXTS)
    assert rows[start].collapsed == "so it goes on and end"
    assert [tuple(r) for r in rows[start].runs] == [(3, 9, 2)]
    assert rows[start + 1].collapsed == "la la la la la" and not rows[start + 1].runs
    assert rows[start + 2].collapsed == "la"
    assert rows[start + 3].collapsed == "a b"
    assert rows[0].collapsed == "" and not rows[0].runs


def test_summary_has_the_longest_run(spark):
    texts = ["x x x x x x q " + "a b " * 5 + "end " + "c d e " * 4, None, "a b a b a b a b a b a b", "none here"]
    rows = {r.doc_id: r for r in run_summary(documents(spark, texts)).collect()}
    assert (rows[0].n_runs, rows[0].start, rows[0].length, rows[0].period, rows[0].exponent_milli) == (3, 18, 12, 3, 4000)
    assert (rows[1].n_runs, rows[1].start, rows[1].exponent_milli) == (0, None, None)
    assert rows[1].runs_sha256 == rows[3].runs_sha256
    assert rows[2].exponent_milli == 6000
    assert run_summary(documents(spark, [])).count() == 0
