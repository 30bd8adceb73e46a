import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.llm.rows import ODD_TEXTS, documents
from tillroll.llm import language_id, quality_classifier


def test_languages_of_held_out_documents(spark):
    path = data_dir("sf0.01")
    rows = language_id.language_id_job(spark, path).join(spark.read.parquet(f"{path}/documents.parquet"), "doc_id")
    known = rows.filter("held_out and lang_pred <> 'und' and lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in known) > 0.95 * len(known) > 0


def test_quality_of_held_out_documents(spark):
    path = data_dir("sf0.1")
    rows = quality_classifier.quality_classifier_job(spark, path).join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id")
    known = rows.filter("held_out").collect()
    assert sum(r.quality == r.predicted for r in known) > 0.9 * len(known) > 0


def test_odd_texts_and_nothing_to_learn_from(spark):
    docs = documents(spark, ODD_TEXTS)
    trees = language_id.fit(docs)
    got = {r.doc_id: r for r in language_id.identify(docs, trees).collect()}
    assert len(got) == len(ODD_TEXTS) and got[0].lang_pred == got[1].lang_pred == "und" and got[4].lang_pred == "en"
    assert language_id.fit(docs.limit(0)) is None
    assert language_id.identify(docs, None).filter("lang_pred <> 'und'").isEmpty()
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    assert quality_classifier.fit(docs, labels) is None
    assert quality_classifier.score_quality(docs, None).count() == len(ODD_TEXTS)


def test_code_lengths_match_contexts_counted_one_by_one():
    learned = {"aa": ["the cat sat on the mat", "", "that hat"], "bb": ["le chat est là", "été"]}
    texts = ["the hat", "", "chat", "zq", "là où", "\x00\x00a", "t" * 300]
    expected = {}
    for language, samples in learned.items():
        seen = defaultdict(Counter)
        for sample in samples:
            data = bytes(3) + sample.encode()
            for i in range(3, len(data)):
                for order in range(4):
                    seen[data[i - order:i]][data[i]] += 1

        def bits(byte, context):
            total = 0.0
            for order in (3, 2, 1, 0):
                counts = seen.get(context[3 - order:])
                if counts:
                    n, kinds = sum(counts.values()), len(counts)
                    if counts[byte]:
                        return total + math.log2((n + kinds) / counts[byte])
                    total += math.log2((n + kinds) / kinds)
            return total + 8

        expected[language] = [sum(bits(d[i], d[i - 3:i]) for i in range(3, len(d)))
                              for d in (bytes(3) + t.encode() for t in texts)]
    trees = language_id.ContextTrees({name: pa.array(samples) for name, samples in learned.items()})
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    got = language_id.CodeLengths(trees).of(data, offsets)
    for k, language in enumerate(trees.languages):
        assert got[:, k].tolist() == pytest.approx(expected[language], rel=1e-5)
