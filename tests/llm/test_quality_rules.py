import re
from collections import Counter

import pytest

from tests.conftest import data_dir
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents
from tillroll.llm import quality_rules


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


@pytest.mark.parametrize("source", ["built", "odd"])
def test_counts_match_a_plain_count(spark, source):
    docs = documents(spark, ODD_TEXTS) if source == "built" else spark.read.parquet(data_dir("odd") + "/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = quality_rules.document_verdicts(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert tuple(r)[1:6] == plain_counts(texts[r.doc_id]), texts[r.doc_id][:80]
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_limits_follow_the_source(spark):
    """Markup is ordinary in one source and an outlier in the other."""
    prose, code = (" ".join(f"w{i}{c}" for i in range(80)) for c in ("", "|"))
    rows = [(i, prose, "en", "news", 1) for i in range(300)] + [(i + 300, code, "en", "tables", 1) for i in range(300)]
    rows += [(1000, code, "en", "news", 1)]
    kept = {r.doc_id for r in quality_rules.document_verdicts(spark.createDataFrame(rows, SCHEMA)).filter("kept").collect()}
    assert kept == set(range(600))


def test_many_bad_documents_do_not_lift_the_limits(spark):
    prose, junk = (" ".join(f"w{i}{c}" for i in range(80)) for c in ("", "#$|"))  # made-up junk
    rows = [(i, junk if i % 5 < 2 else prose, "en", "web", 1) for i in range(500)]
    kept = {r.doc_id for r in quality_rules.document_verdicts(spark.createDataFrame(rows, SCHEMA)).filter("kept").collect()}
    assert kept == {i for i in range(500) if i % 5 >= 2}


def test_stage_keeps_columns_and_takes_empty_tables(spark):
    docs = documents(spark, [" ".join(map(str, range(90))), "too short", None]).selectExpr(
        "*", "1 as kept", "2 as counts", "3 as limits", "4 as document")
    good = quality_rules.keep_good_documents(docs)
    assert good.columns == docs.columns and [r.doc_id for r in good.collect()] == [0]
    assert quality_rules.keep_good_documents(docs.limit(0)).count() == 0
    assert quality_rules.document_verdicts(docs.limit(0)).count() == 0
