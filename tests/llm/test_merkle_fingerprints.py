from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents
from tillroll.llm.merkle_fingerprints import edited_paragraphs, fingerprint, likeness


def test_equal_texts_and_only_they_have_equal_roots(spark):
    docs = documents(spark, ODD_TEXTS + ODD_TEXTS + ("a\n", "\na", "x" * 200, "x" * 201))
    rows = docs.select("text", fingerprint(F.col("text")).alias("f")).collect()
    assert len({r.f.split(":")[0] for r in rows}) == len({r.text or "" for r in rows})


def test_differing_branches_locate_an_edit(spark):
    lines = [f"line {i} of the text" for i in range(40)]
    changed = [*lines[:20], "another line", *lines[21:]]
    row = spark.createDataFrame([("\n".join(lines), "\n".join(changed))], "a string, b string").select(
        fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"), fingerprint(F.lit("other")).alias("c"))
    r = row.select(edited_paragraphs(F.col("a"), F.col("b")).alias("at"), likeness(F.col("a"), F.col("b")).alias("near"),
                   likeness(F.col("a"), F.col("a")).alias("same"), likeness(F.col("a"), F.col("c")).alias("far")).first()
    paragraphs = 40 * 2  # a line break is a paragraph of its own
    assert len(r["at"]) == 1 and r["at"][0] < paragraphs and r.near > 0.9 and r.same == 1 and r.far == 0


def test_likeness_of_short_and_repetitive_texts(spark):
    short = "a short text of a few words only, and then its end"
    pairs = [(short, short[:34] + "something else"), ("a line\n" * 100, "a line\n" * 50), ("", "x"), (None, "")]
    near = [r.near for r in spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string").orderBy("i").select(
        likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near")).collect()]
    assert 0.4 < near[0] < 0.9 and 0.6 < near[1] < 0.7 and near[2:] == [0, 1]
