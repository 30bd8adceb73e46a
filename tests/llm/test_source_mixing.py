import math
from collections import Counter, defaultdict

from tests.llm.rows import SCHEMA, documents
from tillroll.llm import source_mixing


def test_small_sources_are_repeated_within_the_limit_and_nothing_is_lost(spark):
    rows = [(i, "w " * 20, "en", "big" if i < 1500 else "small" if i < 1900 else None, 40) for i in range(2000)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as copy", "2 as position")
    plan = source_mixing.mix_plan(docs, repetition_limit=2.0, entropy_share=1.0).collect()
    readings = Counter(r.doc_id for r in plan)
    assert set(readings) == set(range(2000)) and max(readings.values()) == 2
    assert all(0 <= r.position <= 1 for r in plan) and all(readings[i] == 1 for i in range(1500))
    assert abs(sum(readings[i] for i in range(1900, 2000)) - 200) <= 10  # the smallest source meets the limit
    mixed = source_mixing.mix_documents(docs, repetition_limit=2.0, entropy_share=1.0)
    assert mixed.columns == docs.columns and mixed.count() == len(plan)


def test_null_texts_and_empty_tables(spark):
    docs = documents(spark, [None, "", "a b"])
    assert source_mixing.mix_plan(docs).count() == 3
    assert source_mixing.mix_plan(docs.limit(0)).count() == 0


def test_scripts_without_spaces_count_by_their_length(spark):
    plan = source_mixing.mix_plan(documents(spark, ["今天天气很好我们去公园散步", "we take a walk in the park today", "a", ""]))
    assert {r.doc_id: r.n_tokens for r in plan.collect()} == {0: 10, 1: 8, 2: 1, 3: 0}


def test_readings_match_weights_found_by_trying_exponents(spark):
    sizes = {"web": 3000, "books": 900, "code": 300, "": 120}
    rows = [(s, i) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame([(k, "w" * (40 + i % 7 * 4), "en", s, 0) for k, (s, i) in enumerate(rows)], SCHEMA)
    plan = source_mixing.mix_plan(docs, repetition_limit=4.0, entropy_share=0.8).collect()

    once, read, blocks = Counter(), Counter(), defaultdict(Counter)
    for r in plan:
        read[r.source] += r.n_tokens
        if r.copy == 0:
            once[r.source] += r.n_tokens
            blocks[r.source][r.block] += r.n_tokens
    most, total = max(once.values()), sum(once.values())

    def weights(a):
        powers = {s: (n / total) ** a for s, n in once.items()}
        return {s: p / sum(powers.values()) for s, p in powers.items()}

    def allowed(a):
        entropy = -sum(w * math.log(w) for w in weights(a).values())
        return entropy <= 0.8 * math.log(len(once)) and (min(once.values()) / most) ** (a - 1) <= 4

    exponent = next(a / 10000 for a in range(10001) if allowed(a / 10000))
    for source, n in once.items():
        budget = n * (n / most) ** (exponent - 1)
        assert abs(read[source] - budget) <= max(blocks[source].values()) + 0.001 * budget

    # Any stretch of the mix holds the sources in proportion.
    first_half = Counter()
    for r in plan:
        first_half[r.source] += r.n_tokens * (r.position < 0.5)
    assert all(abs(first_half[s] / read[s] - 0.5) < 0.05 for s in read)
