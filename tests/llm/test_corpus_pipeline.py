"""All stages in a row, over a small corpus made up for the test."""

import random

import corpus_pipeline
from tests.llm.rows import SCHEMA

# A random string in the form of a credential, made up for the test.
SECRET = "password = q8Zr3LmP0vX7tYb2Nw5KsJ4h"


def test_junk_and_copies_go_and_clean_documents_stay_whole(spark, tmp_folder):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9))) for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=rng.randint(120, 300))) + "." for _ in range(60)]
    copies = {60: texts[0], 61: texts[1] + " one more", 62: texts[0]}
    junk = {63: "buy now " * 80, 64: "too short", 65: "", 66: None}
    secret = {67: " ".join(rng.choices(words, k=150)) + " " + SECRET}
    rows = [(i, t, "en", "web" if i % 3 else None, 0) for i, t in [*enumerate(texts), *copies.items(), *junk.items(), *secret.items()]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_folder}/documents.parquet")

    pieces = corpus_pipeline.run(spark, tmp_folder).collect()
    kept = {r.doc_id for r in pieces}
    assert not kept & set(junk)
    assert len(kept & {0, 60, 62}) == len(kept & {1, 61}) == 1
    assert set(range(2, 60)) | set(secret) <= kept
    for doc_id in kept:  # whole, and as often as the mix reads it
        own = [r for r in pieces if r.doc_id == doc_id]
        assert sum(r.length for r in own) == own[0].doc_tokens * sum(r.start == 0 for r in own)

    docs = spark.read.parquet(f"{tmp_folder}/documents.parquet").filter("doc_id = 67")
    redacted = corpus_pipeline.secrets(spark, docs, tmp_folder).first().text
    assert "q8Zr3LmP0vX7" not in redacted and redacted.startswith(rows[-1][1][:100])
