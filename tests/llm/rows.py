"""Small document tables for the tests, odd rows included."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

ODD_TEXTS = (None, "", " ", "\n\n", "a", "one two", "x y x y x y x y", "same line\nsame line\n\nsame line",
             "tab\tand\x0bvertical\rreturn", "été à Köln 🙂 ñandú", "no break", "\x00\x01", "word " * 3000)


def documents(spark, texts, lang="en", source="web", **columns):
    rows = [(i, t, lang, source, None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
