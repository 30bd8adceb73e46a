"""Rule-based quality filter whose limits adapt to each language and source.

A few counts are taken from every whole text.  Instead of one fixed cutoff per
count, each (language, source) pair gets its own limits, read from quantile
sketches of its documents.  Sketches merge, so a pair with few documents
borrows the merged sketch of its language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import BLANK_RUN, BLANKS, frozen, let
from tillroll.sources.tables import read_table

#: Rates judged by adaptive limits, with the slack that a limit always leaves above the median.
RATES = {"symbols": 0.3, "dup_lines": 0.4, "repeats": 0.3, "word_length": 4.0}
#: A limit lies this many interquartile ranges above the median, plus the slack.  The range is twice
#: its lower half: bad documents have high rates, so many of them would widen the upper half.
SPREAD = 6.0
#: Pairs with fewer documents use the merged sketches of their language.
LEAST_DOCUMENTS = 200
#: Words that a document must have, and the percentage of repeated words that it may have.
LEAST_WORDS, MOST_REPEATED = 50, 50

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that the text holds at least twice."""
    def windows(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - 3),
                           lambda i: F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2)))

    def twins(keys: Column) -> Column:
        """Positions (low 24 bits) whose high 40 bits occur at least twice."""
        return let(F.sort_array(keys), lambda s: F.transform(
            F.filter(s, lambda x, i: (F.shiftright(x, 24) == F.shiftright(F.get(s, i - 1), 24))
                     | (F.shiftright(x, 24) == F.shiftright(F.get(s, i + 1), 24))),
            lambda x: x.bitwiseAND(F.lit(0xFFFFFF))))

    def covered(g: Column) -> Column:
        # Each half of the hash is sorted together with the position; a true repeat shows in both.
        low = twins(F.transform(g, lambda x, i: F.shiftleft(x, 24).bitwiseOR(i.cast("long"))))
        high = twins(F.transform(g, lambda x, i: F.shiftleft(F.shiftright(x, 24), 24).bitwiseOR(i.cast("long"))))
        return let(F.array_intersect(low, high), lambda p: F.size(F.array_distinct(F.concat(
            p, F.transform(p, lambda x: x + 1), F.transform(p, lambda x: x + 2)))))

    counted = let(let(F.transform(words, lambda w: F.xxhash64(w)), windows), lambda g: F.when(
        F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(covered(g)))
    return F.when(F.size(words) < 3, 0).otherwise(counted).cast("long")


def counts(text: Column) -> Column:
    """The counts of one text as a struct; a null text counts as an empty one.

    ``n_words`` and ``word_chars`` (their code points), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    line) and ``n_repeat_words`` (words in three-word windows that occur at
    least twice).
    """
    text = F.coalesce(text, F.lit(""))

    def of(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).alias("n_repeat_words"))

    return let(F.filter(F.split(text, BLANK_RUN), lambda w: w != ""), of)


def _rates(c: Column) -> dict[str, Column]:
    words = F.greatest(c["n_words"], F.lit(1))
    return {"symbols": c["n_symbols"] / words, "dup_lines": c["n_dup_lines"] / words * 10,
            "repeats": c["n_repeat_words"] / words, "word_length": c["word_chars"] / words}


def _keys(df: DataFrame) -> dict[str, Column]:
    return {k: F.coalesce(df[k].cast("string"), F.lit("")) for k in ("lang", "source")}


def limits(measured: DataFrame) -> DataFrame:
    """Limits per (lang, source) from quantile sketches; ``measured`` has lang, source and ``counts``."""
    rates = _rates(F.col("counts"))
    pairs = measured.groupBy(*(c.alias(k) for k, c in _keys(measured).items())).agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(rates[r]).alias(r) for r in RATES))

    languages = pairs.groupBy("lang").agg(*(F.kll_merge_agg_double(r).alias(r) for r in RATES))

    def limit(rate: str) -> Column:
        sketch = F.when(F.col("pair.n") >= LEAST_DOCUMENTS, F.col(f"pair.{rate}")).otherwise(F.col(f"language.{rate}"))
        return let(F.kll_sketch_get_quantile_double(sketch, F.array(*map(F.lit, (0.25, 0.5)))),
                   lambda q: q[1] + SPREAD * 2 * (q[1] - q[0]) + RATES[rate])

    return (pairs.alias("pair").join(languages.alias("language"), "lang")
            .select("lang", "pair.source", F.struct(*(limit(r).alias(r) for r in RATES)).alias("limits")))


def judged(measured: DataFrame, by: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured rows, each held against the limits of its group."""
    c, keys = F.col("counts"), _keys(measured)
    by = by.select(F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"), "limits")
    failed = (c["n_words"] < LEAST_WORDS) | (100 * c["n_repeat_words"] > MOST_REPEATED * c["n_words"])
    within = [rate <= F.coalesce(F.col("limits")[name], F.lit(float("inf"))) for name, rate in _rates(c).items()]
    verdict = ~failed
    for x in within:
        verdict = verdict & x
    return (measured.join(by, (keys["lang"] == by["limit_lang"]) & (keys["source"] == by["limit_source"]), "left")
            .drop("limit_lang", "limit_source").withColumns({"base_failed": failed, "kept": verdict}).drop("limits"))


def document_verdicts(documents: DataFrame) -> DataFrame:
    """One row per document: its counts, whether the fixed base rules reject it, and the verdict.

    Repeated rows are judged one by one; an empty table gives an empty result.
    """
    measured = frozen(documents.select("doc_id", "lang", "source", counts(F.col("text")).alias("counts")),
                      "quality-counts")
    return judged(measured, limits(measured)).select(
        "doc_id", *(F.col("counts")[n].alias(n) for n in _COUNTS), "base_failed", "kept")


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns, whatever those are called.

    Null and empty texts have too few words to pass.  Documents are written out with their
    counts, so each text is measured once and none is shuffled.
    """
    measured = frozen(documents.select(F.struct("*").alias("document"), "lang", "source",
                                       counts(F.col("text")).alias("counts")), "measured-documents")
    return judged(measured, limits(measured)).filter("kept").select("document.*")


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document of the table by the adaptive quality rules."""
    return document_verdicts(read_table(spark, tables_dir, "documents"))
