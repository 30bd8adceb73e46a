"""Find secrets in texts: known patterns, plus strings too random to be prose.

Patterns catch assignments of passwords and tokens, access key ids and long hex
strings.  Beyond them, a window slides over every long unbroken string; where
the Shannon entropy of the characters in the window is above the limit for
their class (hex digits, or letters with digits), the string is reported, unless an
allow-list explains it.  Strings of letters only are taken for words.  Everything is computed by column expressions of one
row, so a scan needs no shuffle.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import let
from tillroll.sources.tables import read_table

KINDS = ("assign", "access", "hex", "entropy")

ASSIGNMENT = (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: A greedy run that is long enough is the same match as any greedy run filtered by length.
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_STRING = r"[0-9a-f]{32,}"
LEAST_ASSIGNED = 8

#: Strings that the entropy scan looks at.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
WINDOW = 20
#: Bits a character above which a window counts as random, by the class of the string.
HEX_CLASS, HEX_BITS = r"^[0-9a-fA-F]+$", 3.0
MIXED_CLASS, MIXED_BITS = r"(?=.*[0-9])(?=.*[A-Za-z])", 3.75
#: A segment of a path that reads as words and short numbers: site-packages, python3, __init__, 2024.
_WORD = r"(?:(?:[A-Z]?[a-z]{2,}+)++[0-9]{0,3}+|[A-Z]++[0-9]{0,3}+|[a-z][0-9]{0,3}+|[0-9]{1,8}+)"
_SEGMENT = rf"[_-]*+(?:{_WORD}(?:[_-]++{_WORD})*+[_-]*+)?"
#: Checksums that name their algorithm, with as many hex or base64 digits as it gives.
_CHECKSUM = "|".join(rf"{name}[-_]([0-9a-fA-F]{{{bits // 4}}}|[A-Za-z0-9+/]{{{-(-bits // 6)}}})" for name, bits in
                     (("md5", 128), ("sha1", 160), ("sha256", 256), ("sha384", 384), ("sha512", 512)))
#: Random-looking strings that are no secrets: UUIDs, checksums, paths of words only.
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", rf"^({_CHECKSUM})$",
           rf"^/?([a-z]++/){{2}}({_SEGMENT}/)*+{_SEGMENT}$")
#: Long strings are scanned in pieces that overlap by a window, so that no window is missed.
_PIECE = 256

_NO_SPANS = "array<struct<start:int,end:int,kind:int>>"


def _span(start: Column, end: Column, kind: int) -> Column:
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"), F.lit(kind).alias("kind"))


def _matches(text: Column, pattern: str) -> Column:
    """Start and end of all matches, in code points: what lies between them is what a split leaves."""
    def located(between: Column) -> Column:
        def step(state: Column, match: Column) -> Column:
            start = state["at"] + F.length(F.get(between, F.size(state["spans"])))
            end = start + F.length(match)
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(_span(start, end, 0))).alias("spans"))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(_NO_SPANS).alias("spans"))
        return F.aggregate(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), start, step, lambda s: s["spans"])

    return let(F.split(text, pattern, -1), located)


def _base_spans(text: Column) -> Column:
    def found(pattern: str, kind: int, keep=lambda spans: spans) -> Column:
        spans = F.transform(keep(_matches(text, pattern)), lambda s: _span(s["start"], s["end"], kind))
        return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_NO_SPANS))

    def long_enough(spans: Column) -> Column:
        return let(F.regexp_extract_all(text, F.lit(ASSIGNMENT), F.lit(1)), lambda values: F.filter(
            spans, lambda s, i: F.length(F.get(values, i)) >= LEAST_ASSIGNED))

    return F.concat(found(ASSIGNMENT, 0, long_enough), found(ACCESS_KEY, 1), found(HEX_STRING, 2))


def _weight(n: Column) -> Column:
    return F.when(n > 0, n * F.log2(n)).otherwise(0.0)


def _random_part(piece: Column, bits: Column) -> Column:
    """First start and last end of the windows of ``piece`` above ``bits``; null if there is none.

    The entropy of a window is log2(w) - sum(n log2 n) / w over the counts n of
    its characters.  Moving the window changes two counts, so only their terms
    are taken from the sum and put back.
    """
    enough = (math.log2(WINDOW) - bits) * WINDOW

    def step(state: Column, i: Column) -> Column:
        # The characters that the old and the new window share.
        shared = F.substr(piece, F.greatest(i - WINDOW + 2, F.lit(1)), F.least(i, F.lit(WINDOW - 1)))

        def change(c: Column) -> Column:
            return let(F.length(shared) - F.length(F.replace(shared, c, F.lit(""))),
                       lambda n: _weight(n + 1) - _weight(n))

        comes = change(F.substr(piece, i + 1, F.lit(1)))
        goes = F.when(i >= WINDOW, change(F.substr(piece, i - WINDOW + 1, F.lit(1)))).otherwise(0.0)
        total = state["total"] + comes - goes
        hit = (i >= WINDOW - 1) & (total <= enough)
        return F.struct(total.alias("total"),
                        F.coalesce(state["start"], F.when(hit, i - WINDOW + 1)).alias("start"),
                        F.when(hit, i + 1).otherwise(state["end"]).alias("end"))

    nothing = F.lit(None).cast("int")
    start = F.struct(F.lit(0.0).alias("total"), nothing.alias("start"), nothing.alias("end"))
    return F.aggregate(F.sequence(F.lit(0), F.length(piece) - 1), start, step)


def _entropy_spans(text: Column, allowed: tuple[str, ...]) -> Column:
    def part(span: Column) -> Column:
        def scanned(string: Column) -> Column:
            bits = F.when(string.rlike(HEX_CLASS), HEX_BITS).when(string.rlike(MIXED_CLASS), MIXED_BITS)
            named = reduce(lambda a, b: a | b, (string.rlike(p) for p in allowed), F.lit(False))
            starts = F.sequence(F.lit(0), F.greatest(F.length(string) - WINDOW, F.lit(0)), F.lit(_PIECE - WINDOW))
            parts = F.transform(starts, lambda at: let(
                _random_part(F.substr(string, at + 1, F.lit(_PIECE)), bits),
                lambda p: _span(span["start"] + at + p["start"], span["start"] + at + p["end"], 3)))
            hits = F.filter(parts, lambda p: p["start"].isNotNull())
            whole = let(hits, lambda h: F.when(F.size(h) > 0, _span(
                F.get(h, F.lit(0))["start"], F.element_at(h, -1)["end"], 3)))
            return F.when(bits.isNotNull() & ~named, whole)

        return let(F.substr(text, span["start"] + 1, span["end"] - span["start"]), scanned)

    spans = F.filter(F.transform(_matches(text, CANDIDATE), part), lambda s: s.isNotNull())
    return F.when(text.rlike(CANDIDATE), spans).otherwise(F.array().cast(_NO_SPANS))


def secret_spans(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """All secrets of a text, by start and then kind; ends are exclusive, positions count code points.

    ``kind`` is an index into :data:`KINDS`.  Strings found by their entropy
    are left out only where one match of a pattern covers them; others may overlap
    with matches.  A null text has none.
    """
    text = F.coalesce(text, F.lit(""))
    return let(_base_spans(text), lambda base: F.array_sort(F.concat(base, F.filter(
        _entropy_spans(text, allowed),
        lambda e: ~F.exists(base, lambda b: (b["start"] <= e["start"]) & (e["end"] <= b["end"]))))))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secrets_report(documents: DataFrame) -> DataFrame:
    """Per document: matches of each pattern, a digest of them, and all spans as ``kind:start:end``."""
    found = documents.select("doc_id", secret_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"] < 3)

    def number(kind: int) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select(
        "doc_id", *map(number, range(3)),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def redact_secrets(documents: DataFrame, mark: str = "[REDACTED]") -> DataFrame:
    """The documents with every secret in their text replaced by ``mark``; all columns stay.

    Null and empty texts stay as they are.
    """
    text = F.col("text")

    def rewritten(spans: Column) -> Column:
        def step(state: Column, s: Column) -> Column:
            kept = F.substr(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
            new = F.when(s["start"] >= state["at"], F.concat(kept, F.lit(mark))).otherwise("")
            return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], new).alias("out"))

        clean = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                            lambda s: F.concat(s["out"], F.substr(text, s["at"] + 1, F.length(text))))
        return F.when(F.size(spans) > 0, clean).otherwise(text)

    redacted = documents.withColumn("text", let(secret_spans(text), rewritten))
    if "n_chars" in documents.columns:
        redacted = redacted.withColumn("n_chars", F.when(text.isNotNull(), F.length("text").cast("long")))
    return redacted


def secret_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan every document of the table for secrets."""
    return secrets_report(read_table(spark, tables_dir, "documents"))
