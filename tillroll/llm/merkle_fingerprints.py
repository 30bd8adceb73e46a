"""Fingerprints of texts as Merkle trees over sections and paragraphs.

A text is cut into paragraphs (its lines, long ones after every 64 characters
or so, at a blank; every 8 in short texts, where an edit would else touch them all), paragraphs are grouped into sections, and the root is a digest of all
section digests.  Equal roots mean equal texts; where roots differ, the
branches that differ tell which paragraphs were edited.

The fingerprint is one string: the root, a colon, and the sections separated by
commas.  A section is its own short digest followed by those of its paragraphs,
eight hex digits each.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm.texts import let

#: Take every character of a text exactly once.
PARAGRAPH = r"[^\n]{1,64}[^\n ]*[ \n]?|\n"
SHORT_PARAGRAPH = r"[^\n]{1,8}[^\n ]*[ \n]?|\n"
#: Texts of up to so many characters are cut into short paragraphs.
SHORT_TEXT = 256
SECTION = 16
_SHORT = 8


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; a null text has that of an empty one."""
    def tree(leaves: Column) -> Column:
        def section(at: Column) -> Column:
            return let(F.slice(leaves, at + 1, F.lit(SECTION)), lambda part: F.struct(
                F.md5(F.array_join(part, "").cast("binary")).alias("digest"),
                F.array_join(F.transform(part, lambda x: F.substring(x, 1, _SHORT)), "").alias("leaves")))

        starts = F.when(F.size(leaves) > 0, F.sequence(F.lit(0), F.size(leaves) - 1, F.lit(SECTION))).otherwise(
            F.array().cast("array<int>"))
        return let(F.transform(starts, section), lambda sections: F.concat(
            F.md5(F.array_join(F.transform(sections, lambda s: s["digest"]), "").cast("binary")), F.lit(":"),
            F.array_join(F.transform(sections, lambda s: F.concat(
                F.substring(s["digest"], 1, _SHORT), s["leaves"])), ",")))

    text = F.coalesce(text, F.lit(""))
    short, long = (F.regexp_extract_all(text, F.lit(p), F.lit(0)) for p in (SHORT_PARAGRAPH, PARAGRAPH))
    paragraphs = F.when(F.length(text) <= SHORT_TEXT, short).otherwise(long)
    return let(F.transform(paragraphs, lambda p: F.md5(p.cast("binary"))), tree)


def _sections(tree: Column) -> Column:
    return F.filter(F.split(F.substring_index(tree, ":", -1), ","), lambda s: s != "")


def _paragraphs(tree: Column) -> Column:
    """Short digests of the paragraphs, those of sections dropped."""
    return F.flatten(F.transform(_sections(tree), lambda s: F.regexp_extract_all(
        F.substr(s, F.lit(_SHORT + 1)), F.lit(".{8}"), F.lit(0))))


def likeness(left: Column, right: Column) -> Column:
    """How much of two texts is the same: 1 if all, 0 if no paragraph is, else twice the common ones over all of both.

    Different paragraphs are counted once, but no more can be common than the text
    with fewer paragraphs has, so a line repeated 50 times is not like one repeated 100 times.
    """
    def shared(a: Column, b: Column) -> Column:
        most = 2 * F.least(F.size(a), F.size(b)) / F.greatest(F.size(a) + F.size(b), F.lit(1))
        return let(F.size(F.array_intersect(a, b)), lambda n: F.least(most, 2 * n / F.greatest(
            F.size(F.array_union(a, b)) + n, F.lit(1))))

    return F.when(left == right, 1.0).otherwise(
        let(_paragraphs(left), lambda a: let(_paragraphs(right), lambda b: shared(a, b))))


def edited_paragraphs(old: Column, new: Column) -> Column:
    """Indexes of the paragraphs of ``new`` that ``old`` lacks; sections with equal digests aren't opened."""
    def within(known: Column, branches: Column) -> Column:
        def opened(section: Column, i: Column) -> Column:
            leaves = F.regexp_extract_all(F.substr(section, F.lit(_SHORT + 1)), F.lit(".{8}"), F.lit(0))
            fresh = F.filter(F.transform(leaves, lambda leaf, k: F.when(
                ~F.array_contains(known, leaf), i * SECTION + k)), lambda k: k.isNotNull())
            return F.when(F.array_contains(branches, section), F.array().cast("array<int>")).otherwise(fresh)

        return F.flatten(F.transform(_sections(new), opened))

    return let(_paragraphs(old), lambda known: let(_sections(old), lambda branches: within(known, branches)))
