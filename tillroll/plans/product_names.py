"""Product names that differ from another by one typing error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Names with as many characters or more are looked up by their halves.
_LONG = 64


def _forms(name: F.Column) -> F.Column:
    """Hashes such that two names one error apart share one.

    Both become equal when each loses at most one character, so a name gives
    itself and all texts that lack one of its characters.  That would be many
    for a long name; there, the error leaves the beginning or the end alone.
    Lengths differ by one at most, so the two half lengths of each have one in common.
    """
    n = F.length(name)
    without = F.transform(F.sequence(F.lit(1), n), lambda i: F.xxhash64(F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1))))
    half = F.array(*(F.floor((n + up) / 2).cast("int") for up in (0, 1)))
    ends = F.concat(F.transform(half, lambda h: F.xxhash64(h, F.substr(name, F.lit(1), h))),
                    F.transform(half, lambda h: F.xxhash64(-h, F.substr(name, n - h + 3))))
    none = F.array().cast("array<bigint>")
    return F.array_distinct(F.concat(F.array(F.xxhash64(name)), F.when((n > 0) & (n <= _LONG), without).otherwise(none),
                                      F.when(n >= _LONG, ends).otherwise(none)))


def _neighbours_swapped(a: F.Column, b: F.Column) -> F.Column:
    """Whether exchanging two neighbouring characters turns ``a`` into ``b``, which is as long and not equal."""
    first = F.array_min(F.filter(F.sequence(F.lit(1), F.length(a)), lambda i: F.substr(a, i, F.lit(1)) != F.substr(b, i, F.lit(1))))
    swapped = F.concat(F.substr(a, F.lit(1), first - 1), F.substr(a, first + 1, F.lit(1)), F.substr(a, first, F.lit(1)),
                       F.substr(a, first + 2))
    return swapped == b


def misspelt_names(names: DataFrame) -> DataFrame:
    """Pairs of names one typing error apart: ``rare_name, common_name, rare_lines, common_lines``.

    ``names`` has a column ``name``, one row per use.  An error is a character
    that is missing, added or replaced, or two neighbours swapped.  Names whose
    digits differ are sizes or years, not errors.  Only names that share a form are compared.
    The name on fewer rows is the rare one, at a tie the later one in code-point order.
    """
    counted = names.where("name IS NOT NULL").groupBy("name").agg(F.count("*").alias("lines"))
    keyed = counted.withColumn("id", F.xxhash64("name"))
    forms = keyed.select("id", F.xxhash64(F.regexp_replace("name", "[^0-9]", "")).alias("digits"),
                         F.explode(_forms(F.col("name"))).alias("form"))
    pairs = (forms.alias("a").join(forms.alias("b"), ["form", "digits"]).where("a.id < b.id")
             .select(F.col("a.id").alias("id"), F.col("b.id").alias("other")).distinct())
    sides = pairs.join(keyed, "id").select(F.struct("lines", "name").alias("x"), "other").join(
        keyed.withColumnRenamed("id", "other"), "other").select("x", F.struct("lines", "name").alias("y"))
    a, b = F.col("x.name"), F.col("y.name")
    near = F.levenshtein(a, b)
    same_digits = F.regexp_replace(a, "[^0-9]", "") == F.regexp_replace(b, "[^0-9]", "")
    matches = sides.where(same_digits & ((near == 1) | ((near == 2) & (F.length(a) == F.length(b)) & _neighbours_swapped(a, b))))
    y_rarer = (F.col("y.lines") < F.col("x.lines")) | ((F.col("y.lines") == F.col("x.lines")) & (b > a))
    ordered = matches.select(F.when(y_rarer, F.col("y")).otherwise(F.col("x")).alias("rare"),
                             F.when(y_rarer, F.col("x")).otherwise(F.col("y")).alias("common"))
    return ordered.select(F.col("rare.name").alias("rare_name"), F.col("common.name").alias("common_name"),
                          F.col("rare.lines").alias("rare_lines"), F.col("common.lines").alias("common_lines"))
