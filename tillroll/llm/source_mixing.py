"""Mix sources by temperature: small sources are repeated, no document is lost.

A source with token share p gets a weight in proportion to p^a.  With a = 1 the
mix is the corpus as it is; a smaller exponent lifts small sources.  The
smallest exponent is used that keeps the entropy of the weights within a target
and no source repeated more often than a limit.  The largest source is read
once, so every document appears at least once.

Budgets are met by blocks of documents.  Each pass over a source takes its
blocks in another order, and the last pass stops when the budget is spent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.texts import frozen
from tillroll.sources.tables import read_table

#: A source is repeated this many times at most, and its weight tempered until the entropy of all
#: weights reaches this share of the highest possible one.
REPETITION_LIMIT, ENTROPY_SHARE = 1.5, 0.95
BLOCKS = 64
_PROBES, _PASSES = 16, 4


def n_tokens(text: Column) -> Column:
    """Four bytes of UTF-8 as the measure of a token, begun ones included; none for a null or empty text.

    Words would not do: a script without spaces has one word a sentence.
    """
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("long")


def _source(df: DataFrame) -> Column:
    return F.coalesce(df["source"].cast("string"), F.lit(""))


def _block(df: DataFrame) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).cast("int")


def mixing_exponent(sources: DataFrame, repetition_limit: float, entropy_share: float) -> float:
    """The smallest exponent from 0 to 1 that meets both limits; ``sources`` has a row with ``tokens`` for each.

    Both limits hold at larger exponents once they hold at one, so the bracket
    is narrowed by probing it: each pass is one aggregate over the sources.
    """
    whole = sources.agg(F.sum("tokens"), F.max("tokens"), F.min("tokens"), F.count("*")).first()
    total, most, least, n = whole
    if not n or most == least:
        return 1.0
    share = F.col("tokens") / F.lit(total)
    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        probes = [low + (high - low) * i / _PROBES for i in range(_PROBES)]
        sums = sources.agg(*(x for a in probes for x in (
            F.sum(F.pow(share, F.lit(a))), F.sum(F.pow(share, F.lit(a)) * F.ln(share))))).first()
        for i, a in enumerate(probes):
            z, weighted = sums[2 * i], sums[2 * i + 1]
            entropy = math.log(z) - a * weighted / z
            if (least / most) ** (a - 1) <= repetition_limit and entropy <= entropy_share * math.log(n):
                high = a
                break
            low = a
    return high


def block_schedule(blocks: DataFrame, repetition_limit: float = REPETITION_LIMIT,
                   entropy_share: float = ENTROPY_SHARE) -> DataFrame:
    """Which blocks of which source are read, how often and where in the mix.

    ``blocks`` has ``source``, ``block`` and ``tokens``.  Returns a row for each
    reading of a block: ``copy`` counts the readings from 0, ``position`` is its
    place in the mix from 0 to 1.  Reading by position keeps the sources in
    proportion all along.  Sources without tokens are read once.
    """
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("total"))
    weighed = sources.filter("total > 0").withColumnRenamed("total", "tokens")
    exponent = mixing_exponent(weighed, repetition_limit, entropy_share)
    most = weighed.agg(F.max("tokens")).first()[0] or 1
    readings = F.when(F.col("total") > 0, F.pow(F.col("total") / F.lit(most), F.lit(exponent - 1))).otherwise(1.0)
    planned = (blocks.join(sources.withColumn("readings", readings), "source")
               .withColumn("copy", F.explode(F.sequence(F.lit(0), F.ceil("readings").cast("int") - 1))))
    order = (Window.partitionBy("source", "copy").orderBy(F.xxhash64("source", "copy", "block"), "block")
             .rowsBetween(Window.unboundedPreceding, -1))
    at = F.col("copy") * F.col("total") + F.coalesce(F.sum("tokens").over(order), F.lit(0))
    budget = F.col("readings") * F.col("total")
    return (planned.withColumn("at", at)
            .filter((F.col("copy") == 0) | (F.col("at") + F.col("tokens") / 2 <= budget))
            .select("source", "block", "copy", F.coalesce(F.least(F.col("at") / F.when(budget > 0, budget), F.lit(1.0)),
                                                          F.lit(0.0)).alias("position")))


def _scheduled(rows: DataFrame, schedule: DataFrame) -> DataFrame:
    """Join ``mix_source`` and ``mix_block`` with the schedule, of a row per source, block and reading."""
    schedule = schedule.select(F.col("source").alias("at_source"), F.col("block").alias("at_block"), "copy", "position")
    return rows.join(schedule, (F.col("mix_source") == F.col("at_source")) & (F.col("mix_block") == F.col("at_block")))


def _blocks(rows: DataFrame) -> DataFrame:
    return frozen(rows.groupBy(F.col("mix_source").alias("source"), F.col("mix_block").alias("block"))
                  .agg(F.sum("n_tokens").alias("tokens")), "mix-blocks")


def mix_plan(documents: DataFrame, **limits: float) -> DataFrame:
    """Every reading of every document: doc_id, source, n_tokens, block, copy and position in the mix.

    Documents without text are read as often as their block.  A null source counts as an
    empty one, and repeated rows are planned row by row.
    """
    rows = frozen(documents.select("doc_id", "source", _source(documents).alias("mix_source"),
                                   _block(documents).alias("mix_block"), n_tokens(F.col("text")).alias("n_tokens")),
                  "mix-tokens")
    return _scheduled(rows, block_schedule(_blocks(rows), **limits)).select(
        "doc_id", "source", "n_tokens", F.col("mix_block").alias("block"), "copy", "position")


def mix_documents(documents: DataFrame, **limits: float) -> DataFrame:
    """The documents, each as often as the mix reads it, with all their columns.

    Rows with nulls, empty texts and repeated rows stay, as in ``mix_plan``.
    """
    keys = _source(documents).alias("mix_source"), _block(documents).alias("mix_block")
    schedule = block_schedule(_blocks(documents.select(*keys, n_tokens(F.col("text")).alias("n_tokens"))), **limits)
    return _scheduled(documents.select(F.struct("*").alias("document"), *keys), schedule).select("document.*")


def source_mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan the mix of all documents of the table."""
    return mix_plan(read_table(spark, tables_dir, "documents"))
