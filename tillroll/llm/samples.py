"""Bounded samples of labelled texts, to fit classifiers on."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts beyond this many bytes do not serve as training rows.
LONGEST = 20_000


def is_held_out(doc_id: Column) -> Column:
    """One document in five is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def balanced_ids(labelled: DataFrame, per_label: int) -> DataFrame:
    """Up to about ``per_label`` rows (doc_id, label) for each label, chosen by a hash of the id.

    ``labelled`` has the columns doc_id and label.
    """
    counts = {r.label: r.n for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return labelled.limit(0)
    every = F.create_map(*(F.lit(x) for label, n in counts.items() for x in (label, math.ceil(n / per_label))))
    return (labelled.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), every[F.col("label")]) == 0)
            .limit(2 * per_label * len(counts)))
