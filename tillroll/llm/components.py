"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import frozen


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node that has an edge; connected nodes have the same root.

    ``edges`` has two columns of longs, which should be spread like hashes.
    Each pass labels every node with the smallest of itself and its neighbours,
    puts labels in place of nodes and drops the edges that have become loops or
    repeat others, so the graph shrinks fast: a star is gone after two passes.
    Each pass is written out, so none depends on the ones before it.
    """
    def simple(a: F.Column, b: F.Column, of: DataFrame) -> DataFrame:
        return frozen(of.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).filter("a <> b").distinct(), "links")

    left = simple(*map(F.col, edges.columns), edges)
    passes = []
    while not passes or not left.isEmpty():
        both = left.union(left.select("b", "a")).groupBy("a").agg(F.min("b").alias("near"))
        labels = frozen(both.select(F.col("a").alias("node"), F.least("a", "near").alias("root")), "labels")
        passes.append(labels)
        left = simple(F.col("root_a"), F.col("root_b"), left.join(labels.toDF("a", "root_a"), "a").join(labels.toDF("b", "root_b"), "b"))
    roots = passes.pop()
    while passes:
        later = roots.toDF("root", "last")
        roots = passes.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return frozen(roots, "roots")
