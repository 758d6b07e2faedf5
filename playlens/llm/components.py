"""Connected components of an undirected graph, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.storage import stored


def _is_settled(pointers: DataFrame) -> bool:
    """Whether every node has one pointer, to a node that has none."""
    ends = pointers.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).union(
        pointers.select("b", F.lit(0), F.lit(1)))
    return (ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
            .where("out > 1 OR (out = 1 AND into = 1)").isEmpty())


def connected_components(edges: DataFrame, job: str = "components") -> DataFrame:
    """``(node, component)`` for every node with an edge in ``edges(a, b)`` to another node.

    A component is named by its smallest node.  Each round first moves every
    node's larger neighbours to the smallest node around, then its smaller ones,
    until every node points straight at its component's smallest; the number of
    rounds grows with the logarithm of the longest path.  Minima are combined
    before each shuffle, so a node with very many neighbours is no bottleneck.
    Edges from a node to itself and rows with a null end are ignored.
    """
    pointers = stored(
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), job)
    while not _is_settled(pointers):
        both = pointers.union(pointers.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        spread = (both.where("b > a").join(lowest, "a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = spread.groupBy("a").agg(F.min("b").alias("low"))
        pointers = stored(
            spread.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest).where("a <> b").distinct(), job)
    return pointers.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        pointers.select("b", "b").distinct())
