"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_spark.llm.text import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node of ``edges`` (columns ``a``, ``b``).

    Each round hangs all neighbours of a node on its smallest neighbour, first
    those above it, then those below it, until every node hangs on its root. Only
    minima are gathered per node, so one node may have any number of edges.
    """
    current = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .distinct(), "component-edges")
    state = _digest(current)
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hubs = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("hub"))
        upper = both.join(hubs, "a").where("b > a").select(F.col("b").alias("a"), F.col("hub").alias("b"))
        upper = upper.where("a <> b")
        lows = upper.groupBy("a").agg(F.min("b").alias("hub"))
        lower = upper.join(lows, "a").select(F.explode(F.array(
            F.struct("a", F.col("hub").alias("b")), F.struct(F.col("b").alias("a"), F.col("hub").alias("b")))).alias("e"))
        current = stored(lower.select("e.a", "e.b").where("a <> b").distinct(), "component-edges")
        last, state = state, _digest(current)
        if state == last:
            break
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root")))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
