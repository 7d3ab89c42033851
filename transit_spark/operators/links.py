"""Links of the stop network whose closure would split it.

A spanning forest is grown by letting every part of the network pick its least
edge to another part. Its edges, walked along both sides, form one tour per
part, in which the stops beyond an edge are one unbroken stretch. Edges outside
the forest get random marks at both ends: a stretch that no other edge leaves
meets each mark twice, so its marks cancel out. All steps halve what is left to
do, so their number grows with the logarithm of the network, however long its
lines are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transit_spark.operators.graph import settled, trip_steps

c = F.col


def _network(stop_times: DataFrame) -> DataFrame:
    """Undirected edges between different stops, each a pair of (feed, stop) nodes in order."""
    steps = trip_steps(stop_times).where(c("from_stop") != c("to_stop"))
    ends = [F.struct("_category", end("from_stop", "to_stop").alias("stop_id")) for end in (F.least, F.greatest)]
    return steps.select(ends[0].alias("a"), ends[1].alias("b")).distinct()


def spanning_forest(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges ``a``, ``b`` that connect the network without a cycle, and the ``root`` of every ``node``."""
    nodes = edges.select(c("a").alias("node")).union(edges.select("b")).distinct()
    roots = settled(nodes.withColumn("root", c("node")))
    between = settled(edges.select("a", "b", c("a").alias("from_root"), c("b").alias("to_root")))
    forest = [edges.limit(0)]
    while between.limit(1).count():
        both = between.unionByName(between.select("a", "b", c("to_root").alias("from_root"), c("from_root").alias("to_root")))
        picked = settled(both.groupBy(c("from_root").alias("root")).agg(F.min(F.struct("a", "b", "to_root")).alias("edge"))
                      .select("root", "edge.*"))
        forest.append(picked.select("a", "b"))
        # Only two parts that picked the same edge point at each other; the lesser one of them stays a root.
        back = picked.select(c("root").alias("to_root"), c("to_root").alias("back"))
        above = settled(picked.join(back, "to_root").select("root", F.when(
            (c("back") == c("root")) & (c("root") < c("to_root")), c("root")).otherwise(c("to_root")).alias("up")))
        while True:
            higher = settled(above.join(above.select(c("root").alias("up"), c("up").alias("top")), "up").select("root", "up", "top"))
            above = higher.select("root", c("top").alias("up"))
            if not higher.where(c("up") != c("top")).limit(1).count():
                break
        roots = settled(roots.join(above, "root", "left").select("node", F.coalesce("up", "root").alias("root")))
        moved = between.join(above.select(c("root").alias("from_root"), c("up").alias("left")), "from_root") \
            .join(above.select(c("root").alias("to_root"), c("up").alias("right")), "to_root")
        between = settled(moved.where(c("left") != c("right"))
                       .select("a", "b", c("left").alias("from_root"), c("right").alias("to_root")))
    return settled(reduce(DataFrame.unionByName, forest).distinct()), roots


def _tour(edges: DataFrame, forest: DataFrame, roots: DataFrame) -> DataFrame:
    """Every forest edge in both directions with the one that follows it, null at the end of a part's tour.

    ``mark`` and ``check`` hold the random marks of the stop that an edge leaves,
    on its first outgoing edge only.
    """
    others = edges.join(forest, ["a", "b"], "left_anti").select("a", "b", F.xxhash64("a", "b").alias("mark"),
                                                                F.xxhash64("b", "a", F.lit("check")).alias("check"))
    marks = (others.select(c("a").alias("at"), "mark", "check").union(others.select("b", "mark", "check"))
             .groupBy("at").agg(F.bit_xor("mark").alias("mark"), F.bit_xor("check").alias("check")))
    out = forest.select(c("a").alias("at"), c("b").alias("to")).union(forest.select("b", "a"))
    around = Window.partitionBy("at").orderBy("to")
    whole = around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turns = (out.join(roots.where(c("node") == c("root")).select(c("node").alias("at"), F.lit(True).alias("is_root")), "at", "left")
             .withColumn("first", F.first("to").over(whole))
             .withColumn("turn", F.coalesce(F.lead("to").over(around), F.when(c("is_root").isNull(), c("first")))))
    # Who arrives at a stop from ``to`` goes on to ``turn``.
    follow = turns.select(c("to").alias("at"), c("at").alias("to"), F.when(c("turn").isNotNull(), F.struct(
        c("at"), c("turn").alias("to"))).alias("next"))
    marked = turns.join(marks, "at", "left").select("at", "to", *[
        F.when(c("to") == c("first"), c(name)).alias(name) for name in ("mark", "check")])
    return follow.join(marked, ["at", "to"]).select(
        F.struct("at", "to").alias("arc"), "next", *[F.coalesce(name, F.lit(0)).alias(name) for name in ("mark", "check")])


def critical_links(stop_times: DataFrame) -> DataFrame:
    """Links without which their two stops are no longer connected, and the stops left on either side.

    All edges between two stops are one link. Two marks of 64 random bits decide
    whether another way exists, so a wrong answer is practically impossible.
    """
    edges = settled(_network(stop_times))
    forest, roots = spanning_forest(edges)
    tour = settled(_tour(edges, forest, roots))
    # Marks after each step up to the end of the tour, and the number of steps from it on; every pass doubles the reach.
    reach = tour.withColumn("steps", F.lit(1).cast("long"))
    while reach.where(c("next").isNotNull()).limit(1).count():
        ahead = reach.select(c("arc").alias("next"), c("next").alias("further"), c("steps").alias("more"),
                             c("mark").alias("m"), c("check").alias("k"))
        reach = settled(reach.join(ahead, "next", "left").select(
            "arc", c("further").alias("next"), c("mark").bitwiseXOR(F.coalesce("m", F.lit(0))).alias("mark"),
            c("check").bitwiseXOR(F.coalesce("k", F.lit(0))).alias("check"),
            (c("steps") + F.coalesce("more", F.lit(0))).alias("steps")))
    own = tour.select("arc", c("mark").alias("m"), c("check").alias("k"))
    at, to = c("arc.at"), c("arc.to")
    links = (reach.join(own, "arc").groupBy(F.least(at, to).alias("a"), F.greatest(at, to).alias("b"))
             .agg(F.bit_xor(c("mark").bitwiseXOR(c("m"))).alias("mark"), F.bit_xor(c("check").bitwiseXOR(c("k"))).alias("check"),
                  F.max_by(to, "steps").alias("beyond"), ((F.max("steps") - F.min("steps") + 1) / 2).cast("long").alias("size"))
             .where((c("mark") == 0) & (c("check") == 0)))
    sizes = roots.groupBy("root").agg(F.count(F.lit(1)).alias("whole"))
    whole = roots.join(sizes, "root").select(c("node").alias("a"), "whole")
    beyond_a = c("beyond") == c("a")
    return links.join(whole, "a").select(
        "a._category", c("a.stop_id").alias("stop_a"), c("b.stop_id").alias("stop_b"),
        F.when(beyond_a, c("size")).otherwise(c("whole") - c("size")).alias("size_a"),
        F.when(beyond_a, c("whole") - c("size")).otherwise(c("size")).alias("size_b"))
