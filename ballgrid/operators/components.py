"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballgrid.functions.storage import written
from ballgrid.operators.ranking import join_groups


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of the links ``(a, b)`` the smallest node that it is connected to.

    Returns ``node`` and ``component``. In each round every node draws a number
    and joins the neighbour with the lowest one, unless its own is lower. Nodes
    that joined the same one become one, so the graph shrinks by a third or more
    on average, whatever its shape, and all rounds together move little more
    than the first. Rounds are written as tables, whose sizes Spark knows; it
    estimates a checkpoint by the joins before it, and these estimates would
    grow until planning takes longer than the work.
    """
    edges = written(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    rounds = []
    while not edges.isEmpty():
        drawn = [F.xxhash64(F.lit(len(rounds)), end) for end in ("a", "b")]
        lowest = edges.groupBy("a").agg(F.min_by("b", drawn[1]).alias("b"))
        joined = written(lowest.select(F.col("a").alias("node"), F.when(drawn[0] <= drawn[1], F.col("a")).otherwise(F.col("b")).alias("to")))
        rounds.append(joined)
        ends = edges.join(joined.toDF("a", "to_a"), "a").join(joined.toDF("b", "to_b"), "b")
        edges = written(ends.where("to_a <> to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct())
    if not rounds:
        return edges.toDF("node", "component")
    last = rounds.pop()
    while rounds:
        last = rounds.pop().join(last.toDF("to", "last"), "to", "left").select("node", F.coalesce("last", "to").alias("to"))
    last = written(last)
    groups = written(last.groupBy("to").agg(F.min("node").alias("component"), F.count("*").alias("rows")))
    return join_groups(last, groups, ["to"]).select("node", "component")
