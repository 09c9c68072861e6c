"""Mixing sources to target weights by weighted sampling without replacement.

A source whose target exceeds its size is taken whole as often as it fits; the
rest is drawn by Efraimidis-Spirakis keys, exponential draws divided by the
documents' quality weights, smallest first. Keys are sorted only where it
matters: sizes are first summed by source and bucket of the key range, and only
the bucket that a source's budget ends in is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballgrid.llm.texts import words

#: Parts of the key range, for each source.
BUCKETS = 4096


def size_and_weight(text: Column) -> dict[str, Column]:
    """Number of words of a text, and a quality weight: the share of its words that are distinct, at least 0.1."""
    own = words(text)
    return {"size": F.size(own).cast("long"), "weight": F.greatest(F.try_divide(F.size(F.array_distinct(own)), F.size(own)), F.lit(0.1))}


def source_targets(sizes: DataFrame, shares: tuple[int, ...], epochs: float, total: float) -> DataFrame:
    """Targets by source, which share ``total`` times all sizes by weight, none above ``epochs`` times its size.

    The common level is the largest of those that leave out 0, 1, 2 ... of the
    sources that reach their limit first.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weighed = sizes.withColumn("place", F.row_number().over(order) - 1).withColumns(
        {"share": F.element_at(F.array(*map(F.lit, shares)), (F.col("place") % len(shares) + 1).cast("int")), "limit": F.col("source_size") * epochs}
    )
    everything, before = Window.partitionBy(), Window.orderBy(F.col("limit") / F.col("share"), "place").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / (F.sum("share").over(everything) - F.coalesce(F.sum("share").over(before), F.lit(0)))
    return weighed.withColumn("level", level).select(
        "source", "source_size", F.least("limit", F.max("level").over(everything) * F.col("share")).alias("target")
    )


def with_keys(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with each document's draw and the part of the key range that it lies in."""
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = docs.drop("source_size", "target", "taken").withColumn("_key", -F.log(uniform) / F.col("weight"))
    return keyed.withColumn("_bucket", F.floor((1 - F.exp(-F.col("_key"))) * BUCKETS))


def source_plan(docs: DataFrame, *, shares: tuple[int, ...] = (5, 2, 1), epochs: float = 2.0, total: float = 1.5, seed: int = 7) -> DataFrame:
    """One row for every source: how often it is taken whole, and the key up to which the rest is drawn."""
    keyed = with_keys(docs, seed)
    sums = keyed.groupBy("source", "_bucket").agg(F.sum("size").alias("held"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("held").alias("source_size")), shares, epochs, total)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.withColumn("_epochs", whole).withColumn("_budget", F.round(F.col("target") - F.col("_epochs") * F.col("source_size")).cast("long"))
    so_far = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        sums.withColumn("_before", F.coalesce(F.sum("held").over(so_far), F.lit(0)))
        .join(budgets.select(F.col("source").alias("s"), "_budget"), F.col("source").eqNullSafe(F.col("s")))
        .where((F.col("_before") < F.col("_budget")) & (F.col("_budget") <= F.col("_before") + F.col("held")))
        .select("s", F.col("_bucket").alias("b"), "_before", "_budget")
    )
    up_to = Window.partitionBy("s").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        keyed.select("source", "_bucket", "_key", "size")
        .join(ends, F.col("source").eqNullSafe(F.col("s")) & (F.col("_bucket") == F.col("b")))
        .groupBy("s", "_before", "_budget", "_key")
        .agg(F.sum("size").alias("_tied"))
        .withColumn("_left", F.col("_budget") - F.col("_before") - F.coalesce(F.sum("_tied").over(up_to), F.lit(0)))
        .where((F.col("_left") > 0) & (F.col("_left") <= F.col("_tied")))
        .select(F.col("s").alias("c"), F.col("_key").alias("_cut"), "_left", "_tied")
    )
    return budgets.join(cuts, F.col("source").eqNullSafe(F.col("c")), "left").select(F.col("source").alias("_source"), "source_size", "target", "_epochs", "_cut", "_left", "_tied")


def take(docs: DataFrame, plan: DataFrame, *, seed: int = 7) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``taken`` by a ``source_plan`` of the same documents and seed."""
    drawn = F.when(F.col("_key") < F.col("_cut"), F.col("size")).when(F.col("_key") == F.col("_cut"), F.floor(F.col("size") * F.col("_left") / F.col("_tied"))).otherwise(0)
    mixed = with_keys(docs, seed).join(plan, F.col("source").eqNullSafe(F.col("_source")))
    return mixed.withColumn("taken", (F.col("_epochs") * F.col("size") + drawn).cast("long")).drop("_source", "_key", "_bucket", "_epochs", "_cut", "_left", "_tied")


def mix(docs: DataFrame, *, shares: tuple[int, ...] = (5, 2, 1), epochs: float = 2.0, total: float = 1.5, seed: int = 7) -> DataFrame:
    """Decide how much of every document a mix takes.

    ``docs`` has ``doc_id``, ``source``, ``size`` and ``weight`` (above 0).
    Sources in code point order, null last, weigh ``shares`` in turn. Returns
    ``docs`` with ``source_size``, ``target`` and ``taken``, which replace
    columns of these names. The document at which a source's budget ends is
    taken in part. Rows that repeat a ``doc_id`` share a key and are taken
    alike. Equal input gives equal results.
    """
    return take(docs, source_plan(docs, shares=shares, epochs=epochs, total=total, seed=seed), seed=seed)
