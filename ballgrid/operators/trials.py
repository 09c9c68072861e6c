"""Repeated runs of the samplers over the same occurrences, to judge their parameters.

Run s draws with the number s in place of the feed's salt. All runs read the
occurrences together: an occurrence is repeated only for the runs that keep it,
so the runs add their samples' sizes, not copies of the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballgrid.functions.expressions import draw, draw_limit, drawn_within
from ballgrid.functions.storage import cut_lineage
from ballgrid.operators.frequent import RESERVOIR, STICKY, frequent_items, item_counts


def _drawn_runs(rows: DataFrame, tag: str, share: Column, runs: int) -> DataFrame:
    """Each row once for every ``run`` whose draw is at most ``share``."""
    each = F.explode(F.array(*[F.lit(run) for run in range(1, runs + 1)])).alias("run")
    limited = rows.withColumn("limit", draw_limit(share)).select("*", each)
    return limited.where(drawn_within(F.col("run"), tag, F.col("t"), F.col("limit"))).drop("limit")


def reservoir_runs(first: DataFrame, constants: DataFrame, runs: int) -> DataFrame:
    """The distinct items that each run's reservoir ends with: ``feed_id``, ``run`` and ``item``."""
    rows = first.select("feed_id", "t", "item").join(constants.select("feed_id", "m"), "feed_id")
    t, m = F.col("t"), F.col("m")
    writes = _drawn_runs(rows, "accept", m / t, runs)  # a share of 1 or more for the first m
    slot = F.when(t <= m, t - 1).otherwise(F.floor(draw(F.col("run"), "slot", t) * m))
    last = writes.groupBy("feed_id", "run", slot.alias("slot")).agg(F.max_by("item", "t").alias("item"))
    return last.select("feed_id", "run", "item").distinct()


def sticky_runs(first: DataFrame, constants: DataFrame, runs: int) -> DataFrame:
    """Each run's sticky table: ``feed_id``, ``run``, ``item`` and ``est_freq``.

    An item's first successful draws, at most one for each run, cut its
    occurrences into stretches. Every occurrence is counted once, in its
    stretch; a run's count is the sum of the stretches from its own draw on.
    """
    rows = first.select("feed_id", "t", "item")
    drawn = rows.join(constants.select("feed_id", "rate"), "feed_id")
    hits = _drawn_runs(drawn, "sticky", F.col("rate"), runs)
    # About r rows for each feed and run, whatever the length of the feed.
    admitted = cut_lineage(hits.groupBy("feed_id", "run", "item").agg(F.min("t").alias("first_t")))
    starts = admitted.groupBy("feed_id", "item").agg(F.sort_array(F.collect_set("first_t")).alias("starts"))
    stretch = F.size(F.filter("starts", lambda start: start <= F.col("t"))).alias("stretch")
    counted = rows.join(F.broadcast(starts), ["feed_id", "item"]).groupBy("feed_id", "item", stretch).agg(F.count("*").alias("own"))
    own_start = F.array_position("starts", F.col("first_t"))
    known = admitted.join(starts, ["feed_id", "item"]).select("feed_id", "run", "item", own_start.alias("from"))
    later = known.join(counted, ["feed_id", "item"]).where(F.col("stretch") >= F.col("from"))
    return later.groupBy("feed_id", "run", "item").agg(F.sum("own").alias("est_freq"))


def sampler_trials(first: DataFrame, constants: DataFrame, runs: int) -> DataFrame:
    """How many items each run of each sampler reports, and how many of the truly frequent ones it finds and misses.

    One row per feed, method and run, also for runs that report nothing.
    ``structure_size`` is m for the reservoir and the table's rows for sticky sampling.
    """
    true = cut_lineage(frequent_items(item_counts(first), constants).select("feed_id", "item", F.lit(1).alias("true")))
    sticky = cut_lineage(sticky_runs(first, constants, runs))
    enough = sticky.join(constants.select("feed_id", "sticky_threshold"), "feed_id").where(F.col("est_freq") >= F.col("sticky_threshold"))
    reported = (
        reservoir_runs(first, constants, runs).withColumn("method", F.lit(RESERVOIR))
        .unionByName(enough.select("feed_id", "run", "item", F.lit(STICKY).alias("method")))
        .join(true, ["feed_id", "item"], "left")
        .groupBy("feed_id", "method", "run").agg(F.count("*").alias("num_reported"), F.count("true").alias("num_true"))
    )
    sizes = sticky.groupBy("feed_id", "run").agg(F.count("*").alias("table_size")).withColumn("method", F.lit(STICKY))
    methods = F.explode(F.array(F.lit(RESERVOIR), F.lit(STICKY))).alias("method")
    every = constants.select("feed_id", "m", methods).select("*", F.explode(F.sequence(F.lit(1), F.lit(runs))).alias("run"))
    keys, none = ["feed_id", "method", "run"], F.lit(0)
    found = every.join(true.groupBy("feed_id").agg(F.count("*").alias("frequent")), "feed_id", "left").join(sizes, keys, "left").join(reported, keys, "left")
    return found.select(
        *keys,
        F.when(F.col("method") == RESERVOIR, F.col("m")).otherwise(F.coalesce("table_size", none)).cast("long").alias("structure_size"),
        F.coalesce("num_reported", none).cast("long").alias("num_reported"),
        F.coalesce("num_true", none).cast("long").alias("num_true"),
        (F.coalesce("frequent", none) - F.coalesce("num_true", none)).cast("long").alias("num_missed"),
    )
