"""Frequent items over the first n occurrences of each feed.

Three methods report estimated frequent items:

* exact: items whose count reaches phi * n;
* reservoir: a uniform sample of m = ceil(1 / phi) occurrences; its distinct
  items are reported without a threshold;
* sticky: an item not yet tracked is admitted with probability r / n, where
  r = ln(1 / (delta * phi)) / epsilon, and then counted; items whose partial
  count reaches (phi - epsilon) * n are reported.

The samplers are written relationally. A reservoir slot ends up holding the
last item written to it, so the sequential algorithm is a filter (the
occurrences that are written at all) plus a max-by per slot. Only an item's
first successful admission draw matters to sticky sampling, so it is a
minimum per item and a count of the occurrences from there on. Draws are
seeded hashes of the position, so results do not depend on partitioning,
batch boundaries or arrival order.

Inputs carry ``feed_id``, ``pos``, ``t`` (1-based rank by position) and
``item``; constants come from :func:`feed_constants`.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballgrid.functions.expressions import draw, numeric_order
from ballgrid.functions.params import check_feed

EXACT = "exact"
RESERVOIR = "reservoir"
STICKY = "sticky"


def feed_constants(feeds: DataFrame, lengths: DataFrame) -> DataFrame:
    """Per feed: phi, epsilon, delta, draw_salt, n, m, r, rate and both thresholds.

    m and r depend on the parameters alone and are computed in Python doubles
    from the small feeds table; the thresholds and the rate multiply or divide
    by n inside Spark, which gives the same IEEE results. Nothing is rounded:
    0.07 * 100 is 7.000000000000001, so a count of 7 does not reach it.

    Joins send these few rows to the occurrences; a shuffle by feed would give
    a whole feed to one task.
    """
    spark = feeds.sparkSession
    rows = []
    for f in feeds.select("feed_id", "phi", "epsilon", "delta", "draw_salt").collect():
        check_feed(f["phi"], f["epsilon"], f["delta"])
        m = math.ceil(1.0 / f["phi"])
        r = math.log(1.0 / (f["delta"] * f["phi"])) / f["epsilon"]
        rows.append((f["feed_id"], f["phi"], f["epsilon"], f["delta"], f["draw_salt"], m, r))
    schema = "feed_id long, phi double, epsilon double, delta double, draw_salt long, m long, r double"
    params = spark.createDataFrame(rows, schema)
    constants = params.join(lengths.select("feed_id", "n"), "feed_id", "inner").select(
        "*",
        (F.col("r") / F.col("n")).alias("rate"),
        (F.col("phi") * F.col("n")).alias("exact_threshold"),
        ((F.col("phi") - F.col("epsilon")) * F.col("n")).alias("sticky_threshold"),
    )
    return F.broadcast(constants)


def _ranked(df: DataFrame, partition: list[str]) -> DataFrame:
    """Rank items 1, 2, ... in numeric order within each partition.

    Only reported items are ranked; a feed reports at most about 1 / threshold
    of its stream, so these partitions are small by construction.
    """
    w = Window.partitionBy(*partition).orderBy(*numeric_order(F.col("item")))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def item_counts(first: DataFrame) -> DataFrame:
    """Exact count of every distinct item (exact string identity) per feed."""
    return first.groupBy("feed_id", "item").agg(F.count(F.lit(1)).alias("freq"))


def frequent_items(counts: DataFrame, constants: DataFrame) -> DataFrame:
    """Items with freq >= phi * n, ranked in numeric order."""
    hits = counts.join(constants.select("feed_id", "exact_threshold"), "feed_id", "inner").where(
        F.col("freq") >= F.col("exact_threshold")
    )
    return _ranked(hits, ["feed_id"]).select("feed_id", "rank", "item", "freq")


def reservoir_sample(
    first: DataFrame, constants: DataFrame, accept_col: str | None = None, slot_col: str | None = None
) -> DataFrame:
    """The reservoir of m slots after the first n occurrences, one row per filled slot.

    Occurrence t <= m goes to slot t - 1; a later one is written when
    u('accept', t) <= m / t, to slot floor(u('slot', t) * m). A slot keeps its
    last write. ``accept_col`` and ``slot_col`` may name columns of ``first``
    holding other draws (a uniform value and a slot) to use instead.
    """
    c = constants.select("feed_id", "m", "draw_salt")
    withc = first.join(c, "feed_id", "inner")
    salt = F.col("draw_salt")
    early = F.col("t") <= F.col("m")
    u_accept = F.col(accept_col) if accept_col else draw(salt, "accept", F.col("t"))
    accepted = u_accept <= F.col("m") / F.col("t")
    late_slot = F.col(slot_col) if slot_col else F.floor(draw(salt, "slot", F.col("t")) * F.col("m"))
    slot = F.when(early, F.col("t") - 1).otherwise(late_slot)
    writes = withc.where(early | accepted).withColumn("slot", slot.cast("int"))
    last = writes.groupBy("feed_id", "slot").agg(
        F.max_by(F.struct("pos", "t", "item"), F.col("t")).alias("w")
    )
    return last.select("feed_id", "slot", "w.pos", "w.t", "w.item")


def add_counts(counts: DataFrame, rows: DataFrame, constants: DataFrame) -> DataFrame:
    """Item counts after more occurrences."""
    return counts.unionByName(item_counts(rows)).groupBy("feed_id", "item").agg(F.sum("freq").alias("freq"))


def add_daily_counts(counts: DataFrame, rows: DataFrame, constants: DataFrame) -> DataFrame:
    """Item counts by ``day`` after more occurrences."""
    added = rows.groupBy("feed_id", "day", "item").agg(F.count(F.lit(1)).alias("freq"))
    return counts.unionByName(added).groupBy("feed_id", "day", "item").agg(F.sum("freq").alias("freq"))


def add_to_reservoir(sample: DataFrame, rows: DataFrame, constants: DataFrame) -> DataFrame:
    """The reservoir after more occurrences: each slot keeps its last write."""
    writes = sample.unionByName(reservoir_sample(rows, constants))
    last = writes.groupBy("feed_id", "slot").agg(F.max_by(F.struct("pos", "t", "item"), "t").alias("w"))
    return last.select("feed_id", "slot", "w.pos", "w.t", "w.item")


def add_to_sticky(table: DataFrame, rows: DataFrame, constants: DataFrame) -> DataFrame:
    """The sticky table after more occurrences, all later in ``t`` than those it has counted.

    An item in the table counts all of them; another one counts from its first
    successful draw on.
    """
    admitted = _admitted(rows, constants).withColumn("est_freq", F.lit(0).cast("long"))
    known = table.unionByName(admitted).groupBy("feed_id", "item").agg(F.min("first_t").alias("first_t"), F.sum("est_freq").alias("est_freq"))
    return known.unionByName(_counted_from(rows, known)).groupBy("feed_id", "item").agg(F.sum("est_freq").alias("est_freq"), F.min("first_t").alias("first_t"))


def fresh_salt(constants: DataFrame, seed: int | None = None) -> DataFrame:
    """``constants`` with another salt for every feed: random, or fixed by ``seed``."""
    base = random.SystemRandom().getrandbits(62) if seed is None else seed
    return constants.withColumn("draw_salt", F.xxhash64(F.lit(base), "feed_id"))


def fresh_reservoir(first: DataFrame, constants: DataFrame, seed: int | None = None) -> DataFrame:
    """:func:`reservoir_sample` with new draws on each call, unless ``seed`` fixes them."""
    return reservoir_sample(first, fresh_salt(constants, seed))


def fresh_sticky(first: DataFrame, constants: DataFrame, seed: int | None = None) -> DataFrame:
    """:func:`sticky_counts` with new draws on each call, unless ``seed`` fixes them."""
    return sticky_counts(first, fresh_salt(constants, seed))


def reservoir_frequent_items(sample: DataFrame) -> DataFrame:
    """Distinct items of the reservoir, ranked in numeric order."""
    items = sample.select("feed_id", "item").distinct()
    return _ranked(items, ["feed_id"]).select("feed_id", "rank", "item")


def sticky_counts(first: DataFrame, constants: DataFrame, draw_col: str | None = None) -> DataFrame:
    """The sticky-sampling table: admitted items with est_freq and first_t.

    first_t is the item's first occurrence whose draw u('sticky', t) <= r / n;
    est_freq counts its occurrences from there on. The admitted items form a
    table of about r rows per feed; the count joins it back to the occurrences.
    ``draw_col`` may name a column of ``first`` holding other uniform draws.
    """
    return _counted_from(first, _admitted(first, constants, draw_col)).select("feed_id", "item", "est_freq", "first_t")


def _admitted(rows: DataFrame, constants: DataFrame, draw_col: str | None = None) -> DataFrame:
    """Items with a successful draw, and the ``t`` of the first."""
    drawn = rows.join(constants.select("feed_id", "rate", "draw_salt"), "feed_id", "inner")
    u = F.col(draw_col) if draw_col else draw(F.col("draw_salt"), "sticky", F.col("t"))
    return drawn.where(u <= F.col("rate")).groupBy("feed_id", "item").agg(F.min("t").alias("first_t"))


def _counted_from(rows: DataFrame, admitted: DataFrame) -> DataFrame:
    """Occurrences of each admitted item from its ``first_t`` on.

    Of n draws at rate r / n about r succeed, so the admitted items are few
    whatever n is. They go to the occurrences, and an item that makes up much
    of a feed is counted where its rows are.
    """
    starts = F.broadcast(admitted.select("feed_id", "item", "first_t"))
    later = rows.select("feed_id", "item", "t").join(starts, ["feed_id", "item"], "inner").where(F.col("t") >= F.col("first_t"))
    return later.groupBy("feed_id", "item", "first_t").agg(F.count(F.lit(1)).alias("est_freq"))


def sticky_frequent_items(sticky: DataFrame, constants: DataFrame) -> DataFrame:
    """Tracked items with est_freq >= (phi - epsilon) * n, ranked in numeric order."""
    hits = sticky.join(constants.select("feed_id", "sticky_threshold"), "feed_id", "inner").where(
        F.col("est_freq") >= F.col("sticky_threshold")
    )
    return _ranked(hits, ["feed_id"]).select("feed_id", "rank", "item", "est_freq")


def frequent_items_report(first: DataFrame, constants: DataFrame) -> DataFrame:
    """The three methods' reported items side by side, from the first n occurrences."""
    return summaries_report(item_counts(first), reservoir_sample(first, constants), sticky_counts(first, constants), constants)


def summaries_report(counts: DataFrame, sample: DataFrame, sticky: DataFrame, constants: DataFrame) -> DataFrame:
    """The three methods' reported items side by side, from their summaries.

    One row per (feed_id, method, item) with its rank within the method,
    is_true (the item is an exact frequent item), structure_size (distinct
    items counted, m, or the sticky table size) and num_reported.
    """
    known = constants.select("feed_id", "m", "exact_threshold", "sticky_threshold")
    exact = counts.join(known, "feed_id").where(F.col("freq") >= F.col("exact_threshold")).select("feed_id", "item")
    tracked = sticky.join(known, "feed_id").where(F.col("est_freq") >= F.col("sticky_threshold")).select("feed_id", "item")
    reported = None
    for method, items, sizes in (
        (EXACT, exact, counts.groupBy("feed_id").agg(F.count(F.lit(1)).alias("structure_size"))),
        (RESERVOIR, sample.select("feed_id", "item").distinct(), known.select("feed_id", F.col("m").alias("structure_size"))),
        (STICKY, tracked, sticky.groupBy("feed_id").agg(F.count(F.lit(1)).alias("structure_size"))),
    ):
        part = items.withColumn("method", F.lit(method)).join(sizes, "feed_id")
        reported = part if reported is None else reported.unionByName(part)
    # The exact items are among the reported ones, so the flag needs no further join.
    true = F.max(F.col("method") == EXACT).over(Window.partitionBy("feed_id", "item"))
    num = F.count(F.lit(1)).over(Window.partitionBy("feed_id", "method"))
    ranked = _ranked(reported.withColumn("is_true", true), ["feed_id", "method"]).withColumn("num_reported", num)
    return ranked.select("feed_id", "method", "rank", "item", "is_true", F.col("structure_size").cast("long").alias("structure_size"), "num_reported")


def frequent_item_changes(daily: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per feed and day, the items that are frequent then or were on the feed's day before.

    ``daily`` counts items by day; an item is frequent on a day if it makes up
    phi of the feed's occurrences that day. ``status`` is new, kept or dropped.
    A day before is the latest earlier one with occurrences.
    """
    totals = daily.groupBy("feed_id", "day").agg(F.sum("freq").alias("total"))
    least = F.col("phi") * F.col("total")
    next_day = F.lead("day").over(Window.partitionBy("feed_id").orderBy("day"))
    days = totals.join(feeds.select("feed_id", "phi"), "feed_id").select("feed_id", "day", least.alias("least"), next_day.alias("next_day"))
    # At most 1 / phi items a day.
    frequent = daily.join(days, ["feed_id", "day"]).where(F.col("freq") >= F.col("least"))
    keys = ["feed_id", "day", "item"]
    now = frequent.select(*keys, F.lit(True).alias("now"))
    before = frequent.where("next_day is not null").select("feed_id", F.col("next_day").alias("day"), "item", F.lit(True).alias("before"))
    status = F.when(F.col("now").isNull(), "dropped").when(F.col("before").isNull(), "new").otherwise("kept")
    changes = now.join(before, keys, "full").select(*keys, status.alias("status"))
    return changes.join(daily, keys, "left").select(*keys, F.coalesce("freq", F.lit(0)).cast("long").alias("freq"), "status")
