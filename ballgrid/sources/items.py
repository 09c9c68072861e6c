"""The item log: occurrences, stream positions and quality figures.

A feed's stream order is position order. Rows sharing (feed_id, pos) are
redelivered copies of one occurrence. An occurrence's 1-based rank t by
position is computed without a window over a whole feed: positions are cut
into blocks, a window inside each block (at most ``BLOCK`` occurrences) numbers
its rows, the blocks are counted, and a running sum over the small block table
gives each block's offset. A feed holding most of the log therefore still
spreads over many tasks. Copies meet in the tasks of their block too, so the log
is shuffled and sorted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballgrid.functions.expressions import integer_value
from ballgrid.functions.storage import spread

# Positions per block when numbering occurrences.
BLOCK = 1 << 16


def in_blocks(rows: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per (feed_id, pos), with the ``block`` of its position and its ``place`` there (1-based).

    Of copies, every other column keeps its least value. Few rows are copies, so
    they go to their blocks as they are; looking for copies before that would
    hold a whole file's rows in one task.
    """
    others = [F.min(name).alias(name) for name in rows.columns if name not in ("feed_id", "pos")]
    blocked = spread(rows.withColumn("block", F.expr(f"pos div {block}")), "feed_id", "block")
    keys = ["feed_id", "block", "pos"]
    if others:
        once = blocked.groupBy(*keys).agg(*others)
    else:  # sorted, where distinct() would hash every position
        copy = F.row_number().over(Window.partitionBy(*keys).orderBy("pos"))
        once = blocked.withColumn("copy", copy).where("copy = 1").drop("copy")
    return once.withColumn("place", F.row_number().over(Window.partitionBy("feed_id", "block").orderBy("pos")))


def occurrences(log: DataFrame, with_arrival: bool = True) -> DataFrame:
    """One row per (feed_id, pos): the item and (optionally) the earliest received_at of its copies."""
    columns = ["feed_id", "pos", "item", *(["received_at"] if with_arrival else [])]
    return in_blocks(log.select(*columns)).select(*columns)


def with_positions(occ: DataFrame, block: int = BLOCK) -> DataFrame:
    """Add ``t``, the rank of each occurrence by pos within its feed (1-based), to occurrences as they are or from :func:`in_blocks`."""
    placed = occ if "place" in occ.columns else in_blocks(occ, block)
    counts = placed.groupBy("feed_id", "block").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy("feed_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__c").over(w), F.lit(0))).drop("__c")
    return (
        placed.join(offsets, ["feed_id", "block"], "inner")
        .withColumn("t", (F.col("__off") + F.col("place")).cast("long"))
        .drop("block", "place", "__off")
    )


def stream_lengths(occ: DataFrame) -> DataFrame:
    """Per feed, n = floor(0.8 * occurrences), at least 1, and the occurrence count."""
    per_feed = occ.groupBy("feed_id").agg(F.count(F.lit(1)).alias("occurrences"))
    n = F.greatest(F.floor(F.lit(0.8) * F.col("occurrences")), F.lit(1)).cast("long")
    return per_feed.withColumn("n", n)


def first_n(positioned: DataFrame, lengths: DataFrame) -> DataFrame:
    """Occurrences with t <= n of their feed; ``lengths`` has one row per feed with n."""
    return (
        positioned.join(F.broadcast(lengths.select("feed_id", "n")), "feed_id", "inner")
        .where(F.col("t") <= F.col("n"))
        .drop("n")
    )


def item_stream_audit(log: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per feed: rows, occurrences, redeliveries, position range and gaps, late rows, odd tokens.

    A late row is an occurrence first received after some occurrence with a
    greater position; the earliest arrival among later positions is a suffix
    minimum, computed per block and over the block table as for positions.
    """
    rows = log.groupBy("feed_id").agg(F.count(F.lit(1)).alias("rows"))
    occ = occurrences(log).withColumn("__blk", F.expr(f"pos div {block}"))
    blocks = occ.groupBy("feed_id", "__blk").agg(F.min("received_at").alias("__bmin"))
    later_blocks = Window.partitionBy("feed_id").orderBy(F.col("__blk").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn("__after_blk", F.min("__bmin").over(later_blocks)).drop("__bmin")
    later_rows = Window.partitionBy("feed_id", "__blk").orderBy(F.col("pos").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    occ = occ.withColumn("__after_row", F.min("received_at").over(later_rows)).join(
        blocks, ["feed_id", "__blk"], "inner"
    )
    after = F.least(F.col("__after_row"), F.col("__after_blk"))
    late = F.coalesce(F.col("received_at") > after, F.lit(False))
    stats = occ.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.min("pos").alias("min_pos"),
        F.max("pos").alias("max_pos"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
        F.count(F.when(integer_value(F.col("item")).isNull(), F.lit(1))).alias("non_integer_items"),
        F.count_distinct("item").alias("distinct_items"),
    )
    out = rows.join(stats, "feed_id", "inner")
    return out.select(
        "feed_id",
        "rows",
        "occurrences",
        (F.col("rows") - F.col("occurrences")).alias("redelivered_rows"),
        "min_pos",
        "max_pos",
        (F.col("max_pos") - F.col("min_pos") + 1 - F.col("occurrences")).alias("missing_positions"),
        "late_rows",
        "non_integer_items",
        "distinct_items",
    )
