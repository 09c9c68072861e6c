"""Frequent-item jobs over the item log (``item_stream`` with ``feeds``), read as a batch.

Per feed, the stream is its occurrences in position order; n is 80% of the
feed's occurrences (at least 1). Only feeds listed in ``feeds`` take part,
except in the audit, which covers every feed present in the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballgrid.functions.params import param_checks as _param_checks
from ballgrid.functions.storage import reuse
from ballgrid.operators import frequent, trials
from ballgrid.sources import items as src
from ballgrid.sources.tables import read_table


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "item_stream")


def _listed_occurrences(spark: SparkSession, base_dir: str) -> DataFrame:
    feeds = read_table(spark, base_dir, "feeds").select("feed_id")
    listed = _log(spark, base_dir).select("feed_id", "pos", "item").join(F.broadcast(feeds), "feed_id", "left_semi")
    return src.in_blocks(listed)


def _prepared(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(first n occurrences with t, per-feed lengths, per-feed constants)."""
    occ = reuse(_listed_occurrences(spark, base_dir))
    lengths = reuse(src.stream_lengths(occ))
    first = reuse(src.first_n(src.with_positions(occ), lengths))
    constants = frequent.feed_constants(read_table(spark, base_dir, "feeds"), lengths)
    return first, lengths, constants


def first_n(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, exactly its first n occurrences in position order."""
    first, _, _ = _prepared(spark, base_dir)
    return first.select("feed_id", "pos", "t", "item")


def item_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact count of every distinct item among each feed's first n occurrences."""
    first, _, _ = _prepared(spark, base_dir)
    return frequent.item_counts(first)


def distinct_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed: n, occurrences kept and distinct items among them."""
    first, lengths, _ = _prepared(spark, base_dir)
    per_feed = first.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("item").alias("distinct_items")
    )
    return lengths.select("feed_id", "n").join(per_feed, "feed_id", "inner").select(
        "feed_id", "n", "occurrences", "distinct_items"
    )


def frequent_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, the items whose exact count reaches phi * n, in numeric order."""
    first, _, constants = _prepared(spark, base_dir)
    return frequent.frequent_items(frequent.item_counts(first), constants)


def reservoir_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, the reservoir of m = ceil(1 / phi) occurrences with repeatable draws."""
    first, _, constants = _prepared(spark, base_dir)
    return frequent.reservoir_sample(first, constants)


def reservoir_frequent_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, the distinct items held in the reservoir, in numeric order."""
    first, _, constants = _prepared(spark, base_dir)
    return frequent.reservoir_frequent_items(frequent.reservoir_sample(first, constants))


def sticky_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, the sticky-sampling table."""
    first, _, constants = _prepared(spark, base_dir)
    return frequent.sticky_counts(first, constants)


def sticky_frequent_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, the sticky-table items whose partial count reaches (phi - epsilon) * n."""
    first, _, constants = _prepared(spark, base_dir)
    return frequent.sticky_frequent_items(frequent.sticky_counts(first, constants), constants)


def frequent_items_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, the exact, reservoir and sticky reports side by side with true/false flags."""
    first, _, constants = _prepared(spark, base_dir)
    return frequent.frequent_items_report(first, constants)


def stream_constants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, the derived sampler constants and thresholds."""
    _, _, constants = _prepared(spark, base_dir)
    return constants.select(
        "feed_id", "n", "m", "r", "rate", "exact_threshold", "sticky_threshold"
    )


def item_stream_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed quality summary of the item log."""
    return src.item_stream_audit(_log(spark, base_dir))


def param_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every violated parameter rule of point_sets and feeds."""
    return _param_checks(read_table(spark, base_dir, "point_sets"), read_table(spark, base_dir, "feeds"))


def reservoir_sample_bounded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, a uniform sample of m occurrences of the first n (one row per sampled t), drawn anew on each run."""
    first, _, constants = _prepared(spark, base_dir)
    return frequent.fresh_reservoir(first, constants).select("feed_id", "t", "pos", "item")


def sticky_frequent_items_bounded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, the sticky-sampling frequent items with their partial counts, drawn anew on each run."""
    first, _, constants = _prepared(spark, base_dir)
    return frequent.sticky_frequent_items(frequent.fresh_sticky(first, constants), constants).select("feed_id", "item", "est_freq")


# Repeated runs of each sampler.
TRIALS = 20


def sampler_trials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, how often the samplers miss frequent items or report others over twenty runs."""
    first, _, constants = _prepared(spark, base_dir)
    return trials.sampler_trials(first, constants, TRIALS)
