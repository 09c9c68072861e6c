"""Streaming jobs over the item log, each reading ``item_stream`` as a file stream once.

Every job runs into a fresh folder below the session's checkpoint folder and
returns its finished table as a batch DataFrame. n per feed is a parameter
of the stream; here it is derived from the log table by a Spark aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballgrid.functions.params import check_feed
from ballgrid.functions.storage import scratch_path
from ballgrid.operators import frequent
from ballgrid.sources import items as src
from ballgrid.sources.tables import read_table
from ballgrid.streaming.items import ingest_item_stream, item_log_stream
from ballgrid.streaming.lines import ingest_point_stream, point_line_stream, read_points
from ballgrid.streaming.summaries import ItemSummaries


def table_glob(base_dir: str, name: str) -> str:
    """A pattern for just the table's path: file streams read a folder directly, but a single file only by a pattern."""
    return f"{base_dir}/{name}.parque[t]"


def _stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_log_stream(spark, table_glob(base_dir, "item_stream"))


def _lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    feeds = read_table(spark, base_dir, "feeds").select("feed_id")
    listed = read_table(spark, base_dir, "item_stream").select("feed_id", "pos").join(F.broadcast(feeds), "feed_id", "left_semi")
    return src.stream_lengths(src.in_blocks(listed))


def run_item_stream_ingest(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Write every occurrence of the stream once, keyed by (feed_id, pos); returns the table."""
    return ingest_item_stream(spark, stream, out_dir).occurrences(spark)


def item_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The item log read as a stream and written once per occurrence."""
    return run_item_stream_ingest(spark, _stream(spark, base_dir), scratch_path(spark, "ingest"))


def _summaries(spark: SparkSession, base_dir: str, label: str, *wanted: str, keep_rows: bool = False) -> ItemSummaries:
    """The log read as a stream into the wanted summaries."""
    constants = frequent.feed_constants(read_table(spark, base_dir, "feeds"), _lengths(spark, base_dir))
    summaries = ItemSummaries(spark, scratch_path(spark, label), constants, wanted, keep_rows)
    summaries.run(_stream(spark, base_dir))
    return summaries


def first_n_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each feed's first n occurrences, read from the log as a stream and written once each."""
    return _summaries(spark, base_dir, "first-n", keep_rows=True).first_rows()


def item_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact item counts per feed, kept up to date over the log read as a stream."""
    return _summaries(spark, base_dir, "counts", "counts").result("counts")


def reservoir_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reservoir per feed, kept up to date over the log read as a stream; draws keyed by t."""
    return _summaries(spark, base_dir, "reservoir", "reservoir").result("reservoir")


def sticky_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sticky-sampling table per feed, kept up to date over the log read as a stream."""
    return _summaries(spark, base_dir, "sticky", "sticky").result("sticky")


# Longer than any feed: all occurrences count.
NO_END = 2**63 - 1


def run_frequent_item_changes(spark: SparkSession, stream: DataFrame, feeds: DataFrame, out_dir: str) -> DataFrame:
    """Add the stream's available input to the daily counts below ``out_dir`` and compare each day with the one before."""
    constants = frequent.feed_constants(feeds, feeds.select("feed_id", F.lit(NO_END).alias("n")))
    summaries = ItemSummaries(spark, out_dir, constants, ["daily-counts"])
    summaries.run(stream)
    return summaries.written("changes", frequent.frequent_item_changes(summaries.result("daily-counts"), feeds))


def frequent_item_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and day, which items are frequent and which became or stopped being so, from the log read as a stream."""
    return run_frequent_item_changes(spark, _stream(spark, base_dir), read_table(spark, base_dir, "feeds"), scratch_path(spark, "changes"))


def run_frequent_items_job(
    spark: SparkSession, stream: DataFrame, feeds: DataFrame, lengths: DataFrame, out_dir: str
) -> DataFrame:
    """Read the stream once, stop at n per feed, and write the three methods' report.

    Parameters are validated before the stream starts; the report is written
    below ``out_dir`` and returned as read back.
    """
    n_by_feed = {r["feed_id"]: r["n"] for r in lengths.collect()}
    for f in feeds.collect():
        check_feed(f["phi"], f["epsilon"], f["delta"], n_by_feed.get(f["feed_id"], 1))
    constants = frequent.feed_constants(feeds, lengths)
    summaries = ItemSummaries(spark, out_dir, constants)
    summaries.run(stream)
    report = frequent.summaries_report(*(summaries.result(name) for name in ("counts", "reservoir", "sticky")), constants)
    return summaries.written("report", report)


def frequent_items_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The frequent-items job over the item log read as a stream."""
    return run_frequent_items_job(
        spark,
        _stream(spark, base_dir),
        read_table(spark, base_dir, "feeds"),
        _lengths(spark, base_dir),
        scratch_path(spark, "frequent-job"),
    )


def run_point_ingest_stream(spark: SparkSession, stream: DataFrame, point_sets: DataFrame, out_dir: str) -> DataFrame:
    """Ingest point files from a stream of their lines; returns the typed points table."""
    ingest_point_stream(spark, stream, point_sets, out_dir)
    return read_points(spark, out_dir)


def point_ingest_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed points of each file's latest load, maintained from point_lines read as a stream."""
    return run_point_ingest_stream(
        spark,
        point_line_stream(spark, table_glob(base_dir, "point_lines")),
        read_table(spark, base_dir, "point_sets"),
        scratch_path(spark, "point-stream"),
    )
