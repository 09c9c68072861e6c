"""Jobs over the shared event and embedding tables.

Events are read as 2-D points (x = user_id, y = value) and as a stream of
bucketed values; embeddings as 64-dimensional points. The parameters are
fixed here because those tables carry none of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballgrid.functions.storage import cut_lineage, reuse
from ballgrid.operators import distance, frequent, grid, kcenter
from ballgrid.sources.items import stream_lengths
from ballgrid.sources.shared import embedding_points, event_items, event_points
from ballgrid.sources.tables import read_table

# Ball radius and outlier bound used for the event points.
EVENT_D = 5.005
EVENT_M = 10


def _event_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return reuse(event_points(read_table(spark, base_dir, "events"))).withColumns(
        {"d": F.lit(EVENT_D), "m": F.lit(EVENT_M).cast("long")}
    )


def entry_event_grid_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sure outliers and uncertain points among the events seen as 2-D points."""
    classified = grid.grid_status(_event_points(spark, base_dir), [])
    return grid.approx_outliers(classified, [])


# Ball radius and outlier bound used for the embeddings.
EMBEDDING_D = 1.2
EMBEDDING_M = 3
EMBEDDING_DIM = 64


def event_exact_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events whose ball of radius 5.005 holds at most 10 events, with the ball count."""
    out = distance.exact_outliers(_event_points(spark, base_dir), [])
    return out.select("id", "ball_count")


def embedding_exact_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings whose ball of radius 1.2 over all 64 coordinates holds at most 3 of them."""
    pts = embedding_points(read_table(spark, base_dir, "embeddings"), EMBEDDING_DIM).withColumns(
        {"d": F.lit(EMBEDDING_D), "m": F.lit(EMBEDDING_M).cast("long")}
    )
    return distance.exact_outliers(pts, [], arrays=True).select("id", "ball_count")


# Centers and coreset groups of the event k-center run.
EVENT_CENTERS = 50
EVENT_GROUPS = 4


def event_kcenter_radius(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-round k-center radius of the event points, and grid outliers at that radius."""
    pts = _event_points(spark, base_dir).drop("d")
    centres = kcenter.two_round_centers(pts, [], EVENT_CENTERS, EVENT_GROUPS)
    radius = cut_lineage(kcenter.covering_radius(pts, centres, []).select("radius"))  # one row, read three times
    with_d = pts.crossJoin(F.broadcast(radius)).withColumn("d", F.col("radius"))
    positive = with_d.where(F.col("d") > 0)
    counts = grid.approx_outliers(grid.grid_status(positive, []), [])
    zero = grid.equal_point_status(with_d.where(F.col("d") == 0), [])
    totals = counts.unionByName(zero).agg(
        F.sum("sure_outliers").cast("long").alias("sure_outliers"),
        F.sum("uncertain_points").cast("long").alias("uncertain_points"),
    )
    return radius.crossJoin(totals)


# Sampler parameters of the event item stream.
EVENT_PHI = 0.07
EVENT_EPSILON = 0.02
EVENT_DELTA = 0.1
EVENT_SALT = 42


def event_frequent_items_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact, reservoir and sticky frequent items of the events seen as bucketed values."""
    events = read_table(spark, base_dir, "events")
    items = event_items(events)
    occ = items.groupBy("feed_id", "pos").agg(F.min("item").alias("item"))
    # n is 80% of the event rows (at least 1); t is the position itself.
    lengths = stream_lengths(events.select(F.lit(0).cast("long").alias("feed_id")))
    first = occ.join(lengths.select("feed_id", "n"), "feed_id").where(F.col("pos") <= F.col("n"))
    first = first.withColumn("t", F.col("pos")).drop("n")
    feeds = spark.createDataFrame(
        [(0, EVENT_PHI, EVENT_EPSILON, EVENT_DELTA, EVENT_SALT)],
        "feed_id long, phi double, epsilon double, delta double, draw_salt long",
    )
    constants = frequent.feed_constants(feeds, lengths)
    return frequent.frequent_items_report(first, constants)
