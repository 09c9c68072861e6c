"""Jobs over the typed point sets (``points`` with ``point_sets``).

Each function reads the tables under a folder and returns one result
DataFrame. Every set is processed in the same plan with its own parameters,
which are attached to the points by a join on set_id against the small
parameter table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballgrid.functions.storage import reuse
from ballgrid.operators import distance, grid, outliers, reach, regions
from ballgrid.sources import points as src
from ballgrid.sources.tables import read_table

KEYS = ["set_id"]


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return reuse(src.clean_points(read_table(spark, base_dir, "points")))


def _points(spark: SparkSession, base_dir: str, *params: str) -> DataFrame:
    """Valid points of sets listed in point_sets, renamed to (set_id, id, x, y) plus parameters."""
    pts = _clean(spark, base_dir).withColumnRenamed("point_id", "id")
    return src.with_parameters(pts, read_table(spark, base_dir, "point_sets"), *params)


def clean_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid points: repeats collapsed, missing or non-finite coordinates left out."""
    return _clean(spark, base_dir).select("point_id", "set_id", "x", "y")


def point_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points left out by clean_points, with the reason."""
    return src.point_rejects(read_table(spark, base_dir, "points"))


def point_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of valid points per set."""
    return _clean(spark, base_dir).groupBy("set_id").agg(F.count(F.lit(1)).alias("num_points"))


def neighbor_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unordered pairs of valid points of a set within the set's radius D."""
    return distance.neighbor_pairs(_points(spark, base_dir, "d"), KEYS)


def ball_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid point with the number of points of its set within D, itself included."""
    out = distance.ball_counts(_points(spark, base_dir, "d"), KEYS)
    return out.select("set_id", F.col("id").alias("point_id"), "ball_count")


def exact_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid points whose ball of radius D holds at most M points."""
    out = distance.exact_outliers(_points(spark, base_dir, "d", "m"), KEYS)
    return out.select("set_id", F.col("id").alias("point_id"), "x", "y", "ball_count")


def top_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per set, the K exact outliers with the smallest ball counts (ties to the smaller id)."""
    out = distance.exact_outliers(_points(spark, base_dir, "d", "m", "k"), KEYS, carry=["k"])
    ranked = outliers.top_outliers(out, KEYS, "k")
    return ranked.select(
        "set_id", "rank", F.col("id").alias("point_id"), "x", "y", "ball_count"
    )


def assign_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid point with its grid cell for the set's radius."""
    cells = grid.assign_cells(_points(spark, base_dir, "d"))
    return cells.select("set_id", F.col("id").alias("point_id"), "cell_i", "cell_j")


def _cell_counts(spark: SparkSession, base_dir: str, *params: str) -> DataFrame:
    cells = grid.assign_cells(_points(spark, base_dir, "d", *params))
    return grid.cell_counts(cells, KEYS, list(params))


def cell_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points per non-empty grid cell of each set."""
    return _cell_counts(spark, base_dir).select("set_id", "cell_i", "cell_j", "size")


def cell_neighborhoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each non-empty cell with the points of its 3 x 3 and 7 x 7 blocks."""
    out = grid.cell_neighborhoods(_cell_counts(spark, base_dir), KEYS)
    return out.select("set_id", "cell_i", "cell_j", "size", "n3", "n7")


def _classified(spark: SparkSession, base_dir: str) -> DataFrame:
    return grid.grid_status(_points(spark, base_dir, "d", "m"), KEYS)


def classify_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each non-empty cell labelled inlier, sure or uncertain."""
    return _classified(spark, base_dir).select(
        "set_id", "cell_i", "cell_j", "size", "n3", "n7", "status"
    )


def approx_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per set, the points in sure cells and the points in uncertain cells."""
    return grid.approx_outliers(_classified(spark, base_dir), KEYS)


def smallest_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per set, the K non-empty cells with the fewest points."""
    return grid.smallest_cells(_cell_counts(spark, base_dir, "k"), KEYS, "k")


def grid_outlier_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid point lying in a sure or an uncertain cell."""
    out = outliers.grid_outlier_points(_points(spark, base_dir, "d", "m"), KEYS)
    return out.select(
        "set_id", F.col("id").alias("point_id"), "x", "y", "cell_i", "cell_j", "status"
    )


def outlier_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per set: points, exact outliers, sure outliers and uncertain points side by side."""
    return outliers.outlier_report(_points(spark, base_dir, "d", "m"), KEYS)


def point_outlier_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per point: grid cell, the cell's status and block counts, and the exact ball count."""
    out = outliers.point_outlier_status(_points(spark, base_dir, "d", "m"), KEYS)
    return out.select(
        "set_id",
        F.col("id").alias("point_id"),
        "cell_i",
        "cell_j",
        "n3",
        "n7",
        "status",
        "ball_count",
        "is_outlier",
    )


# Radii and outlier bounds scanned by the parameter sweep.
SWEEP_D = [0.25, 0.5, 1.0, 2.0, 4.0]
SWEEP_M = [1, 3, 5, 10, 20]


def outlier_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact and grid outlier totals of every set over a grid of D and M values."""
    pts = _clean(spark, base_dir).withColumnRenamed("point_id", "id")
    return outliers.outlier_sweep(pts, KEYS, SWEEP_D, SWEEP_M)


def dense_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid point's role: inside a connected dense region, an outlier at the edge of one, or isolated."""
    found = regions.dense_regions(_points(spark, base_dir, "d", "m"), KEYS)
    return found.select("set_id", F.col("id").alias("point_id"), "role", "region_id")


# Shares of a set's points, in thousandths, that may be outliers.
OUTLIER_SHARES = [1, 10, 50]


def choose_radius(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per set, the smallest radius D that makes no more than 1, 10 or 50 of a thousand points outliers."""
    return reach.choose_radius(_points(spark, base_dir, "d", "m"), "set_id", OUTLIER_SHARES)
