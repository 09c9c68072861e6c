"""Typed 2-D points and their per-set parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballgrid.functions.expressions import is_finite

POINT_COLUMNS = ["point_id", "set_id", "x", "y"]


def distinct_points(points: DataFrame) -> DataFrame:
    """One row per point_id; rows sharing a point_id are copies of one point."""
    return points.select(*POINT_COLUMNS).dropDuplicates(["point_id"])


def clean_points(points: DataFrame) -> DataFrame:
    """Valid points: one row per point_id with non-null, finite x and y.

    Very large finite values stay; distinct ids with equal coordinates stay
    separate points.
    """
    valid = is_finite(F.col("x")) & is_finite(F.col("y"))
    return distinct_points(points.where(valid))


def point_rejects(points: DataFrame) -> DataFrame:
    """Points that clean_points leaves out, with reason 'null' or 'non_finite'."""
    reason = (
        F.when(F.col("x").isNull() | F.col("y").isNull(), F.lit("null"))
        .when(~(is_finite(F.col("x")) & is_finite(F.col("y"))), F.lit("non_finite"))
    )
    return (
        distinct_points(points)
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("point_id", "set_id", "reason")
    )


def set_parameters(point_sets: DataFrame) -> DataFrame:
    """Per-set parameters under the short names the operators read.

    d: ball radius, m: largest outlier ball count, k: how many outliers and
    cells to list, centers_k: number of k-center centers, groups_l: number of
    coreset groups, dim: point dimension.
    """
    return point_sets.select(
        "set_id",
        "set_name",
        "stored_as",
        "dim",
        F.col("radius_d").cast("double").alias("d"),
        F.col("max_ball_m").cast("long").alias("m"),
        F.col("list_k").cast("long").alias("k"),
        F.col("centers_k").cast("long").alias("centers_k"),
        F.col("groups_l").cast("long").alias("groups_l"),
    )


def with_parameters(points: DataFrame, point_sets: DataFrame, *names: str) -> DataFrame:
    """Attach the named parameters of each point's set; points of unknown sets drop out.

    The parameter table has one row per set, so the join is planned as a
    broadcast by Spark's own size estimate.
    """
    params = set_parameters(point_sets).select("set_id", *names)
    return points.join(params, "set_id", "inner")
