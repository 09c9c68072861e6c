"""Outlier reports that combine the exact join and the grid.

All functions take a point frame: key columns, ``id``, ``x``, ``y`` (and
``coords`` when distances run over all coordinates) plus parameter columns
``d`` and ``m`` constant within a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballgrid.functions.storage import cut_lineage, reuse
from ballgrid.operators import distance, grid
from ballgrid.operators.ranking import top_k_per_group


def top_outliers(outliers: DataFrame, keys: Sequence[str], k: str | Column | int = "k", id_col: str = "id") -> DataFrame:
    """Per key, the k outliers with the smallest ball count, ties to the smaller id, ranked 1, 2, ..."""
    k_col = F.col(k) if isinstance(k, str) else k
    ranked = top_k_per_group(
        outliers, keys, [F.col("ball_count").asc(), F.col(id_col).asc()], k_col, split_col=id_col
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def grid_outlier_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Points of sure or uncertain cells, with their cell and its status."""
    cells = grid.assign_cells(points)
    status = (
        grid.grid_status(points, keys)
        .where(F.col("status") != grid.INLIER)
        .select(*keys, "cell_i", "cell_j", "status")
    )
    return cells.join(status, [*keys, "cell_i", "cell_j"], "inner")


def point_counts(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    return points.groupBy(*keys).agg(F.count(F.lit(1)).alias("num_points"))


def outlier_report(
    points: DataFrame,
    keys: Sequence[str],
    arrays: bool = False,
    exact_rows: DataFrame | None = None,
) -> DataFrame:
    """Per key: num_points, exact_outliers, sure_outliers, uncertain_points.

    The exact count is computed for every key whatever its size (or taken
    from ``exact_rows`` when the caller already has the exact outliers); the
    three per-key aggregates are small and joined on the key.
    """
    counts = point_counts(points, keys)
    if exact_rows is None:
        exact = distance.outlier_totals(points, keys, arrays=arrays)
    else:
        exact = exact_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("exact_outliers"))
    approx = grid.approx_outliers(grid.grid_status(points, keys), keys)
    out = counts.join(exact, list(keys), "left").join(approx, list(keys), "left")
    return out.select(
        *keys,
        "num_points",
        F.coalesce("exact_outliers", F.lit(0)).cast("long").alias("exact_outliers"),
        F.coalesce("sure_outliers", F.lit(0)).cast("long").alias("sure_outliers"),
        F.coalesce("uncertain_points", F.lit(0)).cast("long").alias("uncertain_points"),
    )


def point_outlier_status(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per point: its cell, the cell's n3, n7 and status, its exact ball count and is_outlier."""
    balls = distance.ball_counts(points, keys, carry=["m"])
    cells = grid.assign_cells(balls)
    status = grid.grid_status(points, keys).select(*keys, "cell_i", "cell_j", "n3", "n7", "status")
    out = cells.join(status, [*keys, "cell_i", "cell_j"], "inner")
    return out.withColumn("is_outlier", F.col("ball_count") <= F.col("m"))


def outlier_sweep(
    points: DataFrame, keys: Sequence[str], radii: Sequence[float], bounds: Sequence[int]
) -> DataFrame:
    """Exact and grid outlier totals per key for every (d, m) in radii x bounds.

    Ball counts depend on d only, so the exact join runs once per radius with
    the largest bound; each bound then counts the points at or below it. The
    same holds for the cell blocks, whose status is the only part that depends
    on m. Points are summed by coordinates once, before anything is repeated
    per radius.
    """
    places = reuse(distance.sites(points, keys))
    per_d = places.withColumn("radius", F.explode(F.array(*[F.lit(float(r)) for r in radii])))
    per_d = per_d.withColumns({"d": F.col("radius"), "m": F.lit(max(bounds)).cast("long")})
    dkeys = [*keys, "radius"]
    m_values = F.explode(F.array(*[F.lit(int(b)) for b in bounds])).alias("m")

    exact = (
        distance.sparse_sites(per_d, dkeys).select(*dkeys, "ball_count", "w", m_values)
        .where(F.col("ball_count") <= F.col("m"))
        .groupBy(*dkeys, "m")
        .agg(F.sum("w").alias("exact_outliers"))
    )

    cells = grid.cell_counts(grid.assign_cells(per_d), dkeys, weight="w")
    status = grid.classify_cells(grid.cell_neighborhoods(cells, dkeys).select("*", m_values), "m")
    approx = grid.approx_outliers(status, [*dkeys, "m"])

    base = (
        point_counts(points, keys)
        .select(*keys, F.explode(F.array(*[F.lit(float(r)) for r in radii])).alias("radius"))
        .select(*keys, "radius", m_values)
    )
    out = base.join(exact, [*dkeys, "m"], "left").join(approx, [*dkeys, "m"], "left")
    return out.select(
        *keys,
        F.col("radius").alias("d"),
        F.col("m").cast("int").alias("m"),
        F.coalesce("exact_outliers", F.lit(0)).cast("long").alias("exact_outliers"),
        F.coalesce("sure_outliers", F.lit(0)).cast("long").alias("sure_outliers"),
        F.coalesce("uncertain_points", F.lit(0)).cast("long").alias("uncertain_points"),
    )


def grid_totals_at(points: DataFrame, keys: Sequence[str], radius: DataFrame) -> DataFrame:
    """Sure and uncertain totals per key with D set to a per-key ``radius``.

    A radius of zero makes every group of equal coordinates its own cell
    (sure when it holds at most M points, never uncertain).
    """
    with_d = points.drop("d").join(radius.select(*keys, F.col("radius").alias("d")), list(keys), "inner")
    positive = grid.approx_outliers(grid.grid_status(with_d.where(F.col("d") > 0), keys), keys)
    zero = grid.equal_point_status(with_d.where(F.col("d") == 0), keys)
    return positive.unionByName(zero)


def radius_outliers(
    points: DataFrame,
    keys: Sequence[str],
    k: str = "centers_k",
    groups: str = "groups_l",
    id_col: str = "id",
    arrays: bool = False,
) -> DataFrame:
    """Per key: num_points, the two-round k-center radius, and grid totals at that radius."""
    from ballgrid.operators import kcenter

    centres = kcenter.two_round_centers(points, keys, k, groups, id_col, arrays)
    radius = cut_lineage(kcenter.covering_radius(points, centres, keys, id_col, arrays))  # a row per key, read three times
    totals = grid_totals_at(points, keys, radius)
    return (
        point_counts(points, keys)
        .join(radius.select(*keys, "radius"), list(keys), "inner")
        .join(totals, list(keys), "inner")
        .select(*keys, "num_points", "radius", "sure_outliers", "uncertain_points")
    )
