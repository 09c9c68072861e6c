"""Density-connected regions of two-dimensional points, over a grid.

A point is dense if more than M points lie within D of it. Dense points of one
grid cell, and of cells that touch, are always within D of each other, so cells
are linked as they stand. Only cells that are near but don't touch, and that
aren't connected yet, need distances between their points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballgrid.functions.expressions import cell_side, euclid_xy
from ballgrid.functions.storage import written
from ballgrid.operators import distance, grid
from ballgrid.operators.components import connected_components

#: Half of the cells that touch a cell, and half of those beyond them within D; the other halves see the same pairs.
TOUCHING = [(0, 1), (1, -1), (1, 0), (1, 1)]
NEAR = [(i, j) for i in range(4) for j in range(-3, 4) if (i, j) > (0, 0) and max(i, abs(j)) > 1]


def _pairs(cells: DataFrame, others: DataFrame, keys: Sequence[str], offsets: list[tuple[int, int]]) -> DataFrame:
    """Each of ``cells`` with those of ``others`` at the offsets, whose columns begin with ``b_``."""
    steps = F.inline(F.array(*[F.struct(F.lit(i).alias("_di"), F.lit(j).alias("_dj")) for i, j in offsets]))
    moved = cells.select("*", steps).withColumns({"b_cell_i": F.col("cell_i") + F.col("_di"), "b_cell_j": F.col("cell_j") + F.col("_dj")})
    renamed = others.select(*keys, *[F.col(c).alias(f"b_{c}") for c in others.columns if c not in keys])
    return moved.drop("_di", "_dj").join(renamed, [*keys, "b_cell_i", "b_cell_j"])


def _joined(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` with their column ``region`` lowered to the smallest region that ``links`` connect it to."""
    groups = connected_components(links).withColumnRenamed("node", "region")
    return written(nodes.join(groups, "region", "left").withColumn("region", F.coalesce("component", "region")).drop("component"))


def dense_regions(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Give every point its ``role`` and ``region_id``.

    ``points`` has ``id``, unique over all keys, ``x``, ``y`` and the key's
    parameters ``d`` and ``m``. Dense points that a chain of dense points joins,
    each within ``d`` of the next, form a region, named by its smallest id. An
    outlier within ``d`` of a dense point is at the ``edge`` of the nearest
    one's region, ties to the smaller id; others are ``isolated``, without one.
    """
    keys = list(keys)
    outliers = written(distance.exact_outliers(points, keys).select(*keys, "id", "x", "y", "d"))
    dense = points.join(outliers.select("id"), "id", "left_anti")
    places = dense.groupBy(*keys, "x", "y", "d").agg(F.min("id").alias("first"))
    # Rounding may blur the cells of places very far out: each of those is a cell of its own, linked by distance alone.
    far = F.greatest(F.abs("x"), F.abs("y")) > F.col("d") * F.lit(distance.PRUNE_FAR)
    celled = grid.assign_cells(places, "d", shrink=distance.PRUNE_SHRINK).withColumn("far", far)
    places = written(celled.withColumn("apart", F.when(F.col("far"), F.col("first"))))

    cells = places.groupBy(*keys, "cell_i", "cell_j", "apart").agg(F.min("first").alias("region"))
    near = cells.where("apart is null").drop("apart")
    touching = _pairs(near, near, keys, TOUCHING).select(F.col("region").alias("a"), F.col("b_region").alias("b"))
    cells = _joined(cells, touching)

    near = cells.where("apart is null").drop("apart")
    held = places.where("apart is null").select(*keys, "cell_i", "cell_j", "x", "y", "d")
    # Places of one cell that no place of the other's rectangle could reach are left out before any two are compared.
    open_pairs = _pairs(near, near, keys, NEAR).where("region <> b_region")
    side = cell_side(F.col("d")) * (1 - distance.PRUNE_SHRINK)
    gaps = [F.greatest(F.col(f"b_cell_{c}") * side - F.col(x), F.col(x) - (F.col(f"b_cell_{c}") + 1) * side, F.lit(0.0)) for c, x in (("i", "x"), ("j", "y"))]
    reaching = open_pairs.join(held, [*keys, "cell_i", "cell_j"]).where(gaps[0] ** 2 + gaps[1] ** 2 <= F.col("d") ** 2 * (1 + 1e-6))
    others = held.select(*keys, F.col("cell_i").alias("b_cell_i"), F.col("cell_j").alias("b_cell_j"), F.col("x").alias("b_x"), F.col("y").alias("b_y"))
    apart = euclid_xy(F.col("x"), F.col("y"), F.col("b_x"), F.col("b_y"))
    close = reaching.join(others, [*keys, "b_cell_i", "b_cell_j"]).where(apart <= F.col("d"))
    links = close.select(F.col("region").alias("a"), F.col("b_region").alias("b")).distinct()

    regions = cells.select(*keys, F.col("cell_i"), F.col("cell_j"), F.coalesce("apart", F.lit(-1)).alias("apart"), "region")
    named = places.withColumn("apart", F.coalesce("apart", F.lit(-1))).join(regions, [*keys, "cell_i", "cell_j", "apart"]).select(*keys, "x", "y", "d", "first", "region")
    outer = distance.close_pairs(named.where(F.greatest(F.abs("x"), F.abs("y")) > F.col("d") * F.lit(distance.PRUNE_FAR)), named, keys, ["x", "y", "region"])
    links = links.unionByName(outer.select(F.col("region").alias("a"), F.col("b_region").alias("b")).where("a <> b").distinct())
    named = _joined(named, links)

    inner = dense.join(named.select(*keys, "x", "y", "region"), [*keys, "x", "y"]).select(*keys, "id", F.lit("dense").alias("role"), F.col("region").alias("region_id"))
    nearest = (
        distance.close_pairs(outliers, named, keys, ["x", "y", "first", "region"])
        .groupBy("id")
        .agg(F.min_by("b_region", F.struct("dist", "b_first")).alias("region_id"))
    )
    role = F.when(F.col("region_id").isNull(), "isolated").otherwise("edge").alias("role")
    return inner.unionByName(outliers.join(nearest, "id", "left").select(*keys, "id", role, "region_id"))
