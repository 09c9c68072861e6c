"""Grid approximation of distance-based outliers.

Points are mapped to square cells of side D / (2 * sqrt(2)). Any two points in
the 3 x 3 block around a cell lie within D of each other, and no point outside
the 7 x 7 block can be within D. So, in two dimensions, a point's ball count
lies between its cell's n3 and n7 block totals: cells with n7 <= M hold only
outliers ('sure'), cells with n3 > M hold none ('inlier'), the rest are
'uncertain'.

All operators work per group of key columns (a point set, a file, ...) and
read the radius ``d`` and bound ``m`` from columns, so one plan serves every
set with its own parameters. Only cells are shuffled after the first
aggregation; the neighbourhood sums copy cells, never points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballgrid.functions.expressions import cell_side
from ballgrid.operators.ranking import top_k_per_group

SURE = "sure"
UNCERTAIN = "uncertain"
INLIER = "inlier"


# Cells are compared within strips of this many cells of a row, a power of two.
STRIP_BITS = 10
STRIP = 1 << STRIP_BITS


def assign_cells(
    points: DataFrame,
    d: str | Column = "d",
    x: str = "x",
    y: str = "y",
    shrink: float = 0.0,
) -> DataFrame:
    """Add ``cell_i = floor(x / side)`` and ``cell_j = floor(y / side)``.

    ``side = d / (2 * sqrt(2))``; floor rounds toward minus infinity. A
    positive ``shrink`` makes the side slightly smaller, which the exact
    outlier pruning uses so that rounding can never put a point in a block it
    is not fully inside of.
    """
    d_col = F.col(d) if isinstance(d, str) else d
    side = cell_side(d_col)
    if shrink:
        side = side * F.lit(1.0 - shrink)
    return points.withColumns(
        {"cell_i": F.floor(F.col(x) / side), "cell_j": F.floor(F.col(y) / side)}
    )


def cell_counts(
    cells: DataFrame, keys: Sequence[str], carry: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """One row per non-empty cell with ``size``, its number of points.

    ``carry`` are columns constant within a key (such as parameters) kept on
    the output; ``weight`` names a column of point multiplicities when rows
    stand for several points. A partial aggregate runs before the shuffle, so a
    cell holding a large share of the points costs one row per task.
    """
    group = [*keys, *carry, "cell_i", "cell_j"]
    size = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return cells.groupBy(*group).agg(size.cast("long").alias("size"))


def cell_neighborhoods(
    counts: DataFrame, keys: Sequence[str], carry: Sequence[str] = (), with_n7: bool = True
) -> DataFrame:
    """Add ``n3`` and ``n7``: points in the 3 x 3 and 7 x 7 blocks centred on each cell.

    Each non-empty cell is copied to the 7 (or 3) rows of cells whose blocks
    reach it, and a window along the row adds up the cells beside each one.
    Rows are cut into strips, so none is too long for a task. Missing cells
    count as zero, corners of the 7 x 7 block included.
    """
    reach = 3 if with_n7 else 1
    group = [*keys, *carry]
    steps = F.array(*[F.struct(F.lit(s).alias("ds"), F.lit(b).alias("db")) for s in (0, -1, 1) for b in range(-reach, reach + 1)])
    place = F.col("cell_i").bitwiseAND(F.lit(STRIP - 1))
    beside = F.when(F.col("ds") < 0, place < reach).when(F.col("ds") > 0, place >= STRIP - reach).otherwise(True)
    copies = counts.select(*group, "size", "cell_i", "cell_j", F.inline(steps)).where(beside).select(
        *group,
        "size",
        (F.shiftright("cell_i", STRIP_BITS) + F.col("ds")).alias("strip"),
        (place - F.col("ds") * STRIP).cast("int").alias("place"),
        F.try_add(F.col("cell_j"), F.col("db")).alias("cell_j"),
        (F.abs("db") <= 1).alias("near"),
        ((F.col("ds") == 0) & (F.col("db") == 0)).alias("own"),
    )
    row = Window.partitionBy(*keys, "strip", "cell_j").orderBy("place")
    sums = {"n3": F.sum(F.when(F.col("near"), F.col("size"))).over(row.rangeBetween(-1, 1))}
    if with_n7:
        sums["n7"] = F.sum("size").over(row.rangeBetween(-3, 3))
    cell_i = F.shiftleft("strip", STRIP_BITS) + F.col("place")
    return copies.where("cell_j is not null").withColumns(sums).where("own").select(*group, cell_i.alias("cell_i"), "cell_j", "size", *sums)


def classify_cells(neighborhoods: DataFrame, m: str | Column = "m") -> DataFrame:
    """Add ``status``: 'inlier' if n3 > M, else 'sure' if n7 <= M, else 'uncertain'."""
    m_col = F.col(m) if isinstance(m, str) else m
    status = (
        F.when(F.col("n3") > m_col, F.lit(INLIER))
        .when(F.col("n7") <= m_col, F.lit(SURE))
        .otherwise(F.lit(UNCERTAIN))
    )
    return neighborhoods.withColumn("status", status)


def grid_status(
    points: DataFrame,
    keys: Sequence[str],
    d: str = "d",
    m: str = "m",
    carry: Sequence[str] = (),
) -> DataFrame:
    """assign_cells, cell_counts, cell_neighborhoods and classify_cells in one plan."""
    cells = assign_cells(points, d)
    counts = cell_counts(cells, keys, [*carry, d, m])
    return classify_cells(cell_neighborhoods(counts, keys, [*carry, d, m]), m)


def approx_outliers(classified: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the points in sure cells and the points in uncertain cells (0 when none)."""
    return classified.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("status") == SURE, F.col("size"))), F.lit(0))
        .cast("long")
        .alias("sure_outliers"),
        F.coalesce(F.sum(F.when(F.col("status") == UNCERTAIN, F.col("size"))), F.lit(0))
        .cast("long")
        .alias("uncertain_points"),
    )


def equal_point_status(points: DataFrame, keys: Sequence[str], m: str = "m") -> DataFrame:
    """Grid totals for a radius of zero.

    With D = 0 the cell side is zero, so each group of points with equal
    coordinates forms its own cell: sure when it holds at most M points, else
    inlier; nothing is uncertain.
    """
    groups = points.groupBy(*keys, "x", "y", m).agg(F.count(F.lit(1)).alias("size"))
    return groups.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("size") <= F.col(m), F.col("size"))), F.lit(0))
        .cast("long")
        .alias("sure_outliers"),
        F.lit(0).cast("long").alias("uncertain_points"),
    )


def smallest_cells(counts: DataFrame, keys: Sequence[str], k: str | Column | int = "k") -> DataFrame:
    """Per key, the k non-empty cells with the fewest points, ties by cell_i then cell_j."""
    k_col = F.col(k) if isinstance(k, str) else k
    ranked = top_k_per_group(
        counts,
        keys,
        [F.col("size").asc(), F.col("cell_i").asc(), F.col("cell_j").asc()],
        k_col,
    )
    return ranked.select(
        *keys, F.col("rank").cast("int").alias("rank"), "cell_i", "cell_j", "size"
    )
