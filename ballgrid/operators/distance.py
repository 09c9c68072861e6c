"""Exact distance joins: neighbour pairs, ball counts and exact outliers.

A bare distance predicate would plan as a nested-loop join over all pairs.
Instead every point gets a bucket of side 2 D on its first two coordinates and
is joined only with the buckets that its ball reaches, four at most: an equi-join
that Spark plans as a shuffled hash or sort-merge join. Projection onto two
coordinates never lengthens a distance, so this finds every pair within D in
any dimension.

Ball counts are computed over *sites*, groups of points with equal
coordinates, weighted by their size. A spot holding a large share of a set's
points at one coordinate is then one row, not a quadratic number of pairs.

For two-dimensional points, exact outliers are pruned with a grid: a point
whose 3 x 3 block already holds more than M points cannot be an outlier, so
only points of sparse cells are probed. Such a cell holds at most M points, so
the work stays linear in the number of points however dense the data is. In
more dimensions, ball counts go through the pivots of ``metric``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballgrid.functions.expressions import euclid_array, euclid_xy
from ballgrid.functions.storage import reuse
from ballgrid.operators import grid, metric

# A ball is taken to reach this much farther, in buckets, so rounding can never
# keep two points that are exactly D apart out of each other's buckets.
BUCKET_MARGIN = 1e-6

# Beyond this many buckets from the origin a quotient's rounding error may
# exceed the margin; such points probe the 7 x 7 buckets around them instead.
FAR_BUCKETS = float(2**30)

# The pruning grid is this much finer than the exact one, so that every point
# of a 3 x 3 block is strictly within D even after rounding.
PRUNE_SHRINK = 1e-9

# Points farther than this many D from the origin are always probed, because
# the rounding slack of the pruning grid no longer covers them.
PRUNE_FAR = 1e6


def _coord_cols(arrays: bool) -> list[str]:
    return ["coords", "x", "y"] if arrays else ["x", "y"]


def _distance(arrays: bool, a: str = "", b: str = "b_") -> Column:
    """Euclidean distance; arrays of two entries take the plain x/y form (the same bits)."""
    xy = euclid_xy(F.col(f"{a}x"), F.col(f"{a}y"), F.col(f"{b}x"), F.col(f"{b}y"))
    if arrays:
        planar = (F.size(f"{a}coords") == 2) & (F.size(f"{b}coords") == 2)
        return F.when(planar, xy).otherwise(euclid_array(F.col(f"{a}coords"), F.col(f"{b}coords")))
    return xy


def _with_bucket(df: DataFrame, d: str) -> DataFrame:
    side = F.col(d) * F.lit(2.0)
    return df.withColumns({"__qx": F.col("x") / side, "__qy": F.col("y") / side})


def _probe_side(df: DataFrame) -> DataFrame:
    """Each row once per bucket it must be compared with (those its ball reaches, or 7 x 7 when far)."""
    far = F.greatest(F.abs("__qx"), F.abs("__qy")) > F.lit(FAR_BUCKETS)
    reach = F.when(far, F.lit(3.0)).otherwise(F.lit(0.5 + BUCKET_MARGIN))
    rows = df.withColumn("__reach", reach)
    for bucket, place in (("__bi", "__qx"), ("__bj", "__qy")):
        buckets = F.sequence(F.floor(F.col(place) - F.col("__reach")), F.floor(F.col(place) + F.col("__reach")))
        rows = rows.withColumn(bucket, F.explode(buckets))
    return rows.drop("__reach", "__qx", "__qy")


def _build_side(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    return df.select(
        *keys,
        *[F.col(c).alias(f"b_{c}") for c in cols],
        F.floor("__qx").alias("__bi"),
        F.floor("__qy").alias("__bj"),
    )


def close_pairs(
    probe: DataFrame,
    build: DataFrame,
    keys: Sequence[str],
    build_cols: Sequence[str],
    d: str = "d",
    arrays: bool = False,
) -> DataFrame:
    """Every (probe row, build row) of equal keys within distance ``d`` (inclusive).

    Build columns come back prefixed with ``b_``; ``dist`` is the distance.
    Both sides need x and y; with ``arrays`` set, distances run over all
    entries of the ``coords`` arrays instead. ``d`` is read from the probe side.
    """
    p = _probe_side(_with_bucket(probe, d))
    b = _build_side(_with_bucket(build.select(*keys, *set(build_cols) | {"x", "y"}, d), d), keys, build_cols)
    joined = p.join(b, [*keys, "__bi", "__bj"], "inner").drop("__bi", "__bj")
    return joined.withColumn("dist", _distance(arrays)).where(F.col("dist") <= F.col(d))


def sites(points: DataFrame, keys: Sequence[str], carry: Sequence[str] = (), arrays: bool = False) -> DataFrame:
    """Groups of points with equal coordinates, with their size ``w``."""
    return points.groupBy(*keys, *carry, *_coord_cols(arrays)).agg(F.count(F.lit(1)).alias("w"))


def site_ball_counts(
    probe_sites: DataFrame, all_sites: DataFrame, keys: Sequence[str], carry: Sequence[str] = (), d: str = "d"
) -> DataFrame:
    """For each two-dimensional probe site, the number of points within ``d`` of it (itself included)."""
    pairs = close_pairs(probe_sites, all_sites.withColumnRenamed("w", "n"), keys, ["x", "y", "n"], d)
    return pairs.groupBy(*keys, *carry, "x", "y").agg(F.sum("b_n").cast("long").alias("ball_count"))


def neighbor_pairs(
    points: DataFrame, keys: Sequence[str], id_col: str = "id", d: str = "d", arrays: bool = False
) -> DataFrame:
    """Every unordered pair of distinct points of the same key within ``d``.

    One row per pair with id_a < id_b and their distance. Points with equal
    coordinates are at distance 0 and always pair.
    """
    cols = [id_col, *_coord_cols(arrays)]
    pairs = close_pairs(points, points, keys, cols, d, arrays)
    return pairs.where(F.col(id_col) < F.col(f"b_{id_col}")).select(
        *keys,
        F.col(id_col).alias("id_a"),
        F.col(f"b_{id_col}").alias("id_b"),
        "dist",
    )


def _split_planar(points: DataFrame, arrays: bool, run) -> DataFrame:
    """Run ``run(frame, arrays)`` separately on two-coordinate rows (as x/y) and the rest.

    Keys never mix dimensions, so the results are unions of disjoint parts.
    Planar rows then use plain columns, generated code and grid pruning.
    """
    if not arrays:
        return run(points, False)
    flat = F.size("coords") == 2
    has = points.agg(
        F.coalesce(F.max(flat.cast("int")), F.lit(0)).alias("flat"),
        F.coalesce(F.max((~flat).cast("int")), F.lit(0)).alias("deep"),
    ).first()
    if not has["deep"]:
        return run(points, False)
    if not has["flat"]:
        return run(points, arrays)
    return run(points.where(flat), False).unionByName(run(points.where(~flat), arrays))


def ball_counts(
    points: DataFrame,
    keys: Sequence[str],
    carry: Sequence[str] = (),
    d: str = "d",
    arrays: bool = False,
) -> DataFrame:
    """Every point with ``ball_count``: points of its key within ``d``, itself included."""
    return _split_planar(points, arrays, lambda pts, arr: _ball_counts(pts, keys, carry, d, arr))


def _ball_counts(
    points: DataFrame, keys: Sequence[str], carry: Sequence[str], d: str, arrays: bool
) -> DataFrame:
    if arrays:
        s = sites(points.withColumn("d", F.col(d)), keys, ["d"], arrays)
        return points.join(metric.site_balls(s, keys).drop("d", "w"), [*keys, *_coord_cols(arrays)], "inner")
    s = reuse(sites(points, keys, [*carry, d]))
    balls = site_ball_counts(s, s, keys, [*carry, d], d)
    return points.join(balls.drop(*carry, d), [*keys, "x", "y"], "inner")


def _candidate_sites(s: DataFrame, keys: Sequence[str], d: str, m: str) -> DataFrame:
    """Sites that can be outliers: those of pruning cells whose 3 x 3 block holds at most M points.

    Sites far from the origin, where rounding slack runs out, are always kept.
    """
    far = F.greatest(F.abs("x"), F.abs("y")) > F.col(d) * F.lit(PRUNE_FAR)
    cells = grid.assign_cells(s, d, shrink=PRUNE_SHRINK).withColumn("__prunable", ~far)
    counts = grid.cell_counts(cells.where("__prunable"), keys, [m], weight="w")
    sparse = (
        grid.cell_neighborhoods(counts, keys, [m], with_n7=False)
        .where(F.col("n3") <= F.col(m))
        .select(*keys, "cell_i", "cell_j", F.lit(True).alias("__sparse"))
    )
    probed = cells.join(sparse, [*keys, "cell_i", "cell_j"], "left").where(
        F.col("__sparse").isNotNull() | ~F.col("__prunable")
    )
    return probed.drop("cell_i", "cell_j", "__sparse", "__prunable")


def exact_outliers(
    points: DataFrame,
    keys: Sequence[str],
    carry: Sequence[str] = (),
    d: str = "d",
    m: str = "m",
    arrays: bool = False,
) -> DataFrame:
    """Points whose ball of radius ``d`` holds at most ``m`` points, with ``ball_count``."""
    return _split_planar(points, arrays, lambda pts, arr: _exact_outliers(pts, keys, carry, d, m, arr))


def _exact_outliers(
    points: DataFrame, keys: Sequence[str], carry: Sequence[str], d: str, m: str, arrays: bool
) -> DataFrame:
    found = _outlier_sites(points, keys, carry, d, m, arrays).select(*keys, *_coord_cols(arrays), "ball_count")
    return points.join(found, [*keys, *_coord_cols(arrays)], "inner")


def _outlier_sites(
    points: DataFrame, keys: Sequence[str], carry: Sequence[str], d: str, m: str, arrays: bool
) -> DataFrame:
    """Sites whose points are outliers, with ``ball_count`` and the number ``w`` of these points."""
    if arrays:
        s = sites(points.withColumns({"d": F.col(d), "m": F.col(m)}), keys, ["d", "m"], arrays)
        return metric.site_balls(s, keys, most="m")
    return sparse_sites(reuse(sites(points, keys, [*carry, d, m])), keys, carry, d, m)


def sparse_sites(
    s: DataFrame, keys: Sequence[str], carry: Sequence[str] = (), d: str = "d", m: str = "m"
) -> DataFrame:
    """The two-dimensional sites of ``s`` whose ball of radius ``d`` holds at most ``m`` points, with ``ball_count``."""
    balls = site_ball_counts(_candidate_sites(s, keys, d, m), s, keys, [*carry, d, m, "w"], d)
    return balls.where(F.col("ball_count") <= F.col(m))


def outlier_totals(points: DataFrame, keys: Sequence[str], d: str = "d", m: str = "m", arrays: bool = False) -> DataFrame:
    """Per key with outliers, their number ``exact_outliers``. Sites are summed; no point is looked up again."""

    def run(pts: DataFrame, arr: bool) -> DataFrame:
        return _outlier_sites(pts, keys, (), d, m, arr).groupBy(*keys).agg(F.sum("w").alias("exact_outliers"))

    return _split_planar(points, arrays, run)
