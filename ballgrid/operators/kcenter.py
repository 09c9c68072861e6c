"""k-center clustering by farthest-first traversal, in one and two rounds.

The traversal starts from the point with the smallest id and repeatedly adds
the point farthest from the centers chosen so far (ties to the smaller id),
until it has K centers or the farthest point is at distance 0. It is within
twice the optimal covering radius. The two-round form runs it inside each of
L groups (round one, the coreset) and then over the union of the group
results (round two), which is within four times the optimum.

A pass measures every point's distance to the centers so far and keeps, for
each group, the farthest points as candidates. The traversal then goes on among
these alone for as long as its next center is farther out than any other point
can be, so a pass yields several centers, or all of them if the group is no
larger than its candidates.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballgrid.functions.expressions import euclid_array, euclid_xy
from ballgrid.functions.storage import cut_lineage
from ballgrid.operators.ranking import join_groups, top_k_per_group

# Farthest points of a group that one pass keeps.
CANDIDATES = 100_000

# Steps in which distances are counted, for each doubling.
LEVELS = 32


def _coord_cols(arrays: bool) -> list[str]:
    return ["x", "y", "coords"] if arrays else ["x", "y"]


def _np_dist(frame: dict, centre: dict, arrays: bool) -> np.ndarray:
    """Distances from every point to one center, summed in coordinate order."""
    if arrays:
        coords = frame["coords"]
        acc = np.zeros(coords.shape[0])
        for i in range(coords.shape[1]):
            diff = coords[:, i] - centre["coords"][i]
            acc = acc + diff * diff
        return np.sqrt(acc)
    dx = frame["x"] - centre["x"]
    dy = frame["y"] - centre["y"]
    return np.sqrt(dx * dx + dy * dy)


def _traversal(keys: Sequence[str], id_col: str, arrays: bool, candidates: int):
    """Continue the traversal of one group among its candidates, which come with their distance ``dist`` to the centers so far.

    If there is one row more than ``candidates``, its distance bounds that of
    all points left out. The farthest candidate is always the next center;
    later ones must be beyond the bound.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        bound = -np.inf
        if len(pdf) > candidates:
            last = pdf["place"].idxmax()
            bound = pdf["dist"][last]
            pdf = pdf.drop(last)
        pdf = pdf.sort_values([id_col, "x", "y"], kind="mergesort").reset_index(drop=True)
        k, rank = int(pdf["__k"].iloc[0]), int(pdf["__have"].iloc[0])
        frame = {"x": pdf["x"].to_numpy(dtype=np.float64), "y": pdf["y"].to_numpy(dtype=np.float64)}
        if arrays:
            frame["coords"] = np.array(pdf["coords"].tolist(), dtype=np.float64).reshape(len(pdf), -1)
        mind, chosen, dists = pdf["dist"].to_numpy(dtype=np.float64), [], []
        while rank + len(chosen) < k:
            nxt = int(np.argmax(mind))  # first maximum: the smallest id among ties
            if not mind[nxt] > 0.0 or (chosen and not mind[nxt] > bound):
                break
            chosen.append(nxt)
            dists.append(mind[nxt])
            mind = np.minimum(mind, _np_dist(frame, {name: values[nxt] for name, values in frame.items()}, arrays))
        out = pdf.iloc[chosen][[*keys, id_col, *_coord_cols(arrays)]].reset_index(drop=True)
        out["rank"] = np.arange(rank + 1, rank + len(chosen) + 1, dtype=np.int32)
        out["dist"] = pd.array([None if np.isinf(far) else far for far in dists], dtype="Float64")
        out["open"] = rank + len(chosen) < k and bool(mind.max() > 0.0 or bound > 0.0)
        return out

    return run


def _output_schema(points: DataFrame, keys: Sequence[str], id_col: str, arrays: bool) -> T.StructType:
    fields = {f.name: f for f in points.schema.fields}
    cols = [*keys, id_col, *_coord_cols(arrays)]
    return T.StructType(
        [fields[c] for c in cols]
        + [T.StructField("rank", T.IntegerType()), T.StructField("dist", T.DoubleType())]
    )


def _outer(measured: DataFrame, keys: Sequence[str], most: int) -> DataFrame:
    """``measured`` without points of large groups that are nearer than the ``most`` farthest ones.

    Distances are counted by level where the points are, so near points needn't
    be shuffled. Groups of over twice ``most`` points are few.
    """
    levels = measured.groupBy(*keys, F.floor(F.log2("dist") * LEVELS).alias("level")).agg(F.count("*").alias("rows"), F.min("dist").alias("least"))
    own = Window.partitionBy(*keys)
    farther = F.sum("rows").over(own.orderBy(F.desc("least")).rowsBetween(Window.unboundedPreceding, 0)) - F.col("rows")
    needed = levels.withColumns({"farther": farther, "total": F.sum("rows").over(own)}).where((F.col("farther") < most) & (F.col("total") > 2 * most))
    bounds = needed.groupBy(*keys).agg(F.min("least").alias("least"))
    return measured.join(F.broadcast(bounds), list(keys), "left").where("least is null or dist >= least").drop("least")


def farthest_first(
    points: DataFrame,
    keys: Sequence[str],
    k: str | Column | int,
    id_col: str = "id",
    arrays: bool = False,
    candidates: int = CANDIDATES,
    start: Column | None = None,
) -> DataFrame:
    """Farthest-first traversal per key: up to k centers with ``rank`` and ``dist``.

    ``dist`` is a center's distance to the nearest earlier center when it was
    chosen (null for rank 1). Points need ``x``, ``y`` (and ``coords`` when
    ``arrays``); ``k`` may differ per key. The traversal starts at the smallest
    id, or where ``start``, an expression over keys and id, is smallest.
    """
    if not keys:
        whole = points.withColumn("__all", F.lit(0))
        return farthest_first(whole, ["__all"], k, id_col, arrays, candidates, start).drop("__all")
    keys = list(keys)
    k_col = F.lit(k) if isinstance(k, int) else (F.col(k) if isinstance(k, str) else k)
    pts = points.select(*keys, id_col, *_coord_cols(arrays), k_col.cast("long").alias("__k")).where(F.col("__k") >= 1)
    schema = _output_schema(pts, keys, id_col, arrays)
    found = large = None
    if start is not None:
        firsts = pts.groupBy(*keys).agg(F.min_by(F.struct(id_col, *_coord_cols(arrays), "__k"), F.struct(start, id_col, "x", "y")).alias("c"))
        found = cut_lineage(firsts.select(*keys, "c.*", F.lit(1).alias("rank"), F.lit(None).cast("double").alias("dist"), (F.col("c.__k") > 1).alias("open")).drop("__k"))
    while True:
        if found is None:
            measured = pts.withColumns({"dist": F.lit(float("inf")), "__have": F.lit(0).cast("long")})
        else:
            still = found.where("open").select(*keys).distinct()
            if still.isEmpty():
                return found.drop("open")
            centres = found.drop("open").join(still, keys, "left_semi")
            measured = nearest_center(pts, centres, keys, id_col, arrays).withColumnRenamed("num_centers", "__have").drop("center_rank")
            if large is None:
                large = not pts.groupBy(*keys).count().where(F.col("count") > 2 * (candidates + 1)).isEmpty()
            if large:
                measured = _outer(measured, keys, candidates + 1)
        order = [F.col("dist").desc(), F.col(id_col), F.col("x"), F.col("y")]
        farthest = top_k_per_group(measured, keys, order, candidates + 1, "place", id_col)
        new = farthest.groupBy(*keys).applyInPandas(_traversal(keys, id_col, arrays, candidates), T.StructType([*schema.fields, T.StructField("open", T.BooleanType())]))
        found = cut_lineage(new if found is None else found.withColumn("open", F.lit(False)).unionByName(new))


def kcenter_coreset(
    points: DataFrame,
    keys: Sequence[str],
    k: str | Column | int,
    groups: str | Column | int,
    id_col: str = "id",
    arrays: bool = False,
    candidates: int = CANDIDATES,
    start: Column | None = None,
) -> DataFrame:
    """Round one: the traversal inside each group ``group_id = id mod L`` of every key."""
    l_col = F.lit(groups) if isinstance(groups, int) else (F.col(groups) if isinstance(groups, str) else groups)
    grouped = points.withColumn("group_id", F.pmod(F.col(id_col), l_col.cast("long")))
    return farthest_first(grouped, [*keys, "group_id"], k, id_col, arrays, candidates, start)


def kcenter_centers(
    coreset: DataFrame,
    keys: Sequence[str],
    k: str | Column | int,
    id_col: str = "id",
    arrays: bool = False,
    start: Column | None = None,
) -> DataFrame:
    """Round two: the traversal over the union of a key's coresets.

    The coreset holds at most L * K points per key, a bound set by the
    parameters.
    """
    if not keys:
        return kcenter_centers(coreset.withColumn("__all", F.lit(0)), ["__all"], k, id_col, arrays, start).drop("__all")
    cols = [*keys, id_col, *_coord_cols(arrays)]
    extra = [k] if isinstance(k, str) else []
    union = coreset.select(*cols, *extra).dropDuplicates([*keys, id_col, "x", "y"])
    return farthest_first(union, keys, k, id_col, arrays, start=start).drop("dist")


def two_round_centers(
    points: DataFrame,
    keys: Sequence[str],
    k: str | Column | int,
    groups: str | Column | int,
    id_col: str = "id",
    arrays: bool = False,
    start: Column | None = None,
) -> DataFrame:
    """Both rounds, run once: the at most K centers per key are written to the checkpoint folder for every later use."""
    core = kcenter_coreset(points, keys, k, groups, id_col, arrays, start=start)
    if isinstance(k, str):
        params = points.select(*keys, k).dropDuplicates(list(keys))
        core = core.join(params, list(keys), "inner")
    return cut_lineage(kcenter_centers(core, keys, k, id_col, arrays, start))


def nearest_center(
    points: DataFrame, centres: DataFrame, keys: Sequence[str], id_col: str = "id", arrays: bool = False
) -> DataFrame:
    """Each point with ``center_rank`` (nearest center, ties to the smaller rank), ``dist`` and ``num_centers``.

    Each key's centers, at most K, travel as one array. A point goes through
    them by rank and passes over those that one coordinate alone shows to be no
    nearer than the best so far. Points of keys without centers are dropped.
    """
    if not keys:
        near = nearest_center(points.withColumn("__all", F.lit(0)), centres.withColumn("__all", F.lit(0)), ["__all"], id_col, arrays)
        return near.drop("__all")
    fields = [F.col("rank"), *[F.col(c).alias(f"c{c}") for c in _coord_cols(arrays)]]
    own = centres.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("__centres"))
    sizes = points.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    joined = join_groups(points, cut_lineage(own.join(sizes, list(keys))), keys).drop("rows")

    def closer(best: Column, c: Column) -> Column:
        far = euclid_xy(F.col("x"), F.col("y"), c["cx"], c["cy"])
        if arrays:
            planar = (F.size("coords") == 2) & (F.size(c["ccoords"]) == 2)
            far = F.when(planar, far).otherwise(euclid_array(F.col("coords"), c["ccoords"]))
        apart = F.greatest(F.abs(F.col("x") - c["cx"]), F.abs(F.col("y") - c["cy"]))
        return F.when(apart >= best["d"], best).otherwise(F.least(best, F.struct(far.alias("d"), c["rank"].alias("r"))))

    first = F.struct(F.lit(float("inf")).alias("d"), F.lit(2**31 - 1).alias("r"))
    near = joined.withColumn("__best", F.aggregate("__centres", first, closer))
    return near.select(
        *points.columns, F.col("__best.r").alias("center_rank"), F.col("__best.d").alias("dist"), F.size("__centres").cast("long").alias("num_centers")
    )


def covering_radius(
    points: DataFrame, centres: DataFrame, keys: Sequence[str], id_col: str = "id", arrays: bool = False
) -> DataFrame:
    """Per key, num_centers and radius: the largest point-to-nearest-center distance."""
    if not keys:
        radius = covering_radius(
            points.withColumn("__all", F.lit(0)), centres.withColumn("__all", F.lit(0)), ["__all"], id_col, arrays
        )
        return radius.drop("__all")
    near = nearest_center(points, centres, keys, id_col, arrays)
    return near.groupBy(*keys).agg(
        F.first("num_centers").cast("long").alias("num_centers"),
        F.max("dist").alias("radius"),
    )
