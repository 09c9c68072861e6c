"""The ball radius at which a wanted share of the points are outliers.

A point's reach is the least radius at which its ball holds more than M points,
so the radius looked for is an order statistic of the reaches, near their upper
end. Inner points drop out by a first radius that leaves more than enough
outliers. For those left the radius grows until the ball of the wanted one
holds more than M points; reaches beyond it needn't be known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballgrid.functions.storage import cut_lineage
from ballgrid.operators import distance

#: The first radius shrinks by this factor while it leaves too few outliers. Later ones grow by it, and each time by more, as ever fewer points are left.
STEP, FASTER = 2.0, 1.5


def _at_radius(places: DataFrame, key: str, radii: dict[int, float]) -> DataFrame:
    """``places`` of the keys in ``radii``, with that radius as ``d``."""
    return places.join(F.broadcast(places.sparkSession.createDataFrame(list(radii.items()), f"{key} long, d double")), key)


def _reaches(open_places: DataFrame, places: DataFrame, key: str, nearest: int) -> DataFrame:
    """``open_places`` with their ``reach``, null where the ball of radius ``d`` holds at most M points; ``nearest`` is above every M."""
    others = places.withColumnRenamed("w", "n")
    pairs = distance.close_pairs(open_places.select(key, "x", "y", "m", "d"), others, [key], ["x", "y", "n"])
    own = Window.partitionBy(key, "x", "y").orderBy("dist", "b_x", "b_y")
    # Each place holds a point at least, so the nearest M + 1 places decide; Spark keeps no more of them before it shuffles.
    held = pairs.withColumn("place", F.row_number().over(own)).where(F.col("place") <= nearest).withColumn("held", F.sum("b_n").over(own))
    found = held.where("held > m").groupBy(key, "x", "y").agg(F.min("dist").alias("reach"))
    return open_places.drop("reach", "d").join(found, [key, "x", "y"], "left")


def choose_radius(points: DataFrame, key: str, per_mille: Sequence[int]) -> DataFrame:
    """Per key and share: the least radius at which at most that share of the points are outliers, and their number.

    ``points`` has ``key`` (a long), ``x``, ``y`` and the key's parameters ``d``
    (where the search begins) and ``m``. A key with at most ``m`` points has no
    such radius. Only figures by key and share come to the driver.
    """
    spark = points.sparkSession
    places = cut_lineage(points.groupBy(key, "x", "y", "m").agg(F.count("*").alias("w")))
    totals = places.groupBy(key, "m").agg(F.sum("w").alias("n"), F.sum(F.when(F.col("w") <= F.col("m"), F.col("w")).otherwise(0)).alias("lone"))
    sets = {row[key]: row for row in totals.collect()}
    start = {row[key]: row["d"] for row in points.groupBy(key).agg(F.first("d").alias("d")).collect()}
    # Shares that copies alone satisfy take radius 0; the others need this many outliers at least, or at most.
    allowed = {own: [row["n"] * share // 1000 for share in per_mille if row["n"] * share // 1000 < row["lone"]] for own, row in sets.items() if row["n"] > row["m"]}
    radii = {own: start[own] for own, counts in allowed.items() if counts}

    left, shrinking = None, dict(radii)
    while shrinking:
        found = distance.exact_outliers(_at_radius(points.drop("d"), key, shrinking), [key]).groupBy(key, "x", "y", "m").agg(F.count("*").alias("w"))
        found = cut_lineage(found)
        counts = {row[key]: row["w"] for row in found.groupBy(key).agg(F.sum("w").alias("w")).collect()}
        enough = [own for own in shrinking if counts.get(own, 0) > max(allowed[own])]
        kept = found.where(F.col(key).isin(enough))
        left = kept if left is None else left.unionByName(kept)
        radii |= shrinking
        shrinking = {own: radius / STEP for own, radius in shrinking.items() if own not in enough}

    growth, known, nearest = STEP, None, 1 + max((row["m"] for row in sets.values()), default=0)
    growing = dict(radii)
    while growing:
        growing = {own: radius * growth for own, radius in growing.items()}
        growth **= FASTER
        found = cut_lineage(_reaches(_at_radius(left, key, growing), _at_radius(places.drop("m"), key, growing), key, nearest))
        settled = found.where("reach is not null")
        known = settled if known is None else known.unionByName(settled)
        left = found.where("reach is null").drop("reach")
        counts = {row[key]: row["w"] for row in left.groupBy(key).agg(F.sum("w").alias("w")).collect()}
        growing = {own: radius for own, radius in growing.items() if counts.get(own, 0) > min(allowed[own])}
        known = cut_lineage(known.unionByName(found.where("reach is null").where(~F.col(key).isin(list(growing))).withColumn("reach", F.lit(float("inf")))))

    wanted = [(own, share, row["n"], row["n"] * share // 1000, row["n"] > row["m"], row["lone"]) for own, row in sets.items() for share in per_mille]
    asked = spark.createDataFrame(wanted, f"{key} long, per_mille int, num_points long, most long, possible boolean, lone long")
    if known is None:
        known = places.where("false").withColumn("reach", F.lit(0.0))
    levels = known.groupBy(key, "reach").agg(F.sum("w").alias("w"))
    beyond = levels.withColumn("outliers", F.sum("w").over(Window.partitionBy(key).orderBy(F.desc("reach"))) - F.col("w"))
    fits = beyond.join(asked.select(key, "per_mille", "most"), key).where("outliers <= most").groupBy(key, "per_mille").agg(F.min(F.struct("reach", "outliers")).alias("best"))
    zero, joined = F.col("lone") <= F.col("most"), asked.join(fits, [key, "per_mille"], "left")
    return joined.select(
        key, "per_mille", "num_points",
        F.when(~F.col("possible"), None).when(zero, 0.0).otherwise(F.col("best.reach")).alias("radius_d"),
        F.when(~F.col("possible"), F.col("num_points")).when(zero, F.col("lone")).otherwise(F.col("best.outliers")).alias("outliers"),
    )
