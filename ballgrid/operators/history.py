"""Outliers of point sets whose points come and go, day by day.

A place is one list of coordinates. Each place keeps its changes, the days on
which its number of points rose or fell, and the size of a ball is the running
sum of the changes inside it. So places are compared once for all days, and a
day costs only the places near which something changed; a file that is
delivered again unchanged costs nothing.

Places of one cell with diagonal D are all neighbours. A cell that never holds
1 to M points at the end of a day therefore has no outliers on any day, and its
places are only counted in other places' balls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballgrid.functions.storage import cut_lineage
from ballgrid.operators.distance import PRUNE_FAR, PRUNE_SHRINK, close_pairs


def _running(*by: str):
    return Window.partitionBy(*by).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def place_changes(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per place, the days on which its number of points changed and by how much, as ``changes``.

    ``spans`` holds points with ``coords``, the set's ``d`` and ``m``, and the
    days ``from_day`` (first) and ``to_day`` (first without the point, or null).
    """
    place = [*keys, "d", "m", "coords"]
    ends = F.array(F.struct(F.col("from_day").alias("day"), F.lit(1).alias("change")), F.struct(F.col("to_day").alias("day"), F.lit(-1).alias("change")))
    daily = spans.select(*place, F.inline(ends)).where("day is not null").groupBy(*place, "day").agg(F.sum("change").alias("change"))
    changes = F.collect_list(F.struct("day", "change")).alias("changes")
    return daily.where("change != 0").groupBy(*place).agg(changes).withColumns({"x": F.get("coords", 0), "y": F.get("coords", 1)})


def _sometimes_sparse(places: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Places that may be outliers on some day.

    Places far from the origin, where rounding could matter, are always kept.
    """
    side = F.col("d") / F.sqrt(F.size("coords").cast("double")) * (1 - PRUNE_SHRINK)
    far = F.exists("coords", lambda v: F.abs(v) > F.col("d") * PRUNE_FAR)
    celled = places.withColumn("cell", F.when(~far, F.transform("coords", lambda v: F.floor(v / side))))
    cell = [*keys, "cell"]
    daily = celled.where("cell is not null").select(*cell, "m", F.inline("changes")).groupBy(*cell, "m", "day").agg(F.sum("change").alias("change"))
    held = daily.withColumn("held", F.sum("change").over(_running(*cell)))
    sparse = held.where("held >= 1 and held <= m").select(*cell).distinct()
    return celled.where("cell is null").unionByName(celled.join(sparse, cell, "left_semi")).drop("cell")


def outlier_steps(places: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per day on which outliers changed: the change in outlier points, and new, cleared and withdrawn outlier places."""
    place = [*keys, "coords"]
    pairs = close_pairs(_sometimes_sparse(places, keys).drop("changes"), places, keys, ["coords", "x", "y", "changes"], arrays=True)
    own = F.when(F.col("coords") == F.col("b_coords"), F.col("change")).otherwise(0)
    near = pairs.select(*place, "m", "b_coords", F.inline("b_changes")).groupBy(*place, "m", "day").agg(F.sum("change").alias("ball"), F.sum(own).alias("own"))
    states = near.withColumns({name: F.sum(name).over(_running(*place)) for name in ("ball", "own")})
    states = states.withColumn("now", F.when(F.col("ball") <= F.col("m"), F.col("own")).otherwise(0))
    states = states.withColumn("before", F.lag("now", 1, 0).over(Window.partitionBy(*place).orderBy("day")))
    return states.where("now > 0 or before > 0").groupBy(*keys, "day").agg(
        F.sum(F.col("now") - F.col("before")).alias("outliers"),
        F.count_if(F.expr("before = 0")).alias("new_places"),
        F.count_if(F.expr("now = 0 and own > 0")).alias("cleared_places"),
        F.count_if(F.expr("own = 0")).alias("withdrawn_places"),
    )


def outlier_history(spans: DataFrame, days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and day of ``days``: points, outliers, outlier places, and how those places changed since the day before.

    Every day on which a point of ``spans`` comes or goes must be among ``days``.
    """
    places = cut_lineage(place_changes(spans, keys))
    points = places.select(*keys, F.inline("changes")).groupBy(*keys, "day").agg(F.sum("change").alias("points"))
    found = days.join(points, [*keys, "day"], "left").join(outlier_steps(places, keys), [*keys, "day"], "left").fillna(0)
    sofar = _running(*keys)
    return found.select(
        *keys,
        "day",
        F.sum("points").over(sofar).alias("num_points"),
        F.sum("outliers").over(sofar).alias("num_outliers"),
        F.sum(F.col("new_places") - F.col("cleared_places") - F.col("withdrawn_places")).over(sofar).alias("outlier_places"),
        "new_places",
        "cleared_places",
        "withdrawn_places",
    )
