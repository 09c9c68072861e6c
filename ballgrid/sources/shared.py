"""Views of the shared event and embedding tables as points and items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballgrid.functions.expressions import is_finite


def event_points(events: DataFrame) -> DataFrame:
    """Events as 2-D points: id = event_id, x = user_id as double, y = value.

    Every row is its own point, repeated event_id rows included; rows with a
    null or non-finite coordinate are left out.
    """
    pts = events.select(
        F.col("event_id").alias("id"),
        F.col("user_id").cast("double").alias("x"),
        F.col("value").cast("double").alias("y"),
    )
    return pts.where(is_finite(F.col("x")) & is_finite(F.col("y")))


def embedding_points(embeddings: DataFrame, dim: int = 64) -> DataFrame:
    """Embeddings as points of ``dim`` coordinates in doubles.

    Rows whose vector is null, of another length, or holds a null or
    non-finite element are left out. x and y are the first two coordinates.
    """
    coords = F.transform(F.col("embedding"), lambda v: v.cast("double"))
    pts = embeddings.select(F.col("vec_id").alias("id"), coords.alias("coords"))
    ok = (
        F.col("coords").isNotNull()
        & (F.size("coords") == dim)
        & F.forall("coords", lambda v: is_finite(v))
    )
    return pts.where(ok).withColumns({"x": F.get("coords", 0), "y": F.get("coords", 1)})


def event_items(events: DataFrame) -> DataFrame:
    """Events as an item stream: pos = t = event_id + 1, item = floor(value / 10) as text."""
    return events.select(
        F.lit(0).cast("long").alias("feed_id"),
        (F.col("event_id") + 1).alias("pos"),
        F.floor(F.col("value") / F.lit(10.0)).cast("long").cast("string").alias("item"),
    ).where(F.col("item").isNotNull())
