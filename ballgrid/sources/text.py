"""Points from comma-separated text files, one point per line, no header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballgrid.sources.lines import parse_lines


def read_points(
    spark: SparkSession,
    path: str,
    dim: int,
    num_partitions: int | None = None,
    drop_invalid: bool = False,
) -> DataFrame:
    """Read points of ``dim`` coordinates from text: columns id, coords, x, y.

    Any path, folder or glob Spark reads as text is accepted. Lines are parsed
    with the strict rules of the point-file ingest; a malformed line raises
    ``ValueError`` unless ``drop_invalid``. ``id`` numbers the lines in file
    order (stable for a given set of files); ``num_partitions`` spreads the
    points over that many partitions.
    """
    raw = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.lit(0).cast("long").alias("set_id"), F.col("value").alias("line")
    )
    sets = spark.createDataFrame([(0, dim)], "set_id long, dim int")
    parsed = parse_lines(raw, sets)
    if not drop_invalid:
        bad = parsed.where(F.col("reason").isNotNull()).select("line", "reason").take(1)
        if bad:
            raise ValueError(f"malformed point line {bad[0]['line']!r}: {bad[0]['reason']}")
    pts = parsed.where(F.col("reason").isNull()).select(
        F.col("line_id").alias("id"), "coords", F.get("coords", 0).alias("x"), F.get("coords", 1).alias("y")
    )
    if num_partitions:
        pts = pts.repartition(num_partitions)
    return pts
