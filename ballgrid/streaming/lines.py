"""Point files ingested as their loads arrive in a stream.

Each micro-batch parses its new lines once (copies of a line in any later batch
add nothing) and writes their points, their rejects and the loads they belong
to, each to a folder of its own, which a replay after a restart overwrites.
Readers select the current load of every file, so a newer load replaces its
file as a whole, whatever its lines are, and a late older load changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballgrid.sources import lines as src

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("set_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def point_line_stream(spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def ingest_point_stream(spark: SparkSession, stream: DataFrame, point_sets: DataFrame, out_dir: str) -> None:
    """Add the stream's available lines to the ``points``, ``rejects`` and ``loads`` under ``out_dir``."""
    params = point_sets.select("set_id", "dim")
    params = spark.createDataFrame(params.collect(), params.schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = src.parse_lines(batch, params).persist()
        tables = {
            "points": parsed.where(F.col("reason").isNull()).drop("line", "reason", "loaded_at"),
            "rejects": parsed.where(F.col("reason").isNotNull()).drop("coords", "loaded_at"),
            "loads": parsed.groupBy("load_id").agg(*(F.first(name).alias(name) for name in ("file_name", "set_id", "loaded_at"))),
        }
        for name, table in tables.items():
            table.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch-{batch_id}")
        parsed.unpersist()

    query = (
        stream.dropDuplicates(["line_id"])
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _current(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Rows of one table that belong to the current load of their file."""
    rows, loads = (spark.read.option("recursiveFileLookup", "true").parquet(f"{out_dir}/{table}") for table in (name, "loads"))
    current = src.file_loads(loads).where(F.col("load_id") == F.col("current_load")).select("load_id")
    return rows.join(current, "load_id", "left_semi")


def read_points(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed points of every file's current load."""
    axes = (F.get("coords", F.lit(i)).alias(axis) for i, axis in enumerate("xy"))
    return _current(spark, out_dir, "points").select("line_id", "set_id", "file_name", "line_no", "coords", *axes)


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected lines of every file's current load, with the reason."""
    return _current(spark, out_dir, "rejects").select("line_id", "set_id", "file_name", "load_id", "line_no", "line", "reason")
