"""The item log read as a stream.

One Structured Streaming query reads the log once. Redelivered positions are
dropped by a stateful de-duplication, so a copy arriving in any later
micro-batch adds nothing, and each micro-batch writes its new occurrences to
``occurrences/batch-<id>`` of the output folder. A replayed batch after a
restart overwrites its own folder, so each occurrence is written exactly once;
rows with a null feed_id, pos or item go to ``quarantine`` the same way. The
query state and source offsets live in the checkpoint folder, so a stopped job
resumes where it left off.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ITEM_LOG_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("pos", T.LongType()),
        T.StructField("item", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)


def item_log_stream(
    spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over Parquet files of the item log, with a declared schema."""
    reader = spark.readStream.schema(ITEM_LOG_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def socket_item_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Items read from a text endpoint, one per line, as the original socket feed delivers them.

    The socket source cannot replay after a failure; use a durable source
    (files or a message log) where recovery matters.
    """
    return spark.readStream.format("socket").option("host", host).option("port", port).load().select(
        F.col("value").alias("item")
    )


@dataclass
class StreamIngest:
    """Outcome of :func:`ingest_item_stream`."""

    out_dir: str

    def occurrences(self, spark: SparkSession) -> DataFrame:
        return _read_staged(spark, f"{self.out_dir}/occurrences")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return _read_staged(spark, f"{self.out_dir}/quarantine")


def _read_staged(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(ITEM_LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(folder)


def ingest_item_stream(spark: SparkSession, stream: DataFrame, out_dir: str) -> StreamIngest:
    """Write the available input of an item-log stream into ``out_dir``, each occurrence and each different invalid row once."""
    valid = F.col("feed_id").isNotNull() & F.col("pos").isNotNull() & F.col("item").isNotNull()
    odd = F.when(~valid, F.xxhash64("feed_id", "pos", "item", "received_at"))
    once = stream.withColumn("__odd", odd).dropDuplicates(["feed_id", "pos", "__odd"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for name, rows in (("occurrences", batch.where("__odd is null")), ("quarantine", batch.where("__odd is not null"))):
            rows.drop("__odd").write.mode("overwrite").parquet(f"{out_dir}/{name}/batch-{batch_id}")
        batch.unpersist()

    query = once.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return StreamIngest(out_dir)
