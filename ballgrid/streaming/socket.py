"""Frequent items read directly from a feed's text endpoint.

A socket delivers bare lines with no position, so positions are given in
arrival order: each micro-batch is numbered by the row order within its
partitions (prefix sums of per-partition counts, no single-task window) plus
the running offset of earlier batches, and staged under its batch id so a
replayed batch rewrites the same rows. The query stops once n items have
arrived; the report is then computed from the staged items by the batch
operators. A socket cannot replay after a failure, so this path suits live
monitoring; durable logs should go through the file-stream jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballgrid.functions.params import check_feed
from ballgrid.operators import frequent
from ballgrid.streaming.items import socket_item_stream


def number_batch(batch: DataFrame, offset: int) -> DataFrame:
    """Add ``pos`` = offset + 1, 2, ... to the rows of a batch in their arrival order.

    The order is the order of rows within partitions, partitions in index
    order. Each partition's rows are numbered locally; a prefix sum over the
    per-partition counts (one row per partition) gives each partition's start.
    """
    tagged = batch.withColumn("__part", F.spark_partition_id()).withColumn(
        "__row", F.monotonically_increasing_id()
    )
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__c"), F.min("__row").alias("__first"))
    w = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("__start", F.coalesce(F.sum("__c").over(w), F.lit(0)))
    return (
        tagged.join(F.broadcast(starts.select("__part", "__start", "__first")), "__part", "inner")
        .withColumn("pos", F.lit(offset) + F.col("__start") + (F.col("__row") - F.col("__first")) + 1)
        .drop("__part", "__row", "__start", "__first")
    )


def run_socket_frequent_items(
    spark: SparkSession, feed, n: int, out_dir: str, timeout_sec: float | None = None
) -> DataFrame:
    """Read one feed's endpoint until n items have arrived and report its frequent items.

    ``feed`` carries feed_id, host, port, phi, epsilon, delta and draw_salt.
    """
    check_feed(feed["phi"], feed["epsilon"], feed["delta"], n)
    state = {"offset": 0}
    stream = socket_item_stream(spark, feed["host"], int(feed["port"]))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if state["offset"] >= n:
            return
        numbered = number_batch(batch, state["offset"]).where(F.col("pos") <= n)
        numbered = numbered.withColumn("feed_id", F.lit(feed["feed_id"]).cast("long"))
        numbered.write.mode("overwrite").parquet(f"{out_dir}/items/batch-{batch_id}")
        state["offset"] += spark.read.parquet(f"{out_dir}/items/batch-{batch_id}").count()

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .start()
    )
    while query.isActive and state["offset"] < n:
        query.awaitTermination(0.1 if timeout_sec is None else min(0.1, timeout_sec))
    query.stop()
    staged = spark.read.option("recursiveFileLookup", "true").parquet(f"{out_dir}/items")
    first = staged.select("feed_id", "pos", F.col("pos").alias("t"), "item")
    lengths = spark.createDataFrame([(feed["feed_id"], n)], "feed_id long, n long")
    feeds = spark.createDataFrame(
        [(feed["feed_id"], feed["phi"], feed["epsilon"], feed["delta"], feed["draw_salt"])],
        "feed_id long, phi double, epsilon double, delta double, draw_salt long",
    )
    return frequent.frequent_items_report(first, frequent.feed_constants(feeds, lengths))



