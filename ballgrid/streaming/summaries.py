"""Running summaries of item feeds: exact counts, also by day, reservoir and sticky table, updated batch by batch.

A feed's stream order is its positions, 1 and up, whatever order they arrive
in. Once positions 1 to p have all arrived they are settled: each row's rank t
is its position, for good. Every micro-batch adds the rows that it settles to
the summaries, once and in order, and keeps the others waiting for the gap
before them to close. Rows at or below p that come again are copies. So the
state of a feed is its summaries, the number p and the rows that wait, which
lateness bounds; no position is remembered by itself.

The state of each batch is a folder of small tables, written anew under a fresh
name and finished by its table of feeds. A batch that is repeated after a
restart starts from the state before it. Gaps that never close are passed over
at the end of the input: the waiting rows are ranked as they are and added to
the results, but stay waiting in the state.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballgrid.operators import frequent
from ballgrid.sources.items import in_blocks, with_positions

ROWS = "feed_id long, pos long, item string, day date, t long, settled boolean"
FEEDS = "feed_id long, settled long"
SUMMARIES = {
    "counts": ("feed_id long, item string, freq long", frequent.add_counts),
    "daily-counts": ("feed_id long, day date, item string, freq long", frequent.add_daily_counts),
    "reservoir": ("feed_id long, slot int, pos long, t long, item string", frequent.add_to_reservoir),
    "sticky": ("feed_id long, item string, est_freq long, first_t long", frequent.add_to_sticky),
}


class States:
    """The finished states below one folder, by batch id."""

    def __init__(self, spark: SparkSession, path: str):
        self.path, self.hadoop = path, spark.sparkContext._jvm.org.apache.hadoop.fs
        root = self.hadoop.Path(path)
        self.files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = [own.getPath().getName() for own in self.files.listStatus(root)] if self.files.exists(root) else []
        self.finished = {int(name.split("-")[1]): name for name in names if self.files.exists(self.hadoop.Path(f"{path}/{name}/feeds/_SUCCESS"))}
        self.own: dict[int, str] = {}  # written by this object

    def before(self, batch_id: float = float("inf")) -> str | None:
        """Name of the last state before a batch."""
        return self.finished.get(max((own for own in self.finished if own < batch_id), default=None))

    def finish(self, batch_id: int, name: str) -> None:
        """Count a state as finished, and empty those written here that no restart needs; their tables of feeds stay."""
        self.finished[batch_id] = self.own[batch_id] = name
        for old in [own for own in self.own if own < batch_id - 1]:
            folder = f"{self.path}/{self.own.pop(old)}"
            for table in ("arrived", "rows", *SUMMARIES):
                self.files.delete(self.hadoop.Path(f"{folder}/{table}"), True)


class ItemSummaries:
    """The summaries of one stream of feed rows, with their state in ``out_dir``.

    ``constants`` (from ``frequent.feed_constants``) names the feeds and gives
    each its length n and sampler constants; other feeds are ignored.
    ``wanted`` chooses among ``counts``, ``daily-counts``, ``reservoir`` and
    ``sticky``; with ``keep_rows`` the first n rows themselves are written too,
    each once. A row's day is that of ``received_at``, the same for its copies.
    """

    def __init__(self, spark: SparkSession, out_dir: str, constants: DataFrame, wanted: Collection[str] = ("counts", "reservoir", "sticky"), keep_rows: bool = False):
        self.spark, self.out_dir, self.wanted, self.keep_rows = spark, out_dir, wanted, keep_rows
        rows = constants.collect()  # one row for each feed
        self.lengths = {row["feed_id"]: row["n"] for row in rows}
        self.constants = F.broadcast(spark.createDataFrame(rows, constants.schema))
        self.states = States(spark, f"{out_dir}/state")

    def read(self, state: str | None, name: str, schema: str) -> DataFrame:
        """A table of a state; without a state, an empty one."""
        return self.spark.read.schema(schema).parquet(f"{self.states.path}/{state}/{name}") if state else self.spark.createDataFrame([], schema)

    def settled(self, state: str | None) -> dict[int, int]:
        return {row["feed_id"]: row["settled"] for row in self.read(state, "feeds", FEEDS).collect()}

    def complete(self, state: str | None) -> bool:
        """Whether every feed has its first n rows."""
        return self.settled(state).items() >= self.lengths.items()

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write the state after this batch; the batch is read once."""
        before = self.states.before(batch_id)
        settled = self.settled(before)
        known = self.spark.createDataFrame([(feed, settled.get(feed, 0), n) for feed, n in self.lengths.items()], "feed_id long, before long, n long")
        waiting = self.read(before, "rows", ROWS).where("not settled")
        name = f"batch-{batch_id}-{uuid.uuid4().hex}"
        state = f"{self.states.path}/{name}"
        day = F.to_date("received_at") if "daily-counts" in self.wanted else F.lit(None).cast("date")
        arrived = batch.where("item is not null").select("feed_id", "pos", "item", day.alias("day"))
        fresh = arrived.unionByName(waiting.select("feed_id", "pos", "item", "day"))
        open_feeds = F.broadcast(known.where("before < n"))
        in_blocks(fresh.join(open_feeds, "feed_id").where("pos > before")).write.parquet(f"{state}/arrived")
        ranked = with_positions(self.spark.read.parquet(f"{state}/arrived")).withColumn("t", F.col("t") + F.col("before")).where("t <= n")
        # A row's rank only grows while rows before it arrive, so those past n are out for good.
        ranked.select("feed_id", "pos", "item", "day", "t", (F.col("pos") == F.col("t")).alias("settled")).write.parquet(f"{state}/rows")
        new = self.spark.read.schema(ROWS).parquet(f"{state}/rows").where("settled")
        for summary in self.wanted:
            schema, add = SUMMARIES[summary]
            add(self.read(before, summary, schema), new, self.constants).write.parquet(f"{state}/{summary}")
        if self.keep_rows:
            new.select("feed_id", "pos", "t", "item").write.parquet(f"{self.out_dir}/first-rows/{name}")
        added = new.groupBy("feed_id").agg(F.count("*").alias("added"))
        known.join(added, "feed_id", "left").select("feed_id", (F.col("before") + F.coalesce("added", F.lit(0))).alias("settled")).write.parquet(f"{state}/feeds")
        self.states.finish(batch_id, name)

    def run(self, stream: DataFrame) -> None:
        """Read the available input, or stop as soon as every feed has its first n rows."""
        done = self.complete(self.states.before())

        def add(batch: DataFrame, batch_id: int) -> None:
            nonlocal done
            if not done:
                self.add_batch(batch, batch_id)
                done = self.complete(self.states.before())

        if done:
            return
        query = stream.writeStream.foreachBatch(add).option("checkpointLocation", f"{self.out_dir}/checkpoint").trigger(availableNow=True).start()
        while not query.awaitTermination(1):
            if done:
                query.stop()

    def result(self, name: str) -> DataFrame:
        """A summary of all rows so far, those that still wait included; written as a table of its own."""
        last = self.states.before()
        schema, add = SUMMARIES[name]
        return self.written(name, add(self.read(last, name, schema), self.read(last, "rows", ROWS).where("not settled"), self.constants))

    def first_rows(self) -> DataFrame:
        """The first n rows of each feed, by position: ``feed_id``, ``pos``, ``t`` and ``item``."""
        last = self.states.before()
        waiting = self.read(last, "rows", ROWS).where("not settled").select("feed_id", "pos", "t", "item")
        finished = [f"{self.out_dir}/first-rows/{name}" for name in self.states.finished.values()]
        return self.written("first-n", self.spark.read.parquet(*finished).unionByName(waiting) if finished else waiting)

    def written(self, name: str, table: DataFrame) -> DataFrame:
        path = f"{self.out_dir}/{name}-{uuid.uuid4().hex}"
        table.write.parquet(path)
        return self.spark.read.parquet(path)
