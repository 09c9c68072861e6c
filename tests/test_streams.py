"""Stream jobs equal their batch forms under any split, order and restart."""

import os
import shutil
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import oracle
from ballgrid.operators import frequent
from ballgrid.plans import sql, streams
from ballgrid.sources import items as src
from ballgrid.sources.tables import read_table
from ballgrid.streaming.items import ingest_item_stream, item_log_stream, socket_item_stream
from ballgrid.streaming.summaries import ROWS, ItemSummaries


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def _split(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files in row order, one per micro-batch."""
    rows = df.withColumn("__i", F.monotonically_increasing_id())
    total = rows.count()
    ordered = rows.withColumn("__part", F.floor(F.percent_rank().over(Window.orderBy("__i")) * parts))
    for p in range(parts + 1):
        chunk = ordered.where(F.col("__part") == p).drop("__i", "__part")
        if chunk.count():
            chunk.coalesce(1).write.parquet(f"{folder}/part-{p:03d}")
    return total


def _constants(spark, base):
    log, feeds = read_table(spark, base, "item_stream"), read_table(spark, base, "feeds")
    lengths = src.stream_lengths(src.occurrences(log).join(feeds.select("feed_id"), "feed_id", "left_semi"))
    return frequent.feed_constants(feeds, lengths)


def test_daily_changes_do_not_depend_on_split_order_and_restart(spark, base, scratch):
    log, feeds = read_table(spark, base, "item_stream"), read_table(spark, base, "feeds")
    _split(spark, log.orderBy(F.xxhash64("item", "pos")), f"{scratch}/all", 3)
    os.makedirs(f"{scratch}/in")
    for part in sorted(os.listdir(f"{scratch}/all")):
        shutil.copytree(f"{scratch}/all/{part}", f"{scratch}/in/{part}")
        changes = streams.run_frequent_item_changes(spark, item_log_stream(spark, f"{scratch}/in/*"), feeds, f"{scratch}/out")
    oracle.assert_same(changes, base, sql.load("frequent_item_changes"))


def _feed(spark, scratch, *files):
    """Stream of made-up files of one feed, given by their positions."""
    for part, positions in enumerate(files):
        rows = [(7, pos, f"item {pos % 4}", None) for pos in positions]
        spark.createDataFrame(rows, "feed_id long, pos long, item string, received_at timestamp_ntz").coalesce(1).write.parquet(f"{scratch}/in/part-{part}")
        time.sleep(0.01)  # files are read by age
    return item_log_stream(spark, f"{scratch}/in/*", max_files_per_trigger=1)


def _feed_constants(spark, n):
    feeds = spark.createDataFrame([(7, 0.2, 0.1, 0.1, 5)], "feed_id long, phi double, epsilon double, delta double, draw_salt long")
    return frequent.feed_constants(feeds, spark.createDataFrame([(7, n)], "feed_id long, n long"))


def test_only_rows_behind_a_gap_wait(spark, scratch):
    stream = _feed(spark, scratch, [1, 2, 3, 5, 6], [2, 6, 7], [4, 4, 8, 10, 12], [11])
    summaries = ItemSummaries(spark, f"{scratch}/out", _feed_constants(spark, 10), keep_rows=True)
    settled, waiting = [], []
    add = summaries.add_batch

    def watched(batch, batch_id):
        add(batch, batch_id)
        state = summaries.states.before()
        settled.append(summaries.settled(state)[7])
        waiting.append(summaries.read(state, "rows", ROWS).where("not settled").count())

    summaries.add_batch = watched
    summaries.run(stream)
    assert settled == [3, 3, 8, 8] and waiting == [2, 3, 2, 2]  # position 9 never comes, so 10 and 11 are the last of ten
    rows = sorted((r.t, r.pos) for r in summaries.first_rows().collect())
    assert rows == list(enumerate([1, 2, 3, 4, 5, 6, 7, 8, 10, 11], 1))
    assert summaries.result("reservoir").count() == 5


def test_stream_stops_once_the_first_rows_are_complete(spark, scratch):
    stream = _feed(spark, scratch, range(11, 21), range(1, 11), [21], [22])
    summaries = ItemSummaries(spark, f"{scratch}/out", _feed_constants(spark, 10), ["counts"])
    summaries.run(stream)
    assert max(summaries.states.finished) == 1
    assert sum(r.freq for r in summaries.result("counts").collect()) == 10


def test_restart_resumes_without_loss_or_repeats(spark, base, scratch):
    log = read_table(spark, base, "item_stream")
    _split(spark, log, f"{scratch}/all", 4)
    parts = sorted(os.listdir(f"{scratch}/all"))
    os.makedirs(f"{scratch}/in")
    for p in parts[:2]:
        shutil.copytree(f"{scratch}/all/{p}", f"{scratch}/in/{p}")
    ingest_item_stream(spark, item_log_stream(spark, f"{scratch}/in/*"), f"{scratch}/out")
    for p in parts[2:]:
        shutil.copytree(f"{scratch}/all/{p}", f"{scratch}/in/{p}")
    done = ingest_item_stream(spark, item_log_stream(spark, f"{scratch}/in/*"), f"{scratch}/out")
    occ = done.occurrences(spark)
    assert occ.count() == occ.select("feed_id", "pos").distinct().count()
    oracle.assert_same(occ, base, sql.load("item_stream_ingest"))


def test_socket_source_is_declared_without_connecting(spark):
    # Made-up endpoint; the stream is only declared, never started.
    df = socket_item_stream(spark, "feed.example.invalid", 9999)
    assert df.isStreaming and df.columns == ["item"]


def test_batch_numbering_follows_arrival_order(spark):
    from ballgrid.streaming.socket import number_batch

    # Made-up batch of 100 items spread over 7 partitions.
    batch = spark.createDataFrame([(str(i),) for i in range(100)], "item string").repartition(7)
    order = [r.item for r in batch.collect()]
    got = number_batch(batch, 40).orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(41, 141))
    assert [r.item for r in got] == order


def test_tables_stored_as_one_file_or_as_a_folder_are_read_alike(spark, base, scratch):
    for name in ("item_stream", "point_lines"):
        read_table(spark, base, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for name in ("feeds", "point_sets"):
        shutil.copy(f"{base}/{name}.parquet", f"{scratch}/{name}.parquet")
    for query in (streams.first_n_stream, streams.point_ingest_stream):
        one, many = (sorted(map(str, query(spark, folder).collect())) for folder in (base, scratch))
        assert one and one == many
