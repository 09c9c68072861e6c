"""Lloyd's clustering with vectors and centroids cut by dimension.

A shard is one block of columns of many vectors. It needs only the same columns
of the centroids: their partial squared distances are added over the blocks,
and the sums decide each vector's cluster. Every block then makes its own slice
of the new centroids. All numbers are integers, so results don't depend on the
order of additions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.rdd import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballgrid.functions.storage import cut_lineage

#: Columns of one shard.
WIDTH = 16


def sharded(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Each batch of vectors as one row: its ids and its column blocks."""
    for n, batch in enumerate(batches):
        if len(batch):
            cells = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            blocks = [cells[:, at : at + width].tobytes() for at in range(0, cells.shape[1], width)]
            row = {"chunk": (TaskContext.get().partitionId() << 32) + n, "ids": batch["vec_id"].to_pylist(), "blocks": blocks}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("chunk", pa.int64()), ("ids", pa.list_(pa.int64())), ("blocks", pa.list_(pa.binary()))]))


def distances(cells: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every vector to every centroid, over the columns given."""
    return np.stack([((cells - own) ** 2).sum(axis=1) for own in centroids], axis=1)


def cluster_sums(cells: np.ndarray, clusters: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the vectors of each cluster, and their number."""
    sums = np.zeros((k, cells.shape[1]), np.int64)
    np.add.at(sums, clusters, cells)
    return sums, np.bincount(clusters, minlength=k)


def lloyd(vectors: DataFrame, starts: list[list[int]], *, rounds: int = 10, width: int = WIDTH) -> tuple[DataFrame, list[list[int]]]:
    """Cluster integer vectors from given centroids; returns the assigned vectors and the final centroids.

    ``vectors`` has ``vec_id`` and ``vector``, an array of longs. Arrays that are
    null, hold nulls or differ from the centroids in length take no part. Each
    round gives every vector to the nearest centroid, ties to the smaller
    number, then moves centroids to the rounded-down mean of their vectors;
    those without any stay. The assigned vectors have ``vec_id``, ``cluster``
    and ``distance`` (squared). Components must stay below 2**27 for distances
    to fit 64 bits. Rows that repeat a ``vec_id`` are assigned each. Without
    centroids or vectors the result is empty. The driver holds the centroids
    alone.
    """
    spark, k = vectors.sparkSession, len(starts)
    if not starts:
        return vectors.where("false").select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    dims = len(starts[0])
    fit = vectors.where((F.size("vector") == dims) & ~F.exists("vector", F.isnull)).select("vec_id", "vector")
    chunks = cut_lineage(fit.mapInArrow(lambda batches: sharded(batches, width), "chunk long, ids array<long>, blocks array<binary>"))
    blocks, tasks = range(-(-dims // width)), max(spark.sparkContext.defaultParallelism, chunks.rdd.getNumPartitions())

    def shards_of(row) -> list:
        return [((row.chunk, block), np.frombuffer(cells, np.int64).reshape(len(row.ids), -1)) for block, cells in enumerate(row.blocks)]

    shards = chunks.rdd.flatMap(shards_of).partitionBy(tasks)  # shuffled once; each round reads them where they are

    def whole_distances(slices: dict[int, np.ndarray]) -> RDD:
        parts = shards.map(lambda shard: (shard[0][0], distances(shard[1], slices[shard[0][1]])))
        return parts.reduceByKey(np.add, tasks)

    def moved(own: np.ndarray, total: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        sums, counts = total
        return np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], own)

    slices = {block: np.array(starts, np.int64)[:, block * width : (block + 1) * width] for block in blocks}
    for _ in range(rounds):
        nearest = whole_distances(slices).mapValues(lambda found: found.argmin(axis=1))
        told = nearest.flatMap(lambda item: [((item[0], block), item[1]) for block in blocks]).partitionBy(tasks)
        sums = shards.join(told, tasks).map(lambda shard: (shard[0][1], cluster_sums(*shard[1], k)))
        totals = sums.reduceByKey(lambda one, other: (one[0] + other[0], one[1] + other[1]), len(blocks))
        before = slices
        slices = before | totals.map(lambda item: (item[0], moved(before[item[0]], item[1]))).collectAsMap()

    def assigned(item: tuple) -> tuple:
        ids, found = item[1]
        return ids, found.argmin(axis=1).tolist(), found.min(axis=1).tolist()

    ids = chunks.rdd.map(lambda row: (row.chunk, row.ids))
    rows = spark.createDataFrame(ids.join(whole_distances(slices), tasks).map(assigned), "vec_id array<long>, cluster array<int>, distance array<long>")
    zipped = rows.select(F.inline(F.arrays_zip("vec_id", "cluster", "distance")))
    return zipped, np.hstack([slices[block] for block in blocks]).tolist()
