"""Sharded clustering against plain arithmetic, on small made-up vectors."""

import random

import plain

from ballgrid.llm import centroids

VECTORS = "vec_id long, vector array<long>, cluster string"


def test_clusters_equal_plain_ones(spark):
    draw = random.Random(1)
    vectors = {i: [draw.randint(-2000, 2000) // (1 + i % 3) for _ in range(21)] for i in range(300)}
    vectors |= {300 + i: vectors[5] for i in range(90)}  # copies
    starts = [vectors[5], vectors[5], vectors[7], [9_000_000] * 21, vectors[11]]  # a tie and a centroid that stays empty
    rows = [*((i, v, "own") for i, v in vectors.items()), (900, None, ""), (901, [1, 2], ""), (902, [None] * 21, ""), (903, [], "")]
    table = spark.createDataFrame(rows, VECTORS).repartition(5)
    found, final = centroids.lloyd(table, starts, rounds=4, width=8)
    expected, moved = plain.lloyd(vectors, starts, rounds=4)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == expected
    assert final == moved and final[3] == starts[3]


def test_repeated_ids_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [0, 0], ""), (1, [4, 4], ""), (None, [5, 5], "")], VECTORS)
    found, final = centroids.lloyd(table, [[0, 0], [9, 9]], rounds=2)
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in found.collect()) == [(0, 1, 2), (1, 0, 0), (1, 1, 0)]
    assert final == [[0, 0], [4, 4]]
    assert centroids.lloyd(table.where("false"), [[3, 4]])[0].isEmpty() and centroids.lloyd(table, [])[0].isEmpty()
