"""Ball counts by pivots against brute force, on made-up vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from ballgrid.operators import distance, metric


@pytest.fixture(scope="module")
def vectors():
    """Clusters of 3 and 9 dimensions, copies, points exactly D apart and points very far away."""
    draw = random.Random(4)
    rows = []
    for key, dim in ((1, 3), (2, 9)):
        centres = [[draw.uniform(-50, 50) for _ in range(dim)] for _ in range(4)]
        own = [[x + draw.gauss(0, 0.4) for x in draw.choice(centres)] for _ in range(200)]
        own += [own[0]] * 30 + [[3.0 * i] + [200.0] * (dim - 1) for i in range(8)]
        own += [[1e12 + i] * dim for i in range(3)] + [[draw.uniform(-90, 90) for _ in range(dim)] for _ in range(20)]
        rows += [(key, 1000 * key + i, v) for i, v in enumerate(own)]
    return rows


def _points(spark, rows, d=3.0, m=5):
    table = spark.createDataFrame(rows, "set_id long, id long, coords array<double>")
    return table.withColumns({"x": F.col("coords")[0], "y": F.col("coords")[1], "d": F.lit(d), "m": F.lit(m)})


def _brute(rows, d=3.0):
    return {i: sum(key == other and math.sqrt(sum((x - y) * (x - y) for x, y in zip(v, w, strict=True))) <= d for other, _, w in rows) for key, i, v in rows}


@pytest.mark.parametrize("block", [metric.BLOCK, 7])
def test_counts_equal_brute_force(spark, vectors, monkeypatch, block):
    monkeypatch.setattr(metric, "BLOCK", block)
    balls, points = _brute(vectors), _points(spark, vectors)
    assert {r.id: r.ball_count for r in distance.ball_counts(points, ["set_id"], arrays=True).collect()} == balls
    outliers = {r.id: r.ball_count for r in distance.exact_outliers(points, ["set_id"], arrays=True).collect()}
    assert outliers == {i: n for i, n in balls.items() if n <= 5}
    assert len(outliers) > 40


def test_most_points_leave_after_their_own_block(spark, vectors):
    s = distance.sites(_points(spark, vectors), ["set_id"], ["d", "m"], arrays=True).withColumn("site", F.monotonically_increasing_id()).persist()
    ringed = s.select("set_id", "site", "coords", "w", "d", F.inline(metric.rings(F.col("coords"), F.col("d"), metric.choose_pivots(s), False)))
    left = metric.dense_sites(metric.blocks(ringed, ["set_id"]), s, "m").count()
    assert left > 0.7 * s.count()
