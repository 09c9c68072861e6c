"""The chosen radius against all distances of small made-up sets, and against the outlier search."""

import math
import os
import random

from pyspark.sql import functions as F

from ballgrid.operators import distance, reach
from ballgrid.plans import points

SHARES = [1, 10, 50]


def test_radius_equals_brute_force(spark):
    draw = random.Random(2)
    sets = {
        1: [(draw.gauss(0, 3), draw.gauss(0, 3)) for _ in range(300)] + [(4e12, 1.0), (9.0, 9.0)],
        2: [(1.0, 1.0)] * 99 + [(2.0, 2.0)],  # copies leave one in a hundred at radius 0
        3: [(0.0, 0.0), (1.0, 0.0), (2.0, 0.0)],  # no more than M points
        4: [(float(i), 0.0) for i in range(60)],  # many equal distances
    }
    rows = [(key, 1000 * key + i, x, y, 0.7, 3) for key, own in sets.items() for i, (x, y) in enumerate(own)]
    table = spark.createDataFrame(rows, "set_id long, id long, x double, y double, d double, m long")
    expected = {}
    for key, own in sets.items():
        reaches = sorted((sorted(math.sqrt((x - a) ** 2 + (y - b) ** 2) for a, b in own)[3] for x, y in own), reverse=True) if len(own) > 3 else []
        for share in SHARES:
            best = reaches[len(own) * share // 1000] if reaches else None
            expected[key, share] = (len(own), best, sum(r > best for r in reaches) if reaches else len(own))
    found = {(r.set_id, r.per_mille): (r.num_points, r.radius_d, r.outliers) for r in reach.choose_radius(table, "set_id", SHARES).collect()}
    assert found == expected
    assert expected[2, 10][1] == 0.0 and expected[3, 1][1] is None


def test_outlier_search_agrees(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    chosen = points.choose_radius(spark, base).where("radius_d > 0 and per_mille = 50").cache()
    pts = points._points(spark, base, "m").join(chosen.select("set_id", F.col("radius_d").alias("d")), "set_id")
    counts = {r.set_id: r["count"] for r in distance.exact_outliers(pts, ["set_id"]).groupBy("set_id").count().collect()}
    rows = chosen.collect()
    assert rows and all(counts.get(r.set_id, 0) == r.outliers for r in rows)
