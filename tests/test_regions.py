"""Dense regions against a search through all pairs, on made-up points."""

import math
import random

from ballgrid.operators import regions

POINTS = "set_id long, id long, x double, y double, d double, m long"


def brute(rows):
    """{id: (role, region)}"""
    out = {}
    for key in {r[0] for r in rows}:
        own = {i: (x, y) for k, i, x, y, _, _ in rows if k == key}
        d, m = next((d, m) for k, *_, d, m in rows if k == key)

        def within(i, own=own, d=d):
            return [j for j in own if math.sqrt((own[i][0] - own[j][0]) ** 2 + (own[i][1] - own[j][1]) ** 2) <= d]

        near = {i: within(i) for i in own}
        dense = {i for i in own if len(near[i]) > m}
        for i in sorted(dense):
            if i not in out:
                front = [i]
                while front:
                    one = front.pop()
                    if one not in out:
                        out[one] = ("dense", i)
                        front += [j for j in near[one] if j in dense]
        for i in own.keys() - dense:
            reach = [(math.dist(own[i], own[j]), j) for j in near[i] if j in dense]
            out[i] = ("edge", out[min(reach)[1]][1]) if reach else ("isolated", None)
    return out


def test_regions_equal_brute_force(spark):
    draw = random.Random(12)
    rows = []

    def add(key, places, d=1.0, m=3):
        rows.extend((key, 7919 * len(rows) % 100_003, float(x), float(y), d, m) for x, y in places)

    add(1, [(0.45 * i, math.sin(i / 9)) for i in range(300)])  # one long chain
    add(1, [(0.45 * i, 30 + (i % 3 == 0) * 0.01) for i in range(60)] + [(0.45 * i, 31.005) for i in range(60)])  # two that just meet
    add(2, [(draw.uniform(-8, 8), draw.uniform(-8, 8)) for _ in range(350)], d=1.1, m=5)  # many small regions
    add(3, [(5.0, 5.0)] * 30 + [(5.9, 5.9)] * 4 + [(9.0, 9.0)] * 3 + [(3e12, 1.0)] * 5 + [(3e12 + 0.5, 1.0)] * 5 + [(-4e9, 0.0)])  # copies, and places far out
    found = {r.id: (r.role, r.region_id) for r in regions.dense_regions(spark.createDataFrame(rows, POINTS), ["set_id"]).collect()}
    expected = brute(rows)
    assert found == expected
    assert {role for role, _ in expected.values()} == {"dense", "edge", "isolated"}
