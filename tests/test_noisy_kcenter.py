"""k-center with points left out, against all choices of centers on small made-up sets."""

import itertools
import math
import random

from ballgrid.functions.storage import written
from ballgrid.operators import noisy_kcenter


def radius(rows, centers, most):
    far = sorted((min(math.dist(p, c) for c in centers) for p in rows), reverse=True)
    return far[most]


def test_radius_is_within_four_times_the_optimum(spark):
    draw = random.Random(7)

    def spots(places, spread, each):
        return [(x + draw.gauss(0, spread), y + draw.gauss(0, spread)) for x, y in places for _ in range(each)]

    sets = {
        1: (2, 2, spots([(0, 0), (50, 0)], 1, 12) + [(1e6, 3.0), (-4e5, 9.0)]),  # two far points to leave out
        2: (3, 1, spots([(0, 0), (3, 3), (9, 1)], 0.8, 9)),
        3: (2, 0, [(1.0, 1.0)] * 20 + [(1.0, 2.0)] * 3),  # two coordinates: radius 0
        4: (2, 3, [(5.0, 5.0)] * 20 + [(7.0, 5.0)] * 8 + [(9.0, 9.0), (90.0, 9.0), (9.0, 95.0)]),  # copies, and three points left out
        5: (1, 4, [(draw.uniform(0, 10), draw.uniform(0, 10)) for _ in range(30)]),
        6: (4, 0, [(3.0, 4.0)]),
        7: (3, 2, [(float(i), 0.0) for i in range(28)]),
    }
    rows = [(key, 1000 * key + i, float(x), float(y), k, most) for key, (k, most, points) in sets.items() for i, (x, y) in enumerate(points)]
    points = spark.createDataFrame(rows, "set_id long, id long, x double, y double, k long, most long")
    centers = noisy_kcenter.centers_with_noise(points, "set_id", "k", "most")
    found = {r.set_id: (r.radius, r.num_outliers) for r in noisy_kcenter.radius_without(points, centers, "set_id", "most").collect()}
    chosen = {}
    for r in centers.collect():
        chosen.setdefault(r.set_id, []).append((r.x, r.y))
    assert found.keys() == sets.keys()
    for key, (k, most, own) in sets.items():
        assert 1 <= len(chosen[key]) <= k
        best = min(radius(own, c, most) for c in itertools.combinations(sorted(set(own)), min(k, len(set(own)))))
        assert math.isclose(found[key][0], radius(own, chosen[key], most), rel_tol=1e-9)
        assert found[key][0] <= 4 * best and found[key][1] <= most


def test_cells_of_guesses_are_summed_unsorted(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(noisy_kcenter, "written", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or written(df))
    rows = [(1, i, float(i * i % 37), float(i), 2, 1) for i in range(40)]
    noisy_kcenter.centers_with_noise(spark.createDataFrame(rows, "set_id long, id long, x double, y double, k long, most long"), "set_id", "k", "most")
    cells = next(plan for plan in plans if "step" in plan)
    assert "HashAggregate" in cells and "SortAggregate" not in cells
