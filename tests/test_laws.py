"""Laws that hold between the exact and approximate answers, and sampler guarantees."""

import itertools
import math
import os

import pytest
from pyspark.sql import functions as F

from ballgrid.operators import distance, kcenter
from ballgrid.plans import items, points


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_block_counts_bound_ball_counts(spark, base):
    status = points.point_outlier_status(spark, base)
    bad = status.where(
        (F.col("n3") > F.col("ball_count"))
        | (F.col("ball_count") > F.col("n7"))
        | ((F.col("status") == "sure") & ~F.col("is_outlier"))
        | ((F.col("status") == "inlier") & F.col("is_outlier"))
    )
    assert bad.count() == 0


def test_pruned_outliers_equal_full_ball_counts(spark, base):
    pts = points._points(spark, base, "d", "m")
    full = distance.ball_counts(pts, ["set_id"]).where(F.col("ball_count") <= F.col("m"))
    pruned = distance.exact_outliers(pts, ["set_id"])
    def key(df):
        return sorted((r.id, r.ball_count) for r in df.select("id", "ball_count").collect())

    assert key(full) == key(pruned)


def test_report_laws(spark, base):
    rep = points.outlier_report(spark, base).collect()
    for r in rep:
        assert r.sure_outliers <= r.exact_outliers <= r.sure_outliers + r.uncertain_points


def _brute_optimum(pts, k):
    best = math.inf
    for centres in itertools.combinations(pts, k):
        r = max(min(math.dist(p, c) for c in centres) for p in pts)
        best = min(best, r)
    return best


def test_kcenter_radius_bounds(spark):
    # Made-up small point sets, small enough for an exhaustive optimum.
    import random

    rnd = random.Random(3)
    rows = []
    for s in range(3):
        for i in range(12):
            rows.append((s, s * 100 + i, rnd.uniform(-10, 10), rnd.uniform(-10, 10)))
    df = spark.createDataFrame(rows, "set_id long, id long, x double, y double")
    one = kcenter.covering_radius(df, kcenter.farthest_first(df, ["set_id"], 3), ["set_id"]).collect()
    two = kcenter.covering_radius(df, kcenter.two_round_centers(df, ["set_id"], 3, 3), ["set_id"]).collect()
    for s in range(3):
        pts = [(x, y) for ss, _, x, y in rows if ss == s]
        opt = _brute_optimum(pts, 3)
        assert [r.radius for r in one if r.set_id == s][0] <= 2 * opt + 1e-9
        assert [r.radius for r in two if r.set_id == s][0] <= 4 * opt + 1e-9


def test_sticky_never_overcounts(spark, base):
    sticky = items.sticky_counts(spark, base)
    counts = items.item_counts(spark, base)
    joined = sticky.join(counts, ["feed_id", "item"])
    assert joined.where(F.col("est_freq") > F.col("freq")).count() == 0
    assert joined.count() == sticky.count()


def test_reservoir_size(spark, base):
    sample = items.reservoir_sample(spark, base).groupBy("feed_id").count()
    consts = items.stream_constants(spark, base)
    rows = sample.join(consts, "feed_id").collect()
    assert rows and all(r["count"] == min(r.m, r.n) for r in rows)


def test_reservoir_is_uniform(spark):
    # Made-up stream of 40 positions, sampled with 200 different salts.
    from ballgrid.operators import frequent

    n, m, runs = 40, 5, 200
    first = spark.createDataFrame([(s, p, p, str(p)) for s in range(runs) for p in range(1, n + 1)], "feed_id long, pos long, t long, item string")
    constants = spark.createDataFrame([(s, m, 1000 + s) for s in range(runs)], "feed_id long, m long, draw_salt long")
    sample = frequent.reservoir_sample(first, constants)
    hits = {r.t: r["count"] for r in sample.groupBy("t").count().collect()}
    expected = runs * m / n
    chi2 = sum((hits.get(t, 0) - expected) ** 2 / expected for t in range(1, n + 1))
    # chi-square critical value for 39 degrees of freedom at the 0.001 level
    assert chi2 < 72.05
