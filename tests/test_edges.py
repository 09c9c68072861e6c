"""Degenerate and skewed inputs."""

import math
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ballgrid.operators import distance, frequent, grid, kcenter, outliers


def _frame(spark, rows, d=1.0, m=3):
    df = spark.createDataFrame(rows, "set_id long, id long, x double, y double")
    return df.withColumns({"d": F.lit(d), "m": F.lit(m).cast("long")})


def test_dense_spot_collapses(spark):
    # Made-up set: 20,000 points at one coordinate and a few scattered ones.
    rows = [(0, i, 0.0, 0.0) for i in range(20000)]
    rows += [(0, 20000 + i, 10.0 * (i + 1), 5.0) for i in range(5)]
    df = _frame(spark, rows)
    balls = {r.id: r.ball_count for r in distance.ball_counts(df, ["set_id"]).collect()}
    assert balls[0] == 20000 and balls[20001] == 1
    out = {r.id for r in distance.exact_outliers(df, ["set_id"]).collect()}
    assert out == {20000 + i for i in range(5)}


def test_empty_and_single_point(spark):
    empty = _frame(spark, [])
    assert distance.exact_outliers(empty, ["set_id"]).count() == 0
    assert grid.approx_outliers(grid.grid_status(empty, ["set_id"]), ["set_id"]).count() == 0
    one = _frame(spark, [(0, 1, 2.0, 3.0)])
    assert [r.ball_count for r in distance.exact_outliers(one, ["set_id"]).collect()] == [1]
    rep = outliers.outlier_report(one, ["set_id"]).collect()[0]
    assert (rep.num_points, rep.exact_outliers, rep.sure_outliers) == (1, 1, 1)


def test_fewer_distinct_points_than_centers(spark):
    df = _frame(spark, [(0, i, float(i % 2), 0.0) for i in range(10)])
    centres = kcenter.farthest_first(df, ["set_id"], 5).collect()
    assert sorted(r.id for r in centres) == [0, 1]
    core = kcenter.kcenter_coreset(df, ["set_id"], 5, 20).collect()
    assert {r.group_id for r in core} == set(range(10))


def test_zero_radius_rule(spark):
    # Made-up set of copies: 3 at one spot, 5 at another; M = 4.
    rows = [(0, i, 1.0, 1.0) for i in range(3)] + [(0, 10 + i, 2.0, 2.0) for i in range(5)]
    df = spark.createDataFrame(rows, "set_id long, id long, x double, y double").withColumns(
        {"m": F.lit(4).cast("long"), "centers_k": F.lit(5).cast("long"), "groups_l": F.lit(2).cast("long")}
    )
    out = outliers.radius_outliers(df, ["set_id"]).collect()[0]
    assert (out.radius, out.sure_outliers, out.uncertain_points) == (0.0, 3, 0)


points_strategy = st.lists(
    st.tuples(st.integers(-6, 6), st.integers(-6, 6)), min_size=1, max_size=25
)


@settings(max_examples=8, deadline=None)
@given(points_strategy, st.sampled_from([0.5, 1.0, 2.5]), st.integers(1, 4))
def test_exact_outliers_match_brute_force(spark, pts, d, m):
    rows = [(0, i, x / 2.0, y / 2.0) for i, (x, y) in enumerate(pts)]
    df = _frame(spark, rows, d=d, m=m)
    got = {(r.id, r.ball_count) for r in distance.exact_outliers(df, ["set_id"]).collect()}
    want = set()
    for i, (_, _, x, y) in enumerate(rows):
        ball = sum(1 for (_, _, u, v) in rows if math.sqrt((x - u) * (x - u) + (y - v) * (y - v)) <= d)
        if ball <= m:
            want.add((i, ball))
    assert got == want


def test_fresh_reservoirs_sample_every_occurrence_alike(spark):
    # Made-up: 400 feeds stand for 400 runs over the same 20 occurrences, of which 5 are kept.
    first = spark.range(400).select(F.col("id").alias("feed_id"), F.explode(F.sequence(F.lit(1), F.lit(20))).alias("t"))
    first = first.select("feed_id", F.col("t").cast("long").alias("pos"), F.col("t").cast("long").alias("t"), F.col("t").cast("string").alias("item"))
    constants = spark.range(400).select(F.col("id").alias("feed_id"), F.lit(5).alias("m"), F.lit(0).cast("long").alias("draw_salt"))
    one, other = (frequent.fresh_reservoir(first, constants).select("feed_id", "slot", "t").collect() for _ in range(2))
    assert sorted(one) != sorted(other)
    hits = Counter(r.t for r in one)
    assert sum(hits.values()) == 400 * 5
    assert all(60 < hits[t] < 140 for t in range(1, 21))  # 100 expected, standard deviation below 9
