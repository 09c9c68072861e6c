"""Hand-sized cases with known answers for the grid, exact join, k-center and samplers."""

import pytest
from pyspark.sql import functions as F

from ballgrid.operators import distance, frequent, grid, kcenter, outliers

# Made-up points with their hand-computed answers:
# (id, x, y, cell_i, cell_j, n3, n7, ball_count, status) for D = 5, M = 3.
TINY_POINTS = [
    (0, 0.0, 0.0, 0, 0, 6, 8, 7, "inlier"),
    (1, 0.5, 0.5, 0, 0, 6, 8, 7, "inlier"),
    (2, 1.0, 0.0, 0, 0, 6, 8, 7, "inlier"),
    (3, 1.0, 1.0, 0, 0, 6, 8, 7, "inlier"),
    (4, 1.0, 1.0, 0, 0, 6, 8, 7, "inlier"),
    (5, -0.5, -0.5, -1, -1, 6, 7, 7, "inlier"),
    (6, 4.0, 0.0, 2, 0, 1, 8, 7, "uncertain"),
    (7, 6.5, 6.5, 3, 3, 1, 7, 1, "uncertain"),
    (8, 20.0, 20.0, 11, 11, 1, 2, 2, "sure"),
    (9, 23.0, 24.0, 13, 13, 1, 2, 2, "sure"),
    (10, -30.0, 10.0, -17, 5, 1, 1, 1, "sure"),
]


@pytest.fixture(scope="module")
def tiny(spark):
    rows = [(0, i, x, y) for i, x, y, *_ in TINY_POINTS]
    df = spark.createDataFrame(rows, "set_id long, id long, x double, y double")
    return df.withColumns({"d": F.lit(5.0), "m": F.lit(3).cast("long"), "k": F.lit(3).cast("long")})


def test_point_status(spark, tiny):
    out = outliers.point_outlier_status(tiny, ["set_id"]).collect()
    got = {r.id: (r.cell_i, r.cell_j, r.n3, r.n7, r.ball_count, r.status) for r in out}
    want = {i: (ci, cj, n3, n7, b, s) for i, _, _, ci, cj, n3, n7, b, s in TINY_POINTS}
    assert got == want


def test_pairs_outliers_and_cells(spark, tiny):
    assert distance.neighbor_pairs(tiny, ["set_id"]).count() == 22
    exact = distance.exact_outliers(tiny, ["set_id"], carry=["k"])
    assert exact.count() == 4
    top = outliers.top_outliers(exact, ["set_id"], "k").orderBy("rank").collect()
    assert [r.id for r in top] == [7, 10, 8]
    counts = grid.cell_counts(grid.assign_cells(tiny), ["set_id"], ["k"])
    assert counts.count() == 7
    approx = grid.approx_outliers(grid.grid_status(tiny, ["set_id"]), ["set_id"]).collect()[0]
    assert (approx.sure_outliers, approx.uncertain_points) == (3, 2)
    small = grid.smallest_cells(counts, ["set_id"], "k").orderBy("rank").collect()
    assert [(r.cell_i, r.cell_j) for r in small] == [(-17, 5), (-1, -1), (2, 0)]


@pytest.mark.parametrize("candidates", [kcenter.CANDIDATES, 2])
def test_two_round_kcenter(spark, tiny, candidates):
    core = kcenter.kcenter_coreset(tiny, ["set_id"], 3, 2, candidates=candidates)
    groups = {}
    for r in core.orderBy("group_id", "rank").collect():
        groups.setdefault(r.group_id, []).append(r.id)
    assert groups == {0: [0, 10, 8], 1: [1, 9, 7]}
    centres = kcenter.kcenter_centers(core, ["set_id"], 3)
    assert [r.id for r in centres.orderBy("rank").collect()] == [0, 9, 10]
    radius = kcenter.covering_radius(tiny, centres, ["set_id"]).collect()[0].radius
    assert radius == 9.192388155425117


def test_three_dimensions_grid_is_not_certain(spark):
    df = spark.createDataFrame(
        [(0, 0, [0.0, 0.0, 0.0]), (0, 1, [0.0, 0.0, 100.0])], "set_id long, id long, coords array<double>"
    ).withColumns({"x": F.col("coords")[0], "y": F.col("coords")[1], "d": F.lit(1.0), "m": F.lit(1).cast("long")})
    assert distance.exact_outliers(df, ["set_id"], arrays=True).count() == 2
    status = grid.grid_status(df, ["set_id"]).collect()
    assert [r.status for r in status] == ["inlier"]


# Made-up stream with given draws:
# pos, item, u_accept, slot, u_sticky for n = 10, phi = 0.3, epsilon = 0.1, m = 4, rate 0.5.
TINY_STREAM = [
    (1, "7", None, None, 0.9),
    (2, "3", None, None, 0.2),
    (3, "7", None, None, 0.4),
    (4, "10", None, None, 0.8),
    (5, "7", 0.5, 1, 0.9),
    (6, "07", 0.9, 0, 0.1),
    (7, "10", 0.3, 0, 0.7),
    (8, "3", 0.5, 2, 0.9),
    (9, "10", 0.6, 3, 0.5),
    (10, "7", 0.7, 1, 0.6),
    (11, "3", 0.1, 3, 0.1),
    (12, "3", 0.1, 0, 0.1),
]


@pytest.fixture(scope="module")
def tiny_stream(spark):
    rows = [(1, p, p, i, a, s, u) for p, i, a, s, u in TINY_STREAM if p <= 10]
    first = spark.createDataFrame(
        rows, "feed_id long, pos long, t long, item string, u_accept double, slot_in int, u_sticky double"
    )
    constants = spark.createDataFrame(
        [(1, 0.3, 0.1, 10, 4, 0.5, 0.3 * 10, (0.3 - 0.1) * 10, 0)],
        "feed_id long, phi double, epsilon double, n long, m long, rate double,"
        " exact_threshold double, sticky_threshold double, draw_salt long",
    )
    return first, constants


def test_tiny_stream_exact(spark, tiny_stream):
    first, constants = tiny_stream
    counts = {r.item: r.freq for r in frequent.item_counts(first).collect()}
    assert counts == {"7": 4, "10": 3, "3": 2, "07": 1}
    hits = frequent.frequent_items(frequent.item_counts(first), constants).orderBy("rank").collect()
    assert [r.item for r in hits] == ["7", "10"]


def test_tiny_stream_reservoir(spark, tiny_stream):
    first, constants = tiny_stream
    sample = frequent.reservoir_sample(first, constants, accept_col="u_accept", slot_col="slot_in")
    slots = [r.item for r in sample.orderBy("slot").collect()]
    assert slots == ["10", "7", "3", "10"]
    items = frequent.reservoir_frequent_items(sample).orderBy("rank").collect()
    assert [r.item for r in items] == ["3", "7", "10"]


def test_tiny_stream_sticky(spark, tiny_stream):
    first, constants = tiny_stream
    sticky = frequent.sticky_counts(first, constants, draw_col="u_sticky")
    assert {r.item: r.est_freq for r in sticky.collect()} == {"7": 3, "3": 2, "07": 1, "10": 1}
    hits = frequent.sticky_frequent_items(sticky, constants).orderBy("rank").collect()
    assert [r.item for r in hits] == ["3", "7"]


def test_unrounded_threshold(spark):
    first = spark.createDataFrame([(1, p, p, "5" if p <= 7 else str(p)) for p in range(1, 101)], "feed_id long, pos long, t long, item string")
    lengths = spark.createDataFrame([(1, 100)], "feed_id long, n long")
    feeds = spark.createDataFrame([(1, 0.07, 0.02, 0.1, 1)], "feed_id long, phi double, epsilon double, delta double, draw_salt long")
    constants = frequent.feed_constants(feeds, lengths)
    assert frequent.frequent_items(frequent.item_counts(first), constants).count() == 0


def test_numeric_order(spark):
    items = ["10", "9", "+8", " 7", "07", "7", "-1", "abc", "99999999999999999999", "７", ""]
    df = spark.createDataFrame([(1, i) for i in items], "feed_id long, item string")
    ranked = frequent._ranked(df, ["feed_id"]).orderBy("rank").collect()
    assert [r.item for r in ranked] == ["-1", " 7", "07", "7", "+8", "9", "10", "", "99999999999999999999", "abc", "７"]
