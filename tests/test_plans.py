"""Plan shape and invariance to partitioning."""

import os

import pytest
from pyspark.sql import functions as F

from ballgrid.operators import distance, grid, kcenter
from ballgrid.plans import items, points


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_distance_joins_are_equi_joins(spark, base):
    for df in [points.neighbor_pairs(spark, base), points.exact_outliers(spark, base), points.ball_counts(spark, base)]:
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_grid_stays_in_the_jvm(spark, base):
    plan = _plan(points.approx_outliers(spark, base))
    assert "Python" not in plan and "Pandas" not in plan


def test_scans_read_only_needed_columns(spark, base):
    df = items.frequent_items(spark, base)
    df.collect()
    text = df._jdf.queryExecution().toString()
    assert "received_at" not in text.split("== Physical Plan ==")[-1]


def test_results_do_not_depend_on_partitioning(spark, base):
    pts = points._points(spark, base, "d", "m", "centers_k", "groups_l")
    one = pts.coalesce(1)
    many = pts.repartition(13)
    a = sorted(distance.exact_outliers(one, ["set_id"]).select("id", "ball_count").collect())
    b = sorted(distance.exact_outliers(many, ["set_id"]).select("id", "ball_count").collect())
    assert a == b
    ca = sorted(kcenter.kcenter_coreset(one, ["set_id"], "centers_k", "groups_l").select("set_id", "group_id", "rank", "id").collect())
    cb = sorted(kcenter.kcenter_coreset(many, ["set_id"], "centers_k", "groups_l").select("set_id", "group_id", "rank", "id").collect())
    assert ca == cb
    ga = sorted(grid.approx_outliers(grid.grid_status(one, ["set_id"]), ["set_id"]).collect())
    gb = sorted(grid.approx_outliers(grid.grid_status(many, ["set_id"]), ["set_id"]).collect())
    assert ga == gb


def test_sampler_results_do_not_depend_on_partitioning(spark, base):
    from ballgrid.operators import frequent
    from ballgrid.sources import items as src
    from ballgrid.sources.tables import read_table

    feeds = read_table(spark, base, "feeds")

    def run(log):
        occ = src.occurrences(log, with_arrival=False)
        lengths = src.stream_lengths(occ)
        first = src.first_n(src.with_positions(occ, block=97), lengths)
        constants = frequent.feed_constants(feeds, lengths)
        return sorted(frequent.frequent_items_report(first, constants).collect())

    log = read_table(spark, base, "item_stream")
    assert run(log.coalesce(1)) == run(log.repartition(11, "item"))
