"""Known answers on the smallest shared tables (events and embeddings)."""

import os

import pytest

from ballgrid.plans import shared


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_event_grid(spark, base):
    row = shared.entry_event_grid_outliers(spark, base).collect()[0]
    assert (row.sure_outliers, row.uncertain_points) == (51, 255)


def test_event_exact(spark, base):
    rows = shared.event_exact_outliers(spark, base).orderBy("ball_count", "id").collect()
    assert len(rows) == 101
    assert [r.id for r in rows[:5]] == [25, 88, 91, 107, 174]


def test_embedding_exact(spark, base):
    assert shared.embedding_exact_outliers(spark, base).count() == 29


def test_event_kcenter(spark, base):
    row = shared.event_kcenter_radius(spark, base).collect()[0]
    assert (row.radius, row.sure_outliers, row.uncertain_points) == (9.003471552684553, 23, 63)


def test_event_frequent_items(spark, data_root):
    rows = shared.event_frequent_items_report(spark, os.path.join(data_root, "sf0.01")).collect()
    by = {m: sorted((r.item for r in rows if r.method == m), key=int) for m in ("exact", "reservoir", "sticky")}
    assert by["exact"] == ["0", "1", "2", "3", "4"]
    assert by["reservoir"] == ["0", "1", "2", "3", "4", "5", "9", "10", "13", "28"]
    assert by["sticky"] == ["0", "1", "2", "3", "4", "5", "6"]
    sticky_size = {r.structure_size for r in rows if r.method == "sticky"}
    assert sticky_size == {22}
