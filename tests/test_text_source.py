"""Comma-separated text points round-trip through the text reader."""

import pytest

from ballgrid.sources.text import read_points


def test_round_trip(spark, scratch):
    pts = [(1.5, -2.0), (0.0, 0.0), (1e3, 2.5e-3), (1.5, -2.0)]
    with open(f"{scratch}/points.csv", "w") as fh:
        fh.write("\n".join(f"{x},{y}" for x, y in pts) + "\n")
    df = read_points(spark, f"{scratch}/points.csv", dim=2, num_partitions=3)
    assert sorted((r.x, r.y) for r in df.collect()) == sorted(pts)
    assert df.select("id").distinct().count() == len(pts)


def test_malformed_lines(spark, scratch):
    with open(f"{scratch}/bad.csv", "w") as fh:
        fh.write("x,y\n1,2\n\n3,nan\n4,5,6\n")
    with pytest.raises(ValueError):
        read_points(spark, f"{scratch}/bad.csv", dim=2).count()
    df = read_points(spark, f"{scratch}/bad.csv", dim=2, drop_invalid=True)
    assert [(r.x, r.y) for r in df.collect()] == [(1.0, 2.0)]
