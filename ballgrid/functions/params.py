"""Parameter rules for point sets and feeds.

The scalar checks raise ``ValueError`` before a job starts; ``param_checks``
lists every violated rule of the parameter tables as rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballgrid.functions.expressions import is_finite


def check_feed(phi, epsilon, delta, n: int | None = None) -> None:
    """Require 0 < epsilon < phi <= 1, 0 < delta < 1 and, when given, n >= 1."""
    if phi is None or not (0.0 < phi <= 1.0):
        raise ValueError(f"phi must lie in (0, 1], got {phi!r}")
    if epsilon is None or not (0.0 < epsilon < phi):
        raise ValueError(f"epsilon must lie in (0, phi), got {epsilon!r}")
    if delta is None or not (0.0 < delta < 1.0):
        raise ValueError(f"delta must lie in (0, 1), got {delta!r}")
    if n is not None and n < 1:
        raise ValueError(f"n must be at least 1, got {n!r}")


def check_point_set(d, m, k=None, centers_k=None, groups_l=None) -> None:
    """Require a finite D > 0 and M, K, centers and groups >= 1."""
    if d is None or not (math.isfinite(d) and d > 0):
        raise ValueError(f"radius D must be finite and > 0, got {d!r}")
    for name, v in (("M", m), ("K", k), ("centers K", centers_k), ("groups L", groups_l)):
        if v is not None and v < 1:
            raise ValueError(f"{name} must be at least 1, got {v!r}")


def _violations(rules: list[tuple[str, Column]]) -> list:
    return [
        F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in rules
    ]


def param_checks(point_sets: DataFrame, feeds: DataFrame) -> DataFrame:
    """One row per (table_name, id, rule) violated; a null value violates every rule reading it."""
    set_rules = [
        ("d_positive", (F.col("radius_d") > 0) & is_finite(F.col("radius_d"))),
        ("m_positive", F.col("max_ball_m") >= 1),
        ("k_positive", F.col("list_k") >= 1),
        ("centers_positive", F.col("centers_k") >= 1),
        ("groups_positive", F.col("groups_l") >= 1),
        (
            "dim_valid",
            (F.col("dim") >= 2) & ((F.col("stored_as") != "points") | (F.col("dim") == 2)),
        ),
    ]
    feed_rules = [
        ("phi_range", (F.col("phi") > 0) & (F.col("phi") <= 1)),
        ("epsilon_range", (F.col("epsilon") > 0) & (F.col("epsilon") < F.col("phi"))),
        ("delta_range", (F.col("delta") > 0) & (F.col("delta") < 1)),
    ]
    sets = point_sets.select(
        F.lit("point_sets").alias("table_name"),
        F.col("set_id").cast("long").alias("id"),
        F.explode(F.array(*_violations(set_rules))).alias("rule"),
    )
    fds = feeds.select(
        F.lit("feeds").alias("table_name"),
        F.col("feed_id").cast("long").alias("id"),
        F.explode(F.array(*_violations(feed_rules))).alias("rule"),
    )
    return sets.unionByName(fds).where(F.col("rule").isNotNull())
