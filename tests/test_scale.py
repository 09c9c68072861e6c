"""Work that must grow no faster than the input: rows that go through shuffles."""

import random

from pyspark.sql import functions as F

from ballgrid.functions.expressions import draw, draw_limit, drawn_within
from ballgrid.operators import frequent, grid, kcenter, outliers, trials
from ballgrid.sources import items
from ballgrid.streaming.summaries import ItemSummaries


def shuffled_rows(df):
    """Rows written to each shuffle of ``df``, which is run once."""
    df.collect()
    found = []

    def walk(node):
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return walk(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return walk(node.plan())
        if name == "ShuffleExchangeExec":
            found.append(node.metrics().apply("shuffleRecordsWritten").value())
        children = node.children()
        for at in range(children.size()):
            walk(children.apply(at))

    walk(df._jdf.queryExecution().executedPlan())
    return found


def _scattered_cells(spark):
    """Cells too far apart to share a neighbour."""
    return spark.range(2000).select(F.lit(1).alias("set_id"), (F.col("id") * 10).alias("cell_i"), (F.col("id") * 10).alias("cell_j"), F.lit(1).cast("long").alias("size"))


def test_a_cell_is_copied_to_few_others(spark):
    assert max(shuffled_rows(grid.cell_neighborhoods(_scattered_cells(spark), ["set_id"]))) <= 8 * 2000


def test_cells_meet_across_strips(spark):
    near = [(1, edge + i, j, 1 + (i + j) % 3) for edge in (-grid.STRIP, 0, grid.STRIP) for i in range(-5, 5) for j in range(-4, 4)]
    ends = [(1, 2**63 - 1, 2**63 - 1, 5), (1, 2**63 - 3, 2**63 - 2, 7), (1, -(2**63), -(2**63), 2)]
    sizes = {(i, j): size for _, i, j, size in near + ends}
    around = lambda i, j, by: sum(size for (a, b), size in sizes.items() if abs(a - i) <= by and abs(b - j) <= by)
    found = grid.cell_neighborhoods(spark.createDataFrame(near + ends, "set_id long, cell_i long, cell_j long, size long"), ["set_id"]).collect()
    assert {(r.cell_i, r.cell_j): (r["size"], r.n3, r.n7) for r in found} == {at: (size, around(*at, 1), around(*at, 3)) for at, size in sizes.items()}
    assert len(found) == len(sizes)


def test_sweep_repeats_places_not_points(spark):
    # Made-up set: 100 places of 50 points each.
    points = spark.range(5000).select(F.lit(1).alias("set_id"), "id", (F.col("id") % 100 * 10.0).alias("x"), F.lit(0.0).alias("y"))
    swept = outliers.outlier_sweep(points.repartition(4), ["set_id"], [0.5, 1.0, 2.0], [1, 50])
    assert max(shuffled_rows(swept)) <= 5000
    assert {(r.d, r.m, r.exact_outliers) for r in swept.collect()} == {(d, m, 5000 if m == 50 else 0) for d in (0.5, 1.0, 2.0) for m in (1, 50)}


def _feed(spark, n=20000):
    """One made-up feed of n occurrences, and its constants."""
    first = spark.range(1, n + 1).select(F.lit(1).cast("long").alias("feed_id"), F.col("id").alias("pos"), F.col("id").alias("t"), (F.col("id") % 7).cast("string").alias("item"))
    feeds = spark.createDataFrame([(1, 0.1, 0.03, 0.1, 42)], "feed_id long, phi double, epsilon double, delta double, draw_salt long")
    return first, frequent.feed_constants(feeds, spark.createDataFrame([(1, n)], "feed_id long, n long"))


def test_samplers_leave_a_feed_spread_out(spark, scratch):
    first, constants = _feed(spark)
    running = ItemSummaries(spark, scratch, constants).constants
    for known in (constants, running):
        for table in (frequent.reservoir_sample(first, known), frequent.sticky_counts(first, known)):
            assert max(shuffled_rows(table)) < 5000


def test_log_is_shuffled_once_before_copies_are_looked_for(spark):
    # Made-up log of one feed: 3,000 positions, each delivered twice in the same file.
    log = spark.range(6000).coalesce(1).select((F.col("id") % 1).alias("feed_id"), F.floor(F.col("id") / 2).alias("pos"), F.col("id").cast("string").alias("item"))
    placed = items.in_blocks(log, 100)
    assert shuffled_rows(placed) == [6000] and shuffled_rows(items.occurrences(log, with_arrival=False)) == [6000]
    assert {(r.pos, r.t, r.item) for r in items.with_positions(placed).collect()} == {(i, i + 1, min(str(2 * i), str(2 * i + 1))) for i in range(3000)}


def test_draws_compare_as_text_like_numbers(spark):
    rows = spark.range(1, 3000).select(F.lit(7).alias("salt"), F.col("id").alias("t"))
    own = draw(F.col("salt"), "accept", F.col("t"))
    shares = rows.select("*", own.alias("u"), F.explode(F.array(own, own - 2.0**-52, F.lit(0.0), 15 / F.col("t"), F.lit(1.0))).alias("share")).where("share >= 0")
    assert shares.where((F.col("u") <= F.col("share")) != drawn_within(F.col("salt"), "accept", F.col("t"), draw_limit(F.col("share")))).isEmpty()


def test_trials_draw_in_generated_code(spark):
    first, constants = _feed(spark, 1000)
    plan = trials.reservoir_runs(first, constants, 20)._jdf.queryExecution().executedPlan().toString()
    assert "lambda" not in plan


def test_near_points_of_large_groups_are_left_out_of_a_traversal(spark):
    rows = [(0, i, 0.0 if i < 50 else float(i // 3)) for i in range(1000)] + [(1, i, float(i)) for i in range(15)]
    measured = spark.createDataFrame(rows, "g long, id long, dist double")
    kept = {(r.g, r.id) for r in kcenter._outer(measured, ["g"], 10).collect()}
    assert {(0, i) for i in range(990, 1000)} | {(1, i) for i in range(15)} <= kept
    assert len(kept) < 15 + 50


def test_traversal_is_the_same_without_near_points(spark):
    draw = random.Random(3)
    rows = [(i % 2, i, draw.randint(0, 30) / 4, draw.randint(0, 30) / 4) for i in range(600)]
    points = spark.createDataFrame(rows, "g long, id long, x double, y double")
    whole, parts = (
        sorted(map(tuple, kcenter.farthest_first(points, ["g"], 12, candidates=most, start=F.md5(F.col("id").cast("string"))).collect()), key=str)
        for most in (100_000, 20)
    )
    assert whole == parts and len(whole) == 24
