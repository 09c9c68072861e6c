"""Jobs over point files delivered as text (``point_lines`` with ``point_sets``).

Points are the valid lines of each file's current load, identified by
line_id. Exact ball counts use all coordinates of a line; the grid uses the
first two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballgrid.functions.params import check_point_set
from ballgrid.functions.storage import cut_lineage, reuse, scratch_path
from ballgrid.operators import distance, grid, history, outliers
from ballgrid.sources import lines as src
from ballgrid.sources.points import set_parameters
from ballgrid.sources.tables import read_table

KEYS = ["set_id"]
FILE_KEYS = ["file_name", "set_id"]


def _raw(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "point_lines"), read_table(spark, base_dir, "point_sets")


def _ingested(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed points of current loads, kept for the several branches of a job."""
    return reuse(src.point_ingest(*_raw(spark, base_dir)))


def point_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed points of the current load of every point file."""
    return src.point_ingest(*_raw(spark, base_dir))


def point_line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected lines of current loads, with the reason."""
    return src.point_line_rejects(*_raw(spark, base_dir))


def point_file_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered load: current or superseded, and its valid and rejected lines."""
    return src.point_file_loads(*_raw(spark, base_dir))


def _text_points(spark: SparkSession, base_dir: str, *params: str) -> DataFrame:
    """Ingested points of sets stored as lines, as (set_id, file_name, id, x, y, coords) plus parameters."""
    sets = read_table(spark, base_dir, "point_sets")
    pts = _ingested(spark, base_dir).withColumnRenamed("line_id", "id")
    params_df = set_parameters(sets).where(F.col("stored_as") == "lines").select("set_id", *params)
    return pts.join(params_df, "set_id", "inner")


def _validate(spark: SparkSession, base_dir: str) -> None:
    for p in set_parameters(read_table(spark, base_dir, "point_sets")).where(F.col("stored_as") == "lines").collect():
        check_point_set(p["d"], p["m"], p["k"], p["centers_k"], p["groups_l"])


def text_set_top_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per text set, the K exact outliers (all coordinates) with the smallest ball counts."""
    pts = _text_points(spark, base_dir, "d", "m", "k")
    out = distance.exact_outliers(pts, KEYS, carry=["k"], arrays=True)
    ranked = outliers.top_outliers(out, KEYS, "k")
    return ranked.select("set_id", "rank", F.col("id").alias("line_id"), "coords", "ball_count")


def text_set_smallest_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per text set, the K non-empty cells (first two coordinates) with the fewest points."""
    pts = _text_points(spark, base_dir, "d", "k")
    counts = grid.cell_counts(grid.assign_cells(pts), KEYS, ["k"])
    return grid.smallest_cells(counts, KEYS, "k")


def _outlier_report(pts: DataFrame, keys: list[str]) -> DataFrame:
    return outliers.outlier_report(pts, keys, arrays=True)


def file_outlier_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per point file on its own: points, exact outliers, sure outliers and uncertain points."""
    sets = read_table(spark, base_dir, "point_sets")
    pts = _ingested(spark, base_dir).withColumnRenamed("line_id", "id")
    pts = pts.join(set_parameters(sets).select("set_id", "d", "m"), "set_id", "inner")
    return _outlier_report(pts, FILE_KEYS).select(
        "file_name", "set_id", "num_points", "exact_outliers", "sure_outliers", "uncertain_points"
    )


def file_radius_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per point file on its own: two-round k-center radius, then grid totals at that radius."""
    sets = read_table(spark, base_dir, "point_sets")
    pts = _ingested(spark, base_dir).withColumnRenamed("line_id", "id")
    pts = pts.join(set_parameters(sets).select("set_id", "m", "centers_k", "groups_l"), "set_id", "inner")
    out = outliers.radius_outliers(pts, FILE_KEYS, arrays=True)
    return out.select("file_name", "set_id", "num_points", "radius", "sure_outliers", "uncertain_points")


def run_outlier_detection_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """The outlier job over every text point set, writing its tables under ``out_dir``.

    Validates the parameters first, then writes (each replaced on rerun):
    ``rejected_lines``, ``points`` (typed points of current loads),
    ``top_outliers`` (K per set), ``smallest_cells`` (K per set) and
    ``report``. Returns the report as read back from its table.
    """
    _validate(spark, base_dir)
    lines, sets = _raw(spark, base_dir)
    lines_sets = set_parameters(sets).where(F.col("stored_as") == "lines").select("set_id")
    rejects = src.point_line_rejects(lines, sets).join(lines_sets, "set_id", "left_semi")
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejected_lines")
    ingested = src.point_ingest(lines, sets).join(lines_sets, "set_id", "left_semi")
    ingested.write.mode("overwrite").parquet(f"{out_dir}/points")
    stored = spark.read.parquet(f"{out_dir}/points").withColumnRenamed("line_id", "id")
    pts = stored.join(set_parameters(sets).select("set_id", "d", "m", "k"), "set_id", "inner")
    pts = reuse(pts)
    exact = reuse(distance.exact_outliers(pts, KEYS, carry=["k"], arrays=True))
    top = outliers.top_outliers(exact, KEYS, "k")
    top.select("set_id", "rank", F.col("id").alias("line_id"), "coords", "ball_count").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/top_outliers")
    counts = grid.cell_counts(grid.assign_cells(pts), KEYS, ["k"])
    grid.smallest_cells(counts, KEYS, "k").write.mode("overwrite").parquet(f"{out_dir}/smallest_cells")
    outliers.outlier_report(pts, KEYS, arrays=True, exact_rows=exact).write.mode("overwrite").parquet(
        f"{out_dir}/report"
    )
    exact.unpersist()
    pts.unpersist()
    return spark.read.parquet(f"{out_dir}/report")


def outlier_detection_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the outlier job into a fresh folder below the session's checkpoint folder."""
    return run_outlier_detection_job(spark, base_dir, scratch_path(spark, "outlier-job"))


def outlier_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per text set and delivery day: points, outliers, and the outlier places that are new, cleared or withdrawn."""
    lines, sets = _raw(spark, base_dir)
    params = set_parameters(sets).where(F.col("stored_as") == "lines").select("set_id", "d", "m")
    loads = cut_lineage(src.load_days(lines).join(params.select("set_id"), "set_id", "left_semi"))  # a row per load
    spans = src.point_spans(lines, sets, loads).join(params, "set_id")
    days = loads.select("set_id", F.col("from_day").alias("day")).distinct()
    return history.outlier_history(spans, days, KEYS)


def run_radius_outlier_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """The radius job over every text point set, writing its tables under ``out_dir``.

    Validates the parameters, quarantines rejected lines to
    ``rejected_lines`` and writes the ``report`` (both replaced on rerun);
    returns the report as read back.
    """
    _validate(spark, base_dir)
    lines, sets = _raw(spark, base_dir)
    lines_sets = set_parameters(sets).where(F.col("stored_as") == "lines").select("set_id")
    src.point_line_rejects(lines, sets).join(lines_sets, "set_id", "left_semi").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/rejected_lines")
    pts = _text_points(spark, base_dir, "m", "centers_k", "groups_l")
    outliers.radius_outliers(pts, KEYS, arrays=True).write.mode("overwrite").parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")


def radius_outlier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the radius job into a fresh folder below the session's checkpoint folder."""
    return run_radius_outlier_job(spark, base_dir, scratch_path(spark, "radius-job"))
