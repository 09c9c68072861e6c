"""Where jobs may put intermediate data: the session's checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    context). Jobs that cut lineage or stage tables write below it, so it must
    be a folder every executor can reach. Only a local-mode session without
    one gets a fresh local folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # One machine runs every task, so a fresh local folder is shared by all.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ballgrid-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared location"
        )
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name below the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark).rstrip('/')}/ballgrid-{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and drop its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """``df`` as a table below the checkpoint folder. It is computed once; a checkpoint computes it twice."""
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Shuffle by ``cols`` into as many partitions as the session sets. Spark doesn't merge these, so a task that sorts one holds few rows."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols)


def small_batches(df: DataFrame, size: str = "16m") -> DataFrame:
    """``cut_lineage`` for Python functions whose rows are large: they get batches of at most ``size``, or one row."""
    settings, name = df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    before = settings.get(name)
    settings.set(name, size)
    try:
        return cut_lineage(df)
    finally:
        settings.set(name, before)


def reuse(df: DataFrame) -> DataFrame:
    """Keep ``df`` for several branches of one job (memory, spilling to disk).

    Used for intermediates that a plan reads more than once, such as the first
    n occurrences feeding three samplers; a lost block is recomputed from its
    lineage.
    """
    from pyspark import StorageLevel

    return df.persist(StorageLevel.MEMORY_AND_DISK)
