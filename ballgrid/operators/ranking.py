"""Work on groups that stays parallel when one group holds most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of sub-groups a group is split into before the final ranking. Each
# sub-group keeps at most k rows, so the final step sees at most SPLITS * k
# rows per group however skewed the groups are.
SPLITS = 64

# A group is heavy if it holds more than this share of all rows, so there are
# fewer heavy groups than its inverse.
HEAVY = 1 / 1000


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join of ``rows`` with one row for each of their groups, whose column ``rows`` counts them.

    The rows of heavy groups stay where they are and their fewer than a thousand
    groups go to them; all others are shuffled by ``keys``, which hold no nulls.
    """
    total = groups.agg(F.sum("rows")).first()[0] or 0
    heavy = groups.where(F.col("rows") > total * HEAVY)
    joined = rows.join(F.broadcast(heavy), list(keys))
    light = groups.where(F.col("rows") <= total * HEAVY)
    if light.isEmpty():
        return joined
    others = rows.join(F.broadcast(heavy.select(*keys)), list(keys), "left_anti")
    return joined.unionByName(others.join(light, list(keys)))


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: Column | int,
    rank_col: str = "rank",
    split_col: str | None = None,
    splits: int = SPLITS,
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` and number them 1, 2, ...

    Two-stage: rows are first ranked inside (group, split) sub-groups, where
    ``split`` is a hash of ``split_col`` (or of the whole row), and only the
    first k of each survive; the survivors are then ranked per group. The
    result equals a single window over the group, but no task ever sorts a
    whole hot group. ``order`` must be a total order for ties to be stable.
    """
    k_col = F.lit(k) if isinstance(k, int) else k
    group_cols = list(group_cols)
    if split_col is None:
        split_expr = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(splits))
    else:
        split_expr = F.pmod(F.xxhash64(F.col(split_col)), F.lit(splits))
    staged = df.withColumn("__split", split_expr)
    w1 = Window.partitionBy(*group_cols, "__split").orderBy(*order)
    kept = (
        staged.withColumn("__r1", F.row_number().over(w1))
        .where(F.col("__r1") <= k_col)
        .drop("__r1", "__split")
    )
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return kept.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k_col)
