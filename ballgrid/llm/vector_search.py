"""Exact nearest vectors by inner product: column-wise branch and bound.

Vectors travel in blocks that are stored by dimension. A query adds up its
products a few dimensions at a time over a whole block. What the remaining
dimensions may still add is bounded by the product of the remaining lengths
(Cauchy-Schwarz); vectors that can't reach the query's best scores are dropped
before the next dimensions are read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries of one block, and dimensions read at a time.
BLOCK, QUERIES, STEP = 20_000, 5_000, 16


def search_block(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of one block for every query, ties to the smaller id."""
    width = max((len(v) for v in [*queries["vector"], *vectors["vector"]]), default=0)
    width = -(-max(width, 1) // STEP) * STEP

    def columns(rows: pd.Series) -> np.ndarray:
        out = np.zeros((width, len(rows)), np.int64)
        for i, row in enumerate(rows):
            out[: len(row), i] = row
        return out

    vectors = vectors.sort_values("vec_id")
    ids, data, asked = vectors["vec_id"].to_numpy(), columns(vectors["vector"]), columns(queries["vector"])
    order = np.argsort(-(data.astype(float) ** 2).sum(axis=1), kind="stable")  # dimensions with most mass first
    data, asked = data[order], asked[order]
    steps = range(0, width, STEP)
    rest, asked_rest = (np.sqrt([(x[at:].astype(float) ** 2).sum(axis=0) for at in [*steps, width]]) for x in (data, asked))
    found = []
    for q, own in enumerate(queries["vec_id"]):
        left = np.flatnonzero(ids != own)
        score = np.zeros(len(left), np.int64)
        for n, at in enumerate(steps):
            part = data[at : at + STEP] if len(left) == len(ids) else data[at : at + STEP, left]
            score += asked[at : at + STEP, q] @ part
            slack = rest[n + 1][left] * asked_rest[n + 1][q] * (1 + 1e-9) + 1e-3
            if len(left) > k:
                least = np.partition(score - slack, len(left) - k)[len(left) - k]
                stay = score + slack >= least
                left, score = left[stay], score[stay]
        best = np.lexsort((ids[left], -score))[:k]
        found.append(pd.DataFrame({"query_id": own, "vec_id": ids[left[best]], "score": score[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def dealt(n: int) -> Column:
    """One of ``n`` blocks for each vector."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(n))


def each(n: int) -> Column:
    """A copy for each of ``n`` blocks."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest integer inner product for every query, without the query's own id.

    Both tables have ``vec_id`` and ``vector``, an array of longs; arrays
    without a value, or with one that is null, take no part. Shorter arrays
    count as filled up with zeros. Products must fit 64 bits. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``. Every block of queries meets every block of vectors;
    only the best ``k`` of each meeting are kept.
    """
    fit = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull)
    vectors, queries = (df.where(fit).select("vec_id", "vector") for df in (vectors, queries))
    blocks, groups = 1 + vectors.count() // BLOCK, 1 + queries.count() // QUERIES
    left = queries.select("*", dealt(groups).alias("group"), each(blocks).alias("block")).groupBy("group", "block")
    right = vectors.select("*", dealt(blocks).alias("block"), each(groups).alias("group")).groupBy("group", "block")
    found = left.cogroup(right).applyInPandas(lambda q, v: search_block(q, v, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
