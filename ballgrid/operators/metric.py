"""Ball counts in any dimension, with pivots and the triangle inequality.

A few sites serve as pivots. Every site belongs to its nearest pivot, in a ring
of width D around it. A site within D of another lies at a distance from each
pivot that differs by at most D, so only a few rings of each pivot can hold it,
and none of a pivot that is farther by over 2 D than the nearest one.

The sites of a ring are packed into blocks of bounded size, however many it
holds, and blocks are compared as matrices. When only sparse balls are wanted,
a site whose own block already holds more than M points leaves at once; the few
that remain go to all rings that they reach.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballgrid.functions.storage import cut_lineage, small_batches

#: Pivots for each number of dimensions.
PIVOTS = 16
#: Sites of one block at most.
BLOCK = 512
#: Rings are this much wider than D, and probes reach this much farther, so that rounding loses no pair.
MARGIN = 1e-9
#: Rings beyond this one are counted as it.
LAST_RING = float(2**60)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of every row of ``a`` to every row of ``b``, summed in coordinate order as Spark's expressions do."""
    squares = np.zeros((len(a), len(b)))
    for i in range(a.shape[1]):
        squares += (a[:, i, None] - b[None, :, i]) ** 2
    return np.sqrt(squares)


def choose_pivots(sites: DataFrame) -> dict[int, np.ndarray]:
    """``PIVOTS`` sites at most for each number of dimensions: the one with the smallest hash in each share of the hashes."""
    own = F.xxhash64("coords")
    shares = sites.groupBy(F.size("coords").alias("dim"), F.pmod(own, F.lit(PIVOTS)).alias("share")).agg(F.min_by("coords", own).alias("coords"))
    found: dict[int, list] = {}
    for row in shares.collect():
        found.setdefault(row["dim"], []).append(row["coords"])
    return {dim: np.array(own) for dim, own in found.items()}


def rings(coords: Column, d: Column, pivots: dict[int, np.ndarray], reached: bool) -> Column:
    """Array of ``pivot`` and ``ring``: the ring that each site lies in or, with ``reached``, all that may hold a site within ``d``."""

    @F.pandas_udf("array<struct<pivot:int,ring:bigint>>")
    def placed(coords: pd.Series, d: pd.Series) -> pd.Series:
        found = pd.Series([[]] * len(coords), dtype=object)
        for dim, own in coords.groupby(coords.str.len()):
            radius, far = d[own.index].to_numpy()[:, None], distances(np.stack(own.to_list()), pivots[dim])
            near = far - far.min(axis=1, keepdims=True)
            reach = (radius + MARGIN * (radius + far)) if reached else np.zeros_like(far)
            # What a site reaches, or its own ring of the first nearest pivot.
            rows, own_pivots = np.nonzero(near <= 2 * reach) if reached else (np.arange(len(far)), far.argmin(axis=1))
            first, last = (np.clip(np.floor((far + sign * reach) / (radius * (1 + MARGIN))), 0, LAST_RING)[rows, own_pivots].astype(np.int64) for sign in (-1, 1))
            counts = last - first + 1
            steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            places = list(zip(np.repeat(own_pivots, counts).tolist(), (np.repeat(first, counts) + steps).tolist(), strict=True))
            ends = np.searchsorted(np.repeat(rows, counts), np.arange(len(far) + 1)).tolist()
            for i, start, end in zip(own.index, ends, ends[1:], strict=False):
                found.iat[i] = places[start:end]
        return found

    return placed(coords, d)


def blocks(sites: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The sites of each ring in blocks: lists of ``site``, ``w`` and ``d``, packed ``cells``, and ``inside``, the points of the block in each site's ball."""
    group = [*keys, "pivot", "ring"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            sites, weights, radii, coords = (batch[name].to_numpy() for name in ("site", "w", "d", "coords"))
            for place, own in batch.groupby(group, sort=False, dropna=False).indices.items():
                for start in range(0, len(own), BLOCK):
                    part = own[start : start + BLOCK]
                    cells = np.stack(coords[part])
                    inside = (distances(cells, cells) <= radii[part, None]) @ weights[part]
                    rows.append((*place, sites[part], weights[part], radii[part], cells.tobytes(), inside))
            yield pd.DataFrame(rows, columns=[*group, "site", "w", "d", "cells", "inside"])

    lists = T.StructType.fromDDL("site array<long>, w array<long>, d array<double>, cells binary, inside array<long>")
    schema = T.StructType([sites.schema[c] for c in group] + lists.fields)
    # Rebalancing brings a ring together but splits one that is too large for a task.
    return sites.hint("rebalance", *group).sortWithinPartitions(*group).mapInPandas(pack, schema)


def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each pair of blocks, the points of the other block in each site's ball."""
    for batch in batches:
        sites, parts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for row in batch.itertuples(index=False):
            one, other = (np.frombuffer(cells).reshape(n, -1) for cells, n in ((row.cells, len(row.site)), (row.other_cells, len(row.other_w))))
            sites.append(row.site)
            parts.append((distances(one, other) <= row.d[:, None]) @ row.other_w)
        yield pd.DataFrame({"site": np.concatenate(sites), "part": np.concatenate(parts)})


def site_balls(sites: DataFrame, keys: Sequence[str], most: str | None = None) -> DataFrame:
    """``sites`` with ``ball_count``, the points within each site's ``d``, itself included.

    ``sites`` has one row for each place of a key: ``coords``, the radius ``d``
    and its number of points ``w``. With ``most``, only sites whose count is at
    most that column's value are returned.
    """
    sites = cut_lineage(sites.withColumn("site", F.monotonically_increasing_id()))
    pivots = choose_pivots(sites)
    plain = sites.select(*keys, "site", "coords", "w", "d")

    def ringed(rows: DataFrame, reached: bool) -> DataFrame:
        return rows.select("*", F.inline(rings(F.col("coords"), F.col("d"), pivots, reached)))

    held = small_batches(blocks(ringed(plain, False), keys))
    probes = plain
    if most is not None:
        probes = plain.join(dense_sites(held, sites, most), "site", "left_anti")
    asked = blocks(ringed(probes, True), keys).drop("w", "inside")
    others = held.select(*keys, "pivot", "ring", F.col("w").alias("other_w"), F.col("cells").alias("other_cells"))
    parts = small_batches(asked.join(others, [*keys, "pivot", "ring"]).drop(*keys, "pivot", "ring").mapInPandas(compared, "site long, part long"))
    found = sites.join(parts.groupBy("site").agg(F.sum("part").alias("ball_count")), "site").drop("site")
    return found if most is None else found.where(F.col("ball_count") <= F.col(most))


def dense_sites(held: DataFrame, sites: DataFrame, most: str) -> DataFrame:
    """Sites whose own block alone holds more than ``most`` points of their ball."""
    counted = held.select(F.inline(F.arrays_zip("site", "inside")))
    return counted.join(sites.select("site", most), "site").where(F.col("inside") > F.col(most)).select("site")
