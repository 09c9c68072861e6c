"""k-center that may leave out a share of each set's points as noise.

For a guessed radius r, points are summed by cells of diagonal r / 8. K times,
the disk of cells that holds most points becomes a center, and everything within
three disk radii of it then counts as covered. If r is no less than the optimum,
at most the allowed points remain. Guesses stand a tenth apart, so the final
radius is below four times the optimum.

The work is bounded whatever a set's size. K disks of radius r touch at most
9 K blocks of cells, so a guess is out if the 9 K fullest blocks hold too few
points. Disks are summed in tiles of blocks. A new center changes the disks of
at most 81 blocks, so the K centers lie in the 81 K blocks whose disks are
fullest, and only these come together in one task.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballgrid.functions.storage import written
from ballgrid.operators.kcenter import nearest_center
from ballgrid.operators.ranking import top_k_per_group

# Squared distances between cells, in cells: with a diagonal of g = r / 8, a
# disk reaches r + g, and three times as far counts as covered.
DISK, COVERED = 162, 1458
REACH = math.isqrt(DISK)
BLOCK = REACH + 1
TILE = 8 * BLOCK

# Guessed radii are the set's extent divided by powers of GAP, down to LEAST steps.
GAP, LEAST = 1.1, 330
GUESSES = 7

# Cells for which one call sums the disks, on average.
BATCH = 100_000

# The order statistic of the distances is looked for in one of this many slices.
SLICES = 1 << 16


def _packed(v: np.ndarray) -> np.ndarray:
    """Coordinates with wide gaps narrowed, so that no two cells come within reach that weren't."""
    own, place = np.unique(v, return_inverse=True)
    return np.concatenate([[0], np.cumsum(np.minimum(np.diff(own), 64))]).astype(np.int64)[place] + REACH


class Disks:
    """Sums of cell weights over disks, by running sums along rows of cells."""

    def __init__(self, cells: pd.DataFrame):
        self.i, self.j = _packed(cells["i"].to_numpy()), _packed(cells["j"].to_numpy())
        self.width = self.i.max() + REACH + 1
        self.code = self.j * self.width + self.i
        self.order = np.argsort(self.code)
        self.row = self.code[self.order]

    def sums(self, weights: np.ndarray, at: np.ndarray) -> np.ndarray:
        held = np.concatenate([[0], np.cumsum(weights[self.order])])
        total = np.zeros(len(at), dtype=np.int64)
        for up in range(-REACH, REACH + 1):
            side, middle = math.isqrt(DISK - up * up), self.code[at] + up * self.width
            total += held[np.searchsorted(self.row, middle + side, "right")] - held[np.searchsorted(self.row, middle - side, "left")]
        return total


def _fullest_disks(cells: pd.DataFrame) -> pd.DataFrame:
    """The fullest disk of each block of some tiles, whose cells come with those around them."""
    tile = cells.groupby(["set", "step", "ti", "tj"]).ngroup()
    apart = pd.DataFrame({"i": cells["i"] - cells["ti"] * TILE, "j": cells["j"] - cells["tj"] * TILE + tile * 2 * TILE})  # out of each other's reach
    own = np.flatnonzero(cells["own"].to_numpy())
    cells["disk"] = 0
    cells.loc[own, "disk"] = Disks(apart).sums(cells["w"].to_numpy(), own)
    return cells[cells["own"]].groupby(["set", "step", "bi", "bj"], as_index=False)["disk"].max()


def _greedy(cells: pd.DataFrame) -> pd.DataFrame:
    """Up to K centers among the cells marked ``core``: each time the fullest disk, ties to the smaller cell."""
    cells = cells.sort_values(["i", "j"]).reset_index(drop=True)
    disks, weights, core = Disks(cells), cells["w"].to_numpy().copy(), cells["core"].to_numpy()
    sums = np.where(core, disks.sums(weights, np.arange(len(cells))), 0)
    chosen = []
    while len(chosen) < cells["k"].iloc[0] and sums.max() > 0:
        best = int(np.argmax(sums))
        chosen.append(best)
        apart = (disks.i - disks.i[best]) ** 2 + (disks.j - disks.j[best]) ** 2
        weights[apart <= COVERED] = 0
        changed = np.flatnonzero(core & (apart <= (4 * BLOCK) ** 2))
        sums[changed] = disks.sums(weights, changed)
    return cells.iloc[chosen][["set", "step", "i", "j", "id"]]


def _around(name: str, by: int, over: int) -> Column:
    """The blocks or tiles of size ``over`` that hold a cell or what lies ``by`` beside it."""
    return F.explode(F.array_distinct(F.array(*[F.floor((F.col(name) + step) / over) for step in (-by, 0, by)])))


def _centers_at(places: DataFrame, guesses: DataFrame) -> DataFrame:
    """Centers for every guess that leaves out no more points than allowed."""
    guess, side = ["set", "step"], F.col("r") / (8 * math.sqrt(2))
    index = {"i": F.floor((F.col("x") - F.col("x0")) / side), "j": F.floor((F.col("y") - F.col("y0")) / side)}
    # Each part has one guess for a set and reads the places in tasks of its own, so a task never holds a place's cells for all guesses.
    parts = [places.join(F.broadcast(guesses.where(F.col("part") == part)), "set").withColumns(index) for part in range(GUESSES)]
    near = reduce(DataFrame.unionByName, parts)
    cells = near.groupBy(*guess, "i", "j", "k", "most", "n").agg(F.sum("w").alias("w"), F.min("id").alias("id"))
    cells = written(cells.select("*", F.floor(F.col("i") / BLOCK).alias("bi"), F.floor(F.col("j") / BLOCK).alias("bj")))
    blocks = cells.groupBy(*guess, "bi", "bj", "k", "most", "n").agg(F.sum("w").alias("w"))
    fullest = top_k_per_group(blocks, guess, [F.desc("w"), F.col("bi"), F.col("bj")], 9 * F.col("k"))
    hopeful = fullest.groupBy(*guess, "most", "n").agg(F.sum("w").alias("w")).where("w >= n - most").select(*guess)
    cells = written(cells.join(F.broadcast(hopeful), guess))

    tiles = cells.select(*guess, "i", "j", "bi", "bj", "w", _around("i", REACH, TILE).alias("ti")).select("*", _around("j", REACH, TILE).alias("tj"))
    tiles = tiles.withColumn("own", (F.floor(F.col("i") / TILE) == F.col("ti")) & (F.floor(F.col("j") / TILE) == F.col("tj")))
    # Tiles are small, so a task takes many at once.
    batch = F.pmod(F.xxhash64(*guess, "ti", "tj"), F.lit(1 + cells.count() // BATCH))
    disks = tiles.groupBy(batch.alias("batch")).applyInPandas(_fullest_disks, "set long, step int, bi long, bj long, disk long")
    bounded = disks.join(F.broadcast(guesses.select(*guess, "k")), guess)
    core = top_k_per_group(bounded, guess, [F.desc("disk"), F.col("bi"), F.col("bj")], 81 * F.col("k")).select(*guess, "bi", "bj")
    beside = F.array(*[F.lit(step) for step in (-1, 0, 1)])
    steps = core.select("*", F.explode(beside).alias("a")).select("*", F.explode(beside).alias("b"))
    wanted = steps.groupBy(*guess, (F.col("bi") + F.col("a")).alias("bi"), (F.col("bj") + F.col("b")).alias("bj")).agg(F.max(F.expr("a = 0 and b = 0")).alias("core"))
    centers = cells.join(wanted, [*guess, "bi", "bj"]).groupBy(*guess).applyInPandas(_greedy, "set long, step int, i long, j long, id long")
    centers = written(centers)

    chosen = centers.groupBy(*guess).agg(F.collect_list(F.struct("i", "j")).alias("centers"))  # K at most
    apart = lambda c: F.pow(F.col("i") - c["i"], 2) + F.pow(F.col("j") - c["j"], 2)
    left = F.sum(F.when(F.exists("centers", lambda c: apart(c) <= COVERED), 0).otherwise(F.col("w")))
    good = cells.join(F.broadcast(chosen), guess).groupBy(*guess, "most").agg(left.alias("left")).where("left <= most")
    kept = centers.join(F.broadcast(good.select(*guess)), guess).join(F.broadcast(guesses), guess)
    # An id may stand at several places; the center is the one in its cell.
    named = places.select("set", "id", "x", "y").join(F.broadcast(kept.withColumnsRenamed({"i": "own_i", "j": "own_j"})), ["set", "id"]).withColumns(index)
    held = named.where("i = own_i and j = own_j").groupBy(*guess, "i", "j", "id").agg(F.min(F.struct("x", "y")).alias("p"))
    return held.select(*guess, "id", "p.*")


def centers_with_noise(points: DataFrame, key: str, k: str, most: str) -> DataFrame:
    """Per key, up to ``k`` centers (``rank``, ``id``, ``x``, ``y``) chosen so that ``most`` points may be left out.

    ``points`` has ``key`` (a long), ``id``, ``x`` and ``y``; ``k`` and ``most``
    name columns that are the same for all points of a key. If k coordinates
    hold all other points, these are the centers. Distances below 1e-13 of a
    set's extent count as none. Only figures by key come to the driver.
    """
    spark = points.sparkSession
    own = points.select(F.col(key).alias("set"), "id", "x", "y", F.col(k).cast("long").alias("k"), F.col(most).cast("long").alias("most"))
    places = written(own.groupBy("set", "x", "y", "k", "most").agg(F.count("*").alias("w"), F.min("id").alias("id")))
    first = top_k_per_group(places, ["set"], [F.desc("w"), F.col("id")], F.col("k"), "place")
    held = first.groupBy("set").agg(F.sum("w").alias("held"))
    box = places.groupBy("set", "k", "most").agg(F.sum("w").alias("n"), *[f(c).alias(c + end) for c in "xy" for f, end in ((F.min, "0"), (F.max, "1"))])
    sets = {row["set"]: row for row in box.join(held, "set").collect()}
    alone = [own for own, row in sets.items() if row["held"] >= row["n"] - row["most"]]
    # Step 0, the whole extent, is covered by any point.
    found = first.where(F.col("set").isin(alone) | (F.col("place") == 1)).select("set", F.lit(0).alias("step"), "id", "x", "y")
    known = {own: (0, LEAST) for own in sets if own not in alone}  # the last step that works, and one that doesn't
    placed = places.drop("k", "most")
    while tried := {own: sorted({good + math.ceil((bad - good) * part / (GUESSES + 1)) for part in range(1, GUESSES + 1)} - {bad}) for own, (good, bad) in known.items() if bad - good > 1}:
        rows = []
        for name, steps in tried.items():
            row = sets[name]
            extent = math.hypot(row["x1"] - row["x0"], row["y1"] - row["y0"])
            rows += [(name, part, step, extent / GAP**step, row["x0"], row["y0"], row["k"], row["most"], row["n"]) for part, step in enumerate(steps)]
        guesses = spark.createDataFrame(rows, "set long, part int, step int, r double, x0 double, y0 double, k long, most long, n long")
        centers = written(_centers_at(placed, guesses))
        best = {row["set"]: row["step"] for row in centers.groupBy("set").agg(F.max("step").alias("step")).collect()}
        for name, steps in tried.items():
            good, bad = known[name]
            good = best.get(name, good)
            known[name] = good, min([step for step in steps if step > good], default=bad)
        found = found.unionByName(centers)
    last = found.withColumn("last", F.max("step").over(Window.partitionBy("set"))).where("step = last")
    rank = F.row_number().over(Window.partitionBy("set").orderBy("id"))
    return written(last.select(F.col("set").alias(key), rank.alias("rank"), "id", "x", "y"))


def radius_without(points: DataFrame, centers: DataFrame, key: str, most: str) -> DataFrame:
    """Per key, the least ``radius`` beyond which at most ``most`` points lie from their nearest center, and these ``num_outliers``."""
    far = nearest_center(points, centers, [key])
    levels = written(far.groupBy(key, most, "dist").agg(F.count("*").alias("w")))
    top = levels.groupBy(key).agg(F.max("dist").alias("top"))
    sliced = levels.join(top, key).withColumn("slice", F.when(F.col("top") > 0, F.floor(F.col("dist") / F.col("top") * SLICES)).otherwise(0))
    # Points in farther slices, then in farther levels of the slice that decides.
    slices = sliced.groupBy(key, most, "slice").agg(F.sum("w").alias("w"))
    beyond = slices.withColumn("beyond", F.sum("w").over(Window.partitionBy(key).orderBy(F.desc("slice"))) - F.col("w"))
    deciding = beyond.where((F.col("beyond") <= F.col(most)) & (F.col("beyond") + F.col("w") > F.col(most))).select(key, "slice", "beyond")
    within = sliced.join(deciding, [key, "slice"])
    outliers = F.col("beyond") + F.sum("w").over(Window.partitionBy(key).orderBy(F.desc("dist"))) - F.col("w")
    fits = within.withColumn("num_outliers", outliers).where(F.col("num_outliers") <= F.col(most))
    return fits.groupBy(key).agg(F.min("dist").alias("radius"), F.max("num_outliers").alias("num_outliers"))
