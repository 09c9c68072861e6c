"""Quality filtering by a learned decision list.

Sequential covering: a rule is grown condition by condition until it covers
only bad texts, pruned on texts it wasn't grown on, and kept if it is precise
there; what it covers is set aside and the next rule is grown. The result is
an ordered list of threshold conjunctions, turned into one Spark expression.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballgrid.llm.texts import TRIMMED, words

SYMBOLS = r"[#*$%&|<>]"
#: Thresholds by feature, and the precision that a rule must show on texts it wasn't grown on.
STEPS, PRECISION = 12, 0.95


class Condition(NamedTuple):
    """A feature above a threshold, or at most at it."""

    feature: str
    above: bool
    step: int
    threshold: float

    def column(self) -> Column:
        return F.col(self.feature) > self.threshold if self.above else F.col(self.feature) <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and counts of every whole text; all are 0 for a null text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (with a word), ``n_dup_lines`` (of these, equal to an earlier
    one) and ``n_repeat_words`` (words in three-word windows that the text has
    twice or more).
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(TRIMMED)) != "")
    split = docs.select("doc_id", words(F.col("text")).alias("words"), lines.alias("lines"), F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"))
    counted = split.select(
        "doc_id",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        "n_symbols",
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    window = F.transform("hashes", lambda one, i: F.xxhash64(one, F.get("hashes", i + 1), F.get("hashes", i + 2)))
    windows = counted.withColumn("windows", F.slice(window, F.lit(1), F.greatest(F.size("hashes") - 2, F.lit(0)))).drop("hashes")
    # Most texts repeat nothing; only the others are sorted.
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = windows.withColumn("ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed)).drop("windows")

    def same(one: Column, i: Column) -> Column:
        return (F.get("ordered", i - 1)["h"] == one["h"]) | (F.get("ordered", i + 1)["h"] == one["h"])

    repeated = ordered.withColumn("repeated", F.sort_array(F.transform(F.filter("ordered", same), lambda one: one["i"]))).drop("ordered")
    covered = F.transform("repeated", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("repeated", i + 1) - at, F.lit(3))))
    total = F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0))
    counts = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")
    return repeated.select("doc_id", *(F.col(name).cast("long") for name in counts), total.cast("long").alias("n_repeat_words"))


def with_features(statistics: DataFrame) -> DataFrame:
    """Add what rules may test: shares and means, 0 for a text without words."""
    per = {"symbols_per_word": ("n_symbols", "n_words"), "chars_per_word": ("word_chars", "n_words"), "repeated_words": ("n_repeat_words", "n_words"), "repeated_lines": ("n_dup_lines", "n_lines")}
    return statistics.withColumns({name: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0)) for name, (a, b) in per.items()})


FEATURES = ("symbols_per_word", "chars_per_word", "repeated_words", "repeated_lines")


class Cell(NamedTuple):
    """Labelled texts that no condition can tell apart: a step by feature, and bad and good texts to grow and to prune on."""

    steps: tuple[int, ...]
    grow: tuple[int, int]
    prune: tuple[int, int]


def covers(rule: list[Condition], cell: Cell) -> bool:
    return all((cell.steps[FEATURES.index(c.feature)] > c.step) == c.above for c in rule)


def counts(cells: list[Cell], part: str) -> tuple[int, int]:
    """Bad and good texts of the cells."""
    return tuple(map(sum, zip(*(getattr(cell, part) for cell in cells), strict=True))) if cells else (0, 0)


def grown(cells: list[Cell], thresholds: dict[str, list[float]]) -> list[Condition]:
    """Add the condition with the best information gain until only bad texts are covered or nothing is gained."""
    rule: list[Condition] = []
    while True:
        bad, good = counts(cells, "grow")
        if not bad or not good:
            return rule
        best, gain = None, 0.0
        for k, feature in enumerate(FEATURES):
            by_step = [[0, 0] for _ in range(len(thresholds[feature]) + 1)]
            for cell in cells:
                by_step[cell.steps[k]][0] += cell.grow[0]
                by_step[cell.steps[k]][1] += cell.grow[1]
            below = [0, 0]
            for step, threshold in enumerate(thresholds[feature]):
                below = [below[0] + by_step[step][0], below[1] + by_step[step][1]]
                for above, (b, g) in ((False, below), (True, (bad - below[0], good - below[1]))):
                    if b and (now := b * (math.log2(b / (b + g)) - math.log2(bad / (bad + good)))) > gain + 1e-9:
                        best, gain = Condition(feature, above, step, threshold), now
        if best is None:
            return rule
        rule.append(best)
        cells = [cell for cell in cells if covers([best], cell)]


def pruned(rule: list[Condition], cells: list[Cell]) -> list[Condition]:
    """The beginning of the rule that tells bad from good best on the texts kept for pruning."""

    def worth(length: int) -> float:
        bad, good = counts([cell for cell in cells if covers(rule[:length], cell)], "prune")
        return (bad - good) / (bad + good) if bad + good else -1.0

    return rule[: max(range(1, len(rule) + 1), key=lambda length: (worth(length), -length))] if rule else rule


def learn_rules(labelled: DataFrame, *, max_rules: int = 12) -> list[list[Condition]]:
    """Decision list for bad texts from ``labelled``: the features and ``quality`` (1 good, 0 bad; null rows are left out).

    All labelled texts count, summed by cell: at most ``STEPS + 1`` steps to the
    power of the number of features go to Spark's driver. No labels of both
    kinds: no rules.
    """
    known = with_features(labelled).where(F.col("quality").isNotNull())
    points = [(n + 0.5) / (STEPS // 2) for n in range(STEPS // 2)]
    found = known.groupBy("quality").agg(*(F.percentile_approx(name, points, 1000).alias(name) for name in FEATURES)).limit(2).collect()
    thresholds = {name: sorted({value for row in found for value in row[name]}) for name in FEATURES}
    steps = [sum((F.when(F.col(name) > t, 1).otherwise(0) for t in thresholds[name]), F.lit(0)).alias(name) for name in FEATURES]
    grow, bad = F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0, F.col("quality") == 0
    table = known.select(*steps, grow.alias("grow"), bad.alias("bad")).groupBy(*FEATURES).agg(
        *(F.count_if((F.col("grow") == use) & (F.col("bad") == kind)) for use in (True, False) for kind in (True, False))
    )
    cells = [Cell(tuple(row[: len(FEATURES)]), tuple(row[-4:-2]), tuple(row[-2:])) for row in table.collect()]
    rules: list[list[Condition]] = []
    while len(rules) < max_rules:
        rule = pruned(grown(cells, thresholds), cells)
        covered = [cell for cell in cells if covers(rule, cell)]
        hit, missed = counts(covered, "prune")
        if not rule or not hit or hit < PRECISION * (hit + missed):
            break
        rules.append(rule)
        cells = [cell for cell in cells if not covers(rule, cell)]
    return rules


def is_good(rules: list[list[Condition]]) -> Column:
    """The decision list over the features: the first rule that fits rejects a text; without one it is good."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(reduce(and_, (condition.column() for condition in rule)), False).otherwise(verdict)
    return verdict

