"""Connected components of made-up graphs."""

import random

from pyspark.sql import functions as F

from ballgrid.operators.components import connected_components


def test_components_of_chains_stars_and_loops(spark):
    names = random.Random(5).sample(range(2000, 10**6), 600)
    chain, mixed, star = range(1000, 1300), names[:300], names[300:600]
    links = [*zip(chain, chain[1:]), *zip(mixed, mixed[1:]), *[(star[0], other) for other in star[1:]]]
    links = [(a + 10**7 * (a in chain), b + 10**7 * (b in chain)) for a, b in links] + [(-5, -5), (-9, -8), (-8, -9)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {own + 10**7 * (own in chain): min(group) + 10**7 * (min(group) in chain) for group in (chain, mixed, star) for own in group}
    assert found == expected | {-9: -9, -8: -9}
    assert connected_components(spark.createDataFrame([(3, 3)], "a long, b long")).isEmpty()


def test_size_estimates_do_not_grow_with_the_rounds(spark, capsys):
    links = spark.range(400).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    connected_components(links).explain(mode="cost")
    shown = capsys.readouterr().out
    assert "sizeInBytes" in shown and "E+" not in shown
