"""Exact duplicates against their plain version, on small made-up tables."""

import random

import plain

from ballgrid.llm import exact_dedup

DOCS = "doc_id long, text string, head long, rows string, name string"


def found(spark, rows):
    docs = spark.createDataFrame([(i, text, 1, "kept", None) for i, text in rows], DOCS)
    return sorted((tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()), key=str)


def test_copies_but_for_white_space(spark):
    # Made-up texts: copies with other spaces, equal lengths, equal beginnings, blanks, a null and a long text.
    draw = random.Random(9)
    start = "".join(draw.choices("abc", k=exact_dedup.HEAD))
    texts = ["a b", "ab", " a\n\tb ", "ba", None, "", " \r\n", "é" * 5, "e" * 10, start + "x", start + "y", start[:9] + " " + start[9:] + "x", "w " * 50_000, "w" * 50_000]
    texts += ["".join(draw.choices("ab ", k=4)) for _ in range(100)] + ["one hot text"] * 60
    rows = list(enumerate(texts))
    assert found(spark, rows) == sorted(plain.exact_groups(rows), key=str)


def test_repeated_and_missing_ids(spark):
    # Of rows that repeat id and text one stays; a row without id stays if it is the longest.
    assert found(spark, [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "c"), (None, "d d")]) == sorted(
        [(1, 1, 2, True), (1, 1, 2, False), (2, 2, 1, True), (2, 2, 2, True), (None, 2, 2, False), (None, None, 1, True)], key=str
    )
    assert found(spark, [(None, "a "), (3, "a")]) == sorted([(None, None, 2, True), (3, None, 2, False)], key=str)


def test_empty_table(spark):
    assert found(spark, []) == []
