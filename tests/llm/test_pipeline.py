"""Stages of the corpus preparation on small made-up tables."""

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, "s", len(text or "")) for i, text, lang in rows], DOCS)


def test_one_row_stays_of_near_duplicates(spark):
    # Made-up texts: rows delivered twice, two texts under one id, and rows without an id.
    a, b, c, d = ("the cat sat on the mat today", "nine green boats left the harbour", "rain fell all night in the hills", "old maps show another road")
    rows = [(1, a), (1, a), (2, a), (3, b), (3, b), (3, c), (4, c.upper()), (None, a), (None, d), (None, d)]
    kept = corpus_pipeline.one_of_each(spark, table(spark, [(i, text, "en") for i, text in rows]), "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(1, a), (3, b), (3, c), (0, d)])
    once = corpus_pipeline.one_of_each(spark, table(spark, [(1, a, "en"), (2, a, "en"), (None, d, "en")]), "")
    assert sorted((r.doc_id or 0, r.text) for r in once.collect()) == [(0, d), (1, a)]


def test_documents_stay_without_language_labels(spark):
    rows = [(1, "some words", None), (2, "été", None), (3, "12 - ?", None), (4, None, None), (5, "", None)]
    kept = corpus_pipeline.known_language(spark, table(spark, rows), "")
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(1, None), (2, None)]


def test_mix_takes_documents_without_id(spark):
    rows = [(i if i % 2 else None, f"text number {i}", "en") for i in range(40)]
    mixed = corpus_pipeline.to_target_mix(spark, table(spark, rows), "").collect()
    assert len(mixed) == 60  # one source, taken one and a half times
    assert {r.text for r in mixed} == {text for _, text, _ in rows}
    assert {r.doc_id for r in mixed} == {None, *range(1, 40, 2)}
