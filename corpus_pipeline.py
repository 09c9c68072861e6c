"""Corpus preparation in stages: each takes the documents that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballgrid.functions.storage import cut_lineage, scratch_path
from ballgrid.llm import language, line_dedup, mixing, packing, simhash
from ballgrid.llm.encoding import word_tokenizer


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is null or has no letter; fill in missing language labels.

    Without any labelled text to learn from, missing labels stay null.
    """
    samples = language.labelled_samples(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_language", language.language_of(F.col("text"), samples))
    kept = found.where(F.col("_language.lang_pred") != "und")
    return kept.withColumn("lang", F.coalesce("lang", "_language.lang_pred")).drop("_language")


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that many documents share."""
    return line_dedup.drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row, the first document's, of every group of near duplicates, also where rows repeat a ``doc_id``."""
    return simhash.without_near_duplicates(docs, shingle=3, max_bits=2)


def to_target_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and draw documents until sources stand in their target proportions.

    A document appears once for each time that it is taken; the part that
    remains at the end of a source's budget counts if it is over half of it.
    Documents without ``doc_id`` are drawn by their text.
    """
    sizes = mixing.size_and_weight(F.col("text"))
    named = docs.withColumns({"_doc": F.col("doc_id"), "doc_id": F.coalesce("doc_id", F.xxhash64("text"))})
    plan = mixing.source_plan(cut_lineage(named.select("doc_id", "source", "text").withColumns(sizes).drop("text")))
    taken = mixing.take(named.withColumns(sizes), F.broadcast(plan))  # a row for each source
    copies = taken.withColumn("_copies", F.round(F.try_divide("taken", "size")).cast("int")).where("_copies > 0")
    mixed = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return mixed.withColumn("doc_id", F.col("_doc")).select(docs.columns)


def into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack(docs, word_tokenizer())


STAGES = [
    ("language", known_language),
    ("line dedup", own_lines),
    ("near duplicates", one_of_each),
    ("mix", to_target_mix),
    ("pack", into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared checkpoint folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
