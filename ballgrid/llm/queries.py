"""Named jobs over a folder of tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballgrid.functions.storage import cut_lineage
from ballgrid.llm import centroids, exact_dedup, language, line_dedup, mixing, packing, quality_rules, simhash, token_alignment, token_counts, toxicity, vector_search
from ballgrid.llm.encoding import word_tokenizer
from ballgrid.llm.texts import held_out


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned without the held-out third: score, verdict at 0.7, and the offending spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, docs.where(~held_out(F.col("doc_id"))), table(spark, folder, "labels"))
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted, "spans")


def shared_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document without the lines that three documents or more share."""
    kept = line_dedup.drop_shared_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned without the held-out third."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language.identify_languages(docs, docs.where(~held_out(F.col("doc_id"))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4,096 tokens."""
    pieces = packing.pack(table(spark, folder, "documents").select("doc_id", "text"), word_tokenizer())
    return pieces.select("doc_id", "start", "length", packing.ids_crc32(F.col("ids"), F.col("length")).alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def context_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that fit and tokens that stay at every context limit."""
    histogram = cut_lineage(token_counts.length_histogram(table(spark, folder, "documents"), word_tokenizer()))  # a row for each length, read several times
    return token_counts.context_totals(histogram)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind every document's quality, a fixed base check, and the verdict of rules learned from all labels."""
    statistics = cut_lineage(quality_rules.text_statistics(table(spark, folder, "documents")))
    labels = table(spark, folder, "labels").select("doc_id", "quality")
    rules = quality_rules.learn_rules(statistics.join(labels, "doc_id"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = quality_rules.with_features(statistics).withColumn("base_failed", failed)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", (~F.col("base_failed") & quality_rules.is_good(rules)).alias("kept"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes in which sources weigh 5, 2, 1 in turn."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    sized = cut_lineage(docs.withColumns(mixing.size_and_weight(F.col("text"))).drop("text"))
    return mixing.mix(sized).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in two bits at most."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, max_bits=2)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, on components in steps of 1/256."""
    found = table(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    finite = found.where(F.coalesce(F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)))
    vectors = cut_lineage(finite.select("vec_id", F.transform("x", lambda x: F.floor(x * 256)).alias("vector")))
    return vector_search.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another but for white space, which one stays, and a digest of every text without white space."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    digests = docs.select("doc_id", F.sha2(exact_dedup.solid(F.col("text")), 256).alias("text_sha256"))
    return exact_dedup.exact_duplicates(docs).join(digests, "doc_id")


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, which of their tokens end together, and how usual these pairs are."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = token_alignment.align_tokens(table(spark, folder, "documents"), *token_alignment.tokenizer_files(), shown=digest)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings with 64 components, in steps of 1/1024, after ten rounds from starts drawn by hash."""
    found = table(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    whole = F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("x") == 64)
    vectors = cut_lineage(found.where(whole).select("vec_id", F.transform("x", lambda x: F.floor(x * 1024)).alias("vector")))
    drawn = vectors.orderBy(F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256), "vector").limit(8)
    assigned, final = centroids.lloyd(vectors, [row["vector"] for row in drawn.collect()], rounds=10)
    assigned = cut_lineage(assigned)
    named = spark.createDataFrame([(i, ",".join(map(str, own))) for i, own in enumerate(final)], "cluster int, components string")
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    clusters = sums.join(named, "cluster").select("*", F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia"), F.sha2("components", 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
