"""Exact token totals for every context limit, from the histogram of encoded lengths."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballgrid.llm.encoding import encoder
from ballgrid.llm.texts import values

#: Lengths whose running sums are taken together; sums of whole blocks are then added.
BLOCK = 1024


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of every whole text; 0 for a null text."""

    @F.arrow_udf("bigint")
    def count(column: pa.Array) -> pa.Array:
        encode = encoder(tokenizer).encode
        return pa.array([len(encode(text or "")) for text in values(column)], pa.int64())

    return count(text)


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Documents by encoded length: ``length``, ``documents``."""
    return docs.select(token_count(F.col("text"), tokenizer).alias("length")).groupBy("length").agg(F.count("*").alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """Totals at every length that occurs, taken as the context limit.

    Returns ``context_limit``, ``documents`` (of just that length),
    ``documents_longer``, ``tokens_kept`` (when longer documents are cut to
    the limit), ``tokens_cut``, and ``quantile`` (share of documents that fit).
    Between two neighbouring limits, ``tokens_kept`` is linear with the slope
    ``documents_longer``, so the table answers every limit exactly. No
    documents: an empty table.
    """
    rows = histogram.withColumns({"block": F.floor(F.col("length") / BLOCK), "tokens": F.col("length") * F.col("documents")})
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        rows.groupBy("block")
        .agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
        .select("block", F.coalesce(F.sum("d").over(after), F.lit(0)).alias("later_documents"), F.coalesce(F.sum("t").over(after), F.lit(0)).alias("later_tokens"))
    )
    totals = rows.agg(F.sum("documents").alias("all_documents"), F.sum("tokens").alias("all_tokens"))
    within = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.join(blocks, "block").withColumns(
        {
            "documents_longer": F.coalesce(F.sum("documents").over(within), F.lit(0)) + F.col("later_documents"),
            "longer_tokens": F.coalesce(F.sum("tokens").over(within), F.lit(0)) + F.col("later_tokens"),
        }
    )
    cut = F.col("longer_tokens") - F.col("documents_longer") * F.col("length")
    return summed.join(F.broadcast(totals)).select(  # totals are one row
        F.col("length").alias("context_limit"),
        "documents",
        "documents_longer",
        (F.col("all_tokens") - cut).alias("tokens_kept"),
        cut.alias("tokens_cut"),
        (1 - F.col("documents_longer") / F.col("all_documents")).alias("quantile"),
    )
