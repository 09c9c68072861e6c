"""Exact duplicates by progressive refinement: equal length, then equal beginning, then equal content.

Only small sketches of all texts are compared: first their lengths, then a hash
of the beginnings of those that share a length. Full content is read again, and
hashed, only for texts that still have a possible partner. A text's white space
doesn't count.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballgrid.functions.storage import cut_lineage
from ballgrid.operators.ranking import join_groups
from ballgrid.llm.texts import SPACE

#: Characters that the hash of a text's beginning covers.
HEAD = 64
#: Bits of the map that tells texts without a partner: at most 8 MB go to each executor.
BITS = 1 << 26


def solid(text: Column) -> Column:
    """A text without its white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE + "+", "")


def shared(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows that have ``keys`` in common with another row."""
    groups = cut_lineage(rows.groupBy(*keys).agg(F.count("*").alias("rows")).where("rows > 1"))
    return join_groups(rows, groups, keys).select(rows.columns)


def likely(rows: DataFrame, names: DataFrame) -> DataFrame:
    """The ``rows`` whose ``name`` may be among ``names``, told by one bit for each hash of a name; few others pass while most bits are free."""
    bit = F.pmod("name", F.lit(BITS))
    maps = names.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("part", F.bitmap_bucket_number(bit)).join(F.broadcast(maps), "part")
    return found.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(rows.columns)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Say for every row of ``docs`` which row of equal text stays.

    Texts are equal if they are identical without white space; null, empty and
    blank texts are equal. The longest original text stays, then the smallest
    ``doc_id`` (null last); of rows that repeat both, one. Returns ``doc_id``,
    ``keep_id``, ``group_size`` and ``kept``, one row for every row of ``docs``.
    An empty table gives an empty result.
    """
    own = solid(F.col("text"))
    name = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id")).alias("name")
    sketch = {"length": F.octet_length(own), "head": F.xxhash64(F.substring(own, 1, HEAD))}
    sketches = cut_lineage(docs.select("doc_id", name, *(c.alias(k) for k, c in sketch.items())))
    alike = reduce(shared, (["length"], ["length", "head"]), sketches)
    names = cut_lineage(alike.select("name").distinct())
    alone = sketches.join(names, "name", "left_anti").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))

    content = likely(docs.select("doc_id", name, "text"), names).join(names, "name")  # only these texts are shuffled
    read = content.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("chars"), F.sha2(own, 256).alias("hash"))
    rows = cut_lineage(read).withColumn("row", F.monotonically_increasing_id())  # the same at every reading of the checkpoint
    order = F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id", "row")
    groups = cut_lineage(rows.groupBy("hash").agg(F.count("*").alias("rows"), F.min(order).alias("first")))
    found = join_groups(rows, groups, ["hash"])
    return alone.unionByName(
        found.select("doc_id", F.col("first.doc_id").alias("keep_id"), F.col("rows").alias("group_size"), (F.col("row") == F.col("first.row")).alias("kept"))
    )
