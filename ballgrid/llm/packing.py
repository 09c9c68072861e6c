"""Packing documents into token sequences of fixed length, shortest pack first over the length histogram.

Documents are cut into pieces of at most one sequence. Only the histogram of
piece lengths goes to Spark's driver, at most one row per length. There,
lengths are placed longest first, always into the emptiest open sequence, in
groups: so many pieces of one length go into so many sequences of one filling.
The placements are joined back to the pieces by their rank among equals.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballgrid.llm.encoding import encoder
from ballgrid.llm.texts import cut_texts, values

#: Tokens, in pieces of one length, that are ranked in one task.
RANKED = 20_000_000


class Placement(NamedTuple):
    """``pieces`` pieces of ``size`` tokens, from rank ``rank`` on: their part at ``cut`` goes to sequences from ``sequence`` on."""

    size: int
    rank: int
    pieces: int
    cut: int
    part: int
    sequence: int
    offset: int


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Place all pieces of a length histogram into as few sequences as their tokens need.

    When no sequence may be opened any more and a piece fits nowhere whole, it
    is cut to fill the emptiest sequence; its rest waits among the shorter
    pieces. So all sequences together hold less than ``capacity`` of padding.
    """
    unopened = -(-sum(size * count for size, count in histogram.items()) // capacity)
    opened, placed = 0, []
    packs: list[tuple[int, int, int]] = []  # filling, first sequence, number of sequences
    waiting = {size: [(size, 0, count, 0)] for size, count in histogram.items()}
    for size in range(capacity, 0, -1):
        for whole, rank, count, cut in waiting.pop(size, ()):
            while count:
                if unopened and not (packs and packs[0][0] + size <= capacity):
                    filling, sequence, n = 0, opened, min(count, unopened)
                    opened, unopened = opened + n, unopened - n
                else:
                    filling, sequence, n = heapq.heappop(packs)
                    if n > count:
                        heapq.heappush(packs, (filling, sequence + count, n - count))
                        n = count
                part = min(size, capacity - filling)
                placed.append(Placement(whole, rank, n, cut, part, sequence, filling))
                if part < size:
                    waiting.setdefault(size - part, []).append((whole, rank, n, cut + part))
                if filling + part < capacity:
                    heapq.heappush(packs, (filling + part, sequence, n))
                rank, count = rank + n, count - n
    return placed


def encoded_pieces(text: Column, tokenizer: str, end_id: int, capacity: int) -> Column:
    """Array of ``start``, ``size``, ``doc_tokens`` and ``ids`` for every text, ``end_id`` last; ids in as few bytes as the tokenizer's need."""

    @F.arrow_udf("array<struct<start:bigint,size:bigint,doc_tokens:bigint,ids:binary>>")
    def encode(column: pa.Array) -> pa.Array:
        model = encoder(tokenizer)
        ends, rows, pieces = [0], [], []
        for text in values(column):
            ids = np.array([*model.encode(text or ""), end_id], f"<u{model.width}")
            for start in range(0, len(ids), capacity):
                piece = ids[start : start + capacity]
                rows.append((start, len(piece), len(ids)))
                pieces.append(piece.tobytes())
            ends.append(len(pieces))
        numbers = [pa.array(column) for column in np.array(rows, np.int64).reshape(-1, 3).T.copy()]
        fields = [*numbers, pa.array(pieces, pa.binary())]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "size", "doc_tokens", "ids"]))

    return encode(text)


def ids_crc32(ids: Column, length: Column) -> Column:
    """CRC-32 of ``length`` packed ids as little-endian unsigned 32-bit integers, whatever their own width."""

    @F.arrow_udf("bigint")
    def checked(ids: pa.Array, lengths: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(np.frombuffer(own, f"<u{len(own) // n}").astype("<u4")) for own, n in zip(values(ids), values(lengths), strict=True)], pa.int64())

    return checked(ids, length)


def pack(docs: DataFrame, tokenizer: str, *, end_id: int = 2, capacity: int = 4096) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Every document becomes its text's ids and ``end_id``; a null text counts
    as empty. Returns one row per piece: ``doc_id``, ``start`` (the document's
    ids before it), ``length``, ``ids`` (binary, little-endian, two bytes each if
    the vocabulary allows, else four), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence. Rows with
    equal ids are packed each; an empty table gives no pieces.
    """
    spark = docs.sparkSession
    encoded = docs.select("doc_id", F.explode(encoded_pieces(F.col("text"), tokenizer, end_id, capacity)).alias("piece"))
    pieces = cut_texts(encoded.select("doc_id", "piece.*"))  # encoded once, read for the histogram and for packing
    histogram = {row["size"]: row["count"] for row in pieces.groupBy("size").count().collect()}
    # The pieces of one size are ranked in shares, so that no task gets all of a frequent size.
    shares = F.broadcast(spark.createDataFrame([(size, 1 + size * count // RANKED) for size, count in histogram.items()], "size long, shares long"))
    dealt = pieces.join(shares, "size").withColumn("share", F.pmod(F.xxhash64("doc_id", "start"), F.col("shares")))
    before = Window.partitionBy("size").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    first_ranks = dealt.groupBy("size", "share").count().select("size", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_rank"))
    placements = spark.createDataFrame(shortest_pack_first(histogram, capacity), "size long, rank long, pieces long, cut long, part long, sequence long, offset long")
    order = Window.partitionBy("size", "share").orderBy("doc_id", "start", F.crc32("ids"))
    ranked = (
        dealt.withColumn("place", F.row_number().over(order) - 1)
        .join(first_ranks, ["size", "share"])  # dealt like the window: the pieces stay where they are
        .withColumn("place", F.col("place") + F.col("first_rank"))
    )
    width = F.octet_length("ids") / F.col("r.size")
    inside = (F.col("r.size") == F.col("p.size")) & (F.col("place") >= F.col("rank")) & (F.col("place") < F.col("rank") + F.col("pieces"))
    return ranked.alias("r").join(F.broadcast(placements).alias("p"), inside).select(  # placements grow with the capacity, not with the data
        "doc_id",
        (F.col("start") + F.col("cut")).alias("start"),
        F.col("part").alias("length"),
        F.substring("ids", (width * F.col("cut") + 1).cast("int"), (width * F.col("part")).cast("int")).alias("ids"),
        "doc_tokens",
        (F.col("sequence") + F.col("place") - F.col("rank")).alias("sequence_id"),
        "offset",
    )
