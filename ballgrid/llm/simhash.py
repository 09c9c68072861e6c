"""Near-duplicate documents by SimHash fingerprints, compared at the words of a covering code.

The anchors are the words of the Hamming code of length 63 (with the 64th bit
as it is). Every fingerprint lies within one bit of exactly one anchor. Two
fingerprints at most ``2 f`` bits apart have a word between them that both
reach by ``f`` flips, so both meet at that word's anchor: it suffices to send a
fingerprint to the anchors within the covering radius plus half the threshold.
An anchor's neighbourhood holds a bounded number of fingerprints (4,034 for a
threshold of two bits), however many documents there are.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ballgrid.functions.storage import cut_lineage
from ballgrid.llm.texts import cut_texts, utf8, values
from ballgrid.operators.components import connected_components

SEED = 42
#: Shingles whose bits are counted at once.
COUNTED = 1 << 16
#: One word for each bit, and a last one without any: what a single flip may change.
FLIPS = np.append(np.left_shift(np.uint64(1), np.arange(64, dtype=np.uint64)), np.uint64(0))
#: Positions 1 to 63 in the Hamming code are bits 0 to 62.
PARITY = [np.uint64(sum(1 << (place - 1) for place in range(1, 64) if place >> k & 1)) for k in range(6)]


def simhash(text: bytes, shingle: int) -> int:
    """Bit-wise majority of the XXH64 hashes of all word shingles, A-Z lower-cased; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    counts = np.zeros(64, np.int64)
    for first in range(0, len(hashes), COUNTED):
        part = hashes[first : first + COUNTED].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprint(text: Column, shingle: int) -> Column:
    """SimHash of every whole text as a signed 64-bit integer; a null text counts as empty."""

    @F.arrow_udf("bigint")
    def hashed(column: pa.Array) -> pa.Array:
        return pa.array([simhash(text, shingle) for text in values(column)], pa.int64())

    return hashed(utf8(text))


def nearest_anchor(words: np.ndarray) -> np.ndarray:
    """Flip the one bit, if any, that keeps each word from being in the code."""
    place = np.zeros(len(words), np.uint64)
    for k, mask in enumerate(PARITY):
        place |= (np.bitwise_count(words & mask).astype(np.uint64) & np.uint64(1)) << np.uint64(k)
    return np.where(place == 0, words, words ^ np.left_shift(np.uint64(1), np.maximum(place, 1).astype(np.uint64) - np.uint64(1)))


def anchors(prints: Column, flips: int) -> Column:
    """All anchors that ``flips`` changed bits and a step to the nearest anchor may reach."""

    @F.arrow_udf("array<bigint>")
    def reached(column: pa.Array) -> pa.Array:
        rows = []
        for word in column.to_numpy(zero_copy_only=False).view(np.uint64):
            near = np.array([word], np.uint64)
            for _ in range(flips):
                near = np.unique(near[:, None] ^ FLIPS)
            rows.append(np.unique(nearest_anchor(near)).view(np.int64))
        ends = np.cumsum([0, *map(len, rows)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*rows, np.empty(0, np.int64)])))

    return reached(prints)


def links_at_anchor(prints: Column, max_bits: int) -> Column:
    """Links among the fingerprints that meet at an anchor: enough of them to connect all that are near."""

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def compared(column: pa.Array) -> pa.Array:
        found = []
        for row in values(column):
            words, links = np.array(row, np.int64).view(np.uint64), []
            unseen = np.ones(len(words), bool)
            while unseen.any():  # walk each connected group once
                front = [int(unseen.argmax())]
                unseen[front] = False
                while front:
                    one = front.pop()
                    near = np.flatnonzero(unseen & (np.bitwise_count(words ^ words[one]) <= max_bits))
                    unseen[near] = False
                    front += near.tolist()
                    links += [{"a": row[one], "b": row[other]} for other in near]
            found.append(links)
        return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return compared(prints)


def linked_fingerprints(firsts: DataFrame, max_bits: int) -> DataFrame:
    """``firsts``, which has one row for each ``print``, with the ``component`` of fingerprints that are linked."""
    links = (
        firsts.select("print", F.explode(anchors(F.col("print"), -(-max_bits // 2))).alias("anchor"))
        .groupBy("anchor")
        .agg(F.collect_list("print").alias("prints"))
        .where(F.size("prints") > 1)
        .select(F.explode(links_at_anchor(F.col("prints"), max_bits)).alias("link"))
        .select("link.*")
        .distinct()
    )
    groups = connected_components(links)
    return firsts.join(groups, firsts["print"] == groups["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )


def near_duplicates(docs: DataFrame, *, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or in steps, by at most ``max_bits`` differing bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` of the group. Texts without words
    share fingerprint zero. Rows without ``doc_id`` are left out; rows that
    repeat one are returned each. An empty table gives an empty result.
    """
    prints = cut_texts(docs.where(F.col("doc_id").isNotNull()).select("doc_id", fingerprint(F.col("text"), shingle).alias("print")))
    joined = linked_fingerprints(prints.groupBy("print").agg(F.min("doc_id").alias("first")), max_bits)
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    named = joined.join(smallest, "component").select("print", "component_id")
    return prints.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, *, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of ``docs`` for every group that ``near_duplicates`` would link, rows without ``doc_id`` included.

    It is the row with the smallest ``doc_id``; one without ``doc_id`` stays
    only if the whole group has none. Where rows repeat that ``doc_id``, the
    text's hash decides, and of rows that repeat the text too, one stays.
    """
    text_hash = F.xxhash64("text")
    prints = cut_texts(docs.select("doc_id", text_hash.alias("hash"), fingerprint(F.col("text"), shingle).alias("print")))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("_doc"), F.col("hash").alias("_hash"), F.col("count").alias("_rows"))
    firsts = prints.groupBy("print", "doc_id", "hash").count().groupBy("print").agg(F.min(row).alias("first"))
    chosen = cut_lineage(linked_fingerprints(firsts, max_bits).groupBy("component").agg(F.min("first").alias("first")).select("first.*"))
    found = docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("_doc")) & (text_hash == F.col("_hash")))
    single = found.where("_rows = 1").select(docs.columns)
    if chosen.where("_rows > 1").isEmpty():  # spares reading all texts again
        return single
    repeated = found.where("_rows > 1").groupBy("_doc", "_hash").agg(F.min(F.struct(*docs.columns)).alias("row"))
    return single.union(repeated.select("row.*"))
