"""Removal of lines that many documents share, by look-ups in a sharded minimal perfect hash.

Only line hashes leave the texts. Hashes found in enough documents are indexed:
each shard maps its hashes to consecutive slots of compact arrays, which hold
a fingerprint, the number of documents and the last document. Documents' line
hashes are sent to the shards in bulk and probe the arrays; the texts are
joined only with the lines that they lose.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ballgrid.functions.storage import cut_lineage
from ballgrid.llm.texts import cut_texts, utf8, values

#: Line occurrences that one task looks up, and about as many for each shard of the index.
LOOKED_UP = 500_000
ODD = np.uint64(0x9E3779B97F4A7C15)  # spreads hash bits (2**64 over the golden ratio)


def line_key(line: bytes) -> bytes:
    """What makes lines equal: white space at both ends and the case of A-Z don't count."""
    return line.strip().lower()


def slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """A place below ``size`` for every key, another one at each level."""
    mixed = (keys ^ np.uint64(level + 1)) * ODD
    return (mixed ^ (mixed >> np.uint64(32))) * ODD % np.uint64(size)


def perfect_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Bitmaps, one a level, of the places that exactly one of the distinct ``keys`` took; the others go a level deeper."""
    levels = []
    while len(keys):
        taken = slots(keys, len(levels), 2 * len(keys))
        alone = np.bincount(taken, minlength=2 * len(keys)) == 1
        levels.append(alone)
        keys = keys[~alone[taken]]
    return levels


def positions(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Slots of ``keys`` from 0 on without gaps; a key that was never indexed gets any slot or -1."""
    found, left, before = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, alone in enumerate(levels):
        at = slots(keys[left], level, len(alone))
        hit = alone[at]
        found[left[hit]] = before + np.cumsum(alone)[at[hit]] - 1
        left, before = left[~hit], before + alone.sum()
    return found


def build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One row that holds a shard's levels and arrays."""
    levels = perfect_hash(rows["key"].to_numpy().view(np.uint64))
    order = np.argsort(positions(levels, rows["key"].to_numpy().view(np.uint64)))
    arrays = {name: [rows[name].to_numpy(np.int64)[order].tobytes()] for name in ("print", "documents", "last")}
    sizes = np.array([len(level) for level in levels], np.int64).tobytes()
    bits = np.packbits(np.concatenate(levels)).tobytes()
    return pd.DataFrame({"shard": rows["shard"].iloc[:1], "sizes": [sizes], "bits": [bits], **arrays, "shares": [1 + int(rows["documents"].sum()) // LOOKED_UP]})


def probe_shard(lines: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """The lines that their documents lose: indexed, and last in another document."""
    if lines.empty or index.empty:
        return pd.DataFrame({"doc_id": pd.Series(dtype="int64"), "key": pd.Series(dtype="int64")})
    shard = index.iloc[0]
    sizes = np.frombuffer(shard["sizes"], np.int64)
    bits = np.unpackbits(np.frombuffer(shard["bits"], np.uint8), count=sizes.sum()).astype(bool)
    at = positions(np.split(bits, np.cumsum(sizes)[:-1]), lines["key"].to_numpy().view(np.uint64))
    prints, last = (np.frombuffer(shard[name], np.int64) for name in ("print", "last"))
    lost = (at >= 0) & (prints[at] == lines["print"].to_numpy()) & (last[at] != lines["doc_id"].to_numpy())
    return lines.loc[lost, ["doc_id", "key"]]


def line_hashes(text: Column, min_chars: int) -> Column:
    """Two independent 64-bit hashes of each distinct line key of at least ``min_chars`` code points."""

    @F.arrow_udf("array<struct<key:bigint,print:bigint>>")
    def hashed(column: pa.Array) -> pa.Array:
        ends, digests = [0], []
        for text in values(column):
            keys = {line_key(line) for line in text.split(b"\n") if len(line) >= min_chars}
            digests += [xxh3_128_digest(key) for key in keys if len(key) >= min_chars and len(key.decode("utf-8", "replace")) >= min_chars]
            ends.append(len(digests))
        pairs = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        fields = [pa.array(np.ascontiguousarray(pairs[:, k])) for k in (0, 1)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["key", "print"]))

    return hashed(utf8(text))


def without_lines(text: Column, lost: Column) -> Column:
    """Struct of the text that is ``kept`` without its ``lost`` lines, and ``n_dropped``; null where the text is."""

    @F.arrow_udf("struct<kept:string,n_dropped:bigint>")
    def cut(texts: pa.Array, losses: pa.Array) -> pa.Array:
        kept, dropped = [], []
        for text, keys in zip(values(texts), values(losses), strict=True):
            if text is None:
                kept.append(None)
                dropped.append(None)
            else:
                lines, keys = text.split(b"\n"), set(keys)
                left = [line for line in lines if int.from_bytes(xxh3_128_digest(line_key(line))[:8], "little", signed=True) not in keys]
                kept.append(b"\n".join(left))
                dropped.append(len(lines) - len(left))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(dropped, pa.int64())], ["kept", "n_dropped"])

    return cut(text, lost)


def drop_shared_lines(docs: DataFrame, *, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents, except in the largest ``doc_id`` that has them.

    Lines of fewer than ``min_chars`` code points always stay. Returns ``docs``
    with the remaining ``text`` and ``n_lines`` (before dropping) and
    ``n_dropped``, which replace columns of these names. A null text becomes
    one empty line. Rows that share a ``doc_id`` are one document; rows without
    one keep their lines and don't count.
    """
    lines = cut_texts(
        docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.explode(line_hashes(F.col("text"), min_chars)).alias("line")).select("doc_id", "line.*")
    )
    shards = 1 + lines.count() // LOOKED_UP
    shard = F.pmod("print", F.lit(shards)).alias("shard")
    index = cut_lineage(
        lines.groupBy("key", "print")
        .agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("last"))
        .where(F.col("documents") >= min_documents)
        .withColumn("shard", shard)
        .groupBy("shard")
        .applyInPandas(build_shard, "shard long, sizes binary, bits binary, print binary, documents binary, last binary, shares long")
    )
    # Shards that hold very frequent lines are looked up by several tasks, each with a share of the documents.
    share = F.pmod(F.xxhash64("doc_id"), F.col("shares")).alias("share")
    asked = lines.withColumn("shard", shard).join(F.broadcast(index.select("shard", "shares")), "shard").select("shard", share, "doc_id", "key", "print")
    copies = index.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"))
    lost = (
        asked.groupBy("shard", "share")
        .cogroup(copies.groupBy("shard", "share"))
        .applyInPandas(probe_shard, "doc_id long, key long")
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.collect_set("key").alias("_lost"))
    )
    # Only texts that lose lines go to Python.
    text, losing = F.coalesce("text", F.lit("")), F.when(F.col("_lost").isNotNull(), utf8(F.col("text")))
    joined = docs.join(lost.hint("shuffle_hash"), F.col("doc_id") == F.col("_doc"), "left").withColumn("_cut", without_lines(losing, F.col("_lost")))
    results = {
        "text": F.coalesce("_cut.kept", text),
        "n_lines": (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long"),
        "n_dropped": F.coalesce("_cut.n_dropped", F.lit(0).cast("long")),
    }
    return joined.withColumns(results).drop("_doc", "_lost", "_cut")
