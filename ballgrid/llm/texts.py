"""Shared column expressions over text."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballgrid.functions.storage import cut_lineage

#: White space that separates words: space and the control characters tab to carriage return.
SPACE = r"[\x20\x09-\x0D]"
TRIMMED = " \t\n\x0b\x0c\r"
#: Bytes of text that go to a Python function at a time; a longer text goes alone.
BATCH_BYTES = "4m"


def words(text: Column) -> Column:
    """The words of a text, in order; an empty array for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents that no model learns from: crc32 of the id's text mod 3 is 1."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def utf8(text: Column) -> Column:
    """A text as bytes, which Arrow functions read without decoding them; null becomes empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def values(column: pa.Array, rows: int = 256) -> Iterator:
    """The values of an Arrow column; only a few rows are Python objects at a time."""
    for start in range(0, len(column), rows):
        yield from column.slice(start, rows).to_pylist()
    pa.default_memory_pool().release_unused()  # worker processes live on between tasks


def cut_texts(results: DataFrame) -> DataFrame:
    """``cut_lineage`` for what Python functions make of whole texts: these go there in small batches, which bounds memory."""
    settings, name = results.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    before = settings.get(name)
    settings.set(name, BATCH_BYTES)
    try:
        return cut_lineage(results)
    finally:
        settings.set(name, before)
