"""Aligning the tokens of a byte-level tokenizer with those of a piece tokenizer.

Whole texts are encoded by both. Bytes where tokens of both end cut the text
into groups. Each text's tokens, ends and groups are arrays, so no step goes
through them one by one.

Two tokens that end at the same byte are linked. The shorter is then an ending
of the longer, so the vocabularies alone bound the pairs that can ever be
linked; counts over a corpus fit one array with a place for each pair.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ballgrid.llm.texts import cut_texts, values

#: How byte-level tokenizers split a text before they merge bytes.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_files() -> tuple[str, str]:
    """The byte-level and the piece tokenizer in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def byte_tokens(path: str) -> dict[int, bytes]:
    """The bytes of every id of a byte-level tokenizer, without its special tokens."""
    with open(path, encoding="utf-8") as file:
        layout = json.load(file)
    # Printable Latin-1 bytes are written as themselves and the others as characters from 256 on.
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    shown = {chr(byte): byte for byte in printable}
    shown |= {chr(256 + n): byte for n, byte in enumerate(sorted({*range(256)} - printable))}
    special = {token["content"] for token in layout["added_tokens"]}
    return {own: bytes(map(shown.__getitem__, token)) for token, own in layout["model"]["vocab"].items() if token not in special}


def piece_tokens(model: SentencePieceProcessor) -> dict[int, bytes]:
    """The bytes of every id of a piece tokenizer, without its control tokens."""
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i))]
    return {i: bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode() for i in ids for piece in [model.id_to_piece(i)]}


class Vocabulary:
    """Bytes and lengths of tokens by id, and the ids as text: with a comma after them, or with ``end`` if they end a group."""

    def __init__(self, tokens: dict[int, bytes], end: str):
        self.tokens = [tokens.get(own, b"") for own in range(max(tokens) + 1)]
        self.lengths = np.array([len(token) for token in self.tokens])
        # Eight bytes each, filled up with zeros, so an id has seven digits at most.
        self.shown = np.array([[f"{own}{mark}" for own in range(len(self.tokens))] for mark in (",", end)], "S8").view(np.uint64)


class Aligner:
    """Both tokenizers and the pairs that they can link."""

    def __init__(self, byte_file: str, piece_file: str):
        self.pieces = SentencePieceProcessor(model_file=piece_file)
        tokens_a, tokens_b = byte_tokens(byte_file), piece_tokens(self.pieces)
        self.a, self.b = Vocabulary(tokens_a, "|"), Vocabulary(tokens_b, ";")
        self.bytes = tiktoken.Encoding("bytes", pat_str=PARTS, mergeable_ranks={token: i for i, token in tokens_a.items()}, special_tokens={})
        ids_a, ids_b = {}, {}
        for ids, tokens in ((ids_a, tokens_a), (ids_b, tokens_b)):
            for i, token in tokens.items():
                ids.setdefault(token, []).append(i)
        endings = {(i, j) for i, t in tokens_a.items() for n in range(len(t)) for j in ids_b.get(t[n:], ())}
        endings |= {(i, j) for j, t in tokens_b.items() for n in range(1, len(t)) for i in ids_a.get(t[n:], ())}
        #: Every pair of ids that can be linked, as one number each; a link is told by its place here.
        self.pairs = np.array(sorted(i * len(self.b.tokens) + j for i, j in endings))

    def align(self, text: str) -> tuple[int, int, str, np.ndarray]:
        """Number of tokens on both sides, groups as text, and links; nothing if the pieces don't spell the text, as bytes always do."""
        ids = self.pieces.encode(text, num_threads=1)
        if not text or b"".join(map(self.b.tokens.__getitem__, ids)) != b" " + text.encode():
            return 0, 0, "", np.empty(0, np.int32)
        a, b = self.bytes.encode_to_numpy(" " + text).astype(np.int64), np.array(ids)
        ends_a, ends_b = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        tokens_ending = np.zeros(ends_a[-1] + 1, np.int8)  # by byte
        tokens_ending[ends_a] += 1
        tokens_ending[ends_b] += 1
        last_a, last_b = tokens_ending[ends_a] == 2, tokens_ending[ends_b] == 2
        links = np.searchsorted(self.pairs, a[last_a] * len(self.b.tokens) + b[last_b]).astype(np.int32)
        # Each group shows its ids of side a, then those of side b.
        sizes = np.stack([np.diff(np.flatnonzero(last), prepend=-1) for last in (last_a, last_b)], axis=1).ravel()
        from_a = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
        shown = np.empty(len(from_a), np.uint64)
        shown[from_a] = self.a.shown[last_a.astype(np.int8), a]
        shown[~from_a] = self.b.shown[last_b.astype(np.int8), b]
        return len(a), len(b), shown.tobytes().translate(None, b"\0")[:-1].decode(), links


@lru_cache(maxsize=1)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """Loaded once in each Python process."""
    return Aligner(byte_file, piece_file)


def alignment(text: Column, byte_file: str, piece_file: str) -> Column:
    """Struct of ``n_a``, ``n_b``, ``groups`` and ``links`` for every whole text.

    Side a is the byte-level tokenizer, given a space and the text; side b adds
    that space itself. A group is the least run of tokens that begins and ends
    at the same bytes on both sides: ``groups`` reads ``a1,a2|b1;a3|b2,b3``.
    Each group ends in one link. Texts that are null or empty, or that a side's
    tokens don't spell byte for byte, have no tokens. Strings of special tokens
    are plain text.
    """

    @F.arrow_udf("struct<n_a:bigint,n_b:bigint,groups:string,links:array<int>>")
    def aligned(column: pa.Array) -> pa.Array:
        model = aligner(byte_file, piece_file)
        counts_a, counts_b, groups, links = [], [], [], []
        for text in values(column):
            n_a, n_b, own, linked = model.align(text or "")
            counts_a.append(n_a)
            counts_b.append(n_b)
            groups.append(own)
            links.append(linked)
        ends = pa.array(np.cumsum([0, *map(len, links)]), pa.int32())
        lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*links, np.empty(0, np.int32)]), pa.int32()))
        return pa.StructArray.from_arrays([pa.array(counts_a, pa.int64()), pa.array(counts_b, pa.int64()), pa.array(groups, pa.string()), lists], ["n_a", "n_b", "groups", "links"])

    return aligned(text)


def link_totals(links: Column, counts: np.ndarray, best: np.ndarray) -> Column:
    """For every text's links: how many are the best of their b id, and the sum of their counts."""

    @F.arrow_udf("struct<n_best:bigint,count_sum:bigint>")
    def summed(column: pa.Array) -> pa.Array:
        ends = np.cumsum([0, *column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)])
        places = column.flatten().to_numpy(zero_copy_only=False)
        sums = [np.concatenate([[0], np.cumsum(table[places])]) for table in (best.astype(np.int64), counts)]
        return pa.StructArray.from_arrays([pa.array(s[ends[1:]] - s[ends[:-1]], pa.int64()) for s in sums], ["n_best", "count_sum"])

    return summed(links)


def with_link_counts(aligned: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``links``.

    A link counts as often as its pair of ids is linked in the whole table. It
    is a best one if no other pair with the same b id counts more; ties all are.
    """
    model = aligner(byte_file, piece_file)
    counts = np.zeros(len(model.pairs), np.int64)
    found = aligned.select(F.explode("links").alias("link")).groupBy("link").count().toArrow()  # at most a row for each possible pair
    counts[found["link"].to_numpy()] = found["count"].to_numpy()
    ids_b = model.pairs % len(model.b.tokens)
    most = np.zeros(ids_b.max() + 1, np.int64)
    np.maximum.at(most, ids_b, counts)
    totals = link_totals(F.col("links"), counts, counts == most[ids_b])
    return aligned.withColumn("_totals", totals).select(*(c for c in aligned.columns if c != "links"), "_totals.*")


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, shown: Column | None = None) -> DataFrame:
    """Align the tokens of all ``docs``: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups``, ``n_best`` and ``count_sum``.

    ``shown`` may make something shorter of column ``groups``, such as a digest,
    before the results are stored. Rows that repeat a ``doc_id`` are aligned
    each; an empty table gives an empty result.
    """
    own = docs.select("doc_id", alignment(F.col("text"), byte_file, piece_file).alias("own")).select("doc_id", "own.*")
    n = F.size("links").cast("long")
    groups = (F.col("groups") if shown is None else shown).alias("groups")
    stored = cut_texts(own.select("doc_id", "n_a", "n_b", n.alias("n_groups"), n.alias("n_links"), groups, "links"))
    return with_link_counts(stored, byte_file, piece_file)
