"""Toxic spans by a linear-chain conditional random field over words.

Documents carry one label each; their words get theirs by evidence: a word, or
a beginning of words, that occurs in toxic documents far too often for chance
marks toxic words. The field learns to tag words from these marks and the
neighbours' tags. Forward-backward marginals give each word a probability,
offending spans, and the document's score.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballgrid.llm.texts import values

WORD = re.compile(r"\S+")
EDGE = re.compile(r"^[\W_]+|[\W_]+$")
#: Lengths of word beginnings that are features; words tagged as one chain; words tagged side by side.
BEGINNINGS, CHAIN, TOGETHER = (3, 4, 5, 6, 7), 128, 500_000
ROUNDS, RATE, DECAY = 50, 0.4, 0.3


def features(word: str) -> list[str]:
    """The word without punctuation around it, lower-cased, and its beginnings."""
    bare = EDGE.sub("", word.lower())
    return ["=" + bare, *(bare[:n] for n in BEGINNINGS if len(bare) >= n)] if bare else []


def in_chains(values: np.ndarray, sizes: np.ndarray, fill: float) -> tuple[np.ndarray, np.ndarray]:
    """Words of consecutive documents as columns of at most ``CHAIN`` words, and each word's place there."""
    within = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    chains = -(-sizes // CHAIN)
    column = np.repeat(np.cumsum(chains) - chains, sizes) + within // CHAIN
    place = (within % CHAIN) * max(1, chains.sum()) + column
    grid = np.full((CHAIN, max(1, chains.sum())), fill)
    grid.reshape(-1)[place] = values
    return grid, place


def odds(grid: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds of the toxic tag at each word; ``grid`` has the words' own log-odds, ``moves`` the tag pairs' weights."""
    own, t = np.exp(np.clip(grid, -30, 30)), np.exp(moves)
    forward, backward = np.empty_like(own), np.ones_like(own)
    forward[0] = own[0]
    for i in range(1, len(own)):
        forward[i] = own[i] * (t[0, 1] + t[1, 1] * forward[i - 1]) / (t[0, 0] + t[1, 0] * forward[i - 1])
    for i in range(len(own) - 2, -1, -1):
        after = own[i + 1] * backward[i + 1]
        backward[i] = (t[1, 0] + t[1, 1] * after) / (t[0, 0] + t[0, 1] * after)
    return forward, backward


def marking(everywhere: Counter, toxic: Counter, contexts: Counter, share: float) -> set[str]:
    """Features whose documents are toxic at least four times in five, beyond what chance gives any of them.

    Copies of one toxic document would make all its words look bad, so a
    feature counts as often as it follows different words in toxic documents.
    """
    found = set()
    for name, hits in toxic.items():
        rate = min(hits / everywhere[name], 1 - 1e-9)
        if rate >= 0.8:
            surprise = rate * np.log(rate / share) + (1 - rate) * np.log((1 - rate) / (1 - share))
            if min(everywhere[name], contexts[name]) * surprise > np.log(len(toxic)) + 4:
                found.add(name)
    return found


def train(rows: list[tuple[str, int]]) -> tuple[dict[str, float], np.ndarray]:
    """Weights of features ('' for any word) and of tag pairs, by gradient ascent on the tags' likelihood."""
    types: dict[str, int] = {}
    texts = [np.array([types.setdefault(word, len(types)) for word in text.split()], np.int32) for text, _ in rows]
    distinct = [np.unique(text).tolist() for text in texts]
    words = list(types)
    toxic = Counter(chain.from_iterable({name for i in own for name in features(words[i])} for own, (_, x) in zip(distinct, rows, strict=True) if x))
    shared = {name: name for name, hits in toxic.items() if hits > 2}  # rarer ones can't be told from chance
    known = [[shared[name] for name in features(word) if name in shared] for word in words]
    follows = np.unique(np.concatenate([np.empty(0, np.int64), *(text[:-1] * np.int64(len(words)) + text[1:] for text, (_, x) in zip(texts, rows, strict=True) if x)]))
    contexts: Counter = Counter()
    for i, n in zip(*np.unique(follows % max(1, len(words)), return_counts=True), strict=True):
        contexts.update(dict.fromkeys(known[i], int(n)))
    everywhere = Counter(chain.from_iterable({name for i in own for name in known[i]} for own in distinct))
    share = sum(x for _, x in rows) / max(1, len(rows))
    marks = marking(everywhere, Counter({name: toxic[name] for name in shared}), contexts, share) if 0 < share < 1 else set()
    if not marks:
        return {"": -10.0}, np.zeros((2, 2))
    tagged = np.array([not marks.isdisjoint(own) for own in known], float)
    names = {name: i for i, name in enumerate(sorted(marks), 1)}  # other beginnings are shared with clean words
    pairs = np.array([(i, names[name]) for i, own in enumerate(known) for name in own if name in names])
    tokens, sizes = np.concatenate(texts), np.array([len(text) for text in texts])
    truth, place = in_chains(tagged[tokens], sizes, 0)
    weights, moves = np.zeros(len(names) + 1), np.zeros((2, 2))
    weights[0] = np.log(truth.mean())
    scale, move_scale = np.zeros_like(weights), np.zeros_like(moves)
    seen = np.bincount((truth[:-1] * 2 + truth[1:]).astype(int).reshape(-1), minlength=4).reshape(2, 2)
    for step in range(ROUNDS):
        own = weights[0] + np.bincount(pairs[:, 0], weights[pairs[:, 1]], len(words))
        grid, _ = in_chains(own[tokens], sizes, -10.0)
        forward, backward = odds(grid, moves)
        joint = forward * backward
        error = np.bincount(tokens, (truth - joint / (1 + joint)).reshape(-1)[place], len(words))
        slope = np.append(error.sum(), np.bincount(pairs[:, 1], error[pairs[:, 0]], len(weights))[1:] - DECAY * weights[1:])
        t, after = np.exp(moves), np.exp(np.clip(grid[1:], -30, 30)) * backward[1:]
        ways = (t[0, 0], t[0, 1] * after, t[1, 0] * forward[:-1], t[1, 1] * forward[:-1] * after)
        whole = sum(ways)
        turn = seen - np.array([(way / whole).sum() for way in ways]).reshape(2, 2) - DECAY * moves
        scale, move_scale = 0.8 * scale + 0.2 * slope**2 + 1e-9, 0.8 * move_scale + 0.2 * turn**2 + 1e-9
        rate = RATE * (1 - step / ROUNDS)
        weights, moves = weights + rate * slope / np.sqrt(scale), moves + rate * turn / np.sqrt(move_scale)
    return {"": weights[0]} | {name: weights[i] for name, i in names.items()}, moves


class Evidence(dict):
    """Log-odds of words as they stand in texts, remembered up to a bound."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) > 300_000:
            self.clear()
        value = self.weights[""] + sum(self.weights.get(name, 0.0) for name in features(word))
        self[word] = value
        return value


@lru_cache(maxsize=1)
def evidence(weights: tuple[tuple[str, float], ...]) -> Evidence:
    """Kept between the batches of one Python process."""
    return Evidence(dict(weights))


def labelled_sample(docs: DataFrame, labels: DataFrame, *, rows: int, chars: int) -> list[tuple[str, int]]:
    """At most ``rows`` labelled texts, chosen by hash among those of ``docs``; of longer ones, a passage of ``chars`` characters."""
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.where("text IS NOT NULL").select("doc_id", "text")
    chosen = known.join(texts.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - chars, F.lit(0)) + 1).cast("int") + 1
    passage = F.substring(F.col("text"), start, F.lit(chars)).alias("text")
    found = texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select(passage, "toxic").collect()  # at most ``rows`` ids
    return [(row.text, int(row.toxic)) for row in found]


def toxicity(text: Column, weights: dict[str, float], moves: np.ndarray, threshold: float = 0.5) -> Column:
    """Struct of ``score`` and ``spans`` (start and end in characters) of every whole text.

    A word whose marginal reaches ``threshold`` offends. The score is the
    chance that any offending word is toxic, or the highest marginal if none
    offends; a null text or one without words scores 0.
    """
    fixed = tuple(weights.items())

    @F.arrow_udf("struct<score:double,spans:array<struct<start:int,end:int>>>")
    def tag(column: pa.Array) -> pa.Array:
        value, scores, spans = evidence(fixed).__getitem__, [], []

        def score(texts: list[str], words: list[list[str]]) -> None:
            sizes = np.array([len(own) for own in words])
            own = np.fromiter(map(value, chain.from_iterable(words)), float, sizes.sum())
            grid, place = in_chains(own, sizes, -10.0)
            forward, backward = odds(grid, moves)
            chance = (forward * backward / (1 + forward * backward)).reshape(-1)[place]
            for text, part in zip(texts, np.split(chance, np.cumsum(sizes)[:-1]), strict=True):
                offends = part >= threshold
                if offends.any():
                    scores.append(1 - np.prod(1 - part[offends]))
                    spans.append([{"start": word.start(), "end": word.end()} for word, x in zip(WORD.finditer(text), offends, strict=True) if x])
                else:
                    scores.append(part.max(initial=0.0))
                    spans.append([])

        texts, words, held = [], [], 0
        for text in values(column):
            texts.append(text or "")
            words.append(texts[-1].split())
            held += len(words[-1])
            if held >= TOGETHER:
                score(texts, words)
                texts, words, held = [], [], 0
        if texts:
            score(texts, words)
        kinds = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(spans, kinds)], ["score", "spans"])

    return tag(text)


def score_toxicity(docs: DataFrame, learn_from: DataFrame, labels: DataFrame, *, rows: int = 6_000, chars: int = 4_000) -> DataFrame:
    """``docs`` with ``score`` and ``spans``, learned from labelled texts of ``learn_from``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). At most ``rows`` texts
    are learned from, a passage of at most ``chars`` characters of each; every
    text is scored whole.
    Without toxic labels, scores are close to 0. Columns of these names are
    replaced, others stay.
    """
    weights, moves = train(labelled_sample(learn_from, labels, rows=rows, chars=chars))
    tagged = docs.withColumn("_toxicity", toxicity(F.col("text"), weights, moves))
    return tagged.withColumns({name: F.col(f"_toxicity.{name}") for name in ("score", "spans")}).drop("_toxicity")
