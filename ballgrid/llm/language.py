"""Language identification by cross-parsing against suffix automata.

One suffix automaton per language holds every substring of some labelled text
of that language. A text is parsed greedily into phrases, each the longest
match that the automaton allows; text in the automaton's own language needs
few phrases. The language needing the fewest phrases per byte wins.

Automata are flattened to transition tables, so that NumPy parses thousands of
passages at once, one byte of each per step.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of a text that are parsed in one go; longer texts are parsed in several passages.
PASSAGE = 2048
#: Passages parsed side by side, and texts handled at a time.
LANES, TEXTS = 4096, 2048
LETTER = regex.compile(r"\p{L}")
NOT_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def normalised(text: str) -> bytes:
    """Lower-cased UTF-8 with every run of ASCII characters other than letters as one space."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(NOT_LETTERS).split())


def labelled_samples(
    docs: DataFrame, text: str = "text", lang: str = "lang", *, rows: int = 200, chars: int = 1000, most_bytes: int = 25_000
) -> dict[str, bytes]:
    """Sample text of each language: up to ``rows`` distinct labelled texts, a passage of at most ``chars`` characters of each.

    Each language has at most ``most_bytes``, however many languages there are;
    this bounds the size of its automaton. Rows and passages are chosen by hash,
    so reruns agree.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    order = F.xxhash64(F.col(text))
    chosen = (
        known.select(F.col(lang).alias("lang"), order.alias("pick"))
        .distinct()
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("pick")))
        .where(F.col("rank") <= rows)
        .select("lang", "pick")
    )
    start = F.pmod(order, F.greatest(F.length(text) - chars, F.lit(0)) + 1).cast("int") + 1
    passages = (
        known.select(F.col(lang).alias("lang"), order.alias("pick"), F.substring(F.col(text), start, F.lit(chars)).alias("passage"))
        .join(F.broadcast(chosen), ["lang", "pick"])  # at most ``rows`` rows a language
        .groupBy("lang", "pick")
        .agg(F.min("passage").alias("passage"))
        .orderBy("lang", "pick")
        .collect()
    )
    samples: dict[str, bytes] = {}
    for row in passages:
        samples[row.lang] = samples.get(row.lang, b"") + normalised(row.passage) + b" "
    return {name: sample[:most_bytes] for name, sample in samples.items() if sample.strip()}


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``; state 0 is the start."""
    edges: list[dict[int, int]] = [{}]
    longest, link, last = [0], [-1], 0
    for byte in text:
        new = len(edges)
        edges.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at != -1 and byte not in edges[at]:
            edges[at][byte] = new
            at = link[at]
        if at != -1:
            target = edges[at][byte]
            if longest[target] == longest[at] + 1:
                link[new] = target
            else:
                copy = len(edges)
                edges.append(dict(edges[target]))
                longest.append(longest[at] + 1)
                link.append(link[target])
                while at != -1 and edges[at].get(byte) == target:
                    edges[at][byte] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return edges


class CrossParser:
    """Counts the phrases that texts need in each language."""

    def __init__(self, samples: tuple[tuple[str, bytes], ...]):
        self.names = [name for name, _ in samples]
        used = sorted(set(b"".join(sample for _, sample in samples)))
        self.symbol = np.zeros(256, np.uint8)  # symbol 0: bytes that no sample holds
        self.symbol[used] = np.arange(1, len(used) + 1)
        self.tables = [self._table(suffix_automaton(sample), len(used) + 1) for _, sample in samples]

    def _table(self, edges: list[dict[int, int]], width: int) -> np.ndarray:
        """Next state (times ``width``, doubled) by state and symbol; odd where a phrase ends before the symbol."""
        table = np.ones((len(edges), width), np.int32)
        for byte, target in edges[0].items():
            table[:, self.symbol[byte]] = 2 * width * target + 1
        states = np.repeat(np.arange(len(edges)), [len(out) for out in edges])
        symbols = self.symbol[np.fromiter(chain.from_iterable(edges), np.int64, len(states))]
        table[states, symbols] = 2 * width * np.fromiter(chain.from_iterable(out.values() for out in edges), np.int64, len(states))
        return table.reshape(-1)

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Phrases by text and language."""
        counts = np.zeros((len(texts), len(self.names)))
        passages = [(len(text[at : at + PASSAGE]), i, at) for i, text in enumerate(texts) for at in range(0, len(text), PASSAGE)]
        passages.sort(reverse=True)
        for first in range(0, len(passages), LANES):
            lanes = passages[first : first + LANES]
            sizes = np.array([size for size, _, _ in lanes])
            grid = np.zeros((len(lanes), sizes[0]), np.uint8)
            for row, (size, i, at) in zip(grid, lanes, strict=True):
                row[:size] = np.frombuffer(texts[i], np.uint8, size, at)
            steps = np.ascontiguousarray(self.symbol[grid].T)
            active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")  # lanes longer than each step
            owners = np.array([i for _, i, _ in lanes])
            for k, table in enumerate(self.tables):
                state, ended = np.zeros(len(lanes), np.int64), np.ones(len(lanes), np.int64)
                for symbols, n in zip(steps, active, strict=True):
                    now = table[(state[:n] >> 1) + symbols[:n]]
                    ended[:n] += now & 1
                    state[:n] = now
                counts[:, k] += np.bincount(owners, ended, len(texts))
        return counts


@lru_cache(maxsize=1)
def parser(samples: tuple[tuple[str, bytes], ...]) -> CrossParser:
    """Built once in each Python process."""
    return CrossParser(samples)


def language_of(text: Column, samples: dict[str, bytes]) -> Column:
    """Struct of ``lang_pred`` and ``score`` for every whole text.

    ``lang_pred`` is a language of ``samples``, or ``und`` for a text that is
    null or has no letter, and for any text when there are no samples. Equal
    phrase counts go to the language named first. ``score``: by how much the
    winner's phrases stay below the runner-up's, from 0 (equal, or ``und``)
    to 1 (no other language was learned).
    """
    fixed = tuple(sorted(samples.items()))

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def identify(column: pa.Array) -> pa.Array:
        names, scores = [], []
        for start in range(0, len(column), TEXTS):
            texts = column.slice(start, TEXTS).to_pylist()
            told = [i for i, text in enumerate(texts) if fixed and text and LETTER.search(text)]
            found, sure = ["und"] * len(texts), np.zeros(len(texts))
            if told:
                model = parser(fixed)
                phrases = model.phrases([normalised(texts[i]) for i in told])
                for i, k in zip(told, phrases.argmin(axis=1), strict=True):
                    found[i] = model.names[k]
                least = np.sort(phrases, axis=1)
                sure[told] = 1 - least[:, 0] / least[:, 1] if len(model.names) > 1 else 1.0
            names += found
            scores += sure.tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return identify.asNondeterministic()(text)  # else a filter on the result would parse every text twice


def identify_languages(docs: DataFrame, learn_from: DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, learned from the labelled rows of ``learn_from``.

    Columns of these names in ``docs`` are replaced; all others stay. An empty
    ``docs`` gives an empty result.
    """
    found = docs.withColumn("_language", language_of(F.col("text"), labelled_samples(learn_from)))
    return found.withColumns({name: F.col(f"_language.{name}") for name in ("lang_pred", "score")}).drop("_language")
