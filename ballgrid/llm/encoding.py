"""Token ids of whole texts by a word tokenizer's file."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import cached_property, lru_cache

import tiktoken
from tokenizers import Tokenizer

#: Stands for the end of a part inside the encoder.
END = "\0"
#: White space, Latin, Greek and Cyrillic letters, marks, punctuation, kana, common Han and Hangul: their Unicode classes are settled.
USUAL = "\\t\\n\\r\\x20-\\x7E\\xA1-\\xB1\\xB4-\\xB8\\xBA\\xBB\\xBF-\\u0377\\u0391-\\u03A1\\u03A3-\\u0481\\u2010-\\u2027\\u2030-\\u203A\\u20AC\\u3041-\\u3096\\u30A1-\\u30FA\\u4E00-\\u9FA5\\uAC00-\\uD7A3"
#: How the tokenizer splits usual text: English endings, letters, single digits, anything else but white space.
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")


def word_tokenizer() -> str:
    """The word tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes texts as a byte-pair tokenizer's file says.

    It is for files that lower-case, split texts as ``PARTS`` does, mark the ends
    of parts and drop white space. Usual texts go through a faster encoder with
    the same vocabulary; words with special tokens or less usual characters go
    to the original tokenizer.
    """

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            layout = json.load(file)
        suffix = layout["model"]["end_of_word_suffix"]
        self.special = special = {token["content"] for token in layout["added_tokens"]}
        self.usual = frozenset(re.findall(f"[{USUAL}]", "".join(map(chr, range(0xD800)))))
        # Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(byte): byte for byte in printable}
        byte_of |= {chr(256 + n): byte for n, byte in enumerate(sorted({*range(256)} - {*printable}))}
        ranks = {}
        for token, rank in layout["model"]["vocab"].items():
            if token not in special:
                ended = token.endswith(suffix)
                shown = token.removesuffix(suffix)
                ranks[bytes(byte_of[c] for c in shown) + END.encode() * ended] = rank
        self.fast = tiktoken.Encoding("words", pat_str=f"[^{END}]*{END}", mergeable_ranks=ranks, special_tokens={})
        #: Bytes that hold any id.
        self.width = 2 if max(layout["model"]["vocab"].values()) < 1 << 16 else 4

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The original, loaded when a text needs it."""
        return Tokenizer.from_file(self.path)

    def encode_usual(self, text: str) -> list[int]:
        parts = PARTS.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        return self.fast.encode_ordinary(END.join([*parts, ""]))

    def is_usual(self, text: str) -> bool:
        return self.usual.issuperset(set(text)) and not any(token in text for token in self.special)

    def encode(self, text: str) -> list[int]:
        if self.is_usual(text):
            return self.encode_usual(text)
        ids = []
        for word in text.replace("\n", " ").split(" "):
            ids += self.encode_usual(word) if self.is_usual(word) else self.tokenizer.encode(word, add_special_tokens=False).ids
        return ids


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """Loaded once in each Python process."""
    return WordEncoder(path)
