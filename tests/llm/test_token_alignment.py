"""Token alignment against the tokenizers' own output, walked byte by byte."""

import random
import time
from collections import Counter

import plain
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ballgrid.llm import token_alignment


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with control strings, odd spaces, many scripts, marks that a side can't spell, and a long one."""
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdeéßñ日本語'-.0123", k=draw.randint(1, 9))) for _ in range(400)]
    own = [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(40)]
    own += ["<|endoftext|> </s> <s>", "  a  b\n\n\tc ", "a▁b", "\x00 \x1f", "½ ﬁ 🙂🙂", "it's I'LL", None, "", " ", own[0], "no" * 3000]
    return [*own, " ".join(draw.choices(words, k=20_000))]


def test_alignment_equals_a_walk_over_the_bytes(spark, texts):
    files = token_alignment.tokenizer_files()
    whole, pieces = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    whole.encode_special_tokens = True
    bytes_a, bytes_b = token_alignment.byte_tokens(files[0]), token_alignment.piece_tokens(pieces)
    expected = {}
    for i, text in enumerate(texts):
        a = [(t, bytes_a[t]) for t in whole.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(t, bytes_b[t]) for t in pieces.encode(text)] if text else []
        spelled = b"" if not text else b" " + text.encode()
        if any(b"".join(t for _, t in side) != spelled for side in (a, b)):
            a = b = []
        expected[i] = (len(a), len(b), *plain.token_groups(a, b))
    counts = Counter(pair for *_, links in expected.values() for pair in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    docs = spark.createDataFrame([(i, text, "own") for i, text in enumerate(texts)], "doc_id long, text string, links string")
    rows = {r.doc_id: r for r in token_alignment.align_tokens(docs, *files).collect()}
    assert rows.keys() == expected.keys()
    for i, (n_a, n_b, groups, links) in expected.items():
        sums = (sum(counts[pair] == most[pair[1]] for pair in links), sum(counts[pair] for pair in links))
        r = rows[i]
        assert (r.n_a, r.n_b, r.groups, r.n_groups, r.n_links, r.n_best, r.count_sum) == (n_a, n_b, groups, len(links), len(links), *sums)
    assert expected[texts.index("a▁b")][0] == 0 and expected[0][0] > 0


def test_repeated_rows_and_empty_table(spark):
    files = token_alignment.tokenizer_files()
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a")], "doc_id long, text string")
    assert sorted(r.count_sum for r in token_alignment.align_tokens(docs, *files).collect()) == [3, 5, 5]
    assert token_alignment.align_tokens(docs.where("false"), *files).isEmpty()


def test_words_never_seen_before_take_little_more_than_encoding():
    model = token_alignment.aligner(*token_alignment.tokenizer_files())
    draw, shares = random.Random(1), []
    for _ in range(5):
        text = " ".join("".join(draw.choices("abcdefghij", k=8)) for _ in range(20_000))
        start = time.process_time()
        model.pieces.encode(text, num_threads=1)
        model.bytes.encode_to_numpy(" " + text)
        encoded = time.process_time()
        model.align(text)
        shares.append((time.process_time() - encoded) / (encoded - start))
    assert min(shares) < 2.5
