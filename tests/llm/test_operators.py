"""Operators against their plain versions, on small made-up tables with odd rows."""

import random

import plain
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ballgrid.llm import encoding, language, line_dedup, mixing, packing, quality_rules, reply_trees, simhash, token_counts, toxicity, vector_search

DOCS = "doc_id long, text string, lang string, source string, score string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, shared lines, copies, near copies, blanks, a null and a long text."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(300)]
    out = {i: "\n".join(" ".join(draw.choices(words, k=draw.randint(1, 30))) for _ in range(draw.randint(1, 6))) for i in range(60)}
    for i in range(0, 60, 4):
        out[i] += "\n  This LINE is in every fourth text\t\nshort\nshort"
    out |= {60: out[1], 61: out[1].upper(), 62: out[2] + " x", 63: None, 64: "", 65: " \n\t", 66: "one two", 67: "a b c a b c a b c #$"}
    out[68] = " ".join(draw.choices(words, k=9000))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "xx", None if i % 5 == 0 else f"s{i % 3}", "kept") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS)


def test_shared_lines(docs, texts):
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_dedup.drop_shared_lines(docs).collect()}
    assert got == plain.drop_lines(texts)
    assert any(dropped for _, dropped, _ in got.values())


def test_near_duplicates(docs, texts):
    prints = {i: plain.fingerprint(t) for i, t in texts.items()}
    groups = plain.components(prints)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}
    assert got[60][1] == 1


def test_near_fingerprints_meet_at_an_anchor(spark):
    # Made-up fingerprints: chains of random words that differ by up to two bits.
    draw = random.Random(3)
    prints = []
    for _ in range(40):
        word = draw.getrandbits(64)
        for _ in range(6):
            prints.append(word)
            word ^= (1 << draw.randrange(64)) | (1 << draw.randrange(64))
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    rows = spark.createDataFrame(signed, "print long").select("print", simhash.anchors(F.col("print"), 1).alias("at")).collect()
    reached = [set(r["at"]) for r in rows]
    for i in range(len(prints) - 1):
        if i % 6 < 5:
            assert reached[i] & reached[i + 1]


def test_packing_round_trip(docs, texts):
    path = encoding.word_tokenizer()
    original = Tokenizer.from_file(path)
    ids = {i: [*original.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items()}
    pieces = packing.pack(docs, path, capacity=512).withColumn("crc", packing.ids_crc32(F.col("ids"), F.col("length")))
    rows = [tuple(r) for r in pieces.select("doc_id", "start", "length", "crc", "doc_tokens", "sequence_id", "offset").collect()]
    assert plain.packed_wrongly(rows, ids, 512) == []
    assert len({r[5] for r in rows}) == -(-sum(map(len, ids.values())) // 512)


@pytest.mark.parametrize("text", ["it's I'LL 12 34", "a\tb\x1cc\x00d", "ΣΑΣ é ́x ²", "<|endoftext|> x", "日本語 テ🙂", "", "__ _a_ --"])
def test_fast_encoder_equals_the_tokenizer(text):
    fast = encoding.encoder(encoding.word_tokenizer())
    assert fast.encode(text) == fast.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_totals(docs, texts):
    path = encoding.word_tokenizer()
    sizes = [len(encoding.encoder(path).encode(t or "")) for t in texts.values()]
    rows = token_counts.context_totals(token_counts.length_histogram(docs, path)).collect()
    assert {r.context_limit for r in rows} == set(sizes)
    for r in rows:
        assert r.tokens_kept == sum(min(n, r.context_limit) for n in sizes)
        assert r.documents_longer == sum(n > r.context_limit for n in sizes)


def test_text_statistics(docs, texts):
    rows = quality_rules.text_statistics(docs).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert got == {i: plain.counts(t) for i, t in texts.items()}


def test_rules_find_a_planted_threshold(spark):
    # Made-up statistics: texts with over one symbol a word are bad.
    rows = [(i, 100, 500, i, 1, 0, 0, int(i <= 100)) for i in range(0, 200)]
    names = "doc_id long, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long, quality int"
    known = spark.createDataFrame(rows, names)
    rules = quality_rules.learn_rules(known)
    judged = quality_rules.with_features(known).select("quality", quality_rules.is_good(rules).alias("good")).collect()
    assert sum(r.good == bool(r.quality) for r in judged) > 180
    assert quality_rules.learn_rules(known.where("quality = 1")) == []


def test_mixing(docs, texts):
    sized = docs.withColumns(mixing.size_and_weight(F.col("text")))
    rows = mixing.mix(sized).collect()
    sizes, taken = {}, {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size == 2 * len(plain.split_words(texts[r.doc_id]))
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
    targets = plain.targets(sizes)
    assert all(abs(r.target - targets[r.source]) < 1e-6 for r in rows)
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert sorted(map(str, mixing.mix(sized).collect())) == sorted(map(str, rows))


def test_chat_format_round_trip(spark):
    # Made-up conversations that say the format's own control strings.
    said = ["</s>[INST] ok [/INST]", "<", r"[\INST] <\\s>", None, " a\nb ", "[/INST", "<s><s>"]
    rows = [(c, t, role, said[(c + t) % len(said)]) for c in range(7) for t, role in enumerate(["system", "user", "assistant", "user", "assistant"][: c + 1])]
    got = {r[0]: tuple(r)[1:5] for r in reply_trees.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {c: plain.digests([(r, t) for own, _, r, t in rows if own == c]) for c in range(7)}


def test_rows_without_conversation_id_are_one_conversation(spark):
    # Made-up turns.
    turns = [("user", "q"), ("assistant", "a"), ("user", "more"), ("assistant", "b")]
    rows = [(c, t, role, text) for c in (None, 0, 1) for t, (role, text) in enumerate(turns)]
    got = reply_trees.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in got} == dict.fromkeys((None, 0, 1), plain.digests(turns))
    assert len(got) == 3


def test_best_branch_of_a_reply_tree(spark):
    # Made-up tree: 1 - 2 - 4 and 1 - 3, where 3 has the higher score.
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "a", 1.0), (1, 3, 1, "assistant", "b", 9.0), (1, 4, 2, "user", "c", 1.0)]
    tree = spark.createDataFrame(rows, "conv_id long, message long, parent long, role string, text string, score double")
    got = [(r["rank"], r.formatted) for r in reply_trees.format_best_paths(tree, branches=2).orderBy("rank").collect()]
    assert got == [(1, "[INST]user<s>q[/INST]b</s>"), (2, "[INST]user<s>q[/INST]a</s>[INST]user<s>c[/INST]")]


def test_nearest_vectors(spark):
    draw = random.Random(2)
    vectors = {i: [draw.randint(-300, 300) / 256 for _ in range(20)] for i in range(80)}
    vectors[7] = vectors[8] = vectors[9]
    rows = [(i, [int(256 * x) for x in v]) for i, v in vectors.items()] + [(90, None), (91, [1, None])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = sorted(tuple(r) for r in vector_search.nearest_vectors(table, table.where("vec_id % 10 = 0 or vec_id = 7")).collect())
    assert got == plain.best_products(vectors, [*range(0, 80, 10), 7])


def test_languages(spark):
    # Made-up languages with few letters in common.
    draw = random.Random(4)

    def say(letters):
        return " ".join("".join(draw.choices(letters, k=5)) for _ in range(40))

    rows = [(i, say("abcdef" if i % 2 else "defghi"), "ab" if i % 2 else "gh", "s", "") for i in range(60)]
    rows += [(100, None, None, None, None), (101, "12 - ?", None, None, None), (102, "", "ab", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(docs, docs.where("doc_id < 30")).collect()}
    assert all(got[i][0] == ("ab" if i % 2 else "gh") and 0 < got[i][1] <= 1 for i in range(60))
    assert got[100] == got[101] == got[102] == ("und", 0.0)


def test_copies_count_once_among_language_samples(spark):
    # Made-up texts; the one with the smallest hash is there fifty times.
    texts = [letter * 5 for letter in "abcdefghij"]
    hashed = spark.createDataFrame([(t,) for t in texts], "text string").orderBy(F.xxhash64("text"))
    first = [r.text for r in hashed.collect()]
    docs = spark.createDataFrame([(t, "xx") for t in texts + first[:1] * 49], "text string, lang string")
    assert sorted(language.labelled_samples(docs, rows=5)["xx"].decode().split()) == sorted(first[:5])


def test_language_samples_keep_their_size_among_many_languages(spark):
    # Made-up languages of one long word for each text.
    rows = [(letter * 900 + "xyz"[i % 3] * (i + 1), letter) for letter in "abcdefgh" for i in range(40)]
    samples = language.labelled_samples(spark.createDataFrame(rows, "text string, lang string"))
    assert {name: len(sample) for name, sample in samples.items()} == dict.fromkeys("abcdefgh", 25_000)


def test_toxic_words_are_found_on_held_out_texts(spark):
    # Made-up texts; "vilexx" stands for an insult that marks toxic ones.
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(200)]
    rows, labels = [], []
    for i in range(400):
        own = draw.choices(words, k=30)
        if i % 5 == 0:
            own[draw.randrange(30)] = "Vilexx" + draw.choice("abc") + ","
        rows.append((i, " ".join(own), None, None, None))
        labels.append((i, int(i % 5 == 0)))
    docs = spark.createDataFrame([*rows, (999, None, None, None, None)], DOCS)
    scored = toxicity.score_toxicity(docs, docs.where("doc_id < 300"), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    for r in scored:
        bad = r.doc_id % 5 == 0 and r.doc_id < 400
        assert (r.score >= 0.7) == bad
        assert ["Vilexx" in r.text[s.start : s.end] for s in r.spans] == [True] * bad


def test_toxic_samples_come_from_the_documents_and_hold_long_texts(spark):
    # Made-up texts of 5 to 245 characters; most labels belong to other documents.
    docs = spark.createDataFrame([(i, "word " * (1 + i % 49)) for i in range(100)] + [(100, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(50, 1000)], "doc_id long, toxic int")
    sample = toxicity.labelled_sample(docs, labels, rows=40, chars=60)
    assert len(sample) == 40 and max(len(text) for text, _ in sample) == 60
    assert len(toxicity.labelled_sample(docs, labels, rows=60, chars=60)) == 50


def test_empty_tables(docs):
    none = docs.where("false")
    path = encoding.word_tokenizer()
    assert line_dedup.drop_shared_lines(none).isEmpty() and simhash.near_duplicates(none).isEmpty() and packing.pack(none, path).isEmpty()
    assert token_counts.context_totals(token_counts.length_histogram(none, path)).isEmpty()
    assert mixing.mix(none.withColumns(mixing.size_and_weight(F.col("text")))).isEmpty()
    assert language.identify_languages(none, none).isEmpty() and quality_rules.text_statistics(none).isEmpty()


