"""Plain Python versions of the operators, for a few rows."""

import hashlib
import itertools
import math
import re
import zlib
from array import array
from collections import defaultdict

import xxhash

SPACE = " \t\n\x0b\x0c\r"


def lower(text):
    return re.sub("[A-Z]", lambda c: c[0].lower(), text)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def drop_lines(texts, min_chars=20, min_documents=3):
    """{doc_id: (lines, dropped, kept text)}"""
    own = {i: (t or "").split("\n") for i, t in texts.items()}
    holders = defaultdict(set)
    for i, lines in own.items():
        for line in lines:
            holders[lower(line.strip(SPACE))].add(i)
    lost = {k for k, ids in holders.items() if len(k) >= min_chars and len(ids) >= min_documents}
    out = {}
    for i, lines in own.items():
        kept = [x for x in lines if (k := lower(x.strip(SPACE))) not in lost or i == max(holders[k])]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def counts(text):
    """Words, their characters, symbols, repeated lines, words in repeated windows."""
    text = text or ""
    words, seen, dup = split_words(text), set(), 0
    for line in text.split("\n"):
        if line.strip(SPACE):
            dup += line in seen
            seen.add(line)
    places = defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i : i + 3])].append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated)


def fingerprint(text):
    words = split_words(lower(text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, bits=2):
    """{doc_id: smallest linked doc_id}"""
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    by_print = defaultdict(list)
    for i, p in prints.items():
        by_print[p].append(i)
    for ids in by_print.values():
        for i in ids:
            a, b = sorted((root(ids[0]), root(i)))
            parent[b] = a
    for p, q in itertools.combinations(by_print, 2):
        if (p ^ q).bit_count() <= bits:
            a, b = sorted((root(by_print[p][0]), root(by_print[q][0])))
            parent[b] = a
    return {i: root(i) for i in prints}


def targets(sizes, shares=(5, 2, 1), epochs=2, total=1.5):
    """{source: target} by handing out the excess again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: shares[i % len(shares)] for i, s in enumerate(order)}
    capped, budget = {}, total * sum(sizes.values())
    while True:
        free = [s for s in order if s not in capped]
        left = budget - sum(capped.values())
        level = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if level[s] > epochs * sizes[s]]
        if not over:
            return capped | level
        capped |= {s: epochs * sizes[s] for s in over}


def digests(turns):
    """(number, digest of all, characters and digest of assistant texts) of (role, text) pairs."""
    loss = "".join(t or "" for r, t in turns if r == "assistant")
    return len(turns), sha("".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)), len(loss), sha(loss)


def best_products(vectors, queries, k=5):
    """[(query, rank, vector, score)]"""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items() if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in queries:
        if q in whole:
            scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:k]
            out += [(q, r, i, -s) for r, (s, i) in enumerate(scored, 1)]
    return sorted(out)


def packed_wrongly(rows, ids_of, capacity=4096):
    """What is wrong with pieces (doc_id, start, length, crc, doc_tokens, sequence, offset); ids_of has every document's ids."""
    wrong, by_doc, by_sequence = [], defaultdict(list), defaultdict(list)
    for row in rows:
        by_doc[row[0]].append(row)
        by_sequence[row[5]].append(row)
    for i, ids in ids_of.items():
        at = 0
        for _, start, length, crc, total, _, _ in sorted(by_doc.pop(i, [])):
            if (start, total) != (at, len(ids)) or crc != zlib.crc32(array("I", ids[at : at + length]).tobytes()):
                wrong.append(("document", i, start))
            at += length
        if at != len(ids):
            wrong.append(("missing", i, at))
    for s, pieces in by_sequence.items():
        at = 0
        for row in sorted(pieces, key=lambda r: r[6]):
            if row[6] != at or row[2] < 1:
                wrong.append(("sequence", s, at))
            at += row[2]
        if at > capacity:
            wrong.append(("too long", s, at))
    return wrong + [("unknown", i, 0) for i in by_doc]


def exact_groups(rows):
    """[(doc_id, keep_id, group_size, kept)] of (doc_id, text) rows with different ids."""
    groups = defaultdict(list)
    for i, text in rows:
        groups["".join(split_words(text))].append((-len(text or ""), i is None, i))
    return [(own[2], min(g)[2], len(g), own == min(g)) for g in groups.values() for own in g]


def token_groups(tokens_a, tokens_b):
    """Groups as text and linked id pairs of two lists of (id, bytes), by walking over every byte."""
    ends = [{}, {}]
    for side, tokens in enumerate((tokens_a, tokens_b)):
        at = 0
        for n, (_, own) in enumerate(tokens, 1):
            at += len(own)
            ends[side][at] = n
    groups, links, a, b = [], [], 0, 0
    for at in range(1, max(ends[0], default=0) + 1):
        if at in ends[0] and at in ends[1]:
            to_a, to_b = ends[0][at], ends[1][at]
            groups.append("|".join(",".join(str(i) for i, _ in own) for own in (tokens_a[a:to_a], tokens_b[b:to_b])))
            links.append((tokens_a[to_a - 1][0], tokens_b[to_b - 1][0]))
            a, b = to_a, to_b
    return ";".join(groups), links


def lloyd(vectors, starts, rounds=10):
    """({vec_id: (cluster, distance)}, centroids) in plain Python numbers."""
    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    centroids = [list(c) for c in starts]
    for _ in range(rounds):
        held = defaultdict(list)
        for v in vectors.values():
            held[nearest(v)[1]].append(v)
        for n, own in held.items():
            centroids[n] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return {i: nearest(v)[::-1] for i, v in vectors.items()}, centroids
