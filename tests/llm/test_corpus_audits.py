"""Source audit, conversation trie and vector search against brute force."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from martpulse.llm import conversation_trie, source_audit, vector_search

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def audit(rows):
    """All distances of (lang, source, text) rows, by the formula."""
    counts, docs, out = defaultdict(Counter), defaultdict(Counter), {}
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = ["".join(c.lower() if c < "\x80" else c for c in t) for t in TERM.findall(text)]
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        own = {s: {t: c[t] for t in kept} for (other, s), c in counts.items() if other == lang}
        own[None] = {t: sum(c[t] for s, c in own.items()) for t in kept}
        p = {s: {t: 1 + 10 ** 9 * (c[t] + 1) // (sum(c.values()) + len(kept)) for t in kept} for s, c in own.items()}
        f = lambda a, b, t: (p[a][t] - p[b][t]) ** 2 // p[b][t]
        for s in own.keys() - {None}:
            pairs = [("pair", o, sum(f(s, o, t) for t in kept)) for o in own.keys() - {None, s}]
            terms = [("term", t, f(s, None, t)) for t in kept if own[s][t] and p[s][t] > p[None][t]]
            for found, most in ((pairs, None), (terms, 200)):
                found.sort(key=lambda r: (-r[2], r[1].encode()))
                out |= {(lang, s, *r, i): 1 for i, r in enumerate(found[:most], 1)}
    return set(out)


@pytest.mark.parametrize("block", [source_audit.BLOCK_COUNTS, 90])
def test_source_distances(spark, prose, monkeypatch, block):
    monkeypatch.setattr(source_audit, "BLOCK_COUNTS", block)
    rng = random.Random(2)
    rows = [(rng.choice(["en", "fr", None]), f"s{min(rng.randrange(9), 5)}", prose(i % 40, rng.randrange(90))) for i in range(300)]
    rows += [("en", "none", None), ("xx", "a", "once"), ("xx", "b", ""), ("one", "a", "the the\x00The THE-the"), ("one", "a", "the")]
    rows += [("one", "b", "the É é ß 中文,the"), ("one", None, "é_é 中文 É"), ("one", "c", "é"), ("one", "c", "中文")] * 2
    frame = spark.createDataFrame([(*r, "x") for r in rows], "lang string, source string, text string, count string")
    found = [tuple(r) for r in source_audit.audit_sources(frame).collect()]
    assert set(found) == audit(rows) and len(found) == len(set(found))
    assert source_audit.audit_sources(frame.limit(0)).count() == 0


def trie(turns, conversations):
    """All beginnings of conversations with their totals, from lists of members."""
    words = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text))
    whole = {c: tuple((r or "", t or "") for _, r, t in sorted(turns.get(c, []), key=lambda x: (
        x[0] is not None, x[0] or 0, x[1] or "", x[2] or ""))) for c in conversations}
    members = defaultdict(list)
    for c in sorted(whole):
        for d in range(len(whole[c]) + 1):
            members[whole[c][:d]].append(c)
    rows = set()
    for node, convs in members.items():
        under = [n for n in members if n[:len(node)] == node]
        inner = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * words(n[-1][1]) for n in under if n)
        ends = ",".join(str(c) for c in convs if whole[c] == node)
        rows.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
                  sum(n[:-1] == node for n in members if n), sum(n not in inner for n in under), saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_conversation_trie(spark):
    rng, turns = random.Random(3), {}
    for c in range(-5, 200):  # Chat turns made up for the test.
        turns[c * 7001] = [(i, rng.choice(["user", None]), rng.choice(["hi there", "yes", "", None])) for i in range(rng.randrange(12))]
    turns[4] = [(None, "user", "first"), (3, "user", "a b"), (3, "user", "a b"), (1, "", "")]
    turns[5] = [(i, "user", "again") for i in range(70)]
    rows = [(c, *t, i) for c, own in turns.items() for i, t in enumerate(own)] + [(None, 1, "user", "x", 0)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in turns], "conv_id long")
    found = [tuple(r) for r in conversation_trie.prefix_trie(frame, ids).collect()]
    assert set(found) == trie(turns, turns) and len(found) == len(set(found))
    known = {c for c, own in turns.items() if own}
    assert {tuple(r) for r in conversation_trie.prefix_trie(frame).collect()} == trie(turns, known)
    assert conversation_trie.prefix_trie(frame.limit(0)).count() == 0


def nearest(rows, k, scale):
    """Each query's best rows, from all products."""
    usable = [(i, v, [math.floor(x * scale) for x in e]) for i, (v, e) in enumerate(rows)
              if v is not None and e is not None and all(x is not None and math.isfinite(x) for x in e)]
    out = []
    for i, q, a in usable:
        if q % 5 == 0:
            scores = sorted((-max(-2 ** 63, min(2 ** 63 - 1, sum(x * y for x, y in zip(a, b)))), v) for j, v, b in usable if j != i)
            out += [(q, r, v, -s) for r, (s, v) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [1024, 16])
def test_nearest_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK", block)
    monkeypatch.setattr(vector_search, "STEP", max(4, block // 4))
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(40)] for _ in range(6)]
    rows = [(i, [x * (1 + i % 3) + rng.gauss(0, 0.2) for x in centres[i % 6]]) for i in range(400)]
    rows += [(5, rows[5][1]), (10, [0.0] * 40), (15, []), (20, None), (25, [1.0, None]), (30, [float("nan")]), (35, [2.0, -1.0]),
             (None, [9.0] * 40), (401, [float("inf")] * 40), (402, rows[7][1]), (403, rows[7][1])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, rank string").repartition(5)
    query = frame.vec_id % 5 == 0
    assert sorted(map(tuple, vector_search.most_similar(frame, query, 5, 256).collect())) == nearest(rows, 5, 256)
    assert vector_search.most_similar(frame.limit(0), query).count() == 0


def test_vectors_beyond_exact_floats(spark):
    rows = [(i, [float(3 ** 20 + i), 2.0 ** 30 + i, -1.0]) for i in range(12)] + [(20, [1e30, -1e30]), (21, [1e300]), (25, [-1e300, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, vector_search.most_similar(frame, frame.vec_id % 5 == 0, 3).collect())) == nearest(rows, 3, 1)
    few = frame.where("vec_id < 2")
    assert [tuple(r)[:3] for r in vector_search.most_similar(few, few.vec_id == 0, 3).collect()] == [(0, 1, 1)]
