"""Near duplicates, repeated passages and repeated lines against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from martpulse.llm import line_dedup, near_dedup, substring_dedup
from martpulse.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def simhash(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    h = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def groups(ids, close):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in ids:
        for j in ids:
            if i < j and close(i, j):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def test_simhash_groups(docs, prose, odd_texts):
    texts = odd_texts + [prose(i) for i in range(20)]
    for i in range(60):
        words = prose(i % 7, 400).split()
        words[i] = "Changed"
        texts.append(" ".join(words))
    want = {i: simhash(t) for i, t in enumerate(texts)}
    roots = groups(range(len(texts)), lambda i, j: (want[i] ^ want[j]).bit_count() <= 3)
    rows = near_dedup.near_duplicates(docs(texts)).collect()
    assert {r["doc_id"]: r["fp"] % (1 << 64) for r in rows} == want
    assert {r["doc_id"]: r["component_id"] for r in rows} == roots
    assert len(set(roots.values())) < len(texts) - 30


def test_masks_cover_every_triple():
    masks = [m % (1 << 64) for m in near_dedup.covering_masks()]
    rng = random.Random(1)
    for _ in range(5000):
        bits = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(not m & bits for m in masks)


def test_large_bucket_is_compared_in_parts(spark, monkeypatch):
    """A chain of fingerprints, each two bits from the next, stays one component when its bucket is cut up."""
    monkeypatch.setattr(near_dedup, "PART", 4)
    fps = [(1 << i + 1) - 1 for i in range(0, 40, 2)]
    found = components(near_dedup.links(spark.createDataFrame([(f,) for f in fps], "fp long"))).collect()
    assert {r["root"] for r in found} == {min(fps)} and len(found) == len(fps)


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (103, 102), (101, 103)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 104)}
    assert components(spark.createDataFrame([], "u long, v long")).count() == 0


def without_repeats(texts, window=50):
    first = {}
    words = {i: WORD.findall(t or "") for i, t in texts}
    for i, _ in sorted(texts, key=lambda r: r[0]):
        for s in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][s:s + window]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for s in range(len(w) - window + 1):
            if first[tuple(w[s:s + window])] < i:
                gone.update(range(s, s + window))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out[i] = len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()
    return out


def test_repeated_passages(docs, prose, odd_texts):
    shared, long = prose(3, 130).split(), prose(4, 900)
    texts = [(i * 3 + 1, t) for i, t in enumerate(odd_texts)]
    rng = random.Random(5)
    for i in range(100, 160):
        start = rng.randrange(80)
        part = " ".join(shared[start:start + rng.choice([49, 50, 51, 80])])
        texts.append((i, f"{prose(i, rng.randrange(60))}\n{part} \t{prose(i + 500, rng.randrange(60))}"))
    texts += [(200, long), (90, long), (201, long + " end"), (202, "the " * 200), (203, "the " * 75 + "é end")]
    rows = substring_dedup.cut_repeated_passages(docs(texts)).collect()
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], hashlib.sha256(r["kept"].encode()).hexdigest()) for r in rows}
    assert found == without_repeats(texts)


def test_windows_are_told_apart_by_both_hashes(docs, prose):
    wanted = substring_dedup.phrases(docs([prose(3, 300), prose(4, 300)]))
    rows = substring_dedup.windows(docs([prose(3, 300), prose(4, 300)]).withColumn(
        "version", F.xxhash64("text")).join(wanted, ["doc_id", "version"])).collect()
    assert len(rows) == len({r["h1"] for r in rows}) == len({r["h2"] for r in rows}) == 2 * 251


def test_texts_that_share_an_id_have_their_own_passages_cut(docs, prose):
    part, other = prose(3, 60), prose(6, 70)
    texts = [(1, part), (2, f"{other} {part}"), (2, other), (2, other), (None, part)]
    rows = substring_dedup.cut_repeated_passages(docs(texts)).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"], r["kept"]) for r in rows) == [
        (0, 60, 0, part), (1, 60, 0, part), (2, 70, 0, other), (2, 70, 0, other), (2, 130, 60, other)]


def test_run_hashes_depend_on_content_alone():
    items = np.random.default_rng(1).integers(0, 1 << 63, 500).astype(np.uint64)
    items[300:400] = items[100:200]
    h = substring_dedup.RunHashes(substring_dedup.BASES[0])(items, 50)
    assert (h[300:351] == h[100:151]).all() and len(set(h.tolist())) == len(h) - 51


def test_recurring_lines_are_kept_once(docs, prose):
    texts = []
    for i in range(40):
        body = prose(i, 30)
        texts.append(f"All rights reserved.\n{body}\n\nPage {i} of 40\nServed by host {prose(i, 1)} in the north region")
    found = line_dedup.drop_repeated_lines(docs(texts)).orderBy("doc_id").collect()
    assert found[0]["text"] == texts[0] and found[0]["n_dropped"] == 0
    for i, r in enumerate(found[1:], 1):
        assert r["text"] == f"{prose(i, 30)}\n"
        assert (r["n_lines"], r["n_dropped"]) == (5, 3)


def test_copies_of_a_text_do_not_make_its_lines_boilerplate(docs, prose, odd_texts):
    texts = odd_texts + [prose(1, 40) + "\n" + prose(2, 40)] * 30
    frame = docs(texts).withColumn("line", F.lit("kept")).withColumn("texts", F.lit(1))
    found = line_dedup.drop_repeated_lines(frame).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == texts and {r["line"] for r in found} == {"kept"}


def test_templates_are_found_beside_other_lines_of_their_leaf(docs, prose):
    served = [f"Served by host {prose(i, 1)}{'abcdefghij'[i % 10]} in the north region" for i in range(60)]
    stored = [f"Served by host {prose(i, 1)}{'klmnopqrst'[i % 10]} at our southern site" for i in range(60)]
    sentences = [f"Served by host {prose(i, 5)}" for i in range(100, 200)]
    copies = ["Served by host families on every third day"] * 200
    found = line_dedup.repeated_lines(docs(served + stored + sentences + copies), 10).collect()
    assert sorted(r["doc_id"] for r in found) == [*range(1, 60), *range(61, 120)]


def test_lines_with_words_changed_anywhere_share_a_template(docs, prose):
    """Two of sixty words differ at random places; the group keeps one line in all."""
    rng, pattern, texts = random.Random(6), prose(8, 60).split(), []
    for i in range(300):
        words = list(pattern)
        for at in rng.sample(range(3, 60), 2):
            words[at] = f"{words[at]}{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}"
        texts.append(f"{prose(i * 10 + 1, 30)}\n{' '.join(words)}")
    found = line_dedup.repeated_lines(docs(texts)).collect()
    assert sorted((r["doc_id"], r["line"]) for r in found) == [(i, 1) for i in range(1, 300)]


def test_equal_lines_against_counting(docs, odd_texts):
    """Among lines of three tokens, which have no variable places, the repeated ones are those in ten texts."""
    rng = random.Random(9)
    texts = odd_texts + ["\n".join(f"{rng.choice('abcdef')} {rng.choice('gh')} {rng.choice('ij')}" for _ in range(rng.randrange(6)))
                         for _ in range(90)]
    holders = {}
    for text in filter(None, texts):
        for line in set(text.split("\n")):
            holders.setdefault(" ".join(WORD.findall(line)), set()).add(text)
    want, seen = [], set()
    for i, text in enumerate(texts):
        for k, line in enumerate((text or "").split("\n")):
            tokens = WORD.findall(line)
            if len(tokens) == 3 and len(holders[" ".join(tokens)]) >= 10:
                want += [(i, k)] if line in seen else []
                seen.add(line)
    assert want and sorted((r["doc_id"], r["line"]) for r in line_dedup.repeated_lines(docs(texts)).collect()) == want


def test_sentences_with_frequent_words_are_no_template(docs, prose):
    texts = [f"I think that {('the', 'a', 'my', 'this')[i % 4]} {prose(i, 2)}" for i in range(200)]
    assert line_dedup.repeated_lines(docs(texts), 10).count() == 0


@pytest.mark.parametrize("apply", [near_dedup.near_duplicates, substring_dedup.cut_repeated_passages,
                                   line_dedup.drop_repeated_lines])
def test_no_documents(docs, apply):
    assert apply(docs([])).count() == 0
