"""Fingerprints and benchmark leaks, which run as Spark expressions alone."""

import hashlib

import pytest

from martpulse.llm import decontamination, fingerprints


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_fingerprints_estimate_likeness(docs, prose, odd_texts):
    texts = [(i * 5 - 9, t) for i, t in enumerate([prose(i, 40 + 10 * i) for i in range(60)] + odd_texts)]
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(docs(texts)).collect()}
    errors = []
    for (doc_id, text), (_, after) in zip(texts, texts[1:] + texts[:1]):
        text, after, r = text or "", after or "", rows[doc_id]
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + after[:quarter]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        a, b = shingles(text), shingles(edited)
        errors.append(abs(r["near_edited"] - len(a & b) / len(a | b)))
        if text == edited:
            assert r["fingerprint"] == r["edited_fingerprint"] and r["near_edited"] == 1
    assert sum(errors) / len(errors) < 0.05 and max(errors) < 0.2
    assert len({r["fingerprint"] for r in rows.values()}) > 60


def test_benchmark_passages_are_found(spark, docs, prose):
    items = [prose(i, 12 + i) for i in range(40)] + ["two words", None, "", "!"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = {i: f"{prose(i + 100, i * 3)} {items[i].upper()}.\n{prose(i + 200, 9)}" for i in range(40)}
    texts[50] = "Two, words!"
    changed = items[39].split()
    changed[2] = "other"
    texts[51] = f"{prose(907, 30)} {' '.join(changed)} {prose(908, 30)}"
    clean = {60: None, 61: "", 62: "two words more", 63: " ".join(items[30].split()[:20]), **{
        100 + i: prose(i + 300, 50) for i in range(40)}}
    found = decontamination.contaminated(docs(list({**texts, **clean}.items())), benchmark).collect()
    want = {(i, i) for i in range(40)} | {(50, 40), (51, 39)}
    assert {(r["doc_id"], r["item_id"]) for r in found} == want
    assert all(r["similarity"] == 1 and r["start"] == 3 * r["doc_id"] for r in found if r["doc_id"] < 40)


def test_passages_at_the_least_similarity_are_found(spark, docs, prose):
    items = [prose(i, 49).split() for i in range(600)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    changed = [" ".join([*w[:24], "0", *w[25:]]) for w in items]
    found = decontamination.contaminated(docs(changed), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["similarity"]) for r in found) == [(i, i, 0.8) for i in range(600)]


@pytest.mark.parametrize("texts, items", [([], ["a b c d e f"]), (["a b c d e f"], []), ([], [])])
def test_empty_tables(spark, docs, texts, items):
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert decontamination.contaminated(docs(texts), benchmark).count() == 0
    assert fingerprints.fingerprint_documents(docs(texts)).count() == len(texts)
