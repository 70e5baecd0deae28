"""Substring dedup: passages of at least 50 words that an earlier document has are cut out.

Every document keeps the smallest phrase hash of each window, so two documents
that share a window share a phrase. Phrases found in different texts are
confirmed as recurring and compiled into Aho-Corasick automata, one for each
batch of documents that hold them; streaming the documents through their
automaton locates every occurrence. Only windows around these places are hashed
and compared, exactly, over all documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martpulse.llm.frames import written

WINDOW = 50
PHRASE = 10
#: Documents whose phrases share one automaton.
SHARD = 200
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class RunHashes:
    """64-bit hashes of all runs of a fixed length in a sequence of word hashes, from running sums."""

    def __init__(self, base: int):
        self._base, self._inverse = base, pow(base, -1, 1 << 64)
        self._powers = self._down = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if n > len(self._powers):
            self._powers, self._down = (np.full(1 << n.bit_length(), b, np.uint64) for b in (self._base, self._inverse))
            for steps in (self._powers, self._down):
                steps[0] = 1
                np.cumprod(steps, out=steps)

    def __call__(self, items: np.ndarray, length: int) -> np.ndarray:
        if len(items) < length:
            return np.empty(0, np.uint64)
        self._grow(len(items) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(items * self._powers[:len(items)])])
        h = (sums[length:] - sums[:-length]) * self._down[:len(items) - length + 1]
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return h ^ (h >> np.uint64(29))


_runs = [RunHashes(b) for b in BASES]


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def _word_hashes(words: list[bytes]) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def _smallest(values: np.ndarray, length: int) -> np.ndarray:
    """The distinct smallest values of all runs of ``length``."""
    done = 1
    while done < length:
        step = min(done, length - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return np.unique(values)


def _versions(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")


def phrases(documents: DataFrame, window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """(doc_id, version, text_id, phrases): the phrase hashes that stand for a document's windows.

    ``version`` tells texts apart that share a doc_id.
    """
    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in found:
            ids, hashes = [], []
            for text in b.column(2):
                words = _words(text.as_py())
                ids.append(hashlib.md5(b" ".join(words)).digest())
                hashes.append(_smallest(_runs[0](_word_hashes(words), phrase), window - phrase + 1).view(np.int64)
                              if len(words) >= window else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array(ids, pa.binary()), pa.array(hashes, pa.list_(pa.int64()))],
                ["doc_id", "version", "text_id", "phrases"])

    return _versions(documents).mapInArrow(
        batches, "doc_id long, version long, text_id binary, phrases array<long>")


def _locate(texts: list[list[bytes]], wanted: list[np.ndarray], phrase: int) -> Iterator[np.ndarray]:
    """For each text, the first words of all places where a wanted phrase of any of the texts stands."""
    import ahocorasick

    hashes = [_word_hashes(w) for w in texts]
    automaton = ahocorasick.Automaton()
    for words, h, own in zip(texts, hashes, wanted):
        runs = _runs[0](h, phrase).view(np.int64)
        for at in np.flatnonzero(np.isin(runs, own)).tolist():
            automaton.add_word(f" {b' '.join(words[at:at + phrase]).decode()} ", phrase)
    if not len(automaton):
        yield from (np.empty(0, np.int64) for _ in texts)
        return
    automaton.make_automaton()
    for words in texts:
        line = f" {b' '.join(words).decode()} "
        ends = np.fromiter((end for end, _ in automaton.iter(line)), np.int64)
        spaces = np.flatnonzero(np.frombuffer(line.encode("utf-32-le"), "<u4") == 32)
        yield np.unique(np.searchsorted(spaces, ends) - phrase)


def windows(documents: DataFrame, window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """(doc_id, version, start, h1, h2) of every window around a recurring phrase; documents come with their ``phrases``."""
    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (part for whole in found for part in (whole.slice(i, SHARD) for i in range(0, len(whole), SHARD))):
            texts = [_words(t.as_py()) for t in b.column(2)]
            wanted = [np.array(p.as_py(), np.int64) for p in b.column(3)]
            keys = zip(b.column(0).to_pylist(), b.column(1).to_pylist())
            for (doc_id, version), words, places in zip(keys, texts, _locate(texts, wanted, phrase)):
                edges = np.zeros(len(words) + 2, np.int64)
                np.add.at(edges, np.maximum(places - (window - phrase), 0), 1)
                np.add.at(edges, places + 1, -1)
                starts = np.flatnonzero(np.cumsum(edges)[:max(0, len(words) - window + 1)] > 0)
                h = _word_hashes(words)
                h1, h2 = (run(items, window)[starts] for run, items in zip(_runs, (h, h ^ (h >> np.uint64(32)))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(starts), doc_id)), pa.array(np.full(len(starts), version)),
                     pa.array(starts, pa.int32()), pa.array(h1.view(np.int64)),
                     pa.array((h2 >> np.uint64(32)).astype(np.uint32).view(np.int32))],
                    ["doc_id", "version", "start", "h1", "h2"])

    return documents.select("doc_id", "version", "text", "phrases").mapInArrow(
        batches, "doc_id long, version long, start int, h1 long, h2 int")


def repeated_windows(documents: DataFrame, found: DataFrame) -> DataFrame:
    """(doc_id, version, starts): windows whose words also start in a document with a smaller id; ``found``: see phrases."""
    first = found.groupBy("text_id").agg(F.min("doc_id").alias("doc_id"))
    rows = found.select("doc_id", "version", "text_id", F.explode("phrases").alias("phrase"))
    recurring = (rows.groupBy("phrase").agg(F.min("text_id").alias("a"), F.max("text_id").alias("b"))
                 .where("a != b").select("phrase"))
    held = (rows.join(first, ["doc_id", "text_id"]).join(recurring, "phrase")
            .groupBy("doc_id", "version").agg(F.collect_set("phrase").alias("phrases")))
    places = written(windows(_versions(documents).join(held, ["doc_id", "version"])), "text-windows")
    earliest = written(places.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                       .where("first < last").drop("last"), "earliest")  # a join of two written sides can split hot keys
    return (places.join(earliest, ["h1", "h2"]).where(F.col("doc_id") > F.col("first"))
            .groupBy("doc_id", "version").agg(F.collect_set("start").alias("starts")))


def cut_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): every document's words that no earlier document has in a window.

    Takes ``doc_id`` and ``text``; words stand between ASCII white space, and a
    null text has none. ``kept`` has the words left, joined by one space. Windows
    are judged on the input. Documents that share a doc_id don't count as earlier
    than each other.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    found = written(phrases(texts, window), "phrases")
    first = found.groupBy("text_id").agg(F.min("doc_id").alias("first"))
    copies = (found.join(first, "text_id").where(F.col("doc_id") > F.col("first")).select("doc_id", "version").distinct()
              .withColumn("starts", F.array(F.lit(-1))))
    cuts = written(repeated_windows(texts, found).unionByName(copies), "cuts").groupBy("doc_id", "version").agg(
        F.flatten(F.collect_list("starts")).alias("starts"))

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (part for whole in found for part in (whole.slice(i, SHARD) for i in range(0, len(whole), SHARD))):
            counts, removed, kept = [], [], []
            for text, starts in zip(b.column(1), b.column(2)):
                words = _words(text.as_py())
                gone = _covered(len(words), np.array(starts.as_py() or [], np.int64), window)
                counts.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if gone.any()
                            else b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return _versions(texts).join(cuts, ["doc_id", "version"], "left").select("doc_id", "text", "starts").mapInArrow(
        batches, "doc_id long, n_words long, n_removed long, kept string")


def _covered(n: int, starts: np.ndarray, window: int) -> np.ndarray:
    """Which of ``n`` words lie in a window from one of ``starts``; -1 stands for all windows."""
    if n < window or not len(starts):
        return np.zeros(n, bool)
    if (starts < 0).any():
        return np.ones(n, bool)
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return np.cumsum(edges)[:n] > 0
