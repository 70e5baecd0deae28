"""Packing and token files against the tokenizer itself, and the parts they are made of."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from martpulse.llm import packing, token_files, tokens
from martpulse.llm.tokens import ChunkEncoder

STRANGE = ["a  b\t c\x1cd \x85 e\xa0f", " lead", "trail  \n\n", "\n\n x'll don't  ́e é", "ΑΣ ΣΑΣ",
           "12 3456 !!?? ..a b", "x<|endoftext|>y <|endoftext|> z", "a\x01b c", "\x01", "end ", "end\n", "é ́x"]


def whole(path, text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_give_the_ids_of_whole_texts(tokenizer, prose, odd_texts, name):
    encoder = ChunkEncoder(tokenizer(name))
    for text in STRANGE + odd_texts + [f"{prose(i)}.\nThen, {prose(i + 1)}!" for i in range(20)]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole(tokenizer(name), text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_full_memory_keeps_chunks_in_use(tokenizer, monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED", 40)
    encoder, often = ChunkEncoder(tokenizer(name)), "Often, these words\nrecur."
    for i in range(5):
        rare = " ".join(f"{'abcde'[i]}{c}{end}" for c in "fghijklmnopqr" for end in ("", ",", "!?"))
        assert np.frombuffer(encoder.encode(rare), "<u4").tolist() == whole(tokenizer(name), rare)
        if i:
            monkeypatch.setattr(encoder, "_all", None)
        assert np.frombuffer(encoder.encode(often), "<u4").tolist() == whole(tokenizer(name), often)
        monkeypatch.setattr(encoder, "_all", ChunkEncoder._all.__get__(encoder))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_columns_are_cut_into_groups(tokenizer, monkeypatch, prose, odd_texts, name):
    for size, value in {"GROUP_BYTES": 900, "RUN_BYTES": 300, "REMEMBERED": 50, "JOINED": 5, "CALL": 3}.items():
        monkeypatch.setattr(tokens, size, value)
    texts = STRANGE + odd_texts + [f"{prose(i, 30 + i)}...\n{i}, don't!" for i in range(30)] + [None]
    found = ChunkEncoder(tokenizer(name)).encode_all(pa.array(texts)[3:])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [whole(tokenizer(name), t) for t in texts[3:]]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokenizer_gets_each_word_once_and_nothing_else(tokenizer, monkeypatch, prose, name):
    encoder, sent = ChunkEncoder(tokenizer(name)), []
    monkeypatch.setattr(encoder, "_all", lambda texts: sent.extend(texts) or ChunkEncoder._all(encoder, texts))
    texts = [f"then {prose(i)}" for i in range(12)]
    for text in texts:
        encoder.encode(text)
    assert sorted("".join(sent).split()) == sorted({w for t in texts for w in t.split()})


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_pieces_fill_sequences_without_gaps(docs, tokenizer, prose, odd_texts):
    path, capacity = tokenizer("byte_bpe_50k.json"), 64
    texts = odd_texts + [prose(i, i) for i in range(80)]
    rows = packing.pack(docs(texts), path, capacity).collect()
    ids = {i: whole(path, t) + [2] for i, t in enumerate(texts)}
    sequences = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        own = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert (len(own), checksum(own)) == (r["length"], r["ids_crc32"])
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sum(r["length"] for r in rows) == sum(map(len, ids.values()))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [0, *accumulate(n for _, n in places)][:-1]
        assert sum(n for _, n in places) <= capacity
    assert len(sequences) <= -(-sum(map(len, ids.values())) // capacity) + 1
    assert packing.pack(docs([]), path).count() == 0


class BatchCounter:
    """Gives every text as many ids as texts came with it."""

    def encode_all(self, texts):
        return (bytes(4 * len(texts)) for _ in texts)


def test_workers_get_long_texts_in_small_batches(spark, docs, monkeypatch, tmp_path):
    for module in (packing, token_files):
        monkeypatch.setattr(module, "encoder", lambda path: BatchCounter())
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before, long = spark.conf.get(key), docs(["word " * 100_000] * 24).coalesce(1)
    assert all(r["length"] - 1 <= 8 for r in packing.pack(long, "").collect())
    token_files.write_token_files(long, "", str(tmp_path / "shards"))
    found = token_files.read_token_files(spark.read.parquet(str(tmp_path / "shards"))).collect()
    assert len(found) == 24 and all(r["n_tokens"] - 1 <= 8 for r in found)
    assert spark.conf.get(key) == before


def test_fullest_combination_is_the_best_one():
    rng = random.Random(3)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 4) for _ in range(rng.randint(1, 6))}
        chosen = packing.fullest(counts, 40)
        assert all(n <= counts[x] for x, n in chosen.items()) and chosen[max(counts)]
        sums = {max(counts)}
        for length, n in counts.items():
            for _ in range(n - (length == max(counts))):
                sums |= {s + length for s in sums if s + length <= 40}
        assert sum(x * n for x, n in chosen.items()) == max(sums)


def test_token_files_round_trip(spark, docs, tokenizer, prose, odd_texts, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_BYTES", 2000)
    path = tokenizer("word_bpe_49k.json")
    texts = [(7 * i - 20, t) for i, t in enumerate(odd_texts + [prose(i, 3 * i) for i in range(60)])]
    token_files.write_token_files(docs(texts), path, str(tmp_path / "shards"))
    shards = spark.read.parquet(str(tmp_path / "shards"))
    rows = token_files.read_token_files(shards).collect()
    for doc_id, text in texts[::17]:
        assert token_files.document_ids(shards, doc_id).tolist() == whole(path, text) + [2]
        assert shards.where(f"first_key <= {doc_id} AND last_key >= {doc_id}").count() == 1
    assert token_files.document_ids(shards, 0) is None
    want, start = {}, 0
    for doc_id, text in texts:
        ids = whole(path, text) + [2]
        want[doc_id] = start, len(ids), checksum(ids)
        start += len(ids)
    assert {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in rows} == want


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(2).integers(-1 << 62, 1 << 62, 20_000))
    index = token_files.PerfectHash.unpacked(token_files.PerfectHash.build(keys).packed())
    assert sorted(index.slots(keys).tolist()) == list(range(len(keys)))
    shard = token_files.Shard(token_files.make_shard(0, 0, {int(k): b"\1\0\0\0" for k in keys}))
    strangers = keys + 1
    assert (shard.places(strangers[~np.isin(strangers, keys)]) == -1).all()
