"""Token files: shards of raw ids in document order, with a minimal perfect hash from a document to its place.

A shard is one row of a Parquet table, so any store that Spark writes will do
and a lost task is simply written again. It holds the ids of a run of documents
one after another and an index of them. The index hashes n keys to n slots
without gaps; a slot has the key's fingerprint, which tells strangers apart, and
the place of its ids. A look-up takes a few steps, however many documents there are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martpulse.llm.frames import block_of, block_starts, task_slots
from martpulse.llm.tokens import encoder
from martpulse.session import small_batches

END_ID = 2
#: Payload of a shard; a longer document has a shard of its own.
SHARD_BYTES = 4 << 20
SHARDS_PER_FILE = 16
#: Bits per key in each level of the hash.
SPARE = 2

SHARD_SCHEMA = pa.schema([
    ("block", pa.int32()), ("part", pa.int32()), ("first_key", pa.int64()), ("last_key", pa.int64()),
    ("n_tokens", pa.int64()), ("width", pa.int32()),
    ("levels", pa.list_(pa.binary())), ("keys", pa.binary()), ("fingerprints", pa.binary()),
    ("starts", pa.binary()), ("payload", pa.binary())])


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class PerfectHash:
    """Levels of bits: a key belongs to the first level where it met no other, and its slot is that bit's rank.

    A level is its number of bits, the bits in 64-bit words, and the number of bits set
    before each word, so that a rank takes one step.
    """

    levels: list[tuple[int, np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build for distinct keys."""
        levels, before = [], 0
        while len(keys):
            size = SPARE * len(keys)
            places = _mixed(keys, len(levels)) % np.uint64(size)
            taken = np.bincount(places.astype(np.int64), minlength=size)
            bits = np.zeros(-(-size // 64) * 64, bool)
            bits[:size] = taken == 1
            words = np.packbits(bits, bitorder="little").view("<u8")
            counts = np.cumsum(np.bitwise_count(words), dtype=np.int64)
            levels.append((size, words, np.concatenate([[0], counts[:-1]]) + before))
            before += int(counts[-1])
            keys = keys[taken[places] != 1]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key, from 0; a key that was not built in may get any slot or -1."""
        found, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for i, (size, words, ranks) in enumerate(self.levels):
            places = _mixed(keys[open_], i) % np.uint64(size)
            at, bit = (places >> np.uint64(6)).astype(np.int64), np.uint64(1) << (places & np.uint64(63))
            word = words[at]
            hit = (word & bit) > 0
            found[open_[hit]] = (ranks[at] + np.bitwise_count(word & (bit - np.uint64(1))))[hit]
            open_ = open_[~hit]
        return found

    def packed(self) -> list[bytes]:
        return [size.to_bytes(8, "little") + words.tobytes() + ranks.astype("<i8").tobytes() for size, words, ranks in self.levels]

    @classmethod
    def unpacked(cls, levels: list[bytes]) -> PerfectHash:
        def level(data: bytes) -> tuple[int, np.ndarray, np.ndarray]:
            half = (len(data) - 8) // 16
            return (int.from_bytes(data[:8], "little"), np.frombuffer(data, "<u8", half, 8),
                    np.frombuffer(data, "<i8", half, 8 + 8 * half))

        return cls([level(data) for data in levels])


def make_shard(block: int, part: int, records: dict[int, bytes]) -> dict:
    """A shard of records, each the little-endian 32-bit ids of one document, in the order given."""
    keys, ids = np.fromiter(records, np.int64, len(records)), np.frombuffer(b"".join(records.values()), "<u4")
    ends = np.cumsum([len(r) // 4 for r in records.values()])
    index = PerfectHash.build(keys)
    order = np.argsort(index.slots(keys))
    width = 2 if ids.max() < 1 << 16 else 4
    places = np.stack([np.concatenate([[0], ends[:-1]]), ends], axis=1)[order]
    return {"block": block, "part": part, "first_key": int(keys.min()), "last_key": int(keys.max()),
            "n_tokens": len(ids), "width": width, "levels": index.packed(),
            "keys": keys.astype("<i8").tobytes(), "starts": places.astype("<i8").tobytes(),
            "fingerprints": _mixed(keys[order], -2).astype("<u4").tobytes(), "payload": ids.astype(f"<u{width}").tobytes()}


class Shard:
    """Reads documents of a shard by their key."""

    def __init__(self, row: dict):
        self.keys = np.frombuffer(row["keys"], "<i8")
        self._index = PerfectHash.unpacked(row["levels"])
        self._fingerprints = np.frombuffer(row["fingerprints"], "<u4")
        self._places = np.frombuffer(row["starts"], "<i8").reshape(-1, 2)
        self._ids = np.frombuffer(row["payload"], f"<u{row['width']}")

    def places(self, keys: np.ndarray) -> np.ndarray:
        """(start, end) of every key's ids in the shard; (-1, -1) for a key it doesn't have."""
        slots = self._index.slots(keys)
        known = (slots >= 0) & (self._fingerprints[slots] == _mixed(keys, -2).astype("<u4"))
        return np.where(known[:, None], self._places[slots], -1)

    def ids(self, start: int, end: int) -> np.ndarray:
        return self._ids[start:end].astype("<u4")


def write_token_files(documents: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode every whole text, add ``end_id``, and write shards in ascending order of doc_id to a new folder.

    A null or empty text is its end id alone. Rows that repeat a doc_id form one
    record, their texts in order. Other columns are ignored.
    """
    starts = block_starts(documents, "doc_id", 4 * task_slots(documents)) or [0]
    dealt = (documents.select(block_of(F.col("doc_id"), starts).alias("block"), F.col("doc_id").cast("long"), "text")
             .repartition("block").sortWithinPartitions("block", "doc_id", "text"))
    end = np.array([end_id], "<u4").tobytes()

    def shards(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = encoder(tokenizer).encode_all
        block, part, size, records = None, 0, 0, {}
        for b in found:
            for own, key, ids in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), encode_all(b.column(2))):
                if records and (own != block or size >= SHARD_BYTES * 2 and key not in records):
                    yield pa.RecordBatch.from_pylist([make_shard(block, part, records)], SHARD_SCHEMA)
                    part, size, records = part + 1, 0, {}
                ids += end
                block, size, records[key] = own, size + len(ids), records.get(key, b"") + ids
        if records:
            yield pa.RecordBatch.from_pylist([make_shard(block, part, records)], SHARD_SCHEMA)

    rows = dealt.mapInArrow(shards, "block int, part int, first_key long, last_key long, n_tokens long, width int, "
                                    "levels array<binary>, keys binary, "
                                    "fingerprints binary, starts binary, payload binary")
    with small_batches(documents.sparkSession):
        rows.write.option("maxRecordsPerFile", SHARDS_PER_FILE).option("compression", "zstd").parquet(path)


def document_ids(shards: DataFrame, doc_id: int) -> np.ndarray | None:
    """The ids of one document, or None if the files don't have it.

    Only the shard whose range of keys holds it is read, and its index leads to the ids.
    """
    own = shards.where((F.col("first_key") <= doc_id) & (F.col("last_key") >= doc_id)).toLocalIterator()
    for row in own:
        shard = Shard(row.asDict())
        (start, end), = shard.places(np.array([doc_id], np.int64)).tolist()
        if start >= 0:
            return shard.ids(start, end)
    return None


def read_token_files(shards: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in token files, each looked up by its key.

    ``start`` counts the ids of all documents before it.
    """
    def look_up(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in found:
            for i in range(len(b)):
                row = b.slice(i, 1).to_pylist()[0]
                shard = Shard(row)
                places = shard.places(shard.keys)
                sums = [zlib.crc32(shard.ids(s, e).tobytes()) for s, e in places.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sums), row[c], np.int32)) for c in ("block", "part")]
                    + [pa.array(x) for x in (shard.keys, places[:, 0], places[:, 1] - places[:, 0])]
                    + [pa.array(sums, pa.int64())], ["block", "part", "doc_id", "place", "n_tokens", "ids_crc32"])

    before = (Window.unboundedPreceding, -1)
    blocks = shards.groupBy("block").agg(F.sum("n_tokens").alias("n")).select(
        "block", F.coalesce(F.sum("n").over(Window.orderBy("block").rowsBetween(*before)), F.lit(0)).alias("base"))
    parts = shards.select("block", "part", F.coalesce(F.sum("n_tokens").over(
        Window.partitionBy("block").orderBy("part").rowsBetween(*before)), F.lit(0)).alias("in_block"))
    rows = shards.mapInArrow(
        look_up, "block int, part int, doc_id long, place long, n_tokens long, ids_crc32 long")
    return (rows.join(parts.join(blocks, "block"), ["block", "part"])
            .select("doc_id", (F.col("base") + F.col("in_block") + F.col("place")).alias("start"), "n_tokens",
                    "ids_crc32"))
