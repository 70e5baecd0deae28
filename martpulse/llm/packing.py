"""Packing token sequences by minimum bin slack.

Bins are filled one after the other. For each, a subset-sum search over the
lengths still available finds the fullest combination that holds the longest
one; sums are bits of one number, so adding a length is a shift. Only the number
of pieces of each length matters for that, so the search runs on a table of at
most one row per length, and a combination is used as often as its lengths last.
Pieces then find their places by their rank among those of equal length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martpulse.llm.frames import written
from martpulse.llm.tokens import encoder
from martpulse.session import small_batches

CAPACITY = 1024
END_ID = 2


def fullest(counts: dict[int, int], capacity: int) -> Counter:
    """The combination of available lengths with the largest sum up to ``capacity`` that holds the longest."""
    longest = max(counts)
    room, mask = capacity - longest, (1 << capacity - longest + 1) - 1
    sums, steps = 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, copies = min(counts[length] - (length == longest), room // length), 1
        while left > 0 and not sums >> room:
            take = min(copies, left)
            steps.append((length, take, sums))
            sums |= sums << length * take & mask
            left, copies = left - take, 2 * copies
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, Counter({longest: 1})
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return chosen


@dataclass
class Places:
    """For each length, runs of ranks and where their pieces go."""

    runs: dict[int, np.ndarray]

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bin and the offset of pieces given by length and rank, counted from 0."""
        bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for length in np.unique(lengths):
            own = lengths == length
            runs, rank = self.runs[int(length)], ranks[own]
            first, bin_, copies, offset = runs[np.searchsorted(runs[:, 0], rank, "right") - 1].T
            bins[own] = bin_ + (rank - first) // copies
            offsets[own] = offset + (rank - first) % copies * length
        return bins, offsets


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> Places:
    """Pack ``counts`` pieces of each length into as few bins as the rule finds."""
    left, used, bins = {k: v for k, v in counts.items() if v}, Counter(), 0
    runs: dict[int, list] = {k: [] for k in left}
    while left:
        chosen = fullest(left, capacity)
        times, offset = min(left[x] // c for x, c in chosen.items()), 0
        for length, copies in sorted(chosen.items(), reverse=True):
            runs[length].append((used[length], bins, copies, offset))
            used[length] += times * copies
            offset += length * copies
            left[length] -= times * copies
            if not left[length]:
                del left[length]
        bins += times
    return Places({k: np.array(v, np.int64) for k, v in runs.items()})


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be shorter than the capacity."""
    head = n % capacity
    return [(0, head)] * bool(head) + [(s, capacity) for s in range(head, n, capacity)]


def pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token pieces of every whole text with ``end_id`` after it: doc_id, piece, start, length, ids_crc32."""
    end = np.array([end_id], "<u4").tobytes()

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = encoder(tokenizer).encode_all
        for b in found:
            rows = []
            for doc_id, ids in zip(b.column(0).to_pylist(), encode_all(b.column(1))):
                ids += end
                rows += [(doc_id, i, s, n, zlib.crc32(ids[4 * s:4 * (s + n)]))
                         for i, (s, n) in enumerate(cut(len(ids) // 4, capacity))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                ["doc_id", "piece", "start", "length", "ids_crc32"]) if rows else pa.RecordBatch.from_pylist(
                    [], pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                                   ("length", pa.int64()), ("ids_crc32", pa.int64())]))

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        batches, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens; one row per piece.

    Takes ``doc_id`` and ``text`` and ignores other columns. A null or empty text
    is its end token alone. Adds ``sequence_id`` and ``offset``; the pieces of a
    sequence follow each other without gaps. Repeated rows are packed as often as
    they occur.
    """
    found = pieces(documents, tokenizer, capacity, end_id).withColumn("part", F.spark_partition_id())
    with small_batches(documents.sparkSession):
        rows = written(found, "pieces")
    sizes = written(rows.groupBy("length", "part").count(), "piece-lengths")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.withColumn("first", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    places = plan({r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()},
                  capacity)
    shared = documents.sparkSession.sparkContext.broadcast(places)

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("sequence_id", "offset"), shared.value.find(
            lengths.to_numpy(), ranks.to_numpy()))))

    order = Window.partitionBy("part", "length").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (rows.withColumn("rank", F.row_number().over(order) - 1).join(firsts, ["part", "length"])
              .withColumn("place", place("length", F.col("rank") + F.col("first"))))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "place.*")
