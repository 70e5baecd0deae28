"""Exact top-k search by inner product, with vectors in the order of their length.

Vectors are packed into blocks by descending length. Every block of queries first
meets the longest vectors, which gives each query a score to beat. Then it meets
all blocks that are long enough to beat it (|q| |v| bounds the product). Inside a
block, the leading components after a rotation by singular vectors are multiplied
first. The lengths of what is left bound the rest of the product, and only vectors
that can still beat the score are multiplied in full.

Components are whole numbers, so scores are exact. The rotation only decides how
early a vector is ruled out.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martpulse.llm.frames import task_slots, written

#: Vectors in a block; also the number of queries that are compared at once.
BLOCK = 1024
#: Vectors that a block compares before it looks at the scores to beat again.
STEP = 256
#: Numbers of leading rotated components after which vectors are ruled out.
LEADING = (8, 24)
#: Vectors from which the rotation is computed.
LEARN_VECTORS = 2000
#: Up to this product of lengths, sums of whole products are exact in 64-bit floats.
EXACT = 2.0 ** 52
LONG = 1 << 63
#: Vectors of this length and more are never ruled out, since squares of their components overflow.
HUGE = 1e150
BLOCKS = "longest double, rows binary, ids binary, vectors binary"
HITS = "row long, query_id long, vec_id long, score long"


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """The directions in which a bounded sample of the vectors is longest."""
    sample = vectors.orderBy(F.xxhash64("row"), "row").limit(LEARN_VECTORS).select("vector").collect()
    values = np.zeros((max(1, len(sample)), width))
    for i, (vector,) in enumerate(sample):
        values[i, :len(vector)] = vector
    values /= np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1)
    return np.linalg.svd(values, full_matrices=False)[2][:LEADING[-1]].T


def _packer(width: int, scale: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns sorted vectors into blocks of whole numbers, shorter vectors filled up with zeros."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                sizes = np.array([len(v) for v in part["vector"]])
                values = np.zeros((len(sizes), width))
                values[np.arange(width) < sizes[:, None]] = part["vector"].flatten().to_numpy(zero_copy_only=False)
                values = np.floor(values * scale)
                yield pa.RecordBatch.from_pydict({
                    "longest": [float(np.linalg.norm(values, axis=1).max())], "rows": [part["row"].to_numpy().tobytes()],
                    "ids": [part["vec_id"].to_numpy().tobytes()], "vectors": [values.tobytes()]})
    return pack


class _Vectors:
    """A block's vectors with their leading rotated components and the lengths of the rest."""

    @np.errstate(over="ignore", invalid="ignore")
    def __init__(self, rows: bytes, ids: bytes, vectors: bytes, width: int, rotation: np.ndarray):
        self.rows, self.ids = np.frombuffer(rows, np.int64), np.frombuffer(ids, np.int64)
        self.values = np.frombuffer(vectors).reshape(len(self.rows), width)
        self.lengths = np.linalg.norm(self.values, axis=1)
        self.turned = self.values @ rotation
        self.rest = {n: np.where(self.lengths < HUGE, np.sqrt(np.maximum(
            self.lengths ** 2 - (self.turned[:, :n] ** 2).sum(axis=1), 0)), np.inf) for n in LEADING}


def _products(a: np.ndarray, b: np.ndarray, bound: float) -> np.ndarray:
    """Inner products of whole numbers; beyond 64-bit integers, the nearest of these."""
    if bound < EXACT:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a).dot(whole(b).T), -LONG, LONG - 1).astype(np.int64)


@np.errstate(over="ignore", invalid="ignore")
def _best(queries: _Vectors, others: _Vectors, beat: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, other, score) of up to ``k`` vectors for each query with at least the score to beat, which is raised."""
    query = other = score = np.zeros(0, np.int64)
    for start in range(0, len(others.rows), STEP):
        part = slice(start, start + STEP)
        bounds = np.nan_to_num(np.outer(queries.lengths, others.lengths[part]), nan=np.inf)
        slack = 1e-9 * bounds + 1e-6
        open_ = bounds + slack >= beat[:, None]
        for n in LEADING:
            if not open_.any():
                break
            bound = queries.turned[:, :n] @ others.turned[part, :n].T + np.outer(queries.rest[n], others.rest[n][part])
            open_ &= np.nan_to_num(bound + slack, nan=np.inf) >= beat[:, None]
        i, j = np.flatnonzero(open_.any(axis=1)), np.flatnonzero(open_.any(axis=0))
        if not len(i):
            continue
        scores = _products(queries.values[i], others.values[part][j], float(bounds.max()))
        wanted = (scores >= beat[i, None]) & (queries.rows[i, None] != others.rows[part][j])
        a, b = np.nonzero(wanted)
        query, other, score = np.append(query, i[a]), np.append(other, j[b] + start), np.append(score, scores[a, b])
        order = np.lexsort((others.ids[other], ~score, query))
        query, other, score = query[order], other[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == k - 1
        beat[query[last]] = np.maximum(beat[query[last]], score[last])
        query, other, score = query[place < k], other[place < k], score[place < k]
    return query, other, score


def most_similar(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 1.0) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the greatest inner product for every row that is a query.

    ``vectors`` has ``vec_id`` and ``embedding``; each component x counts as
    floor(scale * x). All rows but the query's own are searched, repeated rows
    included; there are fewer than ``k`` results if there are fewer other rows.
    Ties go to the smaller vec_id. Rows with a null id, a null vector or a
    component that is null or not finite take no part. Where lengths differ,
    missing components count as 0. Scores beyond 64 bits are cut to that range.
    Other columns play no part.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = (vectors.select("vec_id", vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
              .withColumn("row", F.monotonically_increasing_id())
              .where(F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))))
    width, rows, asked = usable.agg(F.max(F.size("vector")), F.count("*"), F.count_if("is_query")).first()
    width = max(1, width or 0)
    rotation = _rotation(usable, width)
    length = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    slots = task_slots(vectors)
    ordered = usable.withColumn("length", length).repartitionByRange(slots, F.desc("length"), "row")
    ordered = ordered.sortWithinPartitions(F.desc("length"))

    def packed(part: DataFrame, size: int, name: str) -> DataFrame:
        part = part.select("row", F.col("vec_id").cast("long").alias("vec_id"), "vector")
        return written(part.coalesce(max(1, min(slots, math.ceil(size / BLOCK)))).mapInArrow(_packer(width, scale), BLOCKS), name)

    blocks = packed(ordered, rows, "vector-blocks")
    queries = packed(ordered.where("is_query"), asked, "query-blocks")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row in batch.to_pylist():
                own = _Vectors(row["q_rows"], row["q_ids"], row["q_vectors"], width, rotation)
                others = _Vectors(row["rows"], row["ids"], row["vectors"], width, rotation)
                beat = np.frombuffer(row["beat"], np.int64).copy() if "beat" in row else np.full(len(own.rows), -LONG)
                yield row, own, others, beat, _best(own, others, beat, k)

    def started(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The query blocks with each query's score to beat, and the least length of a vector that beats any."""
        for row, own, _, beat, _ in compared(batches):
            need = np.where(beat > 0, beat / np.maximum(own.lengths, 1), 0).min()
            yield pa.RecordBatch.from_pydict({"need": [float(need) * (1 - 1e-9)], "beat": [beat.tobytes()]} | {
                c: [row[c]] for c in ("q_rows", "q_ids", "q_vectors")})

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, own, others, _, (query, other, score) in compared(batches):
            yield pa.RecordBatch.from_pydict({"row": own.rows[query], "query_id": own.ids[query],
                                              "vec_id": others.ids[other], "score": score})

    queries = queries.select(*[F.col(c).alias(f"q_{c}") for c in ("rows", "ids", "vectors")])
    longest = blocks.orderBy(F.desc("longest")).limit(1)
    queries = written(queries.crossJoin(F.broadcast(longest)).mapInArrow(
        started, "need double, beat binary, q_rows binary, q_ids binary, q_vectors binary"), "started-queries")
    found = queries.join(blocks, F.col("longest") >= F.col("need")).mapInArrow(hits, HITS)
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
