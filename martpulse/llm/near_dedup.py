"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of its shingles. Fingerprints that differ in few bits are linked. To find
them, each bit gets a short code; a table keeps the bits whose code is
orthogonal to the table's own. Any few differing bits leave at least one table
without all of them, so every linked pair meets in some table: none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martpulse.llm.components import components
from martpulse.llm.frames import written

SHINGLE = 3
MAX_BITS = 3
SEED = 42
#: Fingerprints of one bucket compared in one go; larger buckets are cut into parts that meet two by two.
PART = 1024


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text's word shingles: ASCII letters in lower case, repeats counted, zero without words."""
    from xxhash import xxh64_intdigest

    joined = b" ".join((text or "").encode().lower().split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(spaces + 1).tolist()], [*spaces.tolist(), len(joined)]
    counts, total = np.zeros(64, np.int64), max(1, len(starts) - shingle + 1)
    ends = ends[shingle - 1:] or [len(joined)]
    for i in range(0, total, 65_536):
        hashes = np.array([xxh64_intdigest(joined[s:e], SEED)
                           for s, e in zip(starts[i:min(total, i + 65_536)], ends[i:i + 65_536])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > total, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, fp) of every document, the fingerprint as a signed 64-bit number."""
    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in found:
            fps = [fingerprint(t.as_py(), shingle) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps, pa.int64())], ["doc_id", "fp"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, "doc_id long, fp long")


def covering_masks(max_bits: int = MAX_BITS) -> list[int]:
    """Masks of 64 bits such that any ``max_bits`` bits are all left out by at least one mask."""
    width = max_bits + 1
    codes = np.random.default_rng(SEED).permutation([1 + i % ((1 << width) - 1) for i in range(64)])
    masks = [sum(1 << i for i, c in enumerate(codes) if (int(c) & v).bit_count() % 2) for v in range(1, 1 << width)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _links_within(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of a bucket which chains of close ones connect."""
    links, rest = [], np.unique(fps)
    while len(rest) > 1:
        root, queue, rest = rest[0], [rest[0]], rest[1:]
        while queue and len(rest):
            near = np.bitwise_count((rest ^ queue.pop()).view(np.uint64)) <= max_bits
            if near.any():
                queue.extend(rest[near])
                links.extend((int(root), int(x)) for x in rest[near])
                rest = rest[~near]
    return links


def links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``u``-``v`` between distinct fingerprints ``fp`` that give the components of all close pairs.

    A bucket of any size is compared whole: beyond ``PART`` fingerprints it is
    split by hash, and every two parts meet in a group of their own. A group
    returns fewer links than it has members.
    """
    rows = fps.select("fp", F.explode(F.array(*[
        F.struct(F.lit(i).alias("table"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
        for i, m in enumerate(covering_masks(max_bits))])).alias("b")).select("fp", "b.table", "b.key")
    crowds = rows.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / PART).cast("int")
    meets = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("part")))
    groups = (rows.join(crowds, ["table", "key"]).withColumn("parts", parts)
              .withColumn("part", F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int"))
              .withColumn("other", F.explode(meets))
              .groupBy("table", "key", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))
              .agg(F.collect_list("fp").alias("fps")))

    @F.pandas_udf("array<struct<u:long,v:long>>")
    def close(groups: pd.Series) -> pd.Series:
        return groups.map(lambda g: _links_within(np.asarray(g, np.int64), max_bits))

    return groups.select(F.explode(close("fps")).alias("l")).select("l.u", "l.v").distinct()


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) of every document; the component is its smallest doc_id.

    Takes ``doc_id`` and ``text`` and ignores other columns. Null, empty and
    blank texts have fingerprint zero and are linked like any other. A repeated
    row stays a repeated row of the same component.
    """
    found = written(fingerprints(documents, shingle), "simhash")
    distinct = found.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = components(links(distinct.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    grouped = distinct.join(roots, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = grouped.join(smallest, "root").select("fp", "component_id")
    return found.join(classes, "fp").select("doc_id", "fp", "component_id")
