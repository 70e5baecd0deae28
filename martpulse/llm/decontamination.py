"""Benchmark decontamination: SimHash of item-sized windows, a multi-index over bit blocks, an exact check.

A document is compared with benchmark items in windows as long as the items.
Windows are laid where the document has a five-word shingle of some item, since
a passage without any cannot be similar. Their SimHash fingerprints are looked
up in an index with one key per block of bits: of more blocks than the radius
has bits, one must agree in full, so no item within the radius is missed. The
share of common shingles, weighted by how often they occur, then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martpulse.llm.frames import let, sent_if_small, shingle_hashes, written

SHINGLE = 5
SIMILARITY = 0.8
#: Bits in which the fingerprints of a window and an item may differ; at the least similarity about 10 do, seldom over 20.
RADIUS = 22
#: Rows of item shingles or windows that may be sent to every task, under 50 bytes each; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def _normal_words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def simhash(hashes: Column) -> Column:
    """64 bits, each the majority of that bit over the hashes, repeated ones counted as often."""
    def bit(b: Column) -> Column:
        ones = F.size(F.filter(hashes, lambda h: F.getbit(h, b) == 1))
        return F.when(2 * ones > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(
            F.lit(0).cast("long"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda acc, b: acc.bitwiseOR(bit(b)))


def _blocks(fingerprint: Column, radius: int) -> Column:
    """One key per block of bits; there is one block more than bits may differ."""
    ends = [64 * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, s).bitwiseAND(
        F.lit((1 << (e - s)) - 1)).alias("bits")) for i, (s, e) in enumerate(zip(ends, ends[1:]))])


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared over all shingles, each counted as often as it occurs."""
    def times(items: Column, x: Column) -> Column:
        return F.size(F.filter(items, lambda y: y == x))

    shared = F.aggregate(F.array_distinct(a), F.lit(0), lambda acc, x: acc + F.least(times(a, x), times(b, x)))
    return let(shared, lambda s: s / (F.size(a) + F.size(b) - s))


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """(item_id, size, hashes, fp) of the items that have words; ``size`` counts words."""
    return (benchmark.select("item_id", _normal_words(F.col("text")).alias("w")).where(F.size("w") > 0)
            .select("item_id", F.size("w").alias("size"),
                    let(F.col("w"), lambda w: shingle_hashes(w, SHINGLE)).alias("hashes"))
            .withColumn("fp", let(F.col("hashes"), simhash)))


def _windows(documents: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, start, size): where a shared shingle puts the start of an item-sized window."""
    keys = sent_if_small(items.select("size", F.posexplode("hashes").alias("at", "hash")).distinct(), BROADCAST_ROWS)
    hashes = let(_normal_words(F.col("text")), lambda w: F.when(F.size(w) > 0, shingle_hashes(w, SHINGLE)))
    return (documents.select("doc_id", F.posexplode(hashes).alias("place", "hash")).join(keys, "hash")
            .select("doc_id", (F.col("place") - F.col("at")).alias("start"), "size").distinct())


def contaminated(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY,
                 radius: int = RADIUS) -> DataFrame:
    """(doc_id, item_id, similarity, start, size): benchmark items that documents contain, best window each.

    Takes ``doc_id``, ``text`` and ``item_id``, ``text``. Case and punctuation
    don't count. Texts of fewer than five words are one shingle and match only
    as a whole; null texts and texts without words match nothing. ``start`` is
    the window's first word, from 0. Repeated rows give one result.
    """
    items = written(benchmark_items(benchmark), "benchmark")
    windows = _windows(documents, items).groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_set(F.struct("start", "size")).alias("at"))
    starts = sent_if_small(written(windows, "windows"), BROADCAST_ROWS)
    passages = (documents.select("doc_id", "text").join(starts, F.col("doc_id") == F.col("_doc"))
                .select("doc_id", "at", let(_normal_words(F.col("text")), lambda w: shingle_hashes(w, SHINGLE))
                        .alias("all"))
                .withColumn("w", F.explode(F.transform("at", lambda a: let(
                    F.greatest(a["start"], F.lit(0)), lambda first: F.struct(
                        first.alias("start"), a["size"].alias("size"), F.slice(F.col("all"), first + 1, F.greatest(
                            a["start"] + a["size"] - (SHINGLE - 1) - first, F.lit(1))).alias("hashes"))))))
                .select("doc_id", "w.*").withColumn("fp", let(F.col("hashes"), simhash)))
    index = items.select("item_id", "size", F.col("hashes").alias("item_hashes"), F.col("fp").alias("item_fp"),
                         F.explode(_blocks(F.col("fp"), radius)).alias("key"))
    near = (passages.withColumn("key", F.explode(_blocks(F.col("fp"), radius))).join(index, ["size", "key"])
            .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= radius)
            .dropDuplicates(["doc_id", "start", "item_id"])
            .withColumn("similarity", weighted_similarity(F.col("hashes"), F.col("item_hashes")))
            .where(F.col("similarity") >= similarity))
    best = F.max_by(F.struct("similarity", "start", "size"), F.struct("similarity", -F.col("start"))).alias("b")
    return near.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "b.*")
