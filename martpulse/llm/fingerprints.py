"""Document fingerprints: one-permutation MinHash with optimal densification, packed to low-order bits.

Every five-word shingle is hashed once. The hash's top bits choose one of 128
bins, and each bin keeps its smallest hash. An empty bin borrows from a
non-empty one that a hash of both bins chooses, the same for every document.
Only eight low-order bits of each bin are stored; two unrelated bins agree by
chance once in 256, which the likeness takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martpulse.llm.frames import block_of, block_starts, let, shingle_hashes, task_slots, words

BINS = 128
BITS = 8


def _bin(h: Column) -> Column:
    return F.shiftrightunsigned(h, 64 - (BINS.bit_length() - 1)).cast("int")


def _smallest_per_bin(hashes: Column) -> Column:
    return let(F.sort_array(hashes), lambda s: F.filter(
        s, lambda h, i: ~_bin(h).eqNullSafe(_bin(F.get(s, i - 1)))))


def _donor(j: Column, filled: Column) -> Column:
    """The place in ``filled`` of the bin whose hash with bin ``j`` is smallest."""
    ranks = F.transform(filled, lambda b, at: F.shiftleft(F.shiftright(F.xxhash64(j, b), 8), 8) + at)
    return F.pmod(F.array_min(ranks), F.lit(256)).cast("int")


def bin_codes(text: Column) -> Column:
    """The fingerprint of a text as 128 signed bytes; equal texts have equal codes.

    A text of one to four words is one shingle, and a text without words has a
    fingerprint of its own that all such texts share.
    """
    def fill(smallest: Column) -> Column:
        return let(F.transform(smallest, _bin), lambda filled: F.transform(
            F.sequence(F.lit(0), F.lit(BINS - 1)), lambda j: let(
                F.array_position(filled, j).cast("int"), lambda at: F.get(
                    smallest, F.when(at > 0, at - 1).otherwise(_donor(j, filled))))))

    minima = let(_smallest_per_bin(let(words(text), shingle_hashes)), fill)
    return F.transform(minima, lambda h: (h.bitwiseAND(F.lit((1 << BITS) - 1)) - (1 << BITS - 1)).cast("tinyint"))


def packed(codes: Column) -> Column:
    """A fingerprint as text, two hexadecimal digits per bin."""
    return F.array_join(F.transform(codes, lambda c: F.lpad(F.hex(c.cast("int") + (1 << BITS - 1)), 2, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common shingles, 0 to 1, corrected for bins that agree by chance."""
    same = F.size(F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda x: x))
    chance = 1 / (1 << BITS)
    return F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))


def with_next(documents: DataFrame, columns: list[str], id_col: str = "doc_id") -> DataFrame:
    """Add ``next_<column>``: its value in the document with the next higher id; the last is followed by the first.

    Ids are cut into blocks of equal size. The first document of a block is also
    the one after the last of the block before, so it goes to both, and no block
    needs another.
    """
    starts = block_starts(documents, id_col, 4 * task_slots(documents)) or [0]
    block, own = block_of(F.col(id_col), starts), F.struct("_block", F.lit(False).alias("guest"))
    guest = F.struct(F.pmod(F.col("_block") - 1, F.lit(len(starts))).alias("_block"), F.lit(True).alias("guest"))
    first = F.col(id_col).isin(starts) if len(starts) < 50 else F.get(
        F.array(*[F.lit(s).cast("long") for s in starts]), F.col("_block")) == F.col(id_col)
    dealt = (documents.withColumn("_block", block)
             .withColumn("_to", F.explode(F.when(first, F.array(own, guest)).otherwise(F.array(own)))))
    order = Window.partitionBy("_to._block").orderBy("_to.guest", id_col, *columns)
    return (dealt.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .where(~F.col("_to.guest")).drop("_block", "_to"))


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprint each text and its edited text, whose last quarter comes from the next document.

    Takes ``doc_id`` and ``text``; a null text counts as empty, and other columns
    are ignored. Rows that repeat a doc_id are documents of their own, in the
    order of their texts.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = with_next(texts.withColumn("codes", bin_codes(F.col("text"))), ["text", "codes"])
    n, quarter = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next_text", F.lit(1), quarter))
    return (texts.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "codes", "next_codes")
            .withColumn("both", let(bin_codes(F.col("edited")), lambda e: F.struct(
                packed(e).alias("edited"), likeness(F.col("codes"), e).alias("near"))))
            .select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                    packed(F.col("codes")).alias("fingerprint"), F.col("both.edited").alias("edited_fingerprint"),
                    F.col("both.near").alias("near_edited"),
                    likeness(F.col("codes"), F.col("next_codes")).alias("near_next")))
