"""The trie of conversation beginnings, built by halving depths.

Turn sequences are cut at half their depth. The cut prefixes get names, and so the
trie above the cut and the forests below it are problems of half the depth that
don't wait for each other. All problems of one size are solved by the same Spark
job, so a trie of depth d takes about log2(d) of them. Totals of the subtrees go
the other way: once the small tries have theirs, those below a cut are grafted onto
their ancestors above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martpulse.llm.frames import words, written

#: Conversation ids that end at one node are joined in runs of so many consecutive numbers.
RUN = 10_000
NODE = ["conv_id", "depth"]
ENDS = "conv_id long, depth long, ends_sha256 string"


def _name(*parts: Column) -> Column:
    """A name that only equal parts have: 32 bytes of SHA-256. The parts are names themselves."""
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, name, words): the turns from 1 in their order, with a name for role and text."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy("turn", role, text)
    both = F.concat(F.unhex(F.sha2(role.cast("binary"), 256)), F.unhex(F.sha2(text.cast("binary"), 256)))
    return conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.row_number().over(order).cast("long").alias("depth"),
        _name(both).alias("name"), F.size(words(text)).cast("long").alias("words"))


def _prefixes(turns: DataFrame, conversations: DataFrame, levels: int) -> DataFrame:
    """(conv_id, depth, name) of every beginning of every conversation; equal beginnings have equal names."""
    runs = [turns.select("conv_id", (F.col("depth") - 1).alias("run"), "name")]
    for _ in range(levels - 1):
        halves = runs[-1].groupBy("conv_id", F.floor(F.col("run") / 2).alias("run")).agg(
            F.count("*").alias("halves"), _name(F.min_by("name", "run"), F.max_by("name", "run")).alias("name"))
        runs.append(halves.where("halves = 2").drop("halves"))
    found = conversations.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(b"").alias("name"))
    for level in reversed(range(levels)):
        size = 1 << level
        run = runs[level].select("conv_id", (F.col("run") * size).alias("depth"), F.col("name").alias("next"))
        # A beginning that ends at the cut starts a tree of the forest below.
        below = F.struct((F.col("depth") + size).alias("depth"), _name(F.col("name"), F.col("next")).alias("name"))
        both = F.array(F.struct("depth", "name"), F.when(F.col("next").isNotNull(), below))
        found = (found.join(run, NODE, "left").select("conv_id", F.explode(both).alias("p"))
                 .where("p IS NOT NULL").select("conv_id", "p.depth", "p.name"))
    return found


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each node's ids, from runs of ids in ascending order."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for conv_id, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids"))):
            if node == (conv_id, depth):
                digest.update(b",")
            else:
                done += [(*node, digest.hexdigest())] if node else []
                node, digest = (conv_id, depth), hashlib.sha256()
            digest.update(ids.encode())
        yield _end_rows(done)
    yield _end_rows([(*node, digest.hexdigest())] if node else [])


def _end_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip((*NODE, "ends_sha256"), r)) for r in rows], pa.schema(
        [("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())]))


def _with_subtrees(nodes: DataFrame, paths: DataFrame, levels: int) -> DataFrame:
    """(conv_id, depth, n_leaves, saved_tokens) summed over each node's subtree.

    ``nodes`` has the nodes' own values; ``paths`` names the node of each beginning
    (conv_id, depth) by ``owner``.
    """
    totals = nodes.select(*NODE, "n_leaves", "saved_tokens")
    for level in range(levels):
        size = 1 << level
        part = F.floor(F.col("depth") / size)
        grafts = totals.where(F.col("depth") % (2 * size) == size).select(
            "conv_id", (part - 1).alias("part"), "n_leaves", "saved_tokens")
        above = paths.select("conv_id", part.alias("part"), "owner", "depth").where("part % 2 = 0")
        grafts = grafts.join(above, ["conv_id", "part"]).select(
            F.col("owner").alias("conv_id"), "depth", "n_leaves", "saved_tokens")
        totals = written(totals.unionByName(grafts).groupBy(NODE).agg(
            F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")), "subtree-totals")
    return totals


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` lists the conv_ids
    if some have no turns. A node is named by its smallest member (``conv_id``) and
    its depth in turns. ``saved_tokens`` are the words that a cache of this subtree's
    turns saves: those of each node's last text, for every member but one.
    ``ends_sha256`` is the hash of the comma-joined ids of the members that end there.

    Turns are taken in ascending order of turn, null first, then role and text;
    repeated rows are turns of their own. A null role or text counts as empty. Rows
    without a conv_id play no part, nor do other columns. Without any conversation
    there is no node.
    """
    numbered = written(_turns(turns), "turns")
    known = turns if conversations is None else conversations
    known = known.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    levels = int(numbered.agg(F.max("depth")).first()[0] or 0).bit_length()
    prefixes = written(_prefixes(numbered, known, levels), "prefixes")
    named = written(prefixes.groupBy("depth", "name").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("owner")), "prefix-names")
    paths = written(prefixes.join(named, ["depth", "name"]).select(*NODE, "owner", "n_convs"), "prefix-owners")

    own = Window.partitionBy("conv_id").orderBy("depth")
    steps = written(paths.withColumn("parent_conv_id", F.lag("owner").over(own)).withColumn(
        "is_end", F.lead("depth").over(own).isNull()), "prefix-steps")
    nodes = steps.where("conv_id = owner").select(*NODE, "parent_conv_id", "n_convs")
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias(
        "depth")).agg(F.count("*").alias("n_children"))
    saved = (F.col("n_convs") - 1) * F.coalesce("words", F.lit(0))
    nodes = written(nodes.join(numbered.select(*NODE, "words"), NODE, "left").join(children, NODE, "left").select(
        *NODE, "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
        saved.cast("long").alias("saved_tokens")), "trie-nodes")

    run = F.expr(f"conv_id div {RUN}").alias("run")
    ends = steps.where("is_end").groupBy(F.col("owner").alias("conv_id"), "depth", run).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
    ends = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "run").mapInArrow(_ends, ENDS)
    return (nodes.drop("n_leaves", "saved_tokens").join(_with_subtrees(nodes, paths, levels), NODE)
            .join(ends, NODE, "left")
            .select(*NODE, "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
