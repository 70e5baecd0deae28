"""Source divergence audit: how far the word use of each source is from the others of its language.

A source's counts are the leaves of a segment tree over the language's terms.
Equal subtrees are one node, whichever source they belong to, so the many terms
that a source rarely or never uses cost little. Two trees are compared from the
roots down, and a pair of nodes that turns up in several places is followed once
with its number of places. So every pair of counts is priced once.

Terms are dealt into blocks by hash. A task holds the trees of one language's
sources over one block, and the blocks' values add up.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from martpulse.llm.frames import written

#: Documents of a language in which a term must occur to be compared.
MIN_DOCS = 3
#: Terms reported for each source.
TOP_TERMS = 200
#: Counts (one per source and term) that a block holds on average.
BLOCK_COUNTS = 1 << 18
#: Terms that a task counts before it passes the counts on.
HELD_TERMS = 1 << 19
#: UTF-8 bytes of letters and of characters beyond ASCII stay, A-Z in lower case; all others part terms.
LETTERS = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))
COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("count", pa.int64()),
                    ("docs", pa.int64())])
VALUES = "lang string, source string, part string, item string, value long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, count, docs), added up within a task; a row without a term marks each source."""
    counts: dict = defaultdict(Counter)
    docs: dict = defaultdict(Counter)
    size = 0

    def held() -> Iterator[pa.RecordBatch]:
        for (lang, source), own in counts.items():
            terms = [None, *(t.decode() for t in own)]
            yield pa.RecordBatch.from_pydict({
                "lang": [lang] * len(terms), "source": [source] * len(terms), "term": terms,
                "count": [0, *own.values()], "docs": [0, *(docs[lang, source][t] for t in own)]}, COUNTS)
        counts.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
            key = lang.as_py(), source.as_py()
            terms = text.as_py().translate(LETTERS).split()
            size -= len(counts[key])
            counts[key].update(terms)
            docs[key].update(set(terms))
            size += len(counts[key])
            if size > HELD_TERMS:
                yield from held()
                size = 0
    yield from held()


def _rates(counts: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(10^9 * (count + 1) / total) by long division, so that no step leaves 64 bits."""
    whole, rest = np.divmod(counts + 1, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return whole + 1


def _distances(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


class SharedTrees:
    """Segment trees of several groups over the same places, in which equal subtrees are one node.

    Node 0 of every level is the tree without any count. ``children`` leads from
    a level's nodes to those below; ``counts`` are the leaves' values.
    """

    def __init__(self, group: np.ndarray, place: np.ndarray, count: np.ndarray, groups: int, places: int):
        self.levels = max(0, places - 1).bit_length()
        self.padding = (1 << self.levels) - places
        self.counts, node = np.unique(np.append(0, count), return_inverse=True)
        node, self.children = node[1:], []
        for _ in range(self.levels):
            above, at = np.unique(group * (places + 1) + place // 2, return_inverse=True)
            sides, size = np.zeros((2, len(above)), np.int64), int(node.max(initial=0)) + 1
            sides[place % 2, at] = node
            pairs, node = np.unique(np.append(0, sides[0] * size + sides[1]), return_inverse=True)
            node = node[1:]
            self.children.append(np.stack(np.divmod(pairs, size)))
            group, place = np.divmod(above, places + 1)
        self.roots = np.zeros(groups, np.int64)
        self.roots[group] = node

    def pairs(self, group: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(other's index, leaf of ``group``, leaf of the other, places): every pair of leaves once for each other."""
        other, a, b = np.arange(len(others)), np.full(len(others), self.roots[group]), self.roots[others]
        times = np.ones(len(others), np.int64)
        for pairs in reversed(self.children):
            a, b, other, times = pairs[:, a].ravel(), pairs[:, b].ravel(), np.tile(other, 2), np.tile(times, 2)
            size = int(max(a.max(initial=0), b.max(initial=0))) + 1
            keys, at = np.unique((other * size + a) * size + b, return_inverse=True)
            times = _added(at, times, len(keys))
            other, a, b = keys // size // size, keys // size % size, keys % size
        times[(a == 0) & (b == 0)] -= self.padding
        return other, a, b, times


def _added(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, np.int64)
    np.add.at(sums, at, values)
    return sums


def _compare(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
    """All sources of a language over one block of terms: distances to each other, and their most typical terms."""
    marks = block["term"].isna()
    sources = block[marks].sort_values("source", ignore_index=True)
    names, n = sources["source"].to_numpy(object), len(sources)
    totals = [int(t) for t in (sources["total"] + sources["terms"])]
    whole = int(sources["total"].sum() + sources["terms"].iloc[0])
    cells = block[~marks]
    found = [pd.DataFrame({"source": np.repeat(names, n), "part": "pair", "item": np.tile(names, n),
                           "value": np.zeros(n * n, np.int64)})]
    if len(cells):
        term, terms = pd.factorize(cells["term"], sort=True)
        group = np.searchsorted(names, cells["source"].to_numpy(object))
        count = cells["count"].to_numpy(np.int64)
        sums = _added(term, count, len(terms))
        # Terms of like frequency are neighbours, so that rare ones share their subtrees.
        place = np.empty(len(terms), np.int64)
        place[np.argsort(-sums, kind="stable")] = np.arange(len(terms))
        trees = SharedTrees(np.append(group, np.full(len(terms), n)), np.append(place[term], place),
                            np.append(count, sums), n + 1, len(terms))
        distances = np.zeros((n, n), np.int64)
        for i in range(n):
            others = np.arange(i + 1, n)
            other, a, b, times = trees.pairs(i, others)
            p = _rates(trees.counts[a], totals[i])
            q = _rates(trees.counts[b], np.array(totals)[others][other])
            distances[i, i + 1:] = _added(other, _distances(p, q) * times, len(others))
            distances[i + 1:, i] = _added(other, _distances(q, p) * times, len(others))
            found.append(_typical(trees, i, n, group, term, count, sums, totals[i], whole, terms).assign(source=names[i]))
        found[0]["value"] = distances.ravel()
    found[0] = found[0][found[0]["source"] != found[0]["item"]]
    return pd.concat(found).assign(lang=key[0])[["lang", "source", "part", "item", "value"]]


def _typical(trees: SharedTrees, i: int, language: int, group: np.ndarray, term: np.ndarray, count: np.ndarray,
             sums: np.ndarray, total: int, whole: int, terms: pd.Index) -> pd.DataFrame:
    """The terms that source ``i`` uses more than its language does, farthest first."""
    _, a, b, _ = trees.pairs(i, np.array([language]))
    p, q = _rates(trees.counts[a], total), _rates(trees.counts[b], whole)
    value, size = np.where(p > q, _distances(p, q), -1), len(trees.counts)
    own = group == i
    leaves = np.searchsorted(trees.counts, count[own]) * size + np.searchsorted(trees.counts, sums[term[own]])
    value, own = value[np.searchsorted(a * size + b, leaves)], term[own]
    best = np.lexsort((own, -value))[:TOP_TERMS]
    best = best[value[best] >= 0]
    return pd.DataFrame({"part": "term", "item": terms[own[best]], "value": value[best]})


def audit_sources(documents: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """(lang, source, part, item, value, rank): how sources differ from each other and from their language.

    With p = 1 + floor(10^9 * (count + 1) / (all counts + number of terms)) of a
    term, p is compared with another's q by floor((p - q)^2 / q). Part ``pair``
    has the sum over all terms for every other source of the language, part
    ``term`` the 200 terms whose p is farthest above the language's. Only terms
    in at least ``min_docs`` documents (rows) of the language count.

    A null lang, source or text counts as an empty one. Repeated rows count each
    time. A source without terms is compared too; in a language without terms all
    distances are 0. Columns other than lang, source and text play no part.
    """
    texts = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")],
                             F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    counts = texts.mapInArrow(_count_terms, from_arrow_schema(COUNTS)).groupBy("lang", "source", "term").agg(
        F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    kept = written(counts.select("lang", "source", "term", "count", F.sum("docs").over(term).alias("docs"),
                                 (F.min("source").over(term) == F.col("source")).alias("first"))
                   .where(F.col("term").isNull() | (F.col("docs") >= min_docs)).drop("docs"), "source-terms")
    sources = kept.groupBy("lang", "source").agg(
        F.sum("count").alias("total"), F.count("term").alias("counts"),
        F.count_if(F.col("first") & F.col("term").isNotNull()).alias("terms"))
    language = Window.partitionBy("lang")
    sources = written(sources.select("lang", "source", "total", F.sum("terms").over(language).alias("terms"),
                                     F.sum("counts").over(language).alias("counts")), "sources")
    blocks = math.ceil((sources.agg(F.max("counts")).first()[0] or 1) / BLOCK_COUNTS)
    marks = sources.select("lang", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "source",
                           F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("count"), "total", "terms")
    cells = kept.where("term IS NOT NULL").select(
        "lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block"), "source", "term", "count",
        F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("terms"))
    values = marks.unionByName(cells).groupBy("lang", "block").applyInPandas(_compare, VALUES)
    values = values.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (values.withColumn("rank", F.row_number().over(order))
            .where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS)))
