"""Language identification with bit-sliced Bloom filters over letter n-grams.

One filter serves all languages: a slot holds one bit per language. An n-gram
looks at two slots, and the bits set in both are the languages that have it. A
text counts, for each language, its n-grams with that bit, less the hits that
the filter's fill would give by chance. The language with the largest share wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
LENGTHS = (3, 4)
SLOTS = 1 << 20
#: About so many texts of each language are learned from; the filter's size rests on this bound.
LEARN_TEXTS = 1000
#: N-grams kept for each language, the most frequent first.
LEARN_GRAMS = 40_000
#: Least share of a language's texts that an n-gram of it is in.
LEAST_SHARE = 0.01

#: Stands in the place of an n-gram for the number of a language's texts.
TOTAL = 0

_letters: np.ndarray | None = None


def _is_letter() -> np.ndarray:
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _letters


def grams(text: str | None) -> np.ndarray:
    """Hashes of a text's letter n-grams, one space standing for all that separates words; empty without letters."""
    points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), "<u4")
    letter = _is_letter()[points]
    if not letter.any():
        return np.empty(0, np.uint64)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[0] = True
    points = np.where(letter, points, 32)[keep].astype(np.uint64)
    found = []
    for n in LENGTHS:
        h = np.full(max(0, len(points) - n + 1), n, np.uint64)
        for i in range(n):
            h = (h ^ points[i:i + len(h)]) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(29)
        found.append(h)
    return np.concatenate(found)


@dataclass
class LanguageFilter:
    """Languages, their bits in every slot, and the share of foreign n-grams that each takes for its own."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray

    @classmethod
    def build(cls, learned: dict[str, np.ndarray]) -> LanguageFilter:
        if len(learned) > 64:
            raise ValueError("a slot has bits for 64 languages")
        slots = np.zeros(SLOTS, np.uint64)
        for i, hashes in enumerate(learned.values()):
            for at in cls._places(hashes):
                slots[at] |= np.uint64(1 << i)
        fill = np.array([np.count_nonzero(slots & np.uint64(1 << i)) / SLOTS for i in range(len(learned))])
        return cls(list(learned), slots, fill ** 2)

    @staticmethod
    def _places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mask = np.uint64(SLOTS - 1)
        return hashes & mask, (hashes >> np.uint64(32)) & mask

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and the share of its n-grams that the language has."""
        hashes = grams(text)
        if not len(hashes) or not self.languages:
            return UNKNOWN, 0.0
        one, two = self._places(hashes)
        hits = self.slots[one] & self.slots[two]
        shares = np.array([np.count_nonzero(hits & np.uint64(1 << i)) for i in range(len(self.languages))]) / len(hashes)
        shares = np.clip((shares - self.chance) / (1 - self.chance), 0, 1)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def learn(labelled: DataFrame, learn_texts: int = LEARN_TEXTS) -> LanguageFilter:
    """Learn the n-grams of every language from ``text`` and ``lang``; rows without a language are left out.

    A language with more than ``learn_texts`` texts gives a share of them, chosen
    by the hash of the text.
    """
    labelled = labelled.select("lang", "text").where("lang is not null and text is not null")
    shares = labelled.groupBy("lang").agg((learn_texts / F.count("*")).alias("share"))
    chosen = labelled.join(F.broadcast(shares), "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20)).select("lang", "text")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            for lang, texts in rows.groupby("lang")["text"]:
                each = [np.unique(grams(t)) for t in texts]
                found, n = np.unique(np.concatenate(each), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": found.view(np.int64), "texts": n})
                yield pd.DataFrame({"lang": [lang], "gram": [TOTAL], "texts": [len(each)]})

    counts = chosen.mapInPandas(count, "lang string, gram long, texts long").groupBy("lang", "gram").agg(
        F.sum("texts").alias("texts"))
    rows = counts.where((F.col("texts") > 1) | (F.col("gram") == TOTAL)).toPandas()
    learned = {}
    for lang, own in rows.sort_values(["lang", "texts", "gram"], ascending=[True, False, True]).groupby("lang"):
        total = own.loc[own["gram"] == TOTAL, "texts"].sum()
        own = own[(own["gram"] != TOTAL) & (own["texts"] >= max(2, LEAST_SHARE * total))].head(LEARN_GRAMS)
        learned[str(lang)] = own["gram"].to_numpy(np.int64).view(np.uint64)
    return LanguageFilter.build(learned)


def identify(documents: DataFrame, model: LanguageFilter) -> DataFrame:
    """The documents with ``lang_pred`` and ``score``, the share of n-grams that the language knows.

    A null text, or one without a letter, is ``und`` with score 0, and so is
    every text if no language was learned. Other columns pass through.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    rest = [c for c in documents.columns if c not in ("lang_pred", "score")]
    return documents.select(*rest, predict("text").alias("_found")).select(*rest, "_found.*")
