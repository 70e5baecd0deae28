"""Quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class is a normal distribution of transformed statistics with its own
covariance, shrunk towards a round one. A document's score comes from the
difference of its log densities, which Cholesky factors give as Mahalanobis
distances.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martpulse.llm.frames import written

FEATURES = ("length", "word_length", "upper", "symbols", "digits", "marks", "repeats", "variety", "line_length")
SHRINK = 0.1
SYMBOLS = b"#$%&*|<>{}[]\\^~_=+@/"
MARKS = b".,;:!?'\"()-"


def _kinds() -> np.ndarray:
    """The kind of every byte value: 0 other, 1 upper case, 2 symbol, 3 digit, 4 punctuation mark."""
    kinds = np.zeros(256, np.uint8)
    for kind, values in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", SYMBOLS, b"0123456789", MARKS), 1):
        kinds[list(values)] = kind
    return kinds


KINDS = _kinds()


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a whole text, in the order of ``FEATURES``; a null text counts as empty.

    Shares are taken as logarithms with a small offset, which brings their long
    tails near to normal distributions.
    """
    data = (text or "").encode()
    words = data.split()
    n, size = max(1, len(words)), max(1, len(data))
    upper, symbols, digits, marks = np.bincount(KINDS[np.frombuffer(data, np.uint8)], minlength=5)[1:5] / size
    repeats = sum(map(bytes.__eq__, words, words[1:])) / n
    variety = len(set(words)) / n ** 0.8
    shares = np.log(np.array([upper, symbols, digits, marks, repeats]) + 0.003)
    return [np.log1p(len(words)), np.log(size / n), *shares.tolist(), np.log(variety + 0.01),
            np.log(size / (data.count(b"\n") + 1))]


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log weights of the two classes."""

    means: np.ndarray
    factors: np.ndarray
    weights: np.ndarray

    def scores(self, values: np.ndarray) -> np.ndarray:
        """The chance of class 1, tempered by the number of statistics so that far values keep their order."""
        logs = [w - 0.5 * (((values - m) @ f.T) ** 2).sum(axis=1)
                for m, f, w in zip(self.means, self.factors, self.weights)]
        return 1 / (1 + np.exp(-np.clip((logs[1] - logs[0]) / values.shape[1], -30, 30)))


def fit(values: DataFrame, shrink: float = SHRINK) -> Discriminant:
    """Fit both classes to all rows of ``label`` and ``x``, the statistics; sums are formed by Spark.

    A class without rows takes the mean and spread of the other and so decides
    nothing; without any rows every score is one half.
    """
    d = len(FEATURES)
    x = [F.get("x", F.lit(i)) for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = values.where("label in (0, 1)").groupBy("label").agg(
        F.count("*").alias("n"), F.array(*[F.sum(v) for v in x]).alias("sums"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("products")).collect()
    found = {}
    for row in sums:
        mean, spread = np.array(row["sums"]) / row["n"], np.zeros((d, d))
        for (i, j), p in zip(pairs, row["products"]):
            spread[i, j] = spread[j, i] = p / row["n"] - mean[i] * mean[j]
        found[row["label"]] = row["n"], mean, spread
    some = next(iter(found.values()), (1, np.zeros(d), np.eye(d)))
    classes = [found.get(c, some) for c in (0, 1)]
    factors, weights = [], []
    for n, _, spread in classes:
        round_one = np.eye(d) * max(np.trace(spread) / d, 1e-6)
        lower = np.linalg.cholesky((1 - shrink) * spread + shrink * round_one)
        factors.append(np.linalg.inv(lower))
        weights.append(np.log(n) - np.log(np.diag(lower)).sum())
    return Discriminant(np.array([m for _, m, _ in classes]), np.array(factors), np.array(weights))


def measured(documents: DataFrame) -> DataFrame:
    """(doc_id, x): the statistics of every whole text, written once for fitting and scoring."""
    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return texts.map(statistics, na_action=None)

    return written(documents.select("doc_id", measure("text").alias("x")), "text-statistics")


def score(values: DataFrame, model: Discriminant) -> DataFrame:
    """Add ``score``, 0 to 1, and ``predicted``, 1 from one half on, to rows with statistics ``x``.

    Every row gets a score, that of an empty text included; repeated rows get
    equal ones.
    """
    @F.pandas_udf("double")
    def scores(x: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(x.to_list())) if len(x) else [], dtype=float)

    return values.withColumn("score", scores("x")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
