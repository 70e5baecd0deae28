"""An inverted index of sale rows: per day and token, the lines whose product name has it.

A search reads the lists of its own tokens and one list of all lines of the day,
never the other names. Lists carry what the score needs (how often the token is in
the name, and the name's length) and the buyer's id, so that shares follow the
profile as it is when the question is asked.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martpulse.functions.time import whole_periods
from martpulse.operators.search import B, K1, shares_of, with_tokens

#: The token of the list of all lines; names have no empty token.
ALL_LINES = ""
#: Folders that a day's lists are dealt into by token.
BUCKETS = 16
SCHEMA = "token string, order_detail_id string, occurrences int, length int, user_id string, dt date, bucket int"


def token_bucket(token: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(token), F.lit(BUCKETS)).cast("int")


def postings(sales: DataFrame) -> DataFrame:
    """One row per sale row and distinct token of its name, and one in the list of all lines."""
    rows = with_tokens(sales.where("dt IS NOT NULL")).select("dt", "order_detail_id", "user_id", "tokens", F.size("tokens").alias("length"))
    found = F.explode(F.concat(F.array(F.lit(ALL_LINES)), F.array_distinct("tokens"))).alias("token")
    count = F.size(F.filter("tokens", lambda t: t == F.col("token")))
    return rows.select("*", found).select("token", "order_detail_id", count.alias("occurrences"), "length", "user_id",
                                          "dt", token_bucket(F.col("token")).alias("bucket"))


def lists_of(index: DataFrame, day: str, tokens: list[str]) -> DataFrame:
    """The lists of ``tokens`` on a day; only their folders are read."""
    buckets = F.array(*[token_bucket(F.lit(t)) for t in tokens])
    found = sorted(set(index.sparkSession.range(1).select(buckets.alias("b")).first()["b"]))
    return index.where((F.col("dt") == F.lit(day).cast("date")) & F.col("bucket").isin(found) & F.col("token").isin(tokens))


def matching_lines(index: DataFrame, day: str, terms: list[str]) -> DataFrame:
    """(order_detail_id, user_id, dt) of the day's lines whose name has every term; none without terms."""
    lists = lists_of(index, day, terms or [ALL_LINES]).where(F.lit(bool(terms)))
    return (lists.groupBy("order_detail_id", "user_id", "dt").agg(F.count("*").alias("n"))
            .where(F.col("n") == len(terms)).drop("n"))


def ranked_lines(index: DataFrame, day: str, terms: list[str]) -> DataFrame:
    """(order_detail_id, score): the matching lines with their BM25 score among the day's lines."""
    lists = lists_of(index, day, [ALL_LINES, *terms])
    sizes = {r["token"]: (r["n"], r["length"]) for r in lists.groupBy("token").agg(
        F.count("*").alias("n"), F.sum("length").alias("length")).collect()}
    lines, words = sizes.get(ALL_LINES, (0, 0))
    norm = K1 * (1 - B + B * F.col("length") * (lines / words if words else 1.0))
    score = F.lit(0.0)
    for term in terms:
        n, _ = sizes.get(term, (0, 0))
        idf = math.log(1 + (lines - n + 0.5) / (n + 0.5))
        score = F.when(F.col("token") == term, idf * F.col("occurrences") * (K1 + 1) / (F.col("occurrences") + norm)).otherwise(score)
    return (lists.where(F.col("token") != ALL_LINES).groupBy("order_detail_id")
            .agg(F.sum(score).alias("score"), F.count("*").alias("n")).where(F.col("n") == len(terms)).drop("n"))


def with_buyers(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add gender and age on the day of the sale; ``profiles`` has user_id, user_gender and birthday."""
    return (lines.join(profiles.select("user_id", "user_gender", "birthday"), "user_id", "left")
            .withColumn("user_age", whole_periods(F.col("birthday"), F.col("dt"))).drop("birthday"))


def hit_cube(index: DataFrame, profiles: DataFrame) -> DataFrame:
    """Lines per day and token: in all (``level`` 3), by gender (1) and by age (2) of the buyer."""
    lines = with_buyers(index.where(F.col("token") != ALL_LINES), profiles)
    sets = [["dt", "bucket", "token"], ["dt", "bucket", "token", "user_gender"], ["dt", "bucket", "token", "user_age"]]
    return lines.groupingSets(sets, "dt", "bucket", "token", "user_gender", "user_age").agg(
        F.grouping_id().cast("int").alias("level"), F.count("*").alias("lines"))


def cube_shares(cube: DataFrame, day: str, term: str) -> DataFrame:
    """What ``hit_shares`` gives for a keyword of one token, from the token's few rows in the cube."""
    def lines(level: int, where: F.Column | None = None) -> F.Column:
        of_level = F.col("level") == level
        return F.coalesce(F.sum(F.when(of_level if where is None else of_level & where, F.col("lines"))), F.lit(0))

    gender, age = F.col("user_gender"), F.col("user_age")
    return shares_of(lists_of(cube, day, [term]).agg(
        lines(3).alias("total"), lines(1, gender == "M").alias("m"), lines(1, gender == "F").alias("f"),
        lines(2, age < 20).alias("a1"), lines(2, (age >= 20) & (age < 30)).alias("a2"), lines(2, age >= 30).alias("a3")))


def token_counts(index: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per day and token: its lines, its appearances, and the lines by gender and age band of the buyer."""
    age = F.col("user_age")
    return (with_buyers(index.where(F.col("token") != ALL_LINES), profiles).groupBy("dt", "token").agg(
        F.count("*").alias("lines"), F.sum("occurrences").alias("occurrences"),
        F.count_if(F.col("user_gender") == "M").alias("male"), F.count_if(F.col("user_gender") == "F").alias("female"),
        F.count_if(age < 20).alias("under_20"), F.count_if((age >= 20) & (age < 30)).alias("age_20_29"),
        F.count_if(age >= 30).alias("age_30_up")))
