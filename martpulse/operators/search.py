"""Keyword search over one day of sale rows: hits, breakdowns and a BM25-ranked page.

Names are split into lower-cased tokens (each Han character alone, other
letters and digits in maximal runs). A row hits when its tokens include every
keyword token; a keyword without tokens hits nothing. Relevance is BM25
(k1 = 1.2, b = 0.75) with statistics from all sale rows of the searched day,
computed as plain column arithmetic so the scoring stays inside generated code.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martpulse.functions.text import tokens
from martpulse.functions.values import half_up_percent

K1 = 1.2
B = 0.75


def keyword_terms(spark: SparkSession, keyword: str | None) -> list[str]:
    """The keyword's distinct tokens, in order, by the same tokenizer as the names."""
    if keyword is None:
        return []
    row = spark.range(1).select(tokens(F.lit(keyword)).alias("t")).first()
    seen: list[str] = []
    for t in row["t"]:
        if t not in seen:
            seen.append(t)
    return seen


def with_tokens(sales: DataFrame) -> DataFrame:
    """Add the name's tokens; a missing name has none."""
    return sales.withColumn("tokens", F.coalesce(tokens("sku_name"), F.array().cast("array<string>")))


def hit_filter(terms: list[str]) -> F.Column:
    if not terms:
        return F.lit(False)
    cond = F.lit(True)
    for t in terms:
        cond = cond & F.array_contains("tokens", F.lit(t))
    return cond


def keyword_hits(sales: DataFrame, terms: list[str]) -> DataFrame:
    return with_tokens(sales).where(hit_filter(terms))


def hit_shares(hits: DataFrame) -> DataFrame:
    """One row: hit count and gender and age-band shares in percent, half up to 0.1."""
    age = F.col("user_age")
    counts = hits.agg(
        F.count("*").alias("total"),
        F.count_if(F.col("user_gender") == "M").alias("m"),
        F.count_if(F.col("user_gender") == "F").alias("f"),
        F.count_if(age < 20).alias("a1"),
        F.count_if((age >= 20) & (age < 30)).alias("a2"),
        F.count_if(age >= 30).alias("a3"))
    return shares_of(counts)


def shares_of(counts: DataFrame) -> DataFrame:
    """The shares of one row of counts: total, m and f by gender, a1 to a3 by age band."""
    total = F.col("total")
    return counts.select(
        "total",
        half_up_percent(F.col("m"), total).alias("male_pct"),
        half_up_percent(F.col("f"), total).alias("female_pct"),
        half_up_percent(F.col("a1"), total).alias("under_20_pct"),
        half_up_percent(F.col("a2"), total).alias("age_20_29_pct"),
        half_up_percent(F.col("a3"), total).alias("age_30_up_pct"))


def top_groups(hits: DataFrame, key: str, name: str, size: int) -> DataFrame:
    """The ``size`` largest groups of hits by ``key`` (NULL left out), ranked from 1."""
    groups = (hits.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(name))
              .agg(F.count("*").alias("hits"))
              .orderBy(F.col("hits").desc(), F.col(name).asc()).limit(size))
    order = Window.orderBy(F.col("hits").desc(), F.col(name).asc())
    return groups.select(F.row_number().over(order).alias("rank"), name, "hits")


def _equals(term: str):
    return lambda x: x == F.lit(term)


def bm25_scores(spark: SparkSession, day_sales: DataFrame, terms: list[str]) -> DataFrame:
    """Hits with their BM25 score; corpus statistics come from all rows of ``day_sales``."""
    docs = with_tokens(day_sales)
    if not terms:
        return docs.where(F.lit(False)).withColumn("score", F.lit(0.0))
    stats = docs.agg(F.count("*").alias("n"), F.avg(F.size("tokens")).alias("avglen"),
                     *[F.count_if(F.array_contains("tokens", F.lit(t))).alias(f"df{i}")
                       for i, t in enumerate(terms)]).first()
    n, avglen = stats["n"], stats["avglen"] or 0.0
    length = F.size("tokens").cast("double")
    norm = F.lit(K1) * (F.lit(1 - B) + F.lit(B) * length / F.lit(avglen if avglen else 1.0))
    score = F.lit(0.0)
    for i, t in enumerate(terms):
        df_t = stats[f"df{i}"]
        idf = math.log(1 + (n - df_t + 0.5) / (df_t + 0.5))
        tf = F.size(F.filter("tokens", _equals(t))).cast("double")
        score = score + F.lit(idf) * tf * F.lit(K1 + 1) / (tf + norm)
    return docs.where(hit_filter(terms)).withColumn("score", score)


def search_page(scored: DataFrame, page: int, size: int) -> DataFrame:
    """Positions (page-1)*size+1 .. page*size by score, ties by order_detail_id."""
    if page < 1:
        raise ValueError("page numbers start at 1")
    if size < 1:
        raise ValueError("page size must be positive")
    start = (page - 1) * size
    top = (scored.orderBy(F.col("score").desc(), F.col("order_detail_id").asc())
           .offset(start).limit(size))
    order = Window.orderBy(F.col("score").desc(), F.col("order_detail_id").asc())
    return top.withColumn("position", (F.row_number().over(order) + F.lit(start)).cast("long"))
