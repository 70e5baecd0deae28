"""Keyword search over the day's sale rows, as the search page shows it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martpulse.functions.time import shop_time
from martpulse.operators import search as ops
from martpulse.plans.sales import SALE_ROWS_SQL, sale_detail
from martpulse.session import new_run_dir
from martpulse.sources.tables import read_table

# The search page's first load: this keyword on the latest order day.
DEFAULT_KEYWORD = "手机"
DEFAULT_PAGE = 1
DEFAULT_PAGE_SIZE = 10


def latest_order_day(spark: SparkSession, data_dir: str) -> str:
    """The latest creation date among the orders, as yyyy-MM-dd (one scalar)."""
    day = (read_table(spark, data_dir, "order_info")
           .agg(F.max(shop_time("create_time").cast("date")).alias("d")).first()["d"])
    return day.isoformat() if day is not None else "1970-01-01"


def _day_sales(spark: SparkSession, data_dir: str, day: str | None) -> DataFrame:
    return sale_detail(spark, data_dir, day=day or latest_order_day(spark, data_dir))


def day_sales_once(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    """The day's sale rows, written and read back: ranking reads them twice, which must not repeat their joins."""
    path = new_run_dir(spark, "day_sales")
    sale_detail(spark, data_dir, day=day).write.parquet(path)
    return spark.read.parquet(path)


def keyword_hit_shares(spark: SparkSession, data_dir: str, day: str | None = None,
                       keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Hit count and gender and age-band shares for a day and keyword."""
    sales = _day_sales(spark, data_dir, day)
    return ops.hit_shares(ops.keyword_hits(sales, ops.keyword_terms(spark, keyword)))


def keyword_gender_counts(spark: SparkSession, data_dir: str, day: str | None = None,
                          keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Hits of the two most frequent buyer genders."""
    sales = _day_sales(spark, data_dir, day)
    hits = ops.keyword_hits(sales, ops.keyword_terms(spark, keyword))
    return ops.top_groups(hits, "user_gender", "gender", 2)


def keyword_age_counts(spark: SparkSession, data_dir: str, day: str | None = None,
                       keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Hits of the hundred most frequent buyer ages."""
    sales = _day_sales(spark, data_dir, day)
    hits = ops.keyword_hits(sales, ops.keyword_terms(spark, keyword))
    return ops.top_groups(hits, "user_age", "age", 100)


def keyword_search_page(spark: SparkSession, data_dir: str, day: str | None = None,
                        keyword: str = DEFAULT_KEYWORD, page: int = DEFAULT_PAGE,
                        size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of hits ranked by BM25 relevance of the product name."""
    sales = day_sales_once(spark, data_dir, day or latest_order_day(spark, data_dir))
    scored = ops.bm25_scores(spark, sales, ops.keyword_terms(spark, keyword))
    return ops.search_page(scored, page, size).select("position", "order_detail_id", "sku_name", "score")


# Reference SQL (DuckDB, one view per input table) for the default search.

# Tokens as the search splits names: Han characters alone, other letter/digit runs whole.
TOKENS_SQL = r"regexp_extract_all(regexp_replace(lower({x}), '(\p{{Han}})', ' \1 ', 'g'), '[\p{{L}}\p{{N}}]+')"

DEFAULT_SEARCH_SQL = """
, day AS (SELECT max(CAST(TRY_CAST(create_time AS TIMESTAMP) AS DATE)) AS d FROM order_info
          WHERE regexp_full_match(create_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')),
kw AS (SELECT list_distinct({kw}) AS terms),
docs AS (SELECT sale.*, coalesce({tok}, []::VARCHAR[]) AS tokens FROM sale, day WHERE sale.dt = day.d),
hits AS (SELECT docs.* FROM docs, kw
         WHERE len(kw.terms) > 0 AND len(list_filter(kw.terms, lambda t: NOT list_contains(docs.tokens, t))) = 0)
""".format(kw=TOKENS_SQL.format(x="'" + DEFAULT_KEYWORD + "'"), tok=TOKENS_SQL.format(x="sku_name"))

KEYWORD_HIT_SHARES_SQL = SALE_ROWS_SQL + DEFAULT_SEARCH_SQL + """
, c AS (SELECT COUNT(*) AS total,
               COUNT(*) FILTER (WHERE user_gender = 'M') AS m, COUNT(*) FILTER (WHERE user_gender = 'F') AS f,
               COUNT(*) FILTER (WHERE user_age < 20) AS a1,
               COUNT(*) FILTER (WHERE user_age >= 20 AND user_age < 30) AS a2,
               COUNT(*) FILTER (WHERE user_age >= 30) AS a3 FROM hits)
SELECT total,
       CASE WHEN total > 0 THEN floor((2000 * m + total) // (2 * total)) / 10.0 ELSE 0.0 END AS male_pct,
       CASE WHEN total > 0 THEN floor((2000 * f + total) // (2 * total)) / 10.0 ELSE 0.0 END AS female_pct,
       CASE WHEN total > 0 THEN floor((2000 * a1 + total) // (2 * total)) / 10.0 ELSE 0.0 END AS under_20_pct,
       CASE WHEN total > 0 THEN floor((2000 * a2 + total) // (2 * total)) / 10.0 ELSE 0.0 END AS age_20_29_pct,
       CASE WHEN total > 0 THEN floor((2000 * a3 + total) // (2 * total)) / 10.0 ELSE 0.0 END AS age_30_up_pct
FROM c
"""

KEYWORD_GENDER_COUNTS_SQL = SALE_ROWS_SQL + DEFAULT_SEARCH_SQL + """
, g AS (SELECT user_gender AS gender, COUNT(*) AS hits FROM hits WHERE user_gender IS NOT NULL GROUP BY 1)
SELECT * FROM (SELECT row_number() OVER (ORDER BY hits DESC, gender) AS rank, gender, hits FROM g)
WHERE rank <= 2
"""

KEYWORD_AGE_COUNTS_SQL = SALE_ROWS_SQL + DEFAULT_SEARCH_SQL + """
, g AS (SELECT user_age AS age, COUNT(*) AS hits FROM hits WHERE user_age IS NOT NULL GROUP BY 1)
SELECT * FROM (SELECT row_number() OVER (ORDER BY hits DESC, age) AS rank, age, hits FROM g)
WHERE rank <= 100
"""

KEYWORD_SEARCH_PAGE_SQL = SALE_ROWS_SQL + DEFAULT_SEARCH_SQL + """
, st AS (SELECT COUNT(*) AS n, AVG(len(tokens)) AS avglen FROM docs),
dfs AS (SELECT t, (SELECT COUNT(*) FROM docs WHERE list_contains(docs.tokens, t)) AS df
        FROM (SELECT unnest(terms) AS t FROM kw)),
sc AS (SELECT h.order_detail_id, h.sku_name,
              SUM(ln(1 + (st.n - dfs.df + 0.5) / (dfs.df + 0.5))
                  * len(list_filter(h.tokens, lambda x: x = dfs.t)) * 2.2
                  / (len(list_filter(h.tokens, lambda x: x = dfs.t)) + 1.2 * (0.25 + 0.75 * len(h.tokens) / st.avglen))) AS score
       FROM hits h, dfs, st GROUP BY 1, 2)
SELECT * FROM (SELECT row_number() OVER (ORDER BY score DESC, order_detail_id) AS position,
                      order_detail_id, sku_name, score FROM sc) WHERE position <= 10
"""
