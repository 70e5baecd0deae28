"""A live index of the sale rows, so that searches neither join nor read the day again.

The sale job stores its rows as order and line changes arrive, and each batch adds
their names to the index. A line that a late change brings again replaces itself.
Buyers' profiles are not copied into the index: the newest one counts when a
search is answered, so a changed profile needs no rewriting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martpulse.operators import search, search_index
from martpulse.plans.sales import SALE_ROWS_SQL
from martpulse.plans.search import TOKENS_SQL
from martpulse.session import new_run_dir
from martpulse.sources.sinks import (compact_versions, last_batch, latest_versions, read_versions, table_exists,
                                     write_version)
from martpulse.sources.tables import read_stream
from martpulse.streaming.runner import JobPaths, run_to_end, state_partitions
from martpulse.streaming.sale_detail_job import (read_sale_table, read_user_lookup, start_sale_detail_job,
                                                 start_user_job)

KEYS = ["dt", "bucket", "token", "order_detail_id"]


def start_search_index_job(spark: SparkSession, orders: DataFrame, lines: DataFrame, user_table: str,
                           paths: JobPaths, trigger: str | None = None):
    """Start the sale job over order and line changes and index the rows of each batch."""
    def store(sales: DataFrame, batch_id: int) -> None:
        rows = search_index.postings(sales).repartition("dt", "bucket").sortWithinPartitions("dt", "bucket", "token")
        write_version(rows, _index(paths), batch_id, partition_by=["dt", "bucket"])

    return start_sale_detail_job(spark, orders, lines, user_table, paths, trigger, then=store)


def _index(paths: JobPaths) -> str:
    return f"{paths.root}/index"


def read_index(spark: SparkSession, paths: JobPaths) -> DataFrame:
    """The stored lists, one row per token and line; filters on day, bucket and token reach the scan."""
    if not table_exists(spark, _index(paths)):
        return spark.createDataFrame([], search_index.SCHEMA)
    return latest_versions(read_versions(spark, _index(paths), f"{search_index.SCHEMA}, batch_id int"), KEYS)


def compact_index(spark: SparkSession, paths: JobPaths) -> None:
    """Join the small files of finished batches; to be run now and then beside the job."""
    compact_versions(spark, _index(paths), lambda versions: latest_versions(versions, KEYS).sort(*KEYS),
                     ["dt", "bucket"], f"{search_index.SCHEMA}, batch_id int")


def search_stored_sales(spark: SparkSession, paths: JobPaths, day: str, keyword: str, page: int = 1,
                        size: int = 10) -> DataFrame:
    """One page of a day's sale rows for a keyword, best first; only the page's rows are read from the sale table."""
    found = search_index.ranked_lines(read_index(spark, paths), day, search.keyword_terms(spark, keyword))
    found = search.search_page(found, page, size)
    sales = read_sale_table(spark, paths.table).where(F.col("dt") == F.lit(day).cast("date"))
    return sales.join(found, "order_detail_id").select("position", *sales.columns, "score")


def _cube(spark: SparkSession, paths: JobPaths, user_table: str) -> str:
    """The folder of the cube that holds all finished batches of the index and of the profiles."""
    return f"{paths.root}/cube/{last_batch(spark, _index(paths))}-{last_batch(spark, user_table)}"


def store_hit_cube(spark: SparkSession, paths: JobPaths, user_table: str) -> None:
    """Count the lines of every token by gender and age, for searches of one word; to be run now and then beside the job."""
    cube = search_index.hit_cube(read_index(spark, paths), read_user_lookup(spark, user_table))
    cube.hint("rebalance", "dt", "bucket").write.mode("overwrite").partitionBy("dt", "bucket").parquet(_cube(spark, paths, user_table))


def stored_hit_shares(spark: SparkSession, paths: JobPaths, user_table: str, day: str, keyword: str) -> DataFrame:
    """Hit count and gender and age-band shares of a day and keyword.

    A keyword of one token is answered from the cube if that is up to date, any
    other one from the keyword's lists.
    """
    terms, cube = search.keyword_terms(spark, keyword), _cube(spark, paths, user_table)
    if len(terms) == 1 and table_exists(spark, f"{cube}/_SUCCESS"):
        return search_index.cube_shares(spark.read.parquet(cube), day, terms[0])
    hits = search_index.matching_lines(read_index(spark, paths), day, terms)
    return search.hit_shares(search_index.with_buyers(hits, read_user_lookup(spark, user_table)))


def sale_search_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the sales of the order and line streams and return what every token's list adds up to."""
    root = new_run_dir(spark, "sale_search_index_job")
    users, sales = JobPaths(f"{root}/users"), JobPaths(f"{root}/sales")
    with state_partitions(spark):
        run_to_end(start_search_index_job(spark, read_stream(spark, data_dir, "order_info"),
                                          read_stream(spark, data_dir, "order_detail"), users.table, sales))
        run_to_end(start_user_job(spark, read_stream(spark, data_dir, "user_info"), users))
    return search_index.token_counts(read_index(spark, sales), read_user_lookup(spark, users.table))


# Reference SQL (DuckDB, one view per input table).

TOKEN_COUNTS_SQL = SALE_ROWS_SQL + """
, words AS (SELECT dt, order_detail_id, user_gender, user_age, unnest({tok}) AS token FROM sale WHERE dt IS NOT NULL),
lists AS (SELECT dt, order_detail_id, token, any_value(user_gender) AS g, any_value(user_age) AS a, COUNT(*) AS n
          FROM words GROUP BY 1, 2, 3)
SELECT dt, token, COUNT(*) AS lines, SUM(n)::BIGINT AS occurrences, COUNT(*) FILTER (g = 'M') AS male,
       COUNT(*) FILTER (g = 'F') AS female, COUNT(*) FILTER (a < 20) AS under_20,
       COUNT(*) FILTER (a >= 20 AND a < 30) AS age_20_29, COUNT(*) FILTER (a >= 30) AS age_30_up
FROM lists GROUP BY 1, 2
""".format(tok=TOKENS_SQL.format(x="sku_name"))
