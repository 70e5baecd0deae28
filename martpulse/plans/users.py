"""Queries over the user change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martpulse.operators import users as ops
from martpulse.session import new_run_dir
from martpulse.sources.tables import read_table


def write_user_dimension(users: DataFrame, path: str) -> None:
    """Overwrite the user dimension table with the current version of each user."""
    ops.latest_users(users).write.mode("overwrite").parquet(path)


def latest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of each user, as a typed dimension (written, then read back)."""
    path = f"{new_run_dir(spark, 'user_dimension')}/users"
    write_user_dimension(read_table(spark, data_dir, "user_info"), path)
    return spark.read.parquet(path)


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user version with its validity interval."""
    return ops.user_history(read_table(spark, data_dir, "user_info"))


def user_level_changes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose level rose or fell, per day."""
    return ops.user_level_changes_daily(read_table(spark, data_dir, "user_info"))


# Reference SQL (DuckDB, one view per input table) stating what each query returns.

LATEST_USERS_SQL = """
WITH v AS (SELECT DISTINCT * FROM user_info),
     r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn,
                  COUNT(*) OVER (PARTITION BY id) AS versions FROM v)
SELECT id, login_name, user_level,
       CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(birthday AS DATE) END AS birthday,
       gender, seq, change_ts, versions
FROM r WHERE rn = 1
"""

USER_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM user_info)
SELECT id, seq, login_name, user_level,
       CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(birthday AS DATE) END AS birthday,
       gender, change_ts AS valid_from,
       lead(change_ts) OVER (PARTITION BY id ORDER BY seq) AS valid_to,
       lead(seq) OVER (PARTITION BY id ORDER BY seq) IS NULL AS is_current
FROM v
"""

USER_LEVEL_CHANGES_DAILY_SQL = """
WITH v AS (SELECT DISTINCT id, seq, change_ts, user_level FROM user_info),
     l AS (SELECT id, seq, change_ts, TRY_CAST(user_level AS BIGINT) AS level FROM v
           WHERE regexp_full_match(user_level, '[+-]?[0-9]+') AND TRY_CAST(user_level AS BIGINT) IS NOT NULL),
     p AS (SELECT *, lag(level) OVER (PARTITION BY id ORDER BY seq) AS prev FROM l)
SELECT CAST(timezone('UTC', change_ts) AS DATE) AS day,
       COUNT(*) FILTER (WHERE level > prev) AS raised,
       COUNT(*) FILTER (WHERE level < prev) AS lowered,
       COUNT(DISTINCT id) AS users
FROM p WHERE prev IS NOT NULL AND level <> prev GROUP BY 1
"""
