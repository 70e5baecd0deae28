"""Stored tables with one current row per key, and the job that keeps them small."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martpulse.functions.time import epoch_ms_day, shop_date, timestamp_day
from martpulse.session import new_run_dir
from martpulse.sources.sinks import compact_versions, read_versions, write_version
from martpulse.sources.tables import read_table

BATCHES = 4


@dataclass(frozen=True)
class StoredTable:
    """Where a table's rows come from, which row of a key is the current one, and what its folders stand for."""
    source: str
    arrival: str
    day: Column
    keys: list[str]
    order: list[str]
    first: bool = False
    folder: str = "day"

    def rows(self, source: DataFrame) -> DataFrame:
        """Input rows with a day and all keys, each counted as one delivery."""
        dated = source.withColumn("day", self.day).withColumn("delivered", F.lit(1).cast("long"))
        if self.folder == "month":
            dated = dated.withColumn("month", F.trunc("day", "month"))
        return dated.dropna(subset=[k for k in self.keys if k != "id"])

    def current(self, versions: DataFrame) -> DataFrame:
        """One row per key, with the deliveries of all its versions.

        A day filter on the result reaches the scan if the day is among the keys.
        """
        rest = [c for c in versions.columns if c not in {*self.keys, *self.order, "delivered", "batch_id"}]
        row = F.struct(*self.order, *rest)
        return (versions.groupBy(*self.keys).agg((F.min if self.first else F.max)(row).alias("r"),
                                                 F.sum("delivered").alias("delivered"))
                .select(*self.keys, "r.*", "delivered"))


def stored_tables() -> dict[str, StoredTable]:
    """A device's first start of a day, an order (its day never changes), and a user's latest profile.

    Few profiles change on any one day of many years, so users lie in folders by month.
    """
    return {
        "device_day": StoredTable("startup_logs", "log_id", epoch_ms_day("ts"), ["day", "mid"], ["ts", "log_id"], True),
        "orders": StoredTable("order_info", "seq", shop_date("create_time"), ["day", "id"], ["seq"]),
        "users": StoredTable("user_info", "seq", timestamp_day("change_ts"), ["id"], ["seq"], folder="month"),
    }


def store_in_batches(source: DataFrame, stored: StoredTable, table: str, batches: int = BATCHES) -> None:
    """Store rows in order of arrival, as ``batches`` versions of about equal size."""
    arrival = F.col(stored.arrival)
    shares = [i / batches for i in range(1, batches)]
    ends = source.agg(F.percentile_approx(arrival, shares).alias("e")).first()["e"] or [0] * len(shares)
    parts = [arrival.isNull() | (arrival <= ends[0]),
             *[(arrival > low) & (arrival <= high) for low, high in zip(ends, ends[1:])], arrival > ends[-1]]
    for batch_id, part in enumerate(parts):
        rows = stored.current(stored.rows(source.where(part)))
        write_version(rows.hint("rebalance", stored.folder), table, batch_id, [stored.folder])


def table_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store starts, orders and users in batches, compact the tables, and count deliveries and rows left per day."""
    root = new_run_dir(spark, "table_compaction_job")
    counts = []
    for name, stored in stored_tables().items():
        source, table = read_table(spark, data_dir, stored.source), f"{root}/{name}"
        schema = stored.current(stored.rows(source)).schema.add("batch_id", "integer")
        store_in_batches(source, stored, table)
        compact_versions(spark, table, stored.current, [stored.folder], schema)
        counts.append(read_versions(spark, table, schema).groupBy(F.lit(name).alias("table_name"), "day")
                      .agg(F.sum("delivered").alias("delivered"), F.count("*").alias("stored")))
    devices, orders, users = counts
    return devices.unionByName(orders).unionByName(users)


# Reference SQL (DuckDB, one view per input table).

TABLE_COMPACTION_SQL = r"""
SELECT 'device_day' AS table_name, CAST(epoch_ms(ts) AS DATE) AS day, COUNT(*) AS delivered, COUNT(DISTINCT mid) AS stored
FROM startup_logs WHERE mid IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'orders', CAST(create_time[:10] AS DATE), COUNT(*), COUNT(DISTINCT id) FROM order_info
WHERE regexp_full_match(create_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') GROUP BY 2
UNION ALL
SELECT 'users', day, CAST(SUM(n) AS BIGINT), COUNT(*)
FROM (SELECT CAST(arg_max(change_ts, seq) AS DATE) AS day, COUNT(*) AS n FROM user_info GROUP BY id) GROUP BY 2
"""
