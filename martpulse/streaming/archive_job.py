"""A continuous archive of collector posts, and the tables rebuilt from it.

Every stamped post becomes one JSON line in the folder of its UTC day. The file
sink's log of finished batches makes each line appear once, also after a restart.
What a lost table held can be read back from a day's lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martpulse.functions.time import timestamp_day
from martpulse.operators import ingest
from martpulse.session import new_run_dir
from martpulse.sources.sinks import table_exists
from martpulse.sources.tables import read_stream
from martpulse.streaming.runner import run_to_end, start

REJECT_SCHEMA = "post_id bigint, received_at timestamp, body string"


def start_archive(posts: DataFrame, root: str, trigger: str | None = None) -> list[StreamingQuery]:
    """Start archiving posts under ``archive``; bodies that are not JSON objects go to ``rejects``."""
    lines = ingest.stamp_and_route(posts).select("log_date", F.col("record").alias("value"))
    archive = lines.writeStream.format("text").option("path", f"{root}/archive").partitionBy("log_date")
    rejects = ingest.post_rejects(posts).writeStream.format("parquet").option("path", f"{root}/rejects")
    return [start(archive, f"{root}/checkpoints/archive", trigger), start(rejects, f"{root}/checkpoints/rejects", trigger)]


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archived posts with their fields as text: those of a log record, ``topic`` and the receive time ``ts``.

    A filter on ``log_date`` reads only that day's lines.
    """
    lines = (spark.read.text(f"{root}/archive") if table_exists(spark, f"{root}/archive")
             else spark.createDataFrame([], "value string, log_date date"))
    bodies = lines.select(F.col("log_date").cast("date").alias("log_date"), F.col("value").alias("body"),
                          F.monotonically_increasing_id().alias("post_id"))
    topic = F.when(F.col("type") == "startup", "startup").otherwise("event")
    return (ingest.parse_log_posts(bodies, "log_date").withColumn("topic", topic)
            .withColumnRenamed("client_ts", "ts").drop("post_id", "parsed"))


def rebuilt_device_days(archive: DataFrame) -> DataFrame:
    """The first start of every device and day: (log_date, mid, ts)."""
    return (archive.where((F.col("topic") == "startup") & F.col("mid").isNotNull())
            .groupBy("log_date", "mid").agg(F.min("ts").alias("ts")))


def archive_summary(archive: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per UTC day: posts received and rejected, and starts, events, devices and times read back from the archive."""
    is_start = F.col("topic") == "startup"
    days = archive.groupBy(F.col("log_date").alias("day")).agg(
        F.count_if(is_start).alias("starts"), F.count_if(~is_start).alias("events"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    devices = rebuilt_device_days(archive).groupBy(F.col("log_date").alias("day")).agg(F.count("*").alias("devices"))
    refused = rejects.groupBy(timestamp_day("received_at").alias("day")).agg(F.count("*").alias("rejected"))
    both = days.join(devices, "day", "left").join(refused, "day", "full")
    n = {c: F.coalesce(c, F.lit(0)) for c in ("rejected", "starts", "events", "devices")}
    received = (n["rejected"] + n["starts"] + n["events"]).alias("received")
    return both.select("day", received, *[c.alias(k) for k, c in n.items()], "first_ts", "last_ts")


def archive_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the collector posts and return what every day's archive holds."""
    root = new_run_dir(spark, "archive_replay_job")
    for query in start_archive(read_stream(spark, data_dir, "log_posts"), root):
        run_to_end(query)
    rejects = (spark.read.schema(REJECT_SCHEMA).parquet(f"{root}/rejects") if table_exists(spark, f"{root}/rejects")
               else spark.createDataFrame([], REJECT_SCHEMA))
    return archive_summary(read_archive(spark, root), rejects)


# Reference SQL (DuckDB, one view per input table).

ARCHIVE_SUMMARY_SQL = """
WITH p AS (SELECT epoch_us(received_at) // 1000 AS ts, make_timestamp(epoch_us(received_at))::DATE AS day,
                  CASE WHEN json_valid(body) THEN body END AS b FROM log_posts),
k AS (SELECT *, coalesce(json_type(b) = 'OBJECT', false) AS kept FROM p),
s AS (SELECT *, kept AND coalesce(json_type(b, '$.type') = 'VARCHAR' AND b ->> '$.type' = 'startup', false) AS start,
             CASE WHEN json_type(b, '$.mid') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN b ->> '$.mid' END AS mid FROM k)
SELECT day, COUNT(*) AS received, COUNT(*) FILTER (NOT kept) AS rejected, COUNT(*) FILTER (start) AS starts,
       COUNT(*) FILTER (kept AND NOT start) AS events, COUNT(DISTINCT mid) FILTER (start) AS devices,
       MIN(ts) FILTER (kept) AS first_ts, MAX(ts) FILTER (kept) AS last_ts
FROM s GROUP BY day
"""
