"""Declared schemas of the input tables and their batch and stream readers.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``. Streams read
the same files through the file source, with the declared schema, so a job can
be replayed from files exactly as it would consume its topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LOG_POSTS = _schema(("post_id", L), ("received_at", T.TimestampType()), ("body", S))

STARTUP_LOGS = _schema(
    ("log_id", L), ("mid", S), ("uid", S), ("appid", S), ("area", S), ("os", S),
    ("ch", S), ("type", S), ("vs", S), ("ts", L))

EVENT_LOGS = _schema(
    ("log_id", L), ("mid", S), ("uid", S), ("appid", S), ("area", S), ("os", S),
    ("ch", S), ("type", S), ("evid", S), ("pgid", S), ("npgid", S), ("itemid", S),
    ("ts", L))

ORDER_INFO = _schema(
    ("id", S), ("province_id", S), ("consignee", S), ("order_comment", S),
    ("consignee_tel", S), ("order_status", S), ("payment_way", S), ("user_id", S),
    ("img_url", S), ("total_amount", S), ("expire_time", S), ("delivery_address", S),
    ("create_time", S), ("operate_time", S), ("tracking_no", S), ("parent_order_id", S),
    ("out_trade_no", S), ("trade_body", S), ("seq", L), ("change_ts", T.TimestampType()))

ORDER_DETAIL = _schema(
    ("id", S), ("order_id", S), ("sku_name", S), ("sku_id", S), ("order_price", S),
    ("img_url", S), ("sku_num", S), ("seq", L), ("change_ts", T.TimestampType()))

USER_INFO = _schema(
    ("id", S), ("login_name", S), ("user_level", S), ("birthday", S), ("gender", S),
    ("seq", L), ("change_ts", T.TimestampType()))

_ENTRY = T.StructType([T.StructField("name", S, True), T.StructField("value", S, True)])
DB_CHANGES = _schema(
    ("change_id", L), ("entry_type", S), ("table_name", S), ("op", S),
    ("change_ts", T.TimestampType()), ("rows", T.ArrayType(T.ArrayType(_ENTRY))))

SCHEMAS: dict[str, T.StructType] = {
    "log_posts": LOG_POSTS,
    "startup_logs": STARTUP_LOGS,
    "event_logs": EVENT_LOGS,
    "order_info": ORDER_INFO,
    "order_detail": ORDER_DETAIL,
    "user_info": USER_INFO,
    "db_changes": DB_CHANGES,
}

# The message key of each stream: rows that share it are repeated deliveries.
MESSAGE_KEYS = {
    "startup_logs": "log_id",
    "event_logs": "log_id",
    "order_info": "id",
    "order_detail": "id",
    "user_info": "seq",
    "log_posts": "post_id",
    "db_changes": "change_id",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a stream of its files, with the declared schema.

    The file source wants a folder, so the folder is watched and only files of
    this table are taken; a table stored as a folder of part files works too.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def read_kafka_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "latest", **options: str) -> DataFrame:
    """Subscribe to one topic of text messages: (value, timestamp, partition, offset).

    Needs the Kafka connector on the classpath. ``posts_from_messages`` and
    ``records_from_messages`` turn the messages into what the jobs read.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().selectExpr("CAST(value AS STRING) AS value", "timestamp", "partition", "offset")


def _message_id() -> Column:
    """A number of its own for every message of a topic, ascending within a partition."""
    return F.shiftleft(F.col("partition").cast("long"), 48) + F.col("offset")


def posts_from_messages(messages: DataFrame) -> DataFrame:
    """Messages of a topic of raw collector posts with the columns of ``log_posts``."""
    return messages.select(_message_id().alias("post_id"), F.col("timestamp").alias("received_at"), F.col("value").alias("body"))


def records_from_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of one of the text topics with the columns that the jobs bind.

    Log records (``startup``, ``event``) are numbered as posts, change records
    (``order``, ``order_detail``, ``user``) as changes of one row.
    """
    number, record = _message_id(), F.col("value").alias("record")
    if topic in ("startup", "event"):
        return messages.select(number.alias("post_id"), record, F.lit(topic).alias("topic"))
    # A change's number leaves room for the rows of one statement, which a message has no more than one of.
    change = F.shiftleft(F.col("partition").cast("long"), 36) + F.col("offset")
    return messages.select(change.alias("change_id"), F.lit(1).alias("row_no"), F.col("timestamp").alias("change_ts"),
                           record, F.lit(topic).alias("topic"))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
