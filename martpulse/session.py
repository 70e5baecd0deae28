"""Session set-up and the shared work folder for checkpoints and job tables."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on; anything else is left to the cluster's own config.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

#: Up to this size small shuffle partitions are put together; hash tables take about 20 times as much.
PARTITION_SIZE = "16m"
#: Size of rows that a Python worker gets at once where its memory counts.
BATCH_SIZE = "3m"


def build_session(master: str | None = None, app_name: str = "martpulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh temporary folder, since a machine-local folder is not
    visible to the executors of a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="martpulse-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """The path of a fresh folder for one run of job ``name``; writing to it creates it."""
    return f"{work_root(spark)}/martpulse/{name}/{uuid.uuid4().hex}"


@contextmanager
def shuffle_partitions(spark: SparkSession, partitions: int):
    """Run a block with ``partitions`` shuffle partitions; the session value is restored after."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(max(1, int(partitions))))
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def small_batches(spark: SparkSession, size: str = BATCH_SIZE):
    """Run a block whose Python workers get rows in batches of about ``size``, however long their texts are.

    Only what is computed within the block counts, such as a write.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, size)
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def sized_shuffles(spark: SparkSession, rows: int, rows_per_partition: int = 250_000):
    """Run a block with shuffle partitions in proportion to ``rows`` of input, never fewer than the session has.

    So a task's sorts and hash tables stay as small however large the input is.
    Only what is computed within the block counts, such as a checkpoint.
    """
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, PARTITION_SIZE)
    try:
        with shuffle_partitions(spark, max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                                           partitions_for(rows, rows_per_partition))):
            yield
    finally:
        spark.conf.set(size, before)


def computed(result: Callable[..., DataFrame], *tables: DataFrame, rows_per_partition: int = 250_000) -> DataFrame:
    """``result`` of some tables, computed at once by tasks that don't grow with the tables."""
    spark = tables[0].sparkSession
    work_root(spark)
    with sized_shuffles(spark, sum(t.count() for t in tables), rows_per_partition):
        return result(*tables).checkpoint()


def partitions_for(rows: int, rows_per_partition: int = 1_000_000) -> int:
    """About one partition per ``rows_per_partition`` rows, at least one."""
    return max(1, math.ceil(rows / rows_per_partition))
