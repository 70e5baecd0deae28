"""What several operators share: words and shingles as columns, written stages, blocks of ids in order."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martpulse.session import work_root

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), lambda x: body(x)), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text between ASCII white space, as an array; none for a null text."""
    return F.coalesce(F.array_remove(F.split(text, WHITE_SPACE), ""), F.array().cast("array<string>"))


def shingle_hashes(items: Column, size: int = 5) -> Column:
    """One 64-bit hash per run of ``size`` items; of all items if there are fewer."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(items) - (size - 1), F.lit(1))),
                       lambda i: F.xxhash64(F.slice(items, i, size)))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The rows survive a lost executor, later steps don't compute them again, and
    Spark knows their size when it picks a join.
    """
    path = f"{work_root(df.sparkSession)}/martpulse-text/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Mark a written table for sending to every task if it has at most ``rows`` rows; a larger one is shuffled."""
    return F.broadcast(df) if df.count() <= rows else df


def block_starts(df: DataFrame, key: str, blocks: int) -> list[int]:
    """Existing values of a whole-number key that cut its rows into about ``blocks`` equal runs."""
    shares = [i / blocks for i in range(blocks)]
    found = df.agg(F.percentile_approx(key, shares, max(10_000, 20 * blocks)).alias("s")).first()["s"]
    return sorted(set(found or []))


def block_of(key: Column, starts: list[int]) -> Column:
    """The last block whose start is not above ``key``, found by halving."""
    steps = [1 << i for i in reversed(range(len(starts).bit_length()))]
    limits = F.array(*[F.lit(s).cast("long") for s in starts])
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        F.get(limits, at + step) <= key, at + step).otherwise(at))


def task_slots(df: DataFrame) -> int:
    """Partitions a shuffle of this session has, the measure for cutting work into blocks."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
