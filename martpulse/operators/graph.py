"""Graph analytics as iterated DataFrame joins: account rings and page ranking.

Each iteration is a join and an aggregation over the edge list, so the work is
spread over the cluster like any other shuffle; the driver only reads one
number per round to decide whether to stop. Lineage is cut with reliable
checkpoints in the shared checkpoint folder, so a lost executor recomputes at
most a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martpulse.operators.common import global_positions
from martpulse.session import partitions_for, shuffle_partitions, work_root

DAMPING = 0.85


def _cut(df: DataFrame) -> DataFrame:
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def account_device_edges(startup_logs: DataFrame, event_logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Account nodes (every non-null uid) and account-device edges (rows carrying both)."""
    pick = ["uid", "mid"]
    rows = startup_logs.select(*pick).unionByName(event_logs.select(*pick)).where(F.col("uid").isNotNull())
    accounts = rows.select("uid").distinct()
    edges = rows.where(F.col("mid").isNotNull()).distinct()
    return accounts, edges


def _propagate_labels(accounts: DataFrame, edges: DataFrame, checkpoint_every: int) -> DataFrame:
    """Label every account with the smallest account id of its component.

    Labels flow account -> device -> account (each device takes the smallest
    label of its accounts, each account the smallest of its devices), and each
    round also jumps every label to its own label's label, which shortens long
    chains, so the number of rounds grows with the log of the diameter.
    """
    labels = _cut(accounts.select("uid", F.col("uid").alias("label")))
    rounds = 0
    while True:
        rounds += 1
        device_label = (edges.join(labels, "uid").groupBy("mid").agg(F.min("label").alias("dlabel")))
        via_devices = (edges.join(device_label, "mid").groupBy("uid").agg(F.min("dlabel").alias("nlabel")))
        stepped = (labels.join(via_devices, "uid", "left")
                   .select("uid", F.least("label", F.coalesce("nlabel", "label")).alias("label")))
        jumped = (stepped.join(stepped.select(F.col("uid").alias("label"), F.col("label").alias("jump")),
                               "label", "left")
                  .select("uid", F.least("label", F.coalesce("jump", "label")).alias("label")))
        new = _cut(jumped) if rounds % checkpoint_every == 0 else jumped
        changed = (new.join(labels.withColumnRenamed("label", "old"), "uid")
                   .where(F.col("label") != F.col("old")).count())
        labels = new
        if changed == 0:
            return labels


def account_components(startup_logs: DataFrame, event_logs: DataFrame) -> DataFrame:
    """One row per account: its component (smallest uid), and the component's account and device counts."""
    accounts, edges = account_device_edges(startup_logs, event_logs)
    edges = _cut(edges)
    parts = partitions_for(edges.count())
    with shuffle_partitions(edges.sparkSession, parts):
        edges = edges.coalesce(parts)
        labels = _cut(_propagate_labels(accounts, edges, checkpoint_every=2))
    sizes = labels.groupBy(F.col("label").alias("component")).agg(F.count("*").alias("accounts"))
    devices = (edges.join(labels, "uid").select("mid", F.col("label").alias("component")).distinct()
               .groupBy("component").agg(F.count("*").alias("devices")))
    return (labels.select("uid", F.col("label").alias("component"))
            .join(sizes, "component")
            .join(devices, "component", "left")
            .select("uid", "component", "accounts",
                    F.coalesce("devices", F.lit(0)).cast("long").alias("devices")))


def _small_enough(change: float, previous: float | None, rounds: int, tolerance: float,
                  damping: float) -> bool:
    """Stop once the remaining error is below ``tolerance``.

    The change shrinks by a factor rho per round, observed over the last
    ``rounds`` rounds (never taken above ``damping``, the worst case, nor below
    0.5); the error left after a round is at most change * rho / (1 - rho).
    """
    if previous is None or previous <= 0:
        return False
    rho = min(damping, max(0.5, (change / previous) ** (1.0 / rounds)))
    return change * rho / (1 - rho) < tolerance


def page_rank(edges: DataFrame, damping: float = DAMPING, precision: float = 1e-7,
              rounds_per_check: int = 10) -> DataFrame:
    """Weighted PageRank of a directed graph given as (src, dst, weight) rows.

    The mass of pages without outgoing edges is shared evenly by all pages. As
    that gives each page the same share of a constant, it is left out of the
    rounds and made up for at the end, by scaling the ranks to a sum of 1: no page
    is linked with all others. Rounds are chained
    ``rounds_per_check`` at a time in one plan, then checkpointed and checked.
    Every rank is at least (1 - damping) / n, so iteration stops when the
    estimated remaining L1 error falls below ``precision`` times that bound.
    """
    spark: SparkSession = edges.sparkSession
    edges = _cut(edges.select("src", "dst", "weight"))
    parts = partitions_for(edges.count())
    with shuffle_partitions(spark, parts):
        return _page_rank(spark, edges.coalesce(parts), damping, precision, rounds_per_check)


def _page_rank(spark: SparkSession, edges: DataFrame, damping: float, precision: float,
               rounds_per_check: int) -> DataFrame:
    nodes = (edges.select(F.col("src").alias("page")).unionByName(edges.select(F.col("dst").alias("page")))
             .distinct())
    nodes = _cut(nodes)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "page string, rank double, position int")
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    links = (edges.join(out_weight, "src")
             .select("src", "dst", (F.col("weight") / F.col("total")).alias("p")))
    # An edge of no weight to itself keeps a page without incoming edges among the ranks.
    own = nodes.select(F.col("page").alias("src"), F.col("page").alias("dst"), F.lit(0.0).alias("p"))
    return _iterate_ranks(nodes, _cut(links.unionByName(own)), n, damping, precision, rounds_per_check)


def _iterate_ranks(nodes: DataFrame, matrix: DataFrame, n: int, damping: float,
                   precision: float, rounds_per_check: int) -> DataFrame:
    tolerance = precision * (1 - damping) ** 2 / n  # the ranks' sum is at least 1 - damping before it is scaled to 1
    ranks = _cut(nodes.select("page", F.lit(1.0 / n).alias("rank")))

    def step(r: DataFrame) -> DataFrame:
        flow = (matrix.join(r.withColumnRenamed("page", "src"), "src")
                .groupBy(F.col("dst").alias("page")).agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        return flow.select("page", (F.lit((1 - damping) / n) + F.lit(damping) * F.col("inflow")).alias("rank"))

    previous_change = None
    while True:
        current = ranks
        for _ in range(rounds_per_check - 1):
            current = step(current)
        before_last = _cut(current)
        current = _cut(step(before_last))
        change = (current.join(before_last.withColumnRenamed("rank", "old"), "page")
                  .agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("d")).first()["d"]) or 0.0
        ranks = current
        if change < tolerance or _small_enough(change, previous_change, rounds_per_check, tolerance, damping):
            break
        previous_change = change
    total = ranks.agg(F.sum("rank")).first()[0]
    order = [F.col("rank").desc(), F.col("page").try_cast("decimal(38,0)").asc_nulls_last(), F.col("page").asc()]
    return global_positions(ranks.withColumn("rank", F.col("rank") / total), order)
