"""K-core decomposition by h-index iteration (Montresor et al. 2013).

Each node's upper bound starts at its degree and is lowered to the largest k such that k of its
neighbours have a bound of at least k. A node is recomputed only when one of those neighbours
drops below k. Once no node needs recomputing, all bounds are exact.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netledger.graph.edges import load_current_edges
from netledger.operators.combine import lookup, union_all
from netledger.storage import Scratch, stage

# Broadcasting this many node IDs takes tens of megabytes.
MAX_BROADCAST_NODES = 500_000


def _step(edges: DataFrame, bounds: DataFrame, n_stale: int) -> DataFrame:
    """Recompute the bounds of ``stale`` nodes and mark neighbours that depended on the old bounds as stale.

    Only the stale nodes' edges are shuffled. Neighbours are pre-aggregated by bound, and m edges allow
    only about sqrt(m) distinct bounds.
    """
    stale = bounds.filter("stale").selectExpr("node", "bound AS old")
    stale_edges = lookup(
        edges, F.broadcast(stale) if n_stale <= MAX_BROADCAST_NODES else stale, ["node"]
    )
    neighbour_bounds = lookup(
        stale_edges, bounds.selectExpr("node AS neighbour", "bound"), ["neighbour"]
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("node").orderBy(F.desc("bound"))
    )
    lowered = (
        neighbour_bounds.groupBy("node", "old", "bound")
        .count()
        .withColumn("supported", F.least("bound", cumulative_count))
        .groupBy("node", "old")
        .agg(F.max("supported").alias("new"))
        .filter("new < old")
        .drop("old")
    )
    # A neighbour lowered in this same iteration still relied on this node's old bound, so check its new bound.
    joined = lookup(
        lookup(neighbour_bounds, lowered, ["node"]),
        lowered.toDF("neighbour", "fell_to"),
        ["neighbour"],
        "left",
    )
    invalidated = joined.filter(
        "coalesce(fell_to, bound) BETWEEN new + 1 AND old"
    ).selectExpr("neighbour AS node")
    updates = (
        bounds.drop("stale"),
        lowered.toDF("node", "bound"),
        invalidated.withColumn("stale", F.lit(True)),
    )
    agg_exprs = (
        F.max("degree").alias("degree"),
        F.min("bound").alias("bound"),
        F.expr("count(stale) > 0 AS stale"),
    )
    return union_all(updates).groupBy("node").agg(*agg_exprs)


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``degree`` and exact ``core_number``."""
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.stage(edges)
        degrees = edges.groupBy("node").agg(F.count("*").alias("degree"))
        bounds, n_stale = scratch.stage_and_count(
            degrees.selectExpr("*", "degree AS bound", "true AS stale"), "stale"
        )
        while n_stale:
            bounds, n_stale = scratch.stage_and_count(
                _step(edges, bounds, n_stale), "stale"
            )
            scratch.keep_only(edges, bounds)
        return stage(
            bounds.selectExpr("node", "degree", "CAST(bound AS int) AS core_number")
        )


def peer_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's core number: the largest k for which it belongs to a subgraph of minimum degree k."""
    with Scratch(spark) as scratch:
        return core_numbers(
            load_current_edges(spark, data_dir, scratch)
        ).withColumnRenamed("node", "asn")
