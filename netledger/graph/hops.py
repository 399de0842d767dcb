"""Breadth-first search."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.graph.edges import load_current_edges
from netledger.operators.combine import lookup
from netledger.storage import Scratch, join_path, new_folder, stage, write_and_read


def shortest_hops(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from the sources with its distance (``hops``) and minimum predecessor (``via``).

    Each BFS level is written once. A neighbour of the frontier is unvisited unless it is in the current or
    previous level, so that check never reads the full visited set. Each time the distance doubles, edges
    into visited nodes are pruned so that traversing a long path does not rescan the graph's core.
    """
    spark = edges.sparkSession
    levels_dir = new_folder(spark, "levels")
    initial_frontier = sources.selectExpr("node", "nullif(node, node) AS via")
    previous = frontier = write_and_read(
        initial_frontier, join_path(levels_dir, "hops=0")
    )

    def read_visited() -> DataFrame:
        return spark.read.schema(
            initial_frontier.withColumn("hops", F.lit(0)).schema
        ).parquet(levels_dir)

    with Scratch(spark) as scratch:
        for hops in count(1):
            if frontier.isEmpty():
                return read_visited()
            if hops > 2 and hops.bit_count() == 1:
                edges = scratch.stage(
                    lookup(edges, read_visited().select("node"), ["node"], "left_anti")
                )
                scratch.keep_only(edges)
            reached = (
                lookup(
                    edges,
                    frontier.selectExpr("node AS neighbour"),
                    ["neighbour"],
                    "left_semi",
                )
                .groupBy("node")
                .agg(F.min("neighbour").alias("via"))
            )
            unvisited = lookup(reached, frontier.union(previous), ["node"], "left_anti")
            previous, frontier = frontier, write_and_read(
                unvisited, join_path(levels_dir, f"hops={hops}")
            )


def peer_hops_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's distance and next hop to the highest-degree network, or nulls if it is unreachable."""
    with Scratch(spark) as scratch:
        edges = stage(load_current_edges(spark, data_dir, scratch))
    degrees = edges.groupBy("node").count()
    hub = degrees.orderBy(F.desc("count"), "node").limit(1)
    return degrees.join(shortest_hops(edges, hub), "node", "left").selectExpr(
        "node AS asn", "hops", "via"
    )
