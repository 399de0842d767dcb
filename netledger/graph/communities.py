"""Community detection by greedy modularity optimization, with multiple merges per iteration.

Modularity discounts the edges expected from node degree alone, so a carrier that peers with
everyone does not collapse the graph into one community, as it does under label propagation.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.graph.edges import load_current_edges
from netledger.operators.combine import lookup
from netledger.session import run_concurrently
from netledger.storage import Scratch, stage


def _find_cluster_merges(
    edges: DataFrame, total_weight: int, resolution: float
) -> DataFrame:
    """Return this iteration's merges as a source cluster (``node``) and its highest-gain neighbour (``target``).

    A cluster only merges into a higher-strength cluster that is not itself merging, so clusters remain connected.
    """
    strengths = edges.groupBy("node").agg(
        F.sum("weight").cast("double").alias("strength")
    )
    neighbour_strengths = strengths.toDF("neighbour", "partner_strength")
    expected_weight = (
        F.col("strength") * F.col("partner_strength") * (resolution / total_weight)
    )
    candidate = F.struct(
        ((F.col("weight") - expected_weight) * (2 / total_weight)).alias("gain"),
        F.xxhash64(F.least("node", "neighbour"), F.greatest("node", "neighbour")).alias(
            "tie_break"
        ),
        F.col("neighbour").alias("target"),
        F.expr(
            "(partner_strength, xxhash64(neighbour)) > (strength, xxhash64(node))"
        ).alias("is_heavier"),
    )
    proposed_merges = (
        lookup(
            lookup(edges.filter("node <> neighbour"), strengths, ["node"]),
            neighbour_strengths,
            ["neighbour"],
        )
        .groupBy("node")
        .agg(F.max(candidate).alias("best"))
        .filter("best.gain > 0 AND best.is_heavier")
        .select("node", "best.target")
    )
    return lookup(
        proposed_merges,
        proposed_merges.selectExpr("node AS target"),
        ["target"],
        "left_anti",
    )


def _apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each merged cluster ID in ``column`` with its merge target."""
    joined = lookup(
        df, merges.selectExpr(f"node AS {column}", "target"), [column], "left"
    )
    return joined.withColumn(column, F.coalesce("target", column)).drop("target")


def modularity_clusters(edges: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign a ``cluster`` to each ``node`` of the staged edges. A higher resolution gives smaller clusters.

    The graph is contracted after every iteration until no merge would increase modularity. Each
    iteration includes the globally best merge, so an iteration without merges implies convergence.
    """
    spark = edges.sparkSession
    total_weight = max(edges.count(), 1)
    weighted_edges = edges.withColumn("weight", F.lit(1))
    clusters = edges.selectExpr("node AS member", "node AS cluster").distinct()
    with Scratch(spark) as scratch:
        while not (
            merges := scratch.stage(
                _find_cluster_merges(weighted_edges, total_weight, resolution)
            )
        ).isEmpty():
            contracted = _apply_merges(
                _apply_merges(weighted_edges, "node", merges), "neighbour", merges
            )
            contracted = contracted.groupBy("node", "neighbour").agg(
                F.sum("weight").alias("weight")
            )
            tables = contracted, _apply_merges(clusters, "cluster", merges)
            weighted_edges, clusters = run_concurrently(
                spark, [partial(scratch.stage, df) for df in tables]
            )
            scratch.keep_only(weighted_edges, clusters)
        return stage(clusters.selectExpr("member AS node", "cluster"))


def peer_communities(
    spark: SparkSession, data_dir: str, resolution: float = 1.0
) -> DataFrame:
    """Detect communities of networks that peer mostly with each other, each labelled by its minimum ASN.

    ``n_inside`` counts how many of a network's ``degree`` neighbours are in its community, and
    ``inside_share`` is the corresponding fraction for the whole community.
    """
    with Scratch(spark) as scratch:
        edges = stage(load_current_edges(spark, data_dir, scratch))
    clusters = modularity_clusters(edges, resolution)
    members = (
        lookup(
            lookup(edges, clusters, ["node"]),
            clusters.toDF("neighbour", "other_cluster"),
            ["neighbour"],
        )
        .groupBy("node", "cluster")
        .agg(
            F.count("*").alias("degree"),
            F.expr("count_if(cluster = other_cluster) AS n_inside"),
        )
    )
    communities = members.groupBy("cluster").agg(
        F.min("node").alias("community"),
        F.count("*").alias("community_size"),
        F.expr("sum(n_inside) / sum(degree) AS inside_share"),
    )
    return lookup(members, communities, ["cluster"]).selectExpr(
        "node AS asn",
        "community",
        "community_size",
        "degree",
        "n_inside",
        "inside_share",
    )
