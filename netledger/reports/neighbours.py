"""Peer reports: names, reciprocity, peering candidates, similarity and shared locations."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.functions.text import is_non_empty
from netledger.graph.edges import load_current_edges
from netledger.operators.combine import lookup, union_all
from netledger.operators.history import latest_snapshot
from netledger.operators.overlap import (
    common_items,
    find_similar_sets,
    top_overlaps,
    with_set_sizes,
)
from netledger.sources.tables import read_table
from netledger.storage import Scratch, stage

# Peering location type -> source table.
VENUES = {"exchange": "public_peering", "facility": "private_peering"}


def peer_name_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every peer ever listed, with its latest name (ties broken by frequency) and a watchlist flag."""
    listings = (
        read_table(spark, data_dir, "peers")
        .filter(is_non_empty("peer"))
        .groupBy("peer", "description", "asn")
        .agg(
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
        )
    )
    peer_stats = listings.groupBy("peer").agg(
        F.count_distinct("asn").alias("n_listers"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    names = (
        listings.filter(is_non_empty("description"))
        .groupBy("peer", "description", "last_seen")
        .agg(F.count("*").alias("votes"))
        .groupBy("peer")
        .agg(
            F.expr(
                "min_by(description, struct(-unix_date(last_seen), -votes, description)) AS peer_name"
            ),
            F.count_distinct("description").alias("n_names"),
        )
    )
    watchlist = read_table(spark, data_dir, "networks").selectExpr(
        "asn AS peer", "true AS watched"
    )
    return (
        peer_stats.join(names, "peer", "left")
        .join(watchlist, "peer", "left")
        .fillna({"n_names": 0, "watched": False})
        .select(
            "peer",
            "peer_name",
            "n_names",
            "n_listers",
            "first_seen",
            "last_seen",
            "watched",
        )
    )


def peer_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each network's current peers that also list it, among those whose own peer list is known."""
    latest_peers = latest_snapshot(read_table(spark, data_dir, "peers")).filter(
        "peer <> '' AND peer <> asn"
    )
    edges = stage(latest_peers.select("asn", "ip_version", "peer").distinct())
    checkable_peers = edges.selectExpr(
        "asn AS peer", "ip_version", "true AS checkable"
    ).distinct()
    reverse_edges = edges.selectExpr(
        "peer AS asn", "ip_version", "asn AS peer", "true AS mutual"
    )
    return (
        lookup(
            edges.join(reverse_edges, edges.columns, "left"),
            checkable_peers,
            ["peer", "ip_version"],
            "left",
        )
        .groupBy("asn", "ip_version")
        .agg(
            F.count("*").alias("n_peers"),
            F.count("checkable").alias("n_checkable"),
            F.count("mutual").alias("n_mutual"),
        )
        .withColumn("mutual_share", F.try_divide("n_mutual", "n_checkable"))
    )


def private_peering_candidates(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Rank each network's peering candidates by shared facility count, excluding current and past peers."""
    facilities = latest_snapshot(read_table(spark, data_dir, "private_peering")).filter(
        "url IS NOT NULL"
    )
    memberships = facilities.selectExpr("asn AS owner", "url AS item").distinct()
    edges = read_table(spark, data_dir, "peers").filter("peer IS NOT NULL")
    peer_pairs = edges.selectExpr("stack(2, asn, peer, peer, asn) AS (a, b)").distinct()
    return top_overlaps(memberships, peer_pairs, top_n).selectExpr(
        "a AS asn", "place", "b AS candidate", "n_shared", "first_item AS first_url"
    )


def approx_similar_networks(
    spark: SparkSession,
    data_dir: str,
    min_jaccard: Fraction = Fraction(7, 10),
    min_peers: int = 5,
) -> DataFrame:
    """Find pairs of networks whose current peer sets have high Jaccard similarity, with no false negatives.

    Such networks often belong to the same operator.
    """
    latest_peers = latest_snapshot(read_table(spark, data_dir, "peers")).filter(
        is_non_empty("peer")
    )
    memberships = stage(
        latest_peers.selectExpr("asn AS owner", "peer AS item").distinct()
    )
    return find_similar_sets(memberships, min_jaccard, min_peers).withColumnsRenamed(
        {"a": "asn_a", "b": "asn_b"}
    )


def peer_link_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchanges and facilities that both networks of each current peer link list in the registry.

    ``venue`` classifies the overlap, and is 'unknown' if either network lists no locations. Only the locations
    of the network with fewer are looked up, so a carrier with many locations costs no more than any other.
    """
    with Scratch(spark) as scratch:
        edges = stage(
            load_current_edges(spark, data_dir, scratch)
            .filter("node < neighbour")
            .toDF("a", "b")
        )
        listings = union_all(
            latest_snapshot(read_table(spark, data_dir, table), scratch)
            .filter("url IS NOT NULL")
            .selectExpr("asn AS owner", f"struct('{kind}' AS kind, url) AS item")
            for kind, table in VENUES.items()
        )
        locations = stage(listings.distinct())
    edges_with_sizes = with_set_sizes(edges, locations)
    urls = (
        f"sort_array(collect_list(item.url) FILTER (WHERE item.kind = '{kind}')) AS {kind}_urls"
        for kind in VENUES
    )
    venue = """CASE WHEN count(size_a) = 0 THEN 'unknown'
                    WHEN min(item.kind) < max(item.kind) THEN 'both'
                    ELSE coalesce(min(item.kind) || '_only', 'neither') END AS venue"""
    return (
        union_all([edges, edges_with_sizes, common_items(edges_with_sizes, locations)])
        .groupBy(F.col("a").alias("asn_a"), F.col("b").alias("asn_b"))
        .agg(*map(F.expr, (*urls, venue)))
    )
