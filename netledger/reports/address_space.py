"""Prefix origin reports. Prefixes are compared as parsed CIDR blocks, regardless of their text format."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netledger.functions.addresses import format_prefix
from netledger.operators.combine import lookup
from netledger.operators.history import latest_snapshot
from netledger.operators.prefixes import (
    aggregate_blocks,
    containing_blocks,
    valid_blocks,
)
from netledger.sources.tables import read_table
from netledger.storage import stage


def _current_blocks(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Return the distinct valid CIDR blocks in each network's latest snapshot."""
    prefixes = read_table(spark, data_dir, "prefixes")
    return valid_blocks(
        latest_snapshot(prefixes).select("asn", "ip_version", "prefix", *extra_columns)
    ).distinct()


def _format_prefix(bits_column: str) -> Column:
    return format_prefix(bits_column, F.col("ip_version"))


def multi_origin_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current prefixes with multiple origin ASNs (MOAS), a sign of a hijack or an incomplete migration."""
    return (
        _current_blocks(spark, data_dir, "description")
        .groupBy("ip_version", "bits")
        .agg(
            F.sort_array(F.collect_set("asn")).alias("origins"),
            F.count_distinct("description").alias("n_descriptions"),
        )
        .withColumn("n_origins", F.size("origins").cast("long"))
        .filter("n_origins > 1")
        .select(
            "ip_version",
            _format_prefix("bits").alias("prefix"),
            "n_origins",
            "origins",
            "n_descriptions",
        )
    )


def prefix_origin_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prefixes withdrawn by a network that was still being fetched and later originated by another."""
    prefixes = read_table(spark, data_dir, "prefixes")
    block_key = ["ip_version", "bits"]
    raw_prefix_periods = prefixes.groupBy("asn", "ip_version", "prefix").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
    )
    origin_periods = (
        valid_blocks(raw_prefix_periods)
        .groupBy(*block_key, "asn")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    # A prefix cannot move between origins first seen on the same day, so only each day's lowest and highest new
    # ASN matter. This limits each window partition to one row per date, however many networks list a prefix.
    new_origins = origin_periods.groupBy(*block_key, "first_seen").agg(
        F.min("asn").alias("to_asn"),
        F.max(F.struct("asn", "last_seen")).alias("last_newcomer"),
    )
    origin_changes = (
        new_origins.withColumn(
            "giver",
            F.lag("last_newcomer").over(
                Window.partitionBy(*block_key).orderBy("first_seen")
            ),
        )
        .select(*block_key, "giver.*", "to_asn", "first_seen")
        .filter("last_seen < first_seen")
    )
    last_fetch_dates = prefixes.groupBy("asn", "ip_version").agg(
        F.max("snapshot_date").alias("last_fetched")
    )
    return (
        lookup(origin_changes, last_fetch_dates, ["asn", "ip_version"])
        .filter("last_fetched > last_seen")
        .withColumns(
            {
                "prefix": _format_prefix("bits"),
                "gap_days": F.datediff("first_seen", "last_seen"),
            }
        )
        .selectExpr(
            "ip_version",
            "prefix",
            "asn AS from_asn",
            "to_asn",
            "last_seen",
            "first_seen",
            "gap_days",
        )
    )


def covering_prefix_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each current prefix's most specific covering prefix and flag whether it has a different origin."""
    announcements = stage(_current_blocks(spark, data_dir))
    blocks = announcements.groupBy("ip_version", "bits").agg(
        F.min("asn").alias("first_origin")
    )
    origins = blocks.withColumnRenamed("bits", "cover")
    longest_matches = (
        containing_blocks(blocks, ["ip_version"])
        .filter("cover <> bits")
        .groupBy("ip_version", "bits")
        .agg(F.count("*").alias("n_covers"), F.max("cover").alias("cover"))
    )
    with_covers = lookup(
        announcements,
        lookup(longest_matches, origins, ["ip_version", "cover"]),
        ["ip_version", "bits"],
        "left",
    )
    same_origin_covers = announcements.selectExpr(
        "asn", "ip_version", "bits AS cover", "asn AS own_origin"
    )
    return (
        lookup(with_covers, same_origin_covers, ["asn", "ip_version", "cover"], "left")
        .select(
            "asn",
            "ip_version",
            _format_prefix("bits").alias("prefix"),
            F.coalesce("n_covers", F.lit(0)).alias("n_covers"),
            _format_prefix("cover").alias("covering_prefix"),
            F.coalesce("own_origin", "first_origin").alias("covering_asn"),
        )
        .withColumn("foreign_cover", F.expr("covering_asn <> asn"))
    )


def prefix_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each network's current prefixes into the minimal equivalent CIDR list, for use in route filters."""
    merged = aggregate_blocks(
        stage(_current_blocks(spark, data_dir)), ["asn", "ip_version"]
    )
    return merged.select(
        "asn", "ip_version", _format_prefix("bits").alias("merged_prefix"), "n_listed"
    )
