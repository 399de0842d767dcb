"""Network footprint aggregates by date, location and type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.functions.dates import week_start
from netledger.functions.text import empty_as_null, is_non_empty, strip
from netledger.operators.combine import lookup, union_all
from netledger.operators.history import latest_snapshot
from netledger.plans import datasets as ds
from netledger.sinks.dated_tables import create_dated_table
from netledger.sources.tables import read_table
from netledger.storage import output_path, stage

PROFILE_COUNTS = {
    "n_ports": ds.PORTS,
    "n_facilities": ds.FACILITIES,
    "n_prefixes_v4": ds.PREFIX_V4,
    "n_prefixes_v6": ds.PREFIX_V6,
    "n_peers_v4": ds.PEER_V4,
    "n_peers_v6": ds.PEER_V6,
    "n_exchanges": ds.EXCHANGES,
}

# Dependency type -> (source table, column that identifies the dependency).
DEPENDENCIES = {
    "exchange": ("public_peering", "exchange_name"),
    "facility": ("private_peering", "facility"),
    "neighbour": ("peers", "peer"),
}


def network_daily_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a wide reporting table with each dataset's distinct row count per network and day."""
    keys = union_all(
        read_table(spark, data_dir, table.name).select(
            *ds.ROW_KEY, ds.dataset_of_row(datasets).alias("dataset")
        )
        for table, datasets in ds.group_by_table(tuple(PROFILE_COUNTS.values())).items()
    )
    profiles = (
        keys.distinct()
        .groupBy("asn", "snapshot_date")
        .agg(
            *(
                F.count_if(F.col("dataset") == dataset.name).alias(name)
                for name, dataset in PROFILE_COUNTS.items()
            )
        )
        .join(read_table(spark, data_dir, "networks"), "asn", "left")
        .select("asn", "snapshot_date", "net_name", "net_type", *PROFILE_COUNTS)
    )
    return create_dated_table(
        profiles, output_path(spark, output_dir, "network_profiles")
    )


def _normalize_place_name(col_name: str) -> Column:
    return F.coalesce(empty_as_null(F.lower(strip(col_name))), F.lit("unknown")).alias(
        col_name
    )


def facility_footprint_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count networks, facilities and presences by city, by country and overall, from the latest facility snapshots."""
    return (
        latest_snapshot(read_table(spark, data_dir, "private_peering"))
        .select(
            _normalize_place_name("country"),
            _normalize_place_name("city"),
            "asn",
            "facility",
        )
        .rollup("country", "city")
        .agg(
            F.count_distinct("asn").alias("n_networks"),
            F.count_distinct("facility").alias("n_facilities"),
            F.count_distinct("asn", "facility").alias("n_presences"),
        )
        .selectExpr(
            "if(country IS NULL, 'all', if(city IS NULL, 'country', 'city')) AS grain",
            "*",
        )
        .fillna("", ["country", "city"])
    )


def ipv6_adoption_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the networks that originate IPv4, IPv6 or both, per week and network type."""
    return (
        read_table(spark, data_dir, "prefixes")
        .filter(F.col("ip_version").isin(4, 6) & is_non_empty("prefix"))
        .groupBy("asn", week_start("snapshot_date").alias("week_start"))
        .agg(
            F.expr("bool_or(ip_version = 4) AS v4"),
            F.expr("bool_or(ip_version = 6) AS v6"),
        )
        .join(read_table(spark, data_dir, "networks"), "asn", "left")
        .groupBy("week_start", F.expr("coalesce(net_type, 'unknown') AS net_type"))
        .agg(
            F.count("*").alias("n_networks"),
            F.expr("count_if(NOT v6) AS n_v4_only"),
            F.expr("count_if(NOT v4) AS n_v6_only"),
            F.expr("count_if(v4 AND v6) AS n_dual"),
            F.expr("count_if(v6) / count(*) AS v6_share"),
        )
    )


def outage_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the networks that currently depend on each exchange, facility and peer, and those with no alternative."""
    dependencies = union_all(
        latest_snapshot(read_table(spark, data_dir, table)).selectExpr(
            f"'{kind}' AS kind", f"{column} AS name", "asn"
        )
        for kind, (table, column) in DEPENDENCIES.items()
    )
    dependencies = stage(dependencies.filter("name <> '' AND name <> asn").distinct())
    single_homed = dependencies.groupBy("kind", "asn").count().filter("count = 1")
    return (
        lookup(dependencies, single_homed, ["kind", "asn"], "left")
        .groupBy("kind", "name")
        .agg(F.count("*").alias("n_networks"), F.count("count").alias("n_cut_off"))
        .withColumn("cut_off_share", F.expr("n_cut_off / n_networks"))
    )
