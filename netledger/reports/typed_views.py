"""Cleaned, typed views of the raw string columns. Invalid values never fail a view or drop a row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.functions import addresses
from netledger.functions.dates import parse_iso_date
from netledger.functions.quantities import prefix_count, speed_mbps
from netledger.functions.text import empty_as_null, is_non_empty, null_as_empty, strip
from netledger.operators.history import unpivot_ip_versions
from netledger.operators.prefixes import with_parsed_prefix
from netledger.sources.tables import read_table


def public_peering_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return public peering ports with trimmed addresses, speed in Mbit/s and the exchange ID."""
    ports_df = read_table(spark, data_dir, "public_peering").withColumn(
        "ipaddr4", empty_as_null(strip("ipaddr4"))
    )
    return ports_df.select(
        "row_id",
        "asn",
        "snapshot_date",
        empty_as_null(strip("exchange_name")).alias("exchange_name"),
        F.regexp_extract("url", r"/ix/([0-9]{1,18})\z", 1)
        .try_cast("long")
        .alias("exchange_id"),
        "ipaddr4",
        addresses.ipv4_number("ipaddr4").alias("ipv4_number"),
        empty_as_null(F.lower(strip("ipaddr6"))).alias("ipaddr6"),
        speed_mbps("speed").alias("speed_mbps"),
    )


def prefix_counts_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both sites' prefix counts as numbers, with each record's age and count of unparseable fields."""
    typed_columns = {
        "ipv4_count": prefix_count("ipv4_prefixes"),
        "ipv6_count": prefix_count("ipv6_prefixes"),
        "updated_on": parse_iso_date(strip("last_updated")),
    }
    parse_error_flags = [
        F.when(is_non_empty(strip(source)) & F.col(target).isNull(), 1).otherwise(0)
        for source, target in zip(
            ("ipv4_prefixes", "ipv6_prefixes", "last_updated"), typed_columns
        )
    ]
    return (
        read_table(spark, data_dir, "prefix_counts")
        .withColumns(typed_columns)
        .withColumns(
            {
                "age_days": F.datediff("snapshot_date", "updated_on"),
                "n_unreadable": sum(parse_error_flags),
            }
        )
        .select(
            "asn",
            "site",
            "snapshot_date",
            "content_key",
            *typed_columns,
            "age_days",
            "n_unreadable",
        )
    )


def prefixes_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw prefix string with its verdict and, if valid, its canonical form and address range."""
    raw_prefixes_df = (
        read_table(spark, data_dir, "prefixes")
        .filter("prefix IS NOT NULL")
        .groupBy("ip_version", "prefix")
        .agg(F.count("*").alias("n_rows"))
    )
    ip_version = F.col("ip_version")
    return with_parsed_prefix(raw_prefixes_df).select(
        *raw_prefixes_df.columns,
        "verdict",
        addresses.format_prefix("bits", ip_version).alias("canonical"),
        F.length("bits").alias("prefix_length"),
        addresses.first_address_hex("bits", ip_version).alias("first_hex"),
        addresses.last_address_hex("bits", ip_version).alias("last_hex"),
    )


def explode_addresses(presence_df: DataFrame, *id_columns: str) -> DataFrame:
    """Explode the ``ipv4`` and ``ipv6`` address lists into one ``ip_version`` and ``address`` row per item."""
    unpivoted_df = presence_df.select(
        *id_columns, unpivot_ip_versions(F.col("ipv4"), F.col("ipv6"), "cell")
    )
    return unpivoted_df.select(
        *id_columns,
        "ip_version",
        F.explode(addresses.split_address_cell("cell")).alias("address"),
    )


def exchange_address_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per network, date, exchange and listed address. Malformed addresses are kept and flagged."""
    presence_df = read_table(spark, data_dir, "exchange_presence")
    normalized_df = presence_df.withColumn(
        "exchange_name", null_as_empty("exchange_name")
    )
    addresses_df = explode_addresses(
        normalized_df, "asn", "snapshot_date", "exchange_name"
    )
    return (
        addresses_df.groupBy(*addresses_df.columns)
        .agg(F.count("*").alias("n_listed"))
        .withColumn(
            "well_formed", addresses.is_valid_address("address", F.col("ip_version"))
        )
    )
