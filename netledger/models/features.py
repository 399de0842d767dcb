"""Numeric features for each watched network, derived from the history tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.operators.combine import union_all
from netledger.sources.tables import read_table

# Feature name -> (source table, expression whose distinct values are counted).
FOOTPRINT_COUNTS = {
    "n_exchanges": ("public_peering", "exchange_name"),
    "n_facilities": ("private_peering", "facility"),
    "n_prefixes": ("prefixes", "prefix"),
    "n_peers": ("peers", "peer"),
}


def with_distinct_counts(
    spark: SparkSession, data_dir: str, count_specs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return the watch list with a count of distinct non-null values across all dates per spec, defaulting to 0."""
    values = union_all(
        read_table(spark, data_dir, table).selectExpr(
            "asn", f"'{name}' AS kind", f"{value_expr} AS value"
        )
        for name, (table, value_expr) in count_specs.items()
    )
    distinct_counts = (
        values.filter("value IS NOT NULL")
        .distinct()
        .groupBy("asn")
        .agg(*(F.count_if(F.col("kind") == name).alias(name) for name in count_specs))
    )
    return (
        read_table(spark, data_dir, "networks")
        .join(distinct_counts, "asn", "left")
        .fillna(0, list(count_specs))
    )
