"""Approximate aggregates from mergeable sketches. Each scans its input once and shuffles only bounded-size sketches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.functions.dates import MICROS_PER_SECOND, utc_date, week_start
from netledger.functions.fetches import landing_delay_micros
from netledger.functions.text import is_non_empty, strip
from netledger.sources.tables import read_site_pages, read_table
from netledger.storage import output_path, write_and_read

# 2**14 registers give a standard error of 0.8% in 8 KB.
HLL_PRECISION = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# This many counters keep the frequency error below 0.03% of the row count.
FREQUENCY_COUNTERS = 10_000


def daily_prefix_sketches(prefixes: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of the normalized prefixes per IP version and day."""
    return (
        prefixes.withColumn("prefix", F.lower(strip("prefix")))
        .filter(is_non_empty("prefix"))
        .groupBy("ip_version", "snapshot_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("prefix", HLL_PRECISION).alias("sketch"),
        )
    )


def distinct_prefix_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct prefix counts per day, per week and overall by merging the daily sketches."""
    periods = F.create_map(
        F.lit("day"),
        "snapshot_date",
        F.lit("week"),
        week_start("snapshot_date"),
        F.lit("all"),
        F.lit(None),
    )
    return (
        sketches.select("*", F.explode(periods).alias("grain", "period"))
        .groupBy("ip_version", "grain", "period")
        .agg(
            F.coalesce("period", F.min("snapshot_date")).alias("period_start"),
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_prefixes"),
        )
        .drop("period")
    )


def approx_distinct_prefixes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily prefix sketches and use them to estimate the distinct prefix count per period."""
    sketches = daily_prefix_sketches(read_table(spark, data_dir, "prefixes"))
    return distinct_prefix_estimates(
        write_and_read(sketches, output_path(spark, output_dir, "prefix_sketches"))
    )


def approx_page_quantiles(
    spark: SparkSession, data_dir: str, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate daily percentiles of page size and landing delay, for tuning size limits and late-arrival thresholds."""
    measures = F.create_map(
        F.lit("html_bytes"),
        F.octet_length("html"),
        F.lit("delay_seconds"),
        F.floor(landing_delay_micros() / MICROS_PER_SECOND),
    )
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    group_keys = ["site", "snapshot_date", "measure"]
    return (
        read_site_pages(spark, data_dir)
        .select(
            "site",
            utc_date("fetched_at").alias("snapshot_date"),
            F.explode(measures).alias("measure", "value"),
        )
        .filter("value IS NOT NULL")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_values"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select(
            *group_keys,
            "n_values",
            F.explode("estimates").alias("percentile", "estimate"),
        )
        .select(*group_keys, "percentile", "n_values", "estimate")
    )


def approx_frequent_peers(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the peers that account for at least ``min_share`` of a week's peer rows, with estimated row counts."""
    # Use a threshold slightly below min_share so that estimation error does not cause false negatives.
    threshold = 0.9 * min_share
    top_peers = F.expr(
        f"approx_top_k(peer, {math.ceil(1 / threshold)}, {FREQUENCY_COUNTERS})"
    )
    return (
        read_table(spark, data_dir, "peers")
        .filter(is_non_empty("peer"))
        .groupBy("ip_version", week_start("snapshot_date").alias("week_start"))
        .agg(top_peers.alias("frequent"), F.count("*").alias("n_total"))
        .select(
            "ip_version",
            "week_start",
            F.inline("frequent").alias("peer", "approx_rows"),
            "n_total",
        )
        .filter(F.col("approx_rows") >= F.col("n_total") * threshold)
    )
