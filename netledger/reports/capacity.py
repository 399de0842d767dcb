"""Public peering capacity by network and by exchange. Rows are deduplicated by key before aggregation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netledger.functions.quantities import speed_mbps
from netledger.operators.history import latest_snapshot
from netledger.operators.ordering import first_per_key, top_per_group
from netledger.plans.datasets import ROW_KEY
from netledger.sources.tables import read_table


def _distinct_ports(df: DataFrame) -> DataFrame:
    ports = df.select(
        *ROW_KEY, "row_id", "exchange_name", speed_mbps("speed").alias("mbps")
    )
    return first_per_key(ports, ROW_KEY, ["row_id"])


def network_capacity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total port capacity per network and snapshot, with its change and rolling seven-day peak."""
    asn_window = Window.partitionBy("asn").orderBy(F.unix_date("snapshot_date"))
    return (
        _distinct_ports(read_table(spark, data_dir, "public_peering"))
        .groupBy("asn", "snapshot_date")
        .agg(
            F.count("*").alias("n_ports"),
            F.expr("count_if(mbps IS NULL) AS n_unknown"),
            F.count_distinct("exchange_name").alias("n_exchanges"),
            F.expr("coalesce(sum(mbps), 0) AS capacity_mbps"),
        )
        .withColumns(
            {
                "change_mbps": F.col("capacity_mbps")
                - F.lag("capacity_mbps").over(asn_window),
                "week_peak_mbps": F.max("capacity_mbps").over(
                    asn_window.rangeBetween(-6, 0)
                ),
            }
        )
    )


def exchange_top_members(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the top networks by current capacity at each exchange, with their share of the exchange total."""
    members = (
        _distinct_ports(latest_snapshot(read_table(spark, data_dir, "public_peering")))
        .filter("exchange_name IS NOT NULL")
        .groupBy("exchange_name", "asn")
        .agg(F.expr("coalesce(sum(mbps), 0) AS capacity_mbps"))
    )
    totals = members.groupBy("exchange_name").agg(
        F.count("*").alias("n_members"), F.sum("capacity_mbps").alias("total")
    )
    return (
        top_per_group(
            members, ["exchange_name"], [F.desc("capacity_mbps"), "asn"], top_n
        )
        .join(totals, "exchange_name")
        .withColumn("share", F.try_divide("capacity_mbps", "total"))
        .select("exchange_name", "place", "asn", "capacity_mbps", "n_members", "share")
    )
