"""Maintain a current-state table of ports from daily snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.functions.text import strip
from netledger.operators.combine import lookup
from netledger.operators.ordering import first_per_key, split_by_range
from netledger.operators.ports import PORT_FIELDS, normalize_port_key
from netledger.sinks.merged_tables import VersionedTable
from netledger.sources.tables import column_names, read_table
from netledger.storage import output_path

PORT_KEY = ("asn", *PORT_FIELDS)
SCHEMA = (
    "asn string, exchange_name string, ipaddr4 string, ipaddr6 string, first_seen date, last_seen date, "
    "speed string, url string, active boolean, row_id bigint"
)


def merge_ports(current_ports: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Upsert a batch of snapshot rows, marking ports missing from their network's latest snapshot as inactive.

    Each port retains the date and ``row_id`` of the row that supplied its speed, so out-of-order
    or replayed batches cannot overwrite newer values.
    """
    updates = normalize_port_key(snapshots).select(
        *PORT_KEY,
        F.col("snapshot_date").alias("first_seen"),
        F.col("snapshot_date").alias("last_seen"),
        strip("speed").alias("speed"),
        "url",
        "row_id",
    )
    combined = (
        current_ports.drop("active")
        .unionByName(updates)
        .withColumn("age", -F.unix_date("last_seen"))
    )
    latest_ports = first_per_key(
        combined, PORT_KEY, ["age", "row_id"], earliest=F.min("first_seen")
    )
    latest_snapshot_dates = combined.groupBy("asn").agg(
        F.max("last_seen").alias("last_snapshot")
    )
    return (
        lookup(latest_ports, latest_snapshot_dates, ["asn"])
        .withColumns(
            {
                "first_seen": F.col("earliest"),
                "active": F.expr("last_seen = last_snapshot"),
            }
        )
        .select(column_names(SCHEMA))
    )


def current_ports_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Build the port table from the full history, merging the newest dates first so it is current after one batch."""
    table = VersionedTable(
        spark, output_path(spark, output_dir, "current_ports"), SCHEMA
    )
    for batch in reversed(
        split_by_range(
            read_table(spark, data_dir, "public_peering"), "snapshot_date", batches
        )
    ):
        table.write(merge_ports(table.read(), batch))
    return table.read().drop("row_id")
