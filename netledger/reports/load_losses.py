"""Reports on the records that a load drops when deduplicating by content key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.functions.text import strip
from netledger.operators.combine import lookup, union_all
from netledger.operators.ordering import first_per_key
from netledger.plans.datasets import FACILITIES, PORTS, PRIVATE_PEERING, ROW_KEY
from netledger.plans.records import PAGE_ORDER, extract_table_rows
from netledger.sinks.dated_tables import collect_dates
from netledger.sources.tables import read_table
from netledger.storage import stage


def key_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct facility rows whose keys collide because the key concatenates fields without a delimiter.

    Returns the row that a load keeps, with ``n_lost`` counting the dropped records that differ from it.
    """
    records = extract_table_rows(
        read_table(spark, data_dir, "registry_pages"), FACILITIES
    ).drop("url")
    variants = first_per_key(
        records,
        [*ROW_KEY, *PRIVATE_PEERING.key_fields],
        PAGE_ORDER,
        n_same=F.count("*"),
    )
    key_stats = first_per_key(
        variants,
        ROW_KEY,
        PAGE_ORDER,
        n_variants=F.count("*"),
        n_records=F.sum("n_same"),
    )
    return key_stats.filter("n_variants > 1").selectExpr(
        *ROW_KEY,
        "n_variants",
        "n_records",
        *PAGE_ORDER,
        *PRIVATE_PEERING.key_fields,
        "n_records - n_same AS n_lost"
    )


def suppressed_speed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find port records whose speed differs from the port's first record of the day, the only one a load stores."""
    records = extract_table_rows(read_table(spark, data_dir, "registry_pages"), PORTS)
    incoming = stage(
        records.select(*PAGE_ORDER, *ROW_KEY, strip("speed").alias("offered_speed"))
    )
    stored = read_table(spark, data_dir, "public_peering").filter(
        F.col("snapshot_date").isin(collect_dates(incoming))
    )
    combined = union_all(
        [
            stored.select("row_id", *ROW_KEY, strip("speed").alias("offered_speed")),
            incoming,
        ]
    )
    # Stored rows take precedence: their page_id is null, and nulls sort first.
    retained = first_per_key(combined, ROW_KEY, [*PAGE_ORDER, "row_id"]).selectExpr(
        *ROW_KEY,
        "offered_speed AS kept_speed",
        "if(page_id IS NULL, 'stored', 'page') AS kept_from"
    )
    return (
        lookup(incoming, retained, ROW_KEY)
        .filter("kept_speed IS DISTINCT FROM offered_speed")
        .select(*PAGE_ORDER, *ROW_KEY, "kept_speed", "offered_speed", "kept_from")
    )
