"""Change detection between a network's consecutive snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.functions.text import is_non_empty, null_as_empty, null_as_text, strip
from netledger.operators.combine import lookup, union_all
from netledger.operators.history import (
    date_window,
    compare_snapshots,
    snapshot_calendar,
)
from netledger.operators.ports import PORT_FIELDS, normalize_port_key
from netledger.plans.datasets import (
    ALL_DATASETS,
    PREFIX_COUNTS,
    group_by_table,
    dataset_of_row,
)
from netledger.sources.tables import read_table
from netledger.storage import output_path, write_and_read


def port_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ports that were added, removed or changed speed since each network's previous snapshot."""
    ports = normalize_port_key(read_table(spark, data_dir, "public_peering"))
    first_write = F.struct("row_id", null_as_empty(strip("speed")).alias("speed"))
    change_type = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'speed_changed' END"
    return (
        compare_snapshots(ports, ["asn"], PORT_FIELDS, first_write)
        .filter("old.speed IS DISTINCT FROM new.speed")
        .withColumn("change_type", F.expr(change_type))
        .selectExpr(
            "* EXCEPT (old, new)", "old.speed AS old_speed", "new.speed AS new_speed"
        )
    )


def peer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the peers each network gained, lost and retained since its previous snapshot."""
    series_keys = ["asn", "ip_version"]
    # Rows without a peer are not counted but stay in the input, so a snapshot with only such rows is still reported.
    return (
        compare_snapshots(
            read_table(spark, data_dir, "peers"), series_keys, ["peer"], F.lit(True)
        )
        .groupBy(*series_keys, "snapshot_date", "previous_date")
        .agg(
            F.expr("count_if(peer <> '' AND old IS NULL) AS n_gained"),
            F.expr("count_if(peer <> '' AND new IS NULL) AS n_lost"),
            F.expr("count_if(peer <> '' AND old AND new) AS n_kept"),
        )
        .withColumn(
            "churn", F.expr("try_divide(n_gained + n_lost, n_gained + n_lost + n_kept)")
        )
    )


def prefix_validity_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one validity interval per run of consecutive snapshots that list a prefix.

    Open intervals have a null ``valid_to``.
    """
    prefixes = read_table(spark, data_dir, "prefixes")
    series_keys = ["asn", "ip_version"]
    listings = prefixes.select(
        *series_keys, "snapshot_date", F.lower(strip("prefix")).alias("prefix")
    )
    numbered_listings = lookup(
        listings.filter(is_non_empty("prefix")).distinct(),
        snapshot_calendar(prefixes, series_keys),
        [*series_keys, "snapshot_date"],
    )
    # Gaps and islands: the number of earlier snapshots without the prefix is constant within a consecutive run.
    island_id = F.col("snapshot_no") - F.row_number().over(
        date_window(*series_keys, "prefix")
    )
    intervals = (
        numbered_listings.withColumn("missed", island_id)
        .groupBy(*series_keys, "prefix", "missed")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.max("snapshot_date").alias("last_seen"),
            F.max_by("next_date", "snapshot_date").alias("valid_to"),
            F.count("*").alias("n_snapshots"),
        )
    )
    return write_and_read(
        intervals.drop("missed"), output_path(spark, output_dir, "prefix_periods")
    )


def _list_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ``digest`` per network, dataset and day, ignoring row order, duplicates and surrounding whitespace."""
    list_datasets = tuple(
        dataset for dataset in ALL_DATASETS if dataset.table is not PREFIX_COUNTS
    )
    row_hashes = union_all(
        read_table(spark, data_dir, table.name).select(
            "asn",
            dataset_of_row(datasets).alias("dataset"),
            "snapshot_date",
            F.xxhash64(*(null_as_text(strip(name)) for name in table.fields)).alias(
                "row"
            ),
        )
        for table, datasets in group_by_table(list_datasets).items()
    )
    return (
        row_hashes.filter("dataset IS NOT NULL")
        .distinct()
        .groupBy("asn", "dataset", "snapshot_date")
        .agg(F.bit_xor("row").alias("digest"))
    )


def fetch_interval_advice(
    spark: SparkSession, data_dir: str, max_interval_days: int = 7
) -> DataFrame:
    """Recommend a fetch interval in days for each network and dataset, based on its observed change frequency.

    The interval is half the mean time between changes, with one added to the observed change count.
    """
    has_changed = F.col("digest") != F.lag("digest").over(date_window("asn", "dataset"))
    interval = F.least(
        F.greatest(F.expr("days_observed DIV (2 * n_changes + 2)"), F.lit(1)),
        F.lit(max_interval_days),
    )
    return (
        _list_digests(spark, data_dir)
        .withColumn("changed", has_changed)
        .groupBy("asn", "dataset")
        .agg(
            F.count("*").alias("n_snapshots"),
            F.datediff(F.max("snapshot_date"), F.min("snapshot_date")).alias(
                "days_observed"
            ),
            F.count_if("changed").alias("n_changes"),
            F.expr("max(snapshot_date) FILTER (WHERE changed) AS last_change"),
        )
        .withColumn("interval_days", interval.cast("int"))
    )
