"""Operators for daily snapshot tables with ``asn`` and ``snapshot_date`` columns.

Windows here run only on data already reduced to one row per date, so the number of dates bounds their size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from netledger.functions.quantities import prefix_count
from netledger.operators.combine import lookup
from netledger.storage import Scratch, stage


def date_window(*series_key: str) -> WindowSpec:
    """Return a date-ordered window for series with at most one row per date."""
    return Window.partitionBy(*series_key).orderBy("snapshot_date")


def latest_dates(rows: DataFrame) -> DataFrame:
    """Return the latest ``snapshot_date`` for each network."""
    return rows.groupBy("asn").agg(F.max("snapshot_date").alias("snapshot_date"))


def latest_snapshot(rows: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Return the rows of each network's latest snapshot.

    The dates are staged so that their actual size is known before the join is planned. If they are
    small enough to broadcast, the history is filtered without a shuffle.
    """
    dates = (scratch.stage if scratch else stage)(latest_dates(rows))
    return lookup(rows, dates, ["asn", "snapshot_date"], "left_semi")


def last_date(rows: DataFrame) -> Column:
    """Return the latest ``snapshot_date`` across all rows as a scalar subquery."""
    return rows.agg(F.max("snapshot_date")).scalar()


def snapshot_calendar(rows: DataFrame, series_key: Sequence[str]) -> DataFrame:
    """Return each series' dates with a 1-based ``snapshot_no``, ``previous_date`` and ``next_date``."""
    window = date_window(*series_key)
    return (
        rows.select(*series_key, "snapshot_date")
        .distinct()
        .withColumns(
            {
                "snapshot_no": F.row_number().over(window),
                "previous_date": F.lag("snapshot_date").over(window),
                "next_date": F.lead("snapshot_date").over(window),
            }
        )
    )


def compare_snapshots(
    rows: DataFrame, series_key: Sequence[str], item_key: Sequence[str], value: Column
) -> DataFrame:
    """Compare each snapshot with the previous one.

    Returns one row per series, later ``snapshot_date`` and item in either snapshot, with
    ``previous_date`` and the item's minimum ``value`` on each side as ``old`` and ``new`` (null if
    absent). Each row is emitted for both its own date and the next, which replaces a full outer
    self-join with a single aggregation on the item.
    """
    comparison_rows = F.expr(
        "stack(2, snapshot_date, previous_date, NULL, _value, next_date, snapshot_date, _value, NULL) "
        "AS (snapshot_date, previous_date, old, new)"
    )
    return (
        lookup(
            rows.withColumn("_value", value),
            snapshot_calendar(rows, series_key),
            [*series_key, "snapshot_date"],
        )
        .select(*series_key, *item_key, comparison_rows)
        .filter("snapshot_date IS NOT NULL AND previous_date IS NOT NULL")
        .groupBy(*series_key, "snapshot_date", *item_key, "previous_date")
        .agg(F.min("old").alias("old"), F.min("new").alias("new"))
    )


def unpivot_ip_versions(ipv4: Column, ipv6: Column, output_column: str) -> Column:
    """Return a generator that unpivots IPv4 and IPv6 columns into two (``ip_version``, ``output_column``) rows."""
    return F.stack(F.lit(2), F.lit(4), ipv4, F.lit(6), ipv6).alias(
        "ip_version", output_column
    )


def daily_count_readings(prefix_counts: DataFrame) -> DataFrame:
    """Return the maximum valid count as ``reading`` for each network, site, IP version and date that has one."""
    counts = unpivot_ip_versions(
        prefix_count("ipv4_prefixes"), prefix_count("ipv6_prefixes"), "reading"
    )
    return (
        prefix_counts.select("asn", "site", "snapshot_date", counts)
        .filter("reading IS NOT NULL")
        .groupBy("asn", "site", "ip_version", "snapshot_date")
        .agg(F.max("reading").alias("reading"))
    )
