"""Entry points for the batch load jobs.

Each job reads landed pages from ``data_dir`` and writes to the warehouse in ``output_dir``, which defaults
to a new warehouse in the shared directory. Missing tables are bootstrapped from ``data_dir``, or start
empty if it has no copy. Loads are idempotent: rerunning a job on the same warehouse inserts nothing.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.functions.fetches import fetched_on
from netledger.operators.combine import lookup
from netledger.operators.loading import audit_inserts
from netledger.plans import datasets as ds
from netledger.plans.datasets import Dataset, group_by_site
from netledger.plans.load import LoadResult, decide, load_pages
from netledger.plans.records import (
    IDENTITY,
    extract_records,
    read_identities,
    to_table_rows,
)
from netledger.plans.warehouse import Warehouse
from netledger.sinks.dated_tables import collect_dates
from netledger.sources.tables import read_table
from netledger.storage import Scratch


def _run_load(
    warehouse: Warehouse,
    data_dir: str,
    datasets: tuple[Dataset, ...],
    page_filter: Column | str = "true",
) -> LoadResult:
    spark = warehouse.spark
    pages = {
        site: read_table(spark, data_dir, f"{site}_pages").filter(page_filter)
        for site in group_by_site(datasets)
    }
    return load_pages(pages, datasets, warehouse, history_dir=data_dir)


def snapshot_job(
    warehouse: Warehouse, data_dir: str, datasets: tuple[Dataset, ...]
) -> DataFrame:
    """Load the datasets from all landed pages, then append and return audit counts per date and dataset."""
    result = _run_load(warehouse, data_dir, datasets)
    grain = ["snapshot_date", "dataset"]
    stored_counts = (
        warehouse.identities(datasets, result.dates)
        .groupBy(*grain)
        .agg(F.count("*").alias("n_stored"))
    )
    audit = audit_inserts(result.decisions, grain, n_pages=F.sum("n_pages")).join(
        stored_counts, grain
    )
    return warehouse.report("load_audit", audit, result.dates)


def registry_snapshot_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the registry's declared counts, ports and facilities, and return the audit."""
    return snapshot_job(Warehouse(spark, output_dir), data_dir, ds.REGISTRY_DATASETS)


def routing_snapshot_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the routing site's prefixes, peers, exchanges and observed counts, and return the audit."""
    return snapshot_job(Warehouse(spark, output_dir), data_dir, ds.ROUTING_DATASETS)


def table_load(warehouse: Warehouse, data_dir: str, *datasets: Dataset) -> DataFrame:
    """Load one table's datasets and return the inserted rows with their source page and position."""
    return to_table_rows(
        _run_load(warehouse, data_dir, datasets).decisions.filter("is_new"), datasets
    )


def registry_counts_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the prefix limits and last-updated date declared in each registry profile."""
    return table_load(Warehouse(spark, output_dir), data_dir, ds.REGISTRY_COUNTS).drop(
        "site", "pos"
    )


def public_peering_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert each network's exchange ports, keeping the first speed recorded per port and day."""
    return table_load(Warehouse(spark, output_dir), data_dir, ds.PORTS)


def private_peering_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert each network's private peering facilities."""
    return table_load(Warehouse(spark, output_dir), data_dir, ds.FACILITIES)


def prefixes_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the IPv4 and IPv6 prefixes that each network originates."""
    return table_load(
        Warehouse(spark, output_dir), data_dir, ds.PREFIX_V4, ds.PREFIX_V6
    )


def peers_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert each network's IPv4 and IPv6 peers."""
    return table_load(Warehouse(spark, output_dir), data_dir, ds.PEER_V4, ds.PEER_V6)


def exchange_presence_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the exchanges that the routing site lists for each network, with comma-separated addresses."""
    return table_load(Warehouse(spark, output_dir), data_dir, ds.EXCHANGES)


def routing_counts_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the prefix counts and last-updated date from each routing page."""
    return table_load(Warehouse(spark, output_dir), data_dir, ds.ROUTING_COUNTS).drop(
        "site", "pos"
    )


def single_day_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: datetime.date | str | None = None,
) -> DataFrame:
    """Run the scheduled load of both sites' pages for one UTC day and return the audit per network.

    Once the warehouse is bootstrapped, other dates are neither read nor modified. ``run_date`` defaults
    to the latest date stored in ``data_dir``, so reprocessing it picks up late-arriving pages.
    """
    if run_date is None:
        run_date = (
            read_table(spark, data_dir, "prefix_counts")
            .agg(F.max("snapshot_date"))
            .first()[0]
        )
    date_filter = F.lit(False) if run_date is None else fetched_on(run_date)
    warehouse = Warehouse(spark, output_dir)
    result = _run_load(warehouse, data_dir, ds.ALL_DATASETS, date_filter)
    audit = audit_inserts(result.decisions, ["snapshot_date", "asn", "dataset"])
    audit = audit.withColumnRenamed("snapshot_date", "run_date")
    return warehouse.report("network_audit", audit, result.dates, "run_date")


def row_outcomes(records: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Classify each record as inserted, a duplicate of a stored row, or a duplicate within the batch."""
    deduped = decide(records, existing_keys).selectExpr(
        *IDENTITY, "is_new", "page_id AS first_page_id", "pos AS first_pos"
    )
    outcome = (
        F.when(~F.col("is_new"), "duplicate_stored")
        .when(F.expr("page_id = first_page_id AND pos = first_pos"), "inserted")
        .otherwise("duplicate_in_batch")
    )
    return (
        lookup(records, deduped, IDENTITY)
        .withColumn("outcome", outcome)
        .withColumn(
            "first_page_id",
            F.when(F.col("outcome") == "duplicate_in_batch", F.col("first_page_id")),
        )
        .select(
            "page_id",
            "dataset",
            "pos",
            "asn",
            "snapshot_date",
            "content_key",
            "outcome",
            "first_page_id",
        )
    )


def row_outcome_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the outcome of every registry record to a report table, without loading the records."""
    existing_keys = read_identities(spark, data_dir, ds.REGISTRY_DATASETS)
    with Scratch(spark) as scratch:
        pages = read_table(spark, data_dir, "registry_pages")
        records = scratch.stage(
            extract_records(pages, ds.REGISTRY_DATASETS).drop("cells")
        )
        dates = collect_dates(records)
        outcomes = row_outcomes(
            records, existing_keys.filter(F.col("snapshot_date").isin(dates))
        )
        return Warehouse(spark, output_dir).report("row_outcomes", outcomes, dates)
