"""Incremental load: extract records, write CSV snapshots and insert new rows."""

import datetime
from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netledger.functions.dates import utc_date
from netledger.operators.combine import union_all
from netledger.operators.loading import flag_new_rows
from netledger.plans.datasets import Dataset, group_by_site, group_by_table
from netledger.plans.records import (
    IDENTITY,
    PAGE_ORDER,
    extract_records,
    to_snapshot_rows,
    to_table_rows,
)
from netledger.plans.warehouse import Warehouse
from netledger.session import run_concurrently
from netledger.sinks.csv_snapshots import write_csv_snapshots
from netledger.sinks.dated_tables import DATE_COLUMN
from netledger.storage import Scratch, stage

# Broadcasting the ASN and date of this many pages takes tens of megabytes.
MAX_BROADCAST_PAGES = 500_000


class LoadResult(NamedTuple):
    """The output of :func:`decide` for a completed load, and the affected dates."""

    decisions: DataFrame
    dates: list[datetime.date]


def decide(
    records: DataFrame, stored: DataFrame, key: Sequence[str] = IDENTITY
) -> DataFrame:
    """Deduplicate records, keeping the first per key, and add ``is_new``, ``n_read`` and ``n_pages``.

    A page has exactly one record at position 0 in each dataset it contributes to. ``n_pages`` counts those,
    so it can be summed per dataset without a distinct count. ``key`` may list the ``IDENTITY`` columns in any order.
    """
    return flag_new_rows(
        records, stored, key, PAGE_ORDER, n_pages=F.count_if(F.col("pos") == 0)
    )


def clear_duplicate_cells(decisions: DataFrame) -> DataFrame:
    """Set ``cells`` to null for records that will not be inserted, to keep staging cheap on reruns."""
    return decisions.withColumn("cells", F.when(F.col("is_new"), F.col("cells")))


def read_existing_identities(
    pages: DataFrame,
    datasets: tuple[Dataset, ...],
    warehouse: Warehouse,
    max_broadcast: int = MAX_BROADCAST_PAGES,
) -> tuple[DataFrame, list[datetime.date]]:
    """Return the existing keys that the pages' records could duplicate, and the pages' dates.

    A micro-batch or a few late-arriving pages cover only some of a day's networks. For the dates with the
    fewest pages, up to ``max_broadcast`` pages in total, a broadcast semi join filters out other networks'
    keys before the shuffle. All keys of the remaining dates are shuffled.
    """
    page_keys = pages.select("asn", utc_date("fetched_at").alias(DATE_COLUMN))
    page_counts = dict(page_keys.groupBy(DATE_COLUMN).count().collect())
    dates = sorted(page_counts, key=page_counts.get)
    n_broadcast_dates = bisect_right(
        list(accumulate(map(page_counts.get, dates))), max_broadcast
    )
    broadcast_keys = F.broadcast(
        page_keys.filter(F.col(DATE_COLUMN).isin(dates[:n_broadcast_dates]))
    )
    existing_keys = warehouse.identities(datasets, dates[:n_broadcast_dates]).join(
        broadcast_keys, page_keys.columns, "left_semi"
    )
    if shuffle_dates := dates[n_broadcast_dates:]:
        existing_keys = existing_keys.unionByName(
            warehouse.identities(datasets, shuffle_dates)
        )
    return existing_keys, dates


def build_append_actions(
    new_records: DataFrame, datasets: tuple[Dataset, ...], warehouse: Warehouse
) -> list[Callable]:
    """Return one callable per target table that appends that table's records."""
    return [
        partial(
            warehouse.append,
            table,
            to_table_rows(new_records, table_datasets),
            PAGE_ORDER,
        )
        for table, table_datasets in group_by_table(datasets).items()
    ]


def stage_records(
    pages: Mapping[str, DataFrame], datasets: tuple[Dataset, ...], scratch: Scratch
) -> DataFrame:
    """Parse each site's pages and stage the records by dataset. A page with no records yields a null-dataset row."""
    records = union_all(
        extract_records(pages[site], site_datasets, keep_barren_pages=True).withColumn(
            "site", F.lit(site)
        )
        for site, site_datasets in group_by_site(datasets).items()
    )
    return scratch.stage_by(records, "dataset")


def load_pages(
    pages: Mapping[str, DataFrame],
    datasets: tuple[Dataset, ...],
    warehouse: Warehouse,
    history_dir: str | None = None,
    staged_records: DataFrame | None = None,
    write_snapshots: bool = True,
) -> LoadResult:
    """Load the datasets from each site's pages into the warehouse.

    Missing tables are bootstrapped from ``history_dir``, or start empty if it is not given.
    CSV snapshots for the pages' dates are overwritten, so pass all pages for each date. Only those
    date partitions of the history are read. New rows are materialised in a staging table before any
    append, so a retried task never reads the load's own output. A failed load is safe to rerun.

    To load the same pages several times, pass the output of :func:`stage_records` so they are parsed only
    once. After one such load completes, the others would write identical snapshots and can skip them.
    """
    spark = warehouse.spark
    with Scratch(spark) as scratch:

        def extract() -> DataFrame:
            return (
                stage_records(pages, datasets, scratch)
                if staged_records is None
                else staged_records
            )

        def prepare_history() -> tuple[DataFrame, list[datetime.date]]:
            if history_dir:
                warehouse.adopt(history_dir, group_by_table(datasets))
            return read_existing_identities(
                union_all(pages.values()), datasets, warehouse
            )

        extracted, (existing_keys, dates) = run_concurrently(
            spark, [extract, prepare_history]
        )
        records = extracted.filter("dataset IS NOT NULL").drop("site")
        empty_pages = extracted.filter("dataset IS NULL").select(
            "site", "page_id", "asn", "snapshot_date"
        )

        def insert_new_rows() -> LoadResult:
            decisions = stage(clear_duplicate_cells(decide(records, existing_keys)))
            run_concurrently(
                spark,
                build_append_actions(decisions.filter("is_new"), datasets, warehouse),
            )
            return LoadResult(decisions, dates)

        def export_snapshot(dataset: Dataset) -> None:
            write_csv_snapshots(
                to_snapshot_rows(records, dataset),
                warehouse.path("snapshots", dataset.name),
            )

        report_empty_pages = partial(
            warehouse.report, "pages_without_records", empty_pages, dates
        )
        snapshot_actions = (
            [partial(export_snapshot, dataset) for dataset in datasets]
            if write_snapshots
            else []
        )
        return run_concurrently(
            spark, [insert_new_rows, report_empty_pages, *snapshot_actions]
        )[0]
