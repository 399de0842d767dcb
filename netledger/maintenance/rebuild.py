"""Rebuild the history tables from retained pages. Loads are insert-only, so they never correct existing rows."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netledger.functions.fetches import fetch_failed, is_complete_html
from netledger.operators.combine import lookup, union_all
from netledger.operators.ordering import first_per_key
from netledger.plans.datasets import (
    ALL_DATASETS,
    STORED_TABLES,
    Dataset,
    group_by_site,
    group_by_table,
    dataset_of_row,
)
from netledger.plans.records import IDENTITY, PAGE_ORDER, extract_records, to_table_rows
from netledger.plans.warehouse import Warehouse
from netledger.session import run_concurrently
from netledger.sinks.dated_tables import (
    DROPPED_COLUMN,
    collect_dates,
    recover_rewrites,
    rewrite_date_partitions,
)
from netledger.sources.tables import read_table, table_path
from netledger.storage import Scratch, stage

SNAPSHOT_KEY = ["asn", "snapshot_date", "dataset"]


def _extract_records_and_coverage(
    pages: DataFrame, datasets: tuple[Dataset, ...], scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return all records from one site's pages and the keys of snapshots with a record from a complete page.

    Pages are identified by ``page_id``, so a page ingested multiple times is complete if any copy is complete.
    """
    is_complete = (
        F.col("page_id").isNotNull() & ~fetch_failed() & is_complete_html("html")
    )
    flagged_pages = pages.withColumn("is_whole", is_complete)
    extracted = extract_records(
        flagged_pages, datasets, keep_barren_pages=True, page_columns=["is_whole"]
    )
    extracted = scratch.stage_by(extracted, "dataset", "is_whole")
    covered_snapshots = (
        extracted.filter("pos = 0 OR pos IS NULL")
        .withColumn(
            "any_whole", F.bool_or("is_whole").over(Window.partitionBy("page_id"))
        )
        .filter("any_whole AND dataset IS NOT NULL")
        .select(SNAPSHOT_KEY)
        .distinct()
    )
    return extracted.dropna(subset=SNAPSHOT_KEY), scratch.stage_by(
        covered_snapshots, "dataset"
    )


def _filter_covered_records(
    records: DataFrame, covered_snapshots: DataFrame
) -> DataFrame:
    """Filter records to covered snapshots. Records from complete pages are always covered, so they skip the join."""
    return records.filter("is_whole").unionByName(
        lookup(records.filter("NOT is_whole"), covered_snapshots, SNAPSHOT_KEY)
    )


def _diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count rows and added, removed and changed keys per snapshot, comparing ``content_key`` and ``cells``."""
    key_diffs = (
        union_all(
            [before.withColumn("old", F.lit(1)), after.withColumn("new", F.lit(1))]
        )
        .groupBy(*SNAPSHOT_KEY, "content_key")
        .agg(
            F.count("old").alias("old"),
            F.count("new").alias("new"),
            F.expr("min(cells) <> max(cells) AS differs"),
        )
    )
    return key_diffs.groupBy(SNAPSHOT_KEY).agg(
        F.sum("old").alias("n_before"),
        F.sum("new").alias("n_after"),
        F.expr("count_if(old = 0) AS n_added"),
        F.expr("count_if(new = 0) AS n_removed"),
        F.expr("count_if(old > 0 AND new > 0 AND differs) AS n_changed"),
    )


def _rebuild_table(
    warehouse: Warehouse,
    datasets: tuple[Dataset, ...],
    extracted: Mapping[str, tuple[DataFrame, DataFrame]],
    scratch: Scratch,
) -> DataFrame:
    table = datasets[0].table
    path = table_path(warehouse.root, datasets[0].table.name)
    recover_rewrites(warehouse.spark, path)
    dataset_filter = F.col("dataset").isin([dataset.name for dataset in datasets])
    site_extracts = [extracted[site] for site in group_by_site(datasets)]
    records, covered_snapshots = (
        union_all(dfs).filter(dataset_filter) for dfs in zip(*site_extracts)
    )
    dates = collect_dates(covered_snapshots)

    def with_dataset(df: DataFrame) -> DataFrame:
        return df.withColumn("dataset", dataset_of_row(datasets))

    def build_diff_report(staged_rows: DataFrame) -> DataFrame:
        before = with_dataset(staged_rows.filter(DROPPED_COLUMN))
        after = lookup(
            with_dataset(warehouse.read(table, dates)),
            covered_snapshots,
            SNAPSHOT_KEY,
            "left_semi",
        )
        diff_cols = [
            *SNAPSHOT_KEY,
            "content_key",
            F.array(*table.fields).alias("cells"),
        ]
        return stage(_diff_snapshots(before.select(diff_cols), after.select(diff_cols)))

    deduplicated = first_per_key(
        _filter_covered_records(records, covered_snapshots).drop("is_whole"),
        IDENTITY,
        PAGE_ORDER,
    )
    if "row_id" in table.columns:
        # Materialize first because assigning row IDs scans the input several times.
        deduplicated = scratch.stage(deduplicated)
    rebuilt_rows = warehouse.as_stored(
        table, to_table_rows(deduplicated, datasets), PAGE_ORDER
    ).withColumn(DROPPED_COLUMN, F.lit(False))
    existing_rows = with_dataset(warehouse.read(table, dates))
    flagged_rows = lookup(
        existing_rows,
        covered_snapshots.withColumn(DROPPED_COLUMN, F.lit(True)),
        SNAPSHOT_KEY,
        "left",
    ).fillna(False, DROPPED_COLUMN)
    return rewrite_date_partitions(
        flagged_rows.select(rebuilt_rows.columns).union(rebuilt_rows),
        path,
        report=build_diff_report,
    )


def history_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reprocess all retained pages, overwrite each snapshot covered by a complete page, and return a diff report.

    A snapshot is a network's rows for one dataset and date. A covered snapshot is rebuilt from the first
    record per key across that day's pages; other snapshots are unchanged. The warehouse in ``output_dir``
    is initialized as a copy of the tables in ``data_dir``. Loads must not run concurrently with this job,
    and after a crash it must be rerun before any load starts.
    """
    warehouse = Warehouse(spark, output_dir).adopt(data_dir, STORED_TABLES)
    with Scratch(spark) as scratch:
        extraction_tasks = {
            site: partial(
                _extract_records_and_coverage,
                read_table(spark, data_dir, f"{site}_pages"),
                site_datasets,
                scratch,
            )
            for site, site_datasets in group_by_site(ALL_DATASETS).items()
        }
        extracted = dict(
            zip(extraction_tasks, run_concurrently(spark, extraction_tasks.values()))
        )
        rebuild = partial(
            _rebuild_table, warehouse, extracted=extracted, scratch=scratch
        )
        return union_all(
            run_concurrently(
                spark,
                [
                    partial(rebuild, table_datasets)
                    for table_datasets in group_by_table(ALL_DATASETS).values()
                ],
            )
        )
