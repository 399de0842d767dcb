"""Export, backfill and reconcile per-network CSV snapshots against the history tables."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.functions.csv_text import LINE_END, render_record
from netledger.functions.dates import format_file_date, utc_date
from netledger.functions.fetches import fetched_on
from netledger.operators.combine import union_all
from netledger.operators.loading import select_new_rows
from netledger.operators.pages import tidy_pages
from netledger.plans.datasets import FACILITIES, PORTS, PUBLIC_PEERING, ROW_KEY, Dataset
from netledger.plans.warehouse import Warehouse
from netledger.session import run_concurrently
from netledger.sinks.dated_tables import collect_dates, partition_overwrite_writer
from netledger.sinks.text_files import write_text_files
from netledger.sources.csv_archive import DATE_HEADER, parse_archive, quarantine_rejects
from netledger.sources.tables import read_table
from netledger.storage import (
    Scratch,
    join_path,
    new_staging_path,
    output_path,
    publish_folder,
    remove_owned_folder,
    stage,
)

FILE_ORDER = ("file_id", "pos")


def _render_page_csv(dataset: Dataset) -> Column:
    """Return a struct of the dataset name and CSV lines, header first. Lines are null if the page lacks the block."""
    snapshot_date = F.col("snapshot_date").cast("string")
    lines = F.transform(
        dataset.records(F.col("page")),
        lambda cells: render_record(
            F.array_append(cells, snapshot_date), dataset.archived_null
        ),
    )
    header = ",".join([*dataset.header, DATE_HEADER]) + LINE_END
    return F.struct(
        F.lit(dataset.name).alias("dataset"),
        F.array_prepend(lines, header).alias("lines"),
    )


def render_snapshots(pages: DataFrame, datasets: tuple[Dataset, ...]) -> DataFrame:
    """Render one CSV file per network, dataset and date from the day's latest page containing the dataset's block.

    Each file comes from a single page, so it is rendered within that row without aggregating individual records.
    """
    file_struct = F.expr(
        "struct(page_id, CAST(size(lines) - 1 AS bigint) AS n_records, array_join(lines, '') AS csv_text)"
    )
    file_name = F.concat(
        F.concat_ws("_", "asn", "dataset", format_file_date("snapshot_date")),
        F.lit(".csv"),
    )
    return (
        tidy_pages(pages)
        .withColumn("snapshot_date", utc_date("fetched_at"))
        .select(
            "page_id",
            "asn",
            "snapshot_date",
            F.inline(F.array([_render_page_csv(dataset) for dataset in datasets])),
        )
        .filter("lines IS NOT NULL")
        .groupBy("asn", "dataset", "snapshot_date")
        .agg(F.max_by(file_struct, "page_id").alias("last"))
        .withColumn("file_name", file_name)
        .select(
            "asn",
            "dataset",
            "snapshot_date",
            "last.page_id",
            "file_name",
            "last.n_records",
            "last.csv_text",
        )
    )


def csv_snapshot_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: datetime.date | str | None = None,
) -> DataFrame:
    """Export each network's port and facility snapshots as named CSV files, for all dates or only ``run_date``.

    Output is partitioned by dataset and date, with the CSV files in ``files`` alongside a JSON manifest.
    Re-exporting a date overwrites only that date. Existing files are kept until all new files are
    staged, so a failure during staging leaves the previous export intact.
    """
    pages = read_table(spark, data_dir, "registry_pages")
    if run_date is not None:
        pages = pages.filter(fetched_on(run_date))
    files = stage(render_snapshots(pages, (PORTS, FACILITIES)))
    export_path = output_path(spark, output_dir, "csv_export")
    staging_path = new_staging_path(export_path)
    partition_dir_col = F.format_string(
        "dataset=%s/snapshot_date=%s/files",
        "dataset",
        F.col("snapshot_date").cast("string"),
    )
    write_text_files(
        files, staging_path, partition_dir_col, F.col("file_name"), F.col("csv_text")
    )
    partition_dirs = files.select(partition_dir_col).distinct().collect()
    partition_overwrite_writer(files.drop("csv_text"), "dataset", "snapshot_date").json(
        export_path
    )
    for (partition_dir,) in partition_dirs:
        publish_folder(
            spark,
            join_path(staging_path, partition_dir),
            join_path(export_path, partition_dir),
        )
    remove_owned_folder(spark, staging_path)
    return files


def extract_archived_ports(parsed_archive: DataFrame) -> DataFrame:
    """Return the valid port records of a parsed archive, with the same content keys a page load would assign."""
    return (
        parsed_archive.filter(
            (F.col("dataset") == PORTS.name) & (F.col("verdict") == "ok")
        )
        .select(
            "asn", "snapshot_date", *PUBLIC_PEERING.fields_from_cells(), *FILE_ORDER
        )
        .withColumn("content_key", PUBLIC_PEERING.expected_key())
    )


def csv_backfill_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing ports from the archive under their original snapshot dates and return the inserted rows."""
    warehouse = Warehouse(spark, output_dir).adopt(data_dir, [PUBLIC_PEERING])
    with Scratch(spark) as scratch:
        parsed_archive = scratch.stage(
            parse_archive(read_table(spark, data_dir, "snapshot_files"))
        )

        def insert_missing_ports() -> DataFrame:
            ports = extract_archived_ports(parsed_archive)
            new_rows = stage(
                select_new_rows(
                    ports,
                    warehouse.read(PUBLIC_PEERING, collect_dates(ports)),
                    ROW_KEY,
                    FILE_ORDER,
                )
            )
            warehouse.append(PUBLIC_PEERING, new_rows, FILE_ORDER)
            return new_rows.select(
                "asn",
                "snapshot_date",
                *PUBLIC_PEERING.fields,
                "content_key",
                *FILE_ORDER
            )

        return run_concurrently(
            spark,
            [
                insert_missing_ports,
                lambda: quarantine_rejects(
                    parsed_archive, warehouse.path("csv_quarantine")
                ),
            ],
        )[0]


def csv_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each archived port snapshot with the stored table to detect skipped or partial loads."""
    ports = extract_archived_ports(
        parse_archive(read_table(spark, data_dir, "snapshot_files"))
    )
    archived = stage(ports.select(*ROW_KEY, "file_id"))
    stored = read_table(spark, data_dir, "public_peering").filter(
        F.col("snapshot_date").isin(collect_dates(archived))
    )
    snapshot_key = ["asn", "snapshot_date"]
    key_counts = (
        union_all(
            [
                archived.selectExpr(*ROW_KEY, "true AS in_file"),
                stored.selectExpr(*ROW_KEY, "false AS in_file"),
            ]
        )
        .groupBy(*ROW_KEY)
        .agg(
            F.expr("bool_or(in_file) AS filed"),
            F.expr("bool_or(NOT in_file) AS stored"),
        )
        .groupBy(*snapshot_key)
        .agg(
            F.expr("count_if(filed AND stored) AS n_both"),
            F.expr("count_if(NOT stored) AS n_file_only"),
            F.expr("count_if(NOT filed) AS n_store_only"),
        )
    )
    status = (
        F.when(F.expr("n_both + n_store_only = 0"), "not_loaded")
        .when(F.col("n_file_only") > 0, "incomplete")
        .when(F.col("n_store_only") > 0, "extra")
        .otherwise("equal")
    )
    file_counts = archived.groupBy(*snapshot_key).agg(
        F.count_distinct("file_id").alias("n_files")
    )
    return file_counts.join(key_counts, snapshot_key).withColumn("status", status)
