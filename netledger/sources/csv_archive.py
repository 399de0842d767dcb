"""Read the CSV snapshot archive, a table that holds one whole file per row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.functions.arrays import evaluate_once
from netledger.functions.csv_text import split_cells, split_records
from netledger.functions.dates import parse_file_date, parse_iso_date
from netledger.operators.ordering import number_rows
from netledger.operators.pages import ensure_parallelism
from netledger.plans.datasets import REGISTRY_DATASETS, lookup_by_dataset
from netledger.sources.tables import read_table, table_path
from netledger.sources.whole_files import list_files, with_file_text
from netledger.storage import Scratch, make_folder, output_path, stage

DATE_HEADER = "Date"


def import_csv_files(
    spark: SparkSession, files_dir: str, output_dir: str, name_ending: str = ""
) -> DataFrame:
    """Recursively import files from ``files_dir`` into the archive table in ``output_dir``, and return the archive.

    Each file is imported whole, including empty ones; ``name_ending`` optionally filters by suffix. The ASN
    is the file name up to the first '_'. Files already archived with the same name and modification time are
    skipped. IDs increase with modification time, so a backfill keeps each day's first write.
    """
    path = table_path(output_dir, "snapshot_files")
    make_folder(spark, path)
    archive_df = read_table(spark, output_dir, "snapshot_files")
    max_file_id = archive_df.agg(F.max("file_id")).first()[0] or 0
    with Scratch(spark) as scratch:
        files_df = list_files(spark, files_dir, scratch).toDF(
            "path", "file_name", "written_at"
        )
        new_files_df = files_df.filter(files_df.file_name.endswith(name_ending)).join(
            archive_df, files_df.columns[1:], "left_anti"
        )
        numbered_df = number_rows(
            new_files_df, [], ["written_at", "path"], "number", scratch
        )
        rows = with_file_text(numbered_df, files_dir).selectExpr(
            f"{max_file_id} + number AS file_id",
            "substring_index(file_name, '_', 1) AS asn",
            "*",
            "text AS csv_text",
        )
        rows.select(archive_df.columns).write.mode("append").parquet(path)
    return read_table(spark, output_dir, "snapshot_files")


def parse_archive(files_df: DataFrame) -> DataFrame:
    """Parse archived files into one row per data record, with its ``verdict`` and, if 'ok', its date and cells.

    The dataset is inferred from the header, whose columns may be in any order. A file that is empty or
    has an unknown header yields a single row with a null ``dataset``. Rejected rows keep their raw ``record``.
    """
    headers = {dataset: [DATE_HEADER, *dataset.header] for dataset in REGISTRY_DATASETS}
    dataset = F.coalesce(
        *(
            F.when(F.sort_array("header") == F.lit(sorted(names)), dataset.name)
            for dataset, names in headers.items()
        )
    )
    data_records = F.when(
        F.col("dataset").isNotNull(), F.slice("lines", 2, F.size("lines"))
    )
    exploded_records = F.posexplode_outer(data_records).alias("pos", "record")
    has_expected_field_count = F.array_size("as_written") == F.array_size("places")
    null_marker = lookup_by_dataset(
        {dataset: dataset.archived_null for dataset in REGISTRY_DATASETS}
    )
    cells_in_schema_order = F.transform(
        "places", lambda position: F.element_at("as_written", position.cast("int"))
    )
    verdict = F.expr("""CASE WHEN first_line IS NULL THEN 'empty_file'
                WHEN dataset IS NULL THEN 'unknown_header'
                WHEN pos IS NULL THEN 'header_only'
                WHEN ordered IS NULL THEN 'bad_width'
                WHEN snapshot_date IS NULL THEN 'bad_date'
                ELSE 'ok' END""")
    cells = F.transform(
        F.slice("ordered", 2, F.size("ordered")),
        lambda cell: F.when(cell != null_marker, cell),
    )
    return (
        ensure_parallelism(files_df.select("file_id", "asn", "csv_text"), "file_id")
        .withColumn("lines", evaluate_once(split_records("csv_text")))
        .withColumn("first_line", F.get("lines", 0))
        .withColumn("header", evaluate_once(split_cells("first_line")))
        .withColumn("dataset", dataset)
        .withColumn(
            "places",
            F.transform(
                lookup_by_dataset(headers),
                lambda name: F.array_position("header", name),
            ),
        )
        .select("file_id", "asn", "first_line", "dataset", "places", exploded_records)
        .withColumn("as_written", split_cells("record"))
        .withColumn(
            "ordered",
            evaluate_once(F.when(has_expected_field_count, cells_in_schema_order)),
        )
        .withColumn("snapshot_date", evaluate_once(parse_iso_date(F.get("ordered", 0))))
        .select(
            "file_id",
            "asn",
            "pos",
            "dataset",
            verdict.alias("verdict"),
            "snapshot_date",
            F.when(F.col("snapshot_date").isNotNull(), cells).alias("cells"),
            F.when(
                F.col("snapshot_date").isNull(), F.coalesce("record", "first_line")
            ).alias("record"),
        )
    )


def quarantine_rejects(parsed_df: DataFrame, path: str) -> None:
    """Append rejected files and records to the quarantine table with a reason, skipping those already present."""
    spark = parsed_df.sparkSession
    rejected_df = parsed_df.filter("verdict NOT IN ('ok', 'header_only')")
    rejected_df = rejected_df.selectExpr(
        "file_id", "asn", "pos", "dataset", "verdict AS reason", "record"
    )
    make_folder(spark, path)
    rejected_df.subtract(
        spark.read.schema(rejected_df.schema).parquet(path)
    ).write.mode("append").parquet(path)


def csv_snapshot_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all data records from archived files with a known header, and quarantine the rejects.

    Whitespace and the distinction between null and empty strings are preserved.
    """
    parsed_df = stage(parse_archive(read_table(spark, data_dir, "snapshot_files")))
    quarantine_rejects(parsed_df, output_path(spark, output_dir, "csv_quarantine"))
    return parsed_df.filter("pos IS NOT NULL").select(
        "file_id", "pos", "dataset", "verdict", "snapshot_date", "cells"
    )


def snapshot_file_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest archived file per network, dataset and date, based on the file names.

    Files with invalid names are listed separately in ``badly_named_files``.
    """
    name_pattern = (
        rf"\A_({'|'.join(dataset.name for dataset in REGISTRY_DATASETS)})_(\w+)\.csv\z"
    )
    name_suffix = F.expr(
        "if(startswith(file_name, asn), substring(file_name, length(asn) + 1), NULL)"
    )
    files_df = read_table(spark, data_dir, "snapshot_files").withColumns(
        {
            "dataset": F.regexp_extract(name_suffix, name_pattern, 1),
            "snapshot_date": parse_file_date(
                F.regexp_extract(name_suffix, name_pattern, 2)
            ),
        }
    )
    invalid_names_df = files_df.filter("snapshot_date IS NULL").select(
        "file_id", "asn", "file_name", "written_at"
    )
    invalid_names_df.write.parquet(output_path(spark, output_dir, "badly_named_files"))

    write_metadata = F.struct(
        "written_at",
        "file_id",
        F.octet_length("csv_text").cast("long").alias("n_bytes"),
    )
    return (
        files_df.filter("snapshot_date IS NOT NULL")
        .select(
            "asn",
            "dataset",
            "snapshot_date",
            write_metadata.alias("write"),
            F.sha2("csv_text", 256).alias("digest"),
        )
        .groupBy("asn", "dataset", "snapshot_date")
        .agg(
            F.max("write").alias("last"),
            F.count("*").alias("n_writes"),
            F.count_distinct("digest").alias("n_versions"),
        )
        .select(
            "asn",
            "dataset",
            "snapshot_date",
            "last.file_id",
            "last.n_bytes",
            "n_writes",
            "n_versions",
        )
    )
