"""Compact the small files that reruns and streaming loads leave in the stored tables."""

import datetime
import math
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.functions.text import null_as_text
from netledger.operators.combine import union_all
from netledger.plans.datasets import STORED_TABLES, StoredTable
from netledger.plans.warehouse import Warehouse
from netledger.session import run_concurrently
from netledger.sinks.dated_tables import (
    DATE_COLUMN,
    recover_rewrites,
    rewrite_date_partitions,
)
from netledger.sources.tables import table_path
from netledger.storage import Scratch, list_names, stage

_FILE_LISTING_SCHEMA = f"path string, modificationTime timestamp, length long, content binary, {DATE_COLUMN} date"


def _file_stats_by_date(spark: SparkSession, path: str) -> DataFrame:
    """Return ``n_files`` and ``n_bytes`` per date partition, using only the file listing."""
    if any(name.startswith(f"{DATE_COLUMN}=") for name in list_names(spark, path)):
        files = spark.read.load(path, "binaryFile")
    else:
        files = spark.createDataFrame([], _FILE_LISTING_SCHEMA)
    return files.groupBy(DATE_COLUMN).agg(
        F.count("*").alias("n_files"), F.sum("length").alias("n_bytes")
    )


def _lookup_by_date(values: dict[datetime.date, int]) -> Column:
    return F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))[
        F.col(DATE_COLUMN)
    ]


def _repartition_into_files(
    rows: DataFrame, n_files: dict[datetime.date, int]
) -> DataFrame:
    """Hash each date's rows evenly into its own Spark partitions, one per file. Sorting improves compression."""
    partition_offsets = dict(zip(n_files, accumulate(n_files.values(), initial=0)))
    partition_id = _lookup_by_date(partition_offsets) + F.pmod(
        F.hash(*rows.columns), _lookup_by_date(n_files)
    )
    return rows.repartitionById(
        sum(n_files.values()), partition_id
    ).sortWithinPartitions(DATE_COLUMN, "asn")


def _checksums_by_date(rows: DataFrame) -> DataFrame:
    """Return ``n_rows`` and a ``checksum`` per date. The checksum is independent of row order and file layout."""
    row_text = F.concat_ws(
        "|", *(null_as_text(F.col(name).cast("string")) for name in rows.columns)
    )
    digest = F.conv(F.substring(F.md5(row_text), 1, 8), 16, 10).cast("long")
    return rows.groupBy(DATE_COLUMN).agg(
        F.count("*").alias("n_rows"), F.sum(digest).alias("checksum")
    )


def _compact_table(
    warehouse: Warehouse, table: StoredTable, target_bytes: int, scratch: Scratch
) -> DataFrame:
    spark = warehouse.spark
    path = table_path(warehouse.root, table.name)
    warehouse.require_dated(table)
    recover_rewrites(spark, path)
    stats_before = scratch.stage(
        _file_stats_by_date(spark, path).toDF(
            DATE_COLUMN, "n_files_before", "n_bytes_before"
        )
    )
    targets = (
        (date, n_files, math.ceil(n_bytes / target_bytes))
        for date, n_files, n_bytes in stats_before.collect()
    )
    if fragmented := {
        date: target_files
        for date, n_files, target_files in targets
        if n_files > target_files
    }:
        rewrite_date_partitions(
            warehouse.read(table, fragmented),
            path,
            partial(_repartition_into_files, n_files=fragmented),
        )
    stats_after = _file_stats_by_date(spark, path).selectExpr(
        DATE_COLUMN, "n_files AS n_files_after"
    )
    report = stats_before.join(stats_after, DATE_COLUMN).join(
        _checksums_by_date(warehouse.read(table)), DATE_COLUMN
    )
    return report.select(F.lit(table.name).alias("table_name"), "*")


def compact_history(
    spark: SparkSession, data_dir: str, target_bytes: int = 128 << 20
) -> DataFrame:
    """Compact each date partition in the warehouse ``data_dir`` that has more files than its size requires.

    Rows are unchanged. Returns every partition's file counts before and after, with its row count and
    checksum. Loads must not run concurrently, and after a crash this must be rerun before any load.
    """
    warehouse = Warehouse(spark, data_dir)
    with Scratch(spark) as scratch:
        jobs = [
            partial(_compact_table, warehouse, table, target_bytes, scratch)
            for table in STORED_TABLES
        ]
        return stage(union_all(run_concurrently(spark, jobs)))
