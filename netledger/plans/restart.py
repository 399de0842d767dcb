"""Resume an interrupted load of prefixes and peers."""

import posixpath

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netledger.operators.combine import union_all
from netledger.plans.datasets import (
    PEER_V4,
    PEER_V6,
    PEERS,
    PREFIX_V4,
    PREFIX_V6,
    PREFIXES,
)
from netledger.plans.load import load_pages, stage_records
from netledger.plans.warehouse import Warehouse
from netledger.sources.tables import read_table
from netledger.storage import Scratch

DATASETS = (PREFIX_V4, PREFIX_V6, PEER_V4, PEER_V6)
TABLES = (PREFIXES, PEERS)


def _union_tagged_keys(dfs: list[DataFrame], phase: Column) -> DataFrame:
    return union_all(
        df.select("ip_version", "snapshot_date", "asn", "content_key").withColumns(
            {"table_name": F.lit(table.name), "moment": phase}
        )
        for table, df in zip(TABLES, dfs)
    )


def _file_names(dfs: list[DataFrame]) -> set[str]:
    """Return the tables' data file names. File names are unique to each write."""
    return {posixpath.basename(path) for df in dfs for path in df.inputFiles()}


def resume_load(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Resume the load, verify it with a second run, and return reconciliation counts for every stored date.

    No cleanup runs first: rows committed by the interrupted load count as stored, and its
    uncommitted files are never read. ``n_before`` counts the rows in ``data_dir``, ``n_added`` those
    inserted across all attempts, and ``n_added_last`` those inserted by the verification run, which must be zero.
    Pages are parsed once; the verification run replays all their records against the updated tables.
    """
    spark = warehouse.spark
    pages = {"routing": read_table(spark, data_dir, "routing_pages")}
    initial_keys = _union_tagged_keys(
        [read_table(spark, data_dir, table.name) for table in TABLES], F.lit("before")
    )
    with Scratch(spark) as scratch:
        records = stage_records(pages, DATASETS, scratch)
        load_pages(
            pages, DATASETS, warehouse, history_dir=data_dir, staged_records=records
        )
        files_after_resume = _file_names([warehouse.read(table) for table in TABLES])
        load_pages(
            pages, DATASETS, warehouse, staged_records=records, write_snapshots=False
        )
    final_tables = [warehouse.read(table) for table in TABLES]
    # Loads are append-only, so the verification run's rows are exactly those in the newly added files.
    is_verification_row = F.col("_metadata.file_name").isin(
        sorted(_file_names(final_tables) - files_after_resume)
    )
    final_keys = _union_tagged_keys(
        final_tables, F.when(is_verification_row, "last").otherwise("finished")
    )

    key_columns = ("asn", "content_key")
    return (
        union_all([final_keys, initial_keys.drop(*key_columns)])
        .groupBy("table_name", "ip_version", "snapshot_date")
        .agg(
            F.expr("count_if(moment = 'before') AS n_before"),
            F.expr(
                "count_if(moment <> 'before') - count_if(moment = 'before') AS n_added"
            ),
            F.count_distinct(*key_columns).alias("n_keys"),
            F.expr("count_if(moment = 'last') AS n_added_last"),
        )
    )
