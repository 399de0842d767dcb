"""Extract records from landed pages and assign their snapshot dates and content keys.

All datasets share one record schema, so each page is read once regardless of the number of datasets:
``page_id, asn, snapshot_date, dataset, pos, cells, content_key``. Extraction requires no shuffle.
"""

from collections.abc import Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.functions.arrays import concat_tagged_arrays
from netledger.functions.dates import utc_date
from netledger.functions.keys import build_snapshot_key
from netledger.operators.combine import union_all
from netledger.operators.pages import tidy_pages
from netledger.plans.datasets import (
    Dataset,
    group_by_table,
    dataset_of_row,
    lookup_by_dataset,
)
from netledger.sources.tables import read_table

# Deduplication key: records that match on these columns represent the same stored row.
IDENTITY = ("dataset", "asn", "snapshot_date", "content_key")
# Sort order for duplicates; only the first record is stored.
PAGE_ORDER = ("page_id", "pos")


@lru_cache(maxsize=16)
def _page_records(context: SparkContext, datasets: tuple[Dataset, ...]) -> Column:
    """Extract records from the normalised ``page``. Cached per context, as it is too large to rebuild per batch."""
    return concat_tagged_arrays(
        {dataset.name: dataset.records(F.col("page")) for dataset in datasets},
        "dataset",
        "cells",
    )


def extract_records(
    pages: DataFrame,
    datasets: tuple[Dataset, ...],
    keep_barren_pages: bool = False,
    page_columns: Sequence[str] = (),
) -> DataFrame:
    """Extract all records from one site's pages, using the UTC fetch date as the snapshot date.

    With ``keep_barren_pages``, a page with no records yields one row with a null ``dataset``.
    ``page_columns`` are passed through from the source page to each row.
    """
    raw_block_id = next(
        (dataset.keep_source_in for dataset in datasets if dataset.keep_source_in), None
    )
    records = _page_records(pages.sparkSession.sparkContext, datasets)
    exploded_records = (
        F.inline_outer(records) if keep_barren_pages else F.inline(records)
    )
    n_key_fields = lookup_by_dataset(
        {dataset: len(dataset.table.key_fields) for dataset in datasets}
    )
    return (
        tidy_pages(pages, raw_block_id)
        .select(
            "page_id",
            "asn",
            utc_date("fetched_at").alias("snapshot_date"),
            *page_columns,
            exploded_records,
        )
        .withColumn(
            "content_key", build_snapshot_key(F.slice("cells", 1, n_key_fields))
        )
    )


def to_table_rows(records: DataFrame, datasets: tuple[Dataset, ...]) -> DataFrame:
    """Project the datasets' records onto their shared table's columns, followed by ``page_id`` and ``pos``."""
    scope_columns = [
        lookup_by_dataset({dataset: dataset.scope[name] for dataset in datasets}).alias(
            name
        )
        for name in datasets[0].scope
    ]
    table_records = records.filter(
        F.col("dataset").isin([dataset.name for dataset in datasets])
    )
    fields = datasets[0].table.fields_from_cells()
    return table_records.select(
        "asn", *scope_columns, "snapshot_date", *fields, "content_key", *PAGE_ORDER
    )


def extract_table_rows(pages: DataFrame, *datasets: Dataset) -> DataFrame:
    """Extract all candidate rows for one table, before deduplication."""
    return to_table_rows(extract_records(pages, datasets), datasets)


def stored_identities(df: DataFrame, datasets: tuple[Dataset, ...]) -> DataFrame:
    """Return the ``IDENTITY`` columns of the stored rows that belong to any of the datasets."""
    return (
        df.withColumn("dataset", dataset_of_row(datasets))
        .filter("dataset IS NOT NULL")
        .select(*IDENTITY)
    )


def read_identities(
    spark: SparkSession, data_dir: str, datasets: tuple[Dataset, ...]
) -> DataFrame:
    """Read the ``IDENTITY`` columns of the datasets' stored rows in ``data_dir``, including duplicates."""
    return union_all(
        stored_identities(read_table(spark, data_dir, table.name), table_datasets)
        for table, table_datasets in group_by_table(datasets).items()
    )


def to_snapshot_rows(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Project a dataset's records onto its CSV columns. ``ASN`` comes first because a file holds many networks."""
    field_exprs = [
        f"cells[{index}] AS {name}" for index, name in enumerate(dataset.header)
    ]
    dataset_records = records.filter(F.col("dataset") == dataset.name)
    return dataset_records.selectExpr(
        "asn AS ASN",
        "CAST(snapshot_date AS string) AS Date",
        *field_exprs,
        "snapshot_date",
    )
