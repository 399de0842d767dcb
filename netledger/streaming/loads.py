"""Load pages as they arrive, inserting each new record exactly once. Late pages load under their own snapshot dates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from netledger.operators.loading import audit_inserts
from netledger.plans.datasets import (
    REGISTRY_DATASETS,
    ROUTING_DATASETS,
    ROW_KEY,
    Dataset,
    group_by_table,
)
from netledger.plans.load import (
    decide,
    read_existing_identities,
    build_append_actions,
    clear_duplicate_cells,
)
from netledger.plans.records import IDENTITY, PAGE_ORDER, extract_records
from netledger.plans.warehouse import Warehouse
from netledger.session import run_concurrently
from netledger.sinks.merged_tables import BatchLog
from netledger.storage import Scratch
from netledger.streaming.landing import replay, stream_table, with_checkpoint

# Cap the input file bytes per micro-batch, so that a failure while loading a backlog loses little work.
MAX_BATCH_BYTES = 2**40

AUDIT_GRAIN = ("asn", "snapshot_date", "dataset")
AUDIT_COUNTS = ("n_read", "n_inserted", "n_duplicate")
AUDIT_SCHEMA = "asn string, snapshot_date date, dataset string, n_read bigint, n_inserted bigint, n_duplicate bigint"
JOURNAL_SCHEMA = (
    "dataset string, asn string, snapshot_date date, content_key string, page_id bigint, pos int, "
    "cells array<string>, n_read bigint, is_new boolean"
)
# Data skipping works per Parquet page. At the default of 20,000 rows, a small batch has all datasets in one page.
JOURNAL_OPTIONS = {"parquet.page.row.count.limit": "1000"}


def decide_by_dataset(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Return a batch's insert decisions clustered by dataset, so that each table's append can skip other datasets.

    ``decide`` sorts by the last key column first, so putting ``dataset`` last avoids an extra sort.
    """
    decisions_df = decide(records, stored, key=(*ROW_KEY, "dataset"))
    return clear_duplicate_cells(decisions_df).sortWithinPartitions("dataset")


class BatchLoader:
    """Loads one site's micro-batches into a warehouse.

    Planned inserts go to a write-ahead journal before any table changes. Retries are idempotent: a rerun
    batch reuses its journal entry, inserts only the missing records, and produces the same audit.
    """

    def __init__(self, warehouse: Warehouse, datasets: tuple[Dataset, ...]):
        self.warehouse = warehouse
        self.datasets = datasets
        self.site = datasets[0].site
        self.journal = BatchLog(
            warehouse.spark, warehouse.path("journal", self.site), JOURNAL_SCHEMA
        )
        self.audit = BatchLog(
            warehouse.spark, warehouse.path("batch_audit", self.site), AUDIT_SCHEMA
        )

    def __call__(self, pages: DataFrame, batch_id: int) -> None:
        with Scratch(self.warehouse.spark) as scratch:
            # Spark cannot prune a micro-batch's columns, so each use of it reads all its HTML.
            fetches_df = scratch.stage(pages.select("asn", "fetched_at"))
            existing_keys_df, _ = read_existing_identities(
                fetches_df, self.datasets, self.warehouse
            )

            def compute_decisions() -> DataFrame:
                return decide_by_dataset(
                    extract_records(pages, self.datasets), existing_keys_df
                )

            is_first_attempt = self.journal.write(
                batch_id, compute_decisions, JOURNAL_OPTIONS
            )
            decisions_df = self.journal.read(batch_id)
            inserts_df = decisions_df.filter("is_new")
            if not is_first_attempt:
                inserts_df = scratch.stage(
                    inserts_df.join(
                        existing_keys_df.distinct(), list(IDENTITY), "left_anti"
                    )
                )
            run_concurrently(
                self.warehouse.spark,
                build_append_actions(inserts_df, self.datasets, self.warehouse),
            )
        self.audit.write(batch_id, partial(audit_inserts, decisions_df, AUDIT_GRAIN))

    def follow(self, landing_dir: str, max_batch_bytes: int) -> DataStreamWriter:
        pages_df = stream_table(
            self.warehouse.spark, landing_dir, f"{self.site}_pages", max_batch_bytes
        )
        return with_checkpoint(
            pages_df.writeStream.foreachBatch(self),
            self.warehouse.root,
            f"{self.site}_load",
        )


def follow_registry_pages(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataStreamWriter:
    """Load incoming registry pages into the warehouse in ``output_dir``."""
    return BatchLoader(Warehouse(spark, output_dir), REGISTRY_DATASETS).follow(
        landing_dir, max_batch_bytes
    )


def follow_routing_pages(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataStreamWriter:
    """Load incoming routing pages into the warehouse in ``output_dir``."""
    return BatchLoader(Warehouse(spark, output_dir), ROUTING_DATASETS).follow(
        landing_dir, max_batch_bytes
    )


def stream_registry_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Replay all registry pages through the streaming load and return the inserted records."""
    warehouse = Warehouse(spark, output_dir).adopt(
        data_dir, group_by_table(REGISTRY_DATASETS)
    )
    replay(
        spark,
        data_dir,
        {"registry_pages": "page_id"},
        warehouse.root,
        follow_registry_pages,
        deliveries,
    )
    return (
        BatchLoader(warehouse, REGISTRY_DATASETS)
        .journal.read_all()
        .filter("is_new")
        .select(*IDENTITY, *PAGE_ORDER)
    )


def stream_routing_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Replay all routing pages through the streaming load and return the audit counts summed across batches."""
    warehouse = Warehouse(spark, output_dir).adopt(
        data_dir, group_by_table(ROUTING_DATASETS)
    )
    replay(
        spark,
        data_dir,
        {"routing_pages": "page_id"},
        warehouse.root,
        follow_routing_pages,
        deliveries,
    )
    audit_df = BatchLoader(warehouse, ROUTING_DATASETS).audit.read_all()
    return audit_df.groupBy(*AUDIT_GRAIN).agg(
        *(F.sum(column).alias(column) for column in AUDIT_COUNTS)
    )
