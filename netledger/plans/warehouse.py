"""Layout of and access to the warehouse directory.

::

    <table>.parquet/snapshot_date=.../     history tables
    snapshots/<dataset>/snapshot_date=.../ CSV snapshots
    <report>/snapshot_date=.../            audits, row outcomes and pages without records, tagged with run_id
"""

import datetime
import uuid
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.operators.combine import union_all
from netledger.operators.ordering import with_increasing_ids
from netledger.plans.datasets import Dataset, StoredTable, group_by_table
from netledger.plans.records import stored_identities
from netledger.session import run_concurrently
from netledger.sinks.dated_tables import (
    DATE_COLUMN,
    Dates,
    append_by_date,
    append_clustered,
    partitioned_writer,
    read_dated_table,
)
from netledger.sources.tables import SCHEMAS, read_table, table_path
from netledger.storage import (
    exists,
    join_path,
    list_names,
    new_folder,
    touch,
    write_once,
)


class Warehouse:
    """Storage for history tables, snapshots and reports. Concurrent loads of the same dataset are not supported."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_folder(spark, "warehouse")

    def path(self, *parts: str) -> str:
        return join_path(self.root, *parts)

    def adopt(self, data_dir: str, tables: Iterable[StoredTable]) -> "Warehouse":
        """Bootstrap each missing table as a date-partitioned copy of the one in ``data_dir``, if present."""
        run_concurrently(
            self.spark,
            [partial(self._adopt_table, data_dir, table) for table in tables],
        )
        return self

    def _adopt_table(self, data_dir: str, table: StoredTable) -> None:
        def copy_table(target_dir: str) -> None:
            partitioned_writer(
                read_table(self.spark, data_dir, table.name), DATE_COLUMN
            ).parquet(target_dir)

        path = table_path(self.root, table.name)
        if not (
            exists(self.spark, table_path(data_dir, table.name))
            and write_once(self.spark, path, copy_table)
        ):
            self.require_dated(table)

    def require_dated(self, table: StoredTable) -> None:
        """Raise ``ValueError`` if the table exists but is not partitioned by date."""
        path = table_path(self.root, table.name)
        if not all(
            name.startswith((f"{DATE_COLUMN}=", "_", "."))
            for name in list_names(self.spark, path)
        ):
            raise ValueError(
                f"{path} is not kept by date; load into another folder to get such a copy."
            )

    def read(self, table: StoredTable, dates: Dates = None) -> DataFrame:
        """Read the table's current rows, optionally limited to the given date partitions."""
        return read_dated_table(
            self.spark, table_path(self.root, table.name), SCHEMAS[table.name], dates
        )

    def identities(self, datasets: tuple[Dataset, ...], dates: Dates) -> DataFrame:
        """Return the dataset, ASN, date and content key of the datasets' stored rows, including duplicates."""
        return union_all(
            stored_identities(self.read(table, dates), table_datasets)
            for table, table_datasets in group_by_table(datasets).items()
        )

    def as_stored(
        self, table: StoredTable, df: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        """Conform new rows to the table schema. Any ``row_id`` keeps increasing by date and ``order_by``, with gaps."""
        if "row_id" in table.columns:
            df = with_increasing_ids(
                df,
                [DATE_COLUMN, *order_by],
                "row_id",
                partial(self._reserve_row_ids, table),
            )
        return df.selectExpr(table.columns)

    def append(
        self, table: StoredTable, df: DataFrame, order_by: Sequence[str]
    ) -> None:
        """Append rows to the table. Assigning row ids already clusters them by date, which avoids another shuffle."""
        append_fn = append_clustered if "row_id" in table.columns else append_by_date
        append_fn(
            self.as_stored(table, df, order_by), table_path(self.root, table.name)
        )

    def _reserve_row_ids(self, table: StoredTable, count: int) -> int:
        """Reserve ``count`` row ids and return the previous high-water mark.

        Each new high-water mark is stored as a marker file name, so only the first load scans the
        table for it. A failed load leaves a gap in the ids but never causes duplicates.
        """
        marker_dir = join_path(table_path(self.root, table.name), "_row_ids")
        high_water_mark = max(
            map(int, list_names(self.spark, marker_dir)), default=None
        )
        if high_water_mark is None:
            high_water_mark = self.read(table).agg(F.max("row_id")).first()[0] or 0
        touch(self.spark, join_path(marker_dir, str(high_water_mark + count)))
        return high_water_mark

    def report(
        self, name: str, df: DataFrame, dates: Dates, date_column: str = DATE_COLUMN
    ) -> DataFrame:
        """Append rows for the given dates to a report table under a new ``run_id``, then read them back."""
        run_id = f"{datetime.datetime.now(datetime.UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
        report_df = df.withColumn("run_id", F.lit(run_id))
        append_by_date(report_df, self.path(name), date_column)
        written_df = read_dated_table(
            self.spark, self.path(name), report_df.schema, dates, date_column
        )
        return written_df.filter(F.col("run_id") == run_id).drop("run_id")
