"""Parquet tables written by numbered batches, safe under batch retries.

State is double-buffered in two slots that are overwritten alternately. A commit marker, written
last, records which batch a slot holds. The latest version therefore stays intact while the next is
written, and at most two versions are stored regardless of the number of runs.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.operators.combine import union_all
from netledger.sinks.dated_tables import DATE_COLUMN, partition_overwrite_writer
from netledger.sources.tables import column_names
from netledger.storage import join_path, list_names, glob_paths, touch, write_once

_BATCH_FOLDER_PREFIX = "batch-"
_BATCH_MARKER_PREFIX = "_batch-"


class BatchLog:
    """An append-only table with one immutable, atomically written directory per batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def folder(self, batch_id: int) -> str:
        return join_path(self.path, f"{_BATCH_FOLDER_PREFIX}{batch_id}")

    def batch_ids(self) -> list[int]:
        names = list_names(self.spark, self.path)
        return sorted(
            int(name.removeprefix(_BATCH_FOLDER_PREFIX))
            for name in names
            if name.startswith(_BATCH_FOLDER_PREFIX)
        )

    def read(self, *batch_ids: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*map(self.folder, batch_ids))

    def read_all(self) -> DataFrame:
        return self.read(*self.batch_ids())

    def write(
        self,
        batch_id: int,
        compute: Callable[[], DataFrame],
        options: Mapping[str, str] | None = None,
    ) -> bool:
        """Compute and write the batch unless it is already committed. Return whether this call wrote it."""

        def write_batch(folder: str) -> None:
            compute().write.options(**(options or {})).parquet(folder)

        return write_once(self.spark, self.folder(batch_id), write_batch)


class _VersionSlots:
    """A point-in-time view of a directory's two version slots."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        markers = (
            path.split("/")[-2:]
            for path in glob_paths(spark, folder, f"slot=*/{_BATCH_MARKER_PREFIX}*")
        )
        versions = [
            (
                int(marker.removeprefix(_BATCH_MARKER_PREFIX)),
                int(slot.removeprefix("slot=")),
            )
            for slot, marker in markers
        ]
        self.batch_id, slot = max(versions, default=(-1, 1))
        self.current = [join_path(folder, f"slot={slot}")] if versions else []
        self.spare_slot = 1 - slot

    @property
    def spare(self) -> str:
        return join_path(self._folder, f"slot={self.spare_slot}")

    def mark_spare(self, batch_id: int) -> None:
        touch(self._spark, join_path(self.spare, f"{_BATCH_MARKER_PREFIX}{batch_id}"))


class VersionedTable:
    """A current-state table that is fully rewritten for each version, so readers never see a partial merge."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if there is none."""
        return self.spark.read.schema(self.schema).parquet(
            *_VersionSlots(self.spark, self.path).current
        )

    def write(self, rows: DataFrame) -> None:
        """Write the next version, which may be derived from the latest one."""
        slots = _VersionSlots(self.spark, self.path)
        rows.write.parquet(slots.spare, "overwrite")
        slots.mark_spare(slots.batch_id + 1)


class UpsertTable:
    """A table partitioned by date or another low-cardinality column; a batch rewrites only the affected partitions.

    Each partition records its last committed batch ID, which makes upserts idempotent: a retried
    batch skips the partitions that are already committed and writes the rest.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        part_column: str = DATE_COLUMN,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.part_column = part_column

    def _read(self, partitions: Iterable[_VersionSlots]) -> DataFrame:
        paths = [path for slots in partitions for path in slots.current]
        reader = self.spark.read.schema(self.schema)
        rows = (reader.option("basePath", self.path) if paths else reader).parquet(
            *paths
        )
        return rows.select(column_names(self.schema))

    def read(self) -> DataFrame:
        names = (
            name
            for name in list_names(self.spark, self.path)
            if name.startswith(f"{self.part_column}=")
        )
        return self._read(
            _VersionSlots(self.spark, join_path(self.path, name)) for name in names
        )

    def upsert(
        self,
        batch_id: int,
        changes_df: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected partitions with ``merge`` applied to the union of their rows and ``changes_df``.

        ``merge`` must not leave any partition empty.
        """
        partition_column = F.col(self.part_column)
        affected_partitions = {
            value: _VersionSlots(
                self.spark, join_path(self.path, f"{self.part_column}={value}")
            )
            for (value,) in changes_df.select(partition_column).distinct().collect()
        }
        if pending := {
            value: slots
            for value, slots in affected_partitions.items()
            if slots.batch_id < batch_id
        }:
            merged_df = merge(
                union_all(
                    [
                        self._read(pending.values()),
                        changes_df.filter(partition_column.isin(*pending)),
                    ]
                )
            )
            target_slot = partition_column.isin(
                [value for value, slots in pending.items() if slots.spare_slot]
            ).cast("int")
            partition_overwrite_writer(
                merged_df.withColumn("slot", target_slot), self.part_column, "slot"
            ).parquet(self.path)
            for slots in pending.values():
                slots.mark_spare(batch_id)
