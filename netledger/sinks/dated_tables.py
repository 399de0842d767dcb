"""Read and write date-partitioned Parquet tables."""

import datetime
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from netledger.storage import (
    add_files,
    join_path,
    list_names,
    remove_owned_folder,
    touch,
    write_once,
)

DATE_COLUMN = "snapshot_date"
DROPPED_COLUMN = "is_dropped"

_REWRITE, _FINISHED = "_rewrite-", "finished"

# The date partitions to select, or None for all of them.
Dates = Iterable[datetime.date] | None


def partitioned_writer(rows: DataFrame, *columns: str) -> DataFrameWriter:
    """Return a writer partitioned by ``columns``. Rebalancing coalesces small partitions and splits skewed ones."""
    return rows.hint("rebalance", *columns).write.partitionBy(*columns)


def append_by_date(rows: DataFrame, path: str, date_column: str = DATE_COLUMN) -> None:
    """Append rows to a date-partitioned table. Readers never see partially written files."""
    append_clustered(rows.hint("rebalance", date_column), path, date_column)


def append_clustered(
    rows: DataFrame, path: str, date_column: str = DATE_COLUMN
) -> None:
    """Append rows that are already clustered by date, without another shuffle."""
    add_files(rows.sparkSession, path, rows.write.partitionBy(date_column).parquet)


def _replacing(writer: DataFrameWriter) -> DataFrameWriter:
    return writer.option("partitionOverwriteMode", "dynamic").mode("overwrite")


def partition_overwrite_writer(rows: DataFrame, *columns: str) -> DataFrameWriter:
    """Return a writer that uses dynamic partition overwrite to replace only the partitions present in ``rows``."""
    return _replacing(partitioned_writer(rows, *columns))


def _exclude_dropped_rows(df: DataFrame) -> DataFrame:
    """Filter out staged rows flagged in ``DROPPED_COLUMN`` and drop that column, if it exists."""
    return (
        df.filter(f"NOT {DROPPED_COLUMN}").drop(DROPPED_COLUMN)
        if DROPPED_COLUMN in df.columns
        else df
    )


def rewrite_date_partitions(
    rows: DataFrame,
    path: str,
    repartition: Callable[[DataFrame], DataFrame] | None = None,
    report: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame | None:
    """Overwrite the date partitions present in ``rows``, which may be read from the table itself.

    Partition overwrite is not atomic, so all rows are first written to a hidden staging directory
    from which :func:`recover_rewrites` can resume after a crash. ``repartition`` distributes the
    rows across the write tasks.

    Rows flagged in the optional ``DROPPED_COLUMN`` are staged but not written to the table.
    ``report`` is called with the staged rows after the overwrite. Its result is returned and must
    not depend on the staged files, which are then deleted.
    """
    spark = rows.sparkSession
    staging_dir = join_path(path, f"{_REWRITE}{uuid.uuid4().hex}")
    write_once(
        spark,
        staging_dir,
        lambda temp_dir: rows.write.parquet(join_path(temp_dir, "rows")),
    )
    staged_df = spark.read.schema(rows.schema).parquet(join_path(staging_dir, "rows"))
    output_df = _exclude_dropped_rows(staged_df)
    _replacing(
        repartition(output_df).write.partitionBy(DATE_COLUMN)
        if repartition
        else partitioned_writer(output_df, DATE_COLUMN)
    ).parquet(path)
    touch(spark, join_path(staging_dir, _FINISHED))
    try:
        return report(staged_df) if report else None
    finally:
        remove_owned_folder(spark, join_path(staging_dir, "rows"))
        remove_owned_folder(spark, staging_dir)


def recover_rewrites(spark: SparkSession, path: str) -> None:
    """Complete any interrupted :func:`rewrite_date_partitions` call.

    Its staging directory is marked as finished and can then be deleted manually.
    """
    for staging_dir in (
        join_path(path, name)
        for name in list_names(spark, path)
        if name.startswith(_REWRITE)
    ):
        if list_names(spark, staging_dir) == ["rows"]:
            partition_overwrite_writer(
                _exclude_dropped_rows(
                    spark.read.parquet(join_path(staging_dir, "rows"))
                ),
                DATE_COLUMN,
            ).parquet(path)
            touch(spark, join_path(staging_dir, _FINISHED))


def create_dated_table(
    rows: DataFrame, path: str, date_column: str = DATE_COLUMN
) -> DataFrame:
    """Write a new date-partitioned table and read it back. Fails if the path already exists."""
    partitioned_writer(rows, date_column).parquet(path)
    return read_dated_table(
        rows.sparkSession, path, rows.schema, date_column=date_column
    )


def read_dated_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    dates: Dates = None,
    date_column: str = DATE_COLUMN,
) -> DataFrame:
    """Read the table in the schema's column order, or return an empty DataFrame if it does not exist yet.

    If ``dates`` is given, other partitions are pruned before file listing, so the cost does not grow with the history.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = list_names(spark, path)
    if dates is None:
        paths = [path] if names else []
    else:
        partition_names = {f"{date_column}={date}" for date in dates}
        paths = [join_path(path, name) for name in names if name in partition_names]
    reader = spark.read.schema(schema)
    return (
        (reader.option("basePath", path) if paths else reader)
        .parquet(*paths)
        .selectExpr(schema.names)
    )


def collect_dates(
    rows: DataFrame, date_column: str = DATE_COLUMN
) -> list[datetime.date]:
    """Collect the distinct dates to the driver. The result is small: at most one value per calendar day."""
    return [date for (date,) in rows.select(date_column).distinct().collect()]
