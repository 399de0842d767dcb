"""Date-partitioned CSV snapshots of all data extracted by a run."""

from pyspark.sql import DataFrame, SparkSession

from netledger.sinks.dated_tables import DATE_COLUMN, partition_overwrite_writer

# Whitespace is significant. Null is written as an empty field and '' as a quoted one, so both round-trip.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_snapshots(rows: DataFrame, path: str) -> None:
    """Write CSV files partitioned by ``snapshot_date``, overwriting only the dates present in ``rows``."""
    partition_overwrite_writer(rows, DATE_COLUMN).options(**_CSV_OPTIONS).csv(path)


def read_csv_snapshots(spark: SparkSession, path: str, header: list[str]) -> DataFrame:
    """Read snapshots as string columns plus ``snapshot_date``. A header mismatch is an error."""
    schema = ", ".join([*(f"{name} string" for name in header), f"{DATE_COLUMN} date"])
    # The default nullValue would also turn quoted empty strings into null.
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, nullValue="\0"
    ).csv(path, schema)
