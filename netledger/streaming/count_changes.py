"""Emit an event whenever a network's declared or observed prefix count changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from netledger.operators.history import date_window, daily_count_readings
from netledger.sinks.merged_tables import BatchLog, UpsertTable
from netledger.storage import Scratch, join_path, new_folder
from netledger.streaming.landing import replay, stream_table, with_checkpoint

SERIES_KEY = ("asn", "site", "ip_version")
# Number of ASN hash buckets in the latest-readings table. A stream's persisted state depends on this value.
STATE_BUCKETS = 16
_DATED_SERIES_SCHEMA = "asn string, site string, ip_version int, snapshot_date date"


def event_table(spark: SparkSession, output_dir: str) -> BatchLog:
    schema = f"{_DATED_SERIES_SCHEMA}, previous_date date, old_count int, new_count int"
    return BatchLog(spark, join_path(output_dir, "count_changes"), schema)


def _detect_changes(readings_df: DataFrame) -> DataFrame:
    return readings_df.select(
        *SERIES_KEY,
        "snapshot_date",
        F.lag("snapshot_date").over(date_window(*SERIES_KEY)).alias("previous_date"),
        F.lag("reading").over(date_window(*SERIES_KEY)).alias("old_count"),
        F.col("reading").alias("new_count"),
    ).filter("old_count <> new_count")


def _latest_readings(readings_df: DataFrame) -> DataFrame:
    return readings_df.groupBy(*SERIES_KEY, "bucket").agg(
        F.max("snapshot_date").alias("snapshot_date"),
        F.max_by("reading", "snapshot_date").alias("reading"),
    )


def follow_count_changes(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> DataStreamWriter:
    """Append an event whenever a series' reading changes. Each date's data must arrive complete and in date order.

    The latest readings are stored in a table rather than in per-key state, because a stream cannot aggregate
    before such a stateful operator: all rows of a hot key would be shuffled to one task. Each micro-batch is
    aggregated to readings once, and reads and writes only the state buckets that contain its networks.
    """
    event_log = event_table(spark, output_dir)
    state_schema = f"{_DATED_SERIES_SCHEMA}, reading int, bucket int"
    state_table = UpsertTable(
        spark, join_path(output_dir, "last_readings"), state_schema, "bucket"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def log_changes_and_get_latest(readings_df: DataFrame) -> DataFrame:
            event_log.write(batch_id, lambda: _detect_changes(readings_df))
            return _latest_readings(readings_df)

        with Scratch(spark) as scratch:
            new_readings_df = daily_count_readings(batch_df).withColumn(
                "bucket", F.pmod(F.hash("asn"), STATE_BUCKETS)
            )
            state_table.upsert(
                batch_id, scratch.stage(new_readings_df), log_changes_and_get_latest
            )

    counts_df = stream_table(spark, landing_dir, "prefix_counts")
    return with_checkpoint(
        counts_df.writeStream.foreachBatch(process_batch), output_dir, "count_changes"
    )


def stream_count_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Replay the stored prefix counts, oldest dates first, and return every change event."""
    output_dir = output_dir or new_folder(spark, "count_changes")
    replay(
        spark,
        data_dir,
        {"prefix_counts": "snapshot_date"},
        output_dir,
        follow_count_changes,
        deliveries,
    )
    return event_table(spark, output_dir).read_all()
