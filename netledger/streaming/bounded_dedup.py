"""Deduplicate prefix records from the page stream using bounded state, without reading the stored history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from netledger.functions.dates import utc_midnight
from netledger.operators.loading import deduplicate_within_batches
from netledger.plans.datasets import PREFIX_V4, PREFIX_V6, PREFIXES
from netledger.plans.records import extract_table_rows
from netledger.sources.tables import SCHEMAS
from netledger.storage import join_path, make_folder, new_folder
from netledger.streaming.landing import replay, stream_table, with_checkpoint

DEDUP_KEY = ("asn", "ip_version", "snapshot_date", "content_key")
OUTPUT_NAME = "distinct_prefixes"


def follow_distinct_prefixes(
    spark: SparkSession, landing_dir: str, output_dir: str, max_days_late: int = 2
) -> DataStreamWriter:
    """Append each prefix record once. Pages dated more than ``max_days_late`` days before the latest are dropped.

    Event time is the record's date, which is part of the deduplication key. A date's state is therefore
    evicted exactly when the watermark starts rejecting its pages, so no key can be emitted twice.
    """
    records_df = extract_table_rows(
        stream_table(spark, landing_dir, "routing_pages"), PREFIX_V4, PREFIX_V6
    )
    deduplicated_df = (
        deduplicate_within_batches(records_df.select(*DEDUP_KEY, *PREFIXES.fields))
        .withColumn("day", utc_midnight("snapshot_date"))
        .withWatermark("day", f"{max_days_late + 1} days")
        .dropDuplicates([*DEDUP_KEY, "day"])
        .drop("day")
    )
    writer = deduplicated_df.writeStream.format("parquet").option(
        "path", join_path(output_dir, OUTPUT_NAME)
    )
    return with_checkpoint(writer, output_dir, OUTPUT_NAME)


def stream_bounded_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Replay the routing pages in arrival order and return the deduplicated prefix records."""
    output_dir = output_dir or new_folder(spark, OUTPUT_NAME)
    make_folder(spark, join_path(output_dir, OUTPUT_NAME))
    replay(
        spark,
        data_dir,
        {"routing_pages": "page_id"},
        output_dir,
        follow_distinct_prefixes,
        deliveries,
    )
    return (
        spark.read.schema(SCHEMAS["prefixes"])
        .parquet(join_path(output_dir, OUTPUT_NAME))
        .select(*DEDUP_KEY, *PREFIXES.fields)
    )
