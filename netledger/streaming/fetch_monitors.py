"""Fetch metrics, updated incrementally as pages arrive.

Pages can arrive arbitrarily late and must still be counted, so a watermark cannot bound the state
store. The output table holds the state instead: each micro-batch upserts only the affected dates.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from netledger.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    utc_date,
    utc_hour,
)
from netledger.functions.fetches import (
    fetch_failed,
    is_complete_html,
    landing_delay_micros,
)
from netledger.sinks.merged_tables import UpsertTable
from netledger.sources.tables import SITES
from netledger.storage import join_path, new_folder
from netledger.streaming.landing import (
    replay,
    stream_site_pages,
    stream_table,
    with_checkpoint,
)

REPLAY_TABLES = {f"{site}_pages": "page_id" for site in SITES}
LATE_AFTER_MICROS = SECONDS_PER_HOUR * MICROS_PER_SECOND
SESSION_GAP_MICROS = 30 * 60 * MICROS_PER_SECOND

HEALTH_COUNTS = ("n_pages", "n_failed", "n_throttled", "n_late", "total_bytes")


def health_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    count_fields = ", ".join(f"{name} bigint" for name in HEALTH_COUNTS)
    schema = f"site string, hour_start timestamp, {count_fields}, snapshot_date date"
    return UpsertTable(spark, join_path(output_dir, "fetch_health"), schema)


def follow_fetch_health(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> DataStreamWriter:
    """Maintain totals of fetches, failures, throttled requests, late arrivals and bytes per site and fetch hour."""
    table = health_table(spark, output_dir)
    fetches_df = stream_site_pages(spark, landing_dir).select(
        "site",
        utc_hour("fetched_at").alias("hour_start"),
        utc_date("fetched_at").alias("snapshot_date"),
        F.lit(1).alias("n_pages"),
        fetch_failed().cast("int").alias("n_failed"),
        F.col("http_status").eqNullSafe(429).cast("int").alias("n_throttled"),
        (landing_delay_micros() > LATE_AFTER_MICROS).cast("int").alias("n_late"),
        F.coalesce(F.octet_length("html"), F.lit(0)).alias("total_bytes"),
    )

    def sum_metrics(rows: DataFrame) -> DataFrame:
        aggregations = (F.sum(name).alias(name) for name in HEALTH_COUNTS)
        return rows.groupBy("site", "hour_start", "snapshot_date").agg(*aggregations)

    writer = fetches_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.upsert(batch_id, batch_df, sum_metrics)
    )
    return with_checkpoint(writer, output_dir, "fetch_health")


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Replay both sites' pages and return the hourly fetch metrics."""
    output_dir = output_dir or new_folder(spark, "fetch_health")
    replay(spark, data_dir, REPLAY_TABLES, output_dir, follow_fetch_health, deliveries)
    return health_table(spark, output_dir).read().drop("snapshot_date")


def pairing_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    page_fields = ", ".join(
        f"{site}_page_id bigint, {site}_fetched_at timestamp" for site in SITES
    )
    schema = f"asn string, snapshot_date date, {page_fields}, status string"
    return UpsertTable(spark, join_path(output_dir, "site_pairing"), schema)


def _pair_latest_pages(rows: DataFrame) -> DataFrame:
    latest_per_site = [
        F.max(F.struct(f"{site}_fetched_at", f"{site}_page_id")).alias(site)
        for site in SITES
    ]
    has_registry, has_routing = (F.col(f"{site}_page_id").isNotNull() for site in SITES)
    status = (
        F.when(has_registry & has_routing, "both")
        .when(has_registry, "registry_only")
        .when(has_routing, "routing_only")
    )
    return (
        rows.groupBy("asn", "snapshot_date")
        .agg(*latest_per_site)
        .select("asn", "snapshot_date", *(f"{site}.*" for site in SITES))
        .withColumn("status", status.otherwise("neither"))
    )


def follow_site_pairing(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> DataStreamWriter:
    """Maintain each site's latest valid page per network and date."""
    table = pairing_table(spark, output_dir)
    is_valid = ~fetch_failed() & is_complete_html("html")
    candidate_columns = [
        F.when((F.col("site") == site) & F.col("is_good"), F.col(column)).alias(
            f"{site}_{column}"
        )
        for site in SITES
        for column in ("page_id", "fetched_at")
    ]
    pages_df = stream_site_pages(spark, landing_dir).withColumn("is_good", is_valid)
    candidates_df = pages_df.select(
        "asn", utc_date("fetched_at").alias("snapshot_date"), *candidate_columns
    )
    writer = candidates_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.upsert(batch_id, batch_df, _pair_latest_pages)
    )
    return with_checkpoint(writer, output_dir, "site_pairing")


def stream_site_pairing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Replay both sites' pages and return which sites have a valid page for each network and date."""
    output_dir = output_dir or new_folder(spark, "site_pairing")
    replay(spark, data_dir, REPLAY_TABLES, output_dir, follow_site_pairing, deliveries)
    return (
        pairing_table(spark, output_dir)
        .read()
        .drop(*(f"{site}_fetched_at" for site in SITES))
    )


def session_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the session table, split at midnight so a late page rewrites one date; :func:`merge_sessions` rejoins sessions."""
    session_fields = (
        "first_fetch timestamp, last_fetch timestamp, n_pages bigint, n_failed bigint"
    )
    schema = f"asn string, {session_fields}, snapshot_date date"
    return UpsertTable(spark, join_path(output_dir, "refetch_sessions"), schema)


def merge_sessions(intervals_df: DataFrame, *partition_columns: str) -> DataFrame:
    """Merge fetch intervals that are at most the session gap apart into sessions.

    Intervals that start in the same gap-sized time bucket always share a session and are pre-aggregated.
    This limits the window to 48 rows per network and day, regardless of how often a network is polled.
    """
    aggregations = [
        F.min("first_fetch").alias("first_fetch"),
        F.max("last_fetch").alias("last_fetch"),
        F.sum("n_pages").alias("n_pages"),
        F.sum("n_failed").alias("n_failed"),
    ]
    start_micros = F.unix_micros("first_fetch")
    window = Window.partitionBy(*partition_columns).orderBy("first_fetch")
    previous_end_micros = F.max(F.unix_micros("last_fetch")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.groupBy(
            *partition_columns,
            (start_micros - F.pmod(start_micros, F.lit(SESSION_GAP_MICROS))).alias(
                "slot"
            ),
        )
        .agg(*aggregations)
        .withColumn(
            "after_gap", start_micros - previous_end_micros > SESSION_GAP_MICROS
        )
        .withColumn("session", F.count_if("after_gap").over(window))
        .groupBy(*partition_columns, "session")
        .agg(*aggregations)
        .drop("session")
    )


def follow_refetch_sessions(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> DataStreamWriter:
    """Incrementally sessionize each network's registry fetches."""
    table = session_table(spark, output_dir)
    fetches_df = stream_table(spark, landing_dir, "registry_pages").select(
        "asn",
        F.col("fetched_at").alias("first_fetch"),
        F.col("fetched_at").alias("last_fetch"),
        F.lit(1).alias("n_pages"),
        fetch_failed().cast("int").alias("n_failed"),
        utc_date("fetched_at").alias("snapshot_date"),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            batch_id,
            batch_df,
            lambda intervals_df: merge_sessions(intervals_df, "asn", "snapshot_date"),
        )

    return with_checkpoint(
        fetches_df.writeStream.foreachBatch(upsert_batch),
        output_dir,
        "refetch_sessions",
    )


def stream_refetch_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Replay the registry pages and return the fetch sessions, which reveal retry storms and redundant reruns."""
    output_dir = output_dir or new_folder(spark, "refetch_sessions")
    replay(
        spark,
        data_dir,
        {"registry_pages": "page_id"},
        output_dir,
        follow_refetch_sessions,
        deliveries,
    )
    return merge_sessions(session_table(spark, output_dir).read(), "asn")
