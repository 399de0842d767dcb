"""Reports built from the logs of past runs. No step sorts an entire run in a single task."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netledger.functions.dates import utc_date
from netledger.functions.text import is_full_match
from netledger.operators.combine import lookup
from netledger.operators.ordering import forward_fill
from netledger.plans.datasets import ALL_DATASETS
from netledger.plans.records import read_identities
from netledger.sinks.dated_tables import create_dated_table, collect_dates
from netledger.sources.run_logs import log_entries, parse_log_lines
from netledger.sources.tables import read_table
from netledger.storage import Scratch, output_path, stage

# Prefixes and patterns of the progress messages that a run logs.
FETCH = "Fetch "
LOADING = "Loading "
LOADED = "Loaded "
ROW_INSERTED = "Row [0-9]+ inserted"
ROW_DUPLICATE = "Row [0-9]+ duplicate"
RUN_FINISHED = "Run finished"


def _message_after_prefix(prefix: str) -> Column:
    """Return the message text after ``prefix``, or null if the message does not start with it."""
    return F.when(
        F.col("message").startswith(prefix), F.substr("message", F.lit(len(prefix) + 1))
    )


def run_log_parse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the logs as typed entries, each with a count of its continuation lines (those without a timestamp)."""
    line_keys = ["run_id", "line_no"]
    with Scratch(spark) as scratch:
        lines_df = scratch.stage(
            parse_log_lines(read_table(spark, data_dir, "run_logs").distinct())
        )
        marked_df = lines_df.selectExpr(
            *line_keys, "if(logged_at IS NULL, NULL, line_no) AS entry_line"
        )
        continuation_counts_df = (
            forward_fill(marked_df, "run_id", "line_no", "entry_line")
            .filter("entry_line < line_no")
            .groupBy("run_id", F.col("entry_line").alias("line_no"))
            .agg(F.count("*").alias("n_extra_lines"))
        )
        entries_df = (
            lines_df.filter("logged_at IS NOT NULL")
            .join(continuation_counts_df, line_keys, "left")
            .fillna({"n_extra_lines": 0})
        )
        dated_df = entries_df.withColumn("log_date", utc_date("logged_at"))
        return create_dated_table(
            dated_df, output_path(spark, output_dir, "log_entries"), "log_date"
        ).drop("log_date")


def parse_progress_entries(lines_df: DataFrame) -> DataFrame:
    """Deduplicate log lines and extract progress fields from each entry's message."""
    return log_entries(lines_df.distinct()).select(
        "run_id",
        "line_no",
        "asn",
        "logged_at",
        F.col("message").startswith(FETCH).alias("is_fetch"),
        _message_after_prefix(LOADING).alias("dataset"),
        _message_after_prefix(LOADED).alias("loaded"),
        is_full_match("message", ROW_INSERTED).alias("inserted"),
        is_full_match("message", ROW_DUPLICATE).alias("duplicate"),
    )


def summarize_load_sections(entries_df: DataFrame) -> DataFrame:
    """Aggregate staged progress entries into one row per dataset load, with row counts and duration in ``seconds``."""
    section_start = F.struct("line_no", "asn", "dataset")
    marked_df = entries_df.withColumn(
        "section", F.when(F.col("dataset").isNotNull(), section_start)
    )
    return (
        forward_fill(marked_df, "run_id", "line_no", "section")
        .filter("section IS NOT NULL")
        .select("run_id", "section.*", "logged_at", "loaded", "inserted", "duplicate")
        .groupBy("run_id", "line_no", "asn", "dataset")
        .agg(
            F.expr("count_if(inserted OR duplicate) AS n_read"),
            F.count_if("inserted").alias("n_inserted"),
            F.count_if("duplicate").alias("n_duplicate"),
            F.expr("bool_or(loaded <=> dataset) AS finished"),
            F.expr(
                "unix_seconds(max(logged_at)) - unix_seconds(min(logged_at)) AS seconds"
            ),
        )
    )


def run_log_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inserted and duplicate row counts, duration and throughput for each logged dataset load."""
    sections_df = summarize_load_sections(
        stage(parse_progress_entries(read_table(spark, data_dir, "run_logs")))
    )
    return sections_df.withColumn("rows_per_second", F.try_divide("n_read", "seconds"))


def run_log_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile logged insert counts with stored row counts per network, date and dataset.

    Fewer stored rows indicate lost inserts. More indicate a second writer or lost log lines. A run
    stores all its rows under its fetch date, even if it continues past midnight. If it logged no
    fetch, the date of its first entry is used.
    """
    join_keys = ["asn", "snapshot_date", "dataset"]
    with Scratch(spark) as scratch:
        entries_df = scratch.stage(
            parse_progress_entries(read_table(spark, data_dir, "run_logs"))
        )
        fetched_at = F.expr("min_by(logged_at, struct(NOT is_fetch, line_no))")
        run_dates_df = entries_df.groupBy("run_id").agg(
            utc_date(fetched_at).alias("snapshot_date")
        )
        logged_df = stage(
            lookup(summarize_load_sections(entries_df), run_dates_df, ["run_id"])
            .groupBy(*join_keys)
            .agg(F.count("*").alias("n_loads"), F.sum("n_inserted").alias("n_logged"))
        )
    stored_df = read_identities(spark, data_dir, ALL_DATASETS).filter(
        F.col("snapshot_date").isin(collect_dates(logged_df))
    )
    status = "CASE WHEN n_stored < n_logged THEN 'lost' WHEN n_stored > n_logged THEN 'unlogged' ELSE 'equal' END"
    return (
        logged_df.join(
            stored_df.groupBy(*join_keys).agg(F.count("*").alias("n_stored")),
            join_keys,
            "left",
        )
        .fillna({"n_stored": 0})
        .withColumn("status", F.expr(status))
    )


def _run_summaries(entries_df: DataFrame) -> DataFrame:
    loading_line = F.when(_message_after_prefix(LOADING).isNotNull(), F.col("line_no"))
    return (
        entries_df.groupBy("run_id")
        .agg(
            F.min_by(
                F.struct("asn", "site", F.col("logged_at").alias("started_at")),
                "line_no",
            ).alias("start"),
            F.max_by(_message_after_prefix(LOADING), loading_line).alias(
                "last_dataset"
            ),
            F.max_by("message", "line_no").alias("last_message"),
            F.bool_or(F.col("log_level") == "ERROR").alias("had_error"),
            F.bool_or(F.col("message") == RUN_FINISHED).alias("finished"),
        )
        .select(
            "run_id", "start.*", "last_dataset", "last_message", "had_error", "finished"
        )
    )


def stopped_runs_to_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incomplete runs with the later same-day run that recovered each. Runs without one need a restart."""
    runs_df = stage(
        _run_summaries(log_entries(read_table(spark, data_dir, "run_logs")))
    )
    start_keys = ["asn", "site", "started_at"]
    # Runs are pre-aggregated by start second, so a window partition has at most one row per second of the day.
    later_runs_window = (
        Window.partitionBy("asn", "site", utc_date("started_at"))
        .orderBy(F.desc("started_at"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    recoveries_df = (
        runs_df.groupBy(*start_keys)
        .agg(F.min(F.when(F.col("finished"), F.col("run_id"))).alias("finished_run"))
        .select(
            *start_keys,
            F.last("finished_run", ignorenulls=True)
            .over(later_runs_window)
            .alias("recovered_by")
        )
    )
    incomplete_df = runs_df.filter("NOT finished").drop("finished")
    return lookup(incomplete_df, recoveries_df, start_keys, "left").select(
        *incomplete_df.columns, "recovered_by"
    )
