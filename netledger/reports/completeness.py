"""Completeness and freshness checks for the snapshot history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.functions.dates import utc_date
from netledger.functions.fetches import is_complete_html
from netledger.functions.text import empty_as_null, strip
from netledger.operators.combine import lookup, union_all
from netledger.operators.history import (
    date_window,
    daily_count_readings,
    last_date,
    snapshot_calendar,
)
from netledger.plans.datasets import (
    ALL_DATASETS,
    Dataset,
    group_by_site,
    group_by_table,
    dataset_of_row,
)
from netledger.plans.records import extract_records, read_identities
from netledger.sinks.dated_tables import collect_dates
from netledger.sources.tables import SITES, read_table
from netledger.storage import Scratch, stage


def watchlist_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date coverage, longest gap and lag behind the overall latest date per watchlist network and site."""
    counts = read_table(spark, data_dir, "prefix_counts")
    coverage = (
        snapshot_calendar(counts, ["asn", "site"])
        .groupBy("asn", "site")
        .agg(
            F.count("*").alias("n_dates"),
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            F.expr(
                "coalesce(max(datediff(snapshot_date, previous_date)) - 1, 0) AS longest_gap_days"
            ),
        )
    )
    return (
        read_table(spark, data_dir, "networks")
        .select("asn", F.explode(F.lit(list(SITES))).alias("site"))
        .join(coverage, ["asn", "site"], "left")
        .fillna({"n_dates": 0})
        .withColumn("days_behind", F.datediff(last_date(counts), "last_date"))
    )


def short_snapshot_alerts(
    spark: SparkSession,
    data_dir: str,
    lookback: int = 5,
    min_periods: int = 3,
    min_share: float = 0.75,
) -> DataFrame:
    """Flag snapshots with far fewer peers than the trailing median, a sign of an interrupted load or a broken page."""
    sizes = (
        read_table(spark, data_dir, "peers")
        .groupBy("asn", "snapshot_date")
        .agg(F.count_distinct("ip_version", "content_key").alias("n_keys"))
    )
    prior_sizes = F.sort_array(
        F.collect_list("n_keys").over(date_window("asn").rowsBetween(-lookback, -1))
    )
    median = "(get(earlier, CAST((size(earlier) - 1) / 2 AS int)) + get(earlier, CAST(size(earlier) / 2 AS int))) / 2"
    return (
        sizes.withColumn("earlier", prior_sizes)
        .selectExpr(
            *sizes.columns, f"{median} AS usual_keys", "size(earlier) AS n_earlier"
        )
        .filter(
            (F.col("n_earlier") >= min_periods)
            & (F.col("n_keys") < F.col("usual_keys") * min_share)
        )
    )


def _field_completeness_counts(
    df: DataFrame, datasets: tuple[Dataset, ...]
) -> DataFrame:
    """Count rows, nulls and empty strings for each field of one stored table, per dataset and day."""
    count_exprs = [
        f"named_struct('field', '{name}', 'n_absent', count_if({name} IS NULL), 'n_empty', count_if({name} = ''))"
        for name in datasets[0].table.fields
    ]
    return (
        df.groupBy(dataset_of_row(datasets).alias("dataset"), "snapshot_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.array(*map(F.expr, count_exprs)).alias("fields"),
        )
        .filter("dataset IS NOT NULL")
        .select("dataset", "snapshot_date", "n_rows", F.inline("fields"))
    )


def field_fill_monitor(
    spark: SparkSession, data_dir: str, min_ratio: float = 0.9
) -> DataFrame:
    """Compute the daily fill rate of each field in each dataset.

    If a site renames a field but keeps its enclosing block, the field silently loads as null.
    ``dropped`` flags a fill rate below ``min_ratio`` times that of the previous stored day.
    """
    counts = union_all(
        _field_completeness_counts(read_table(spark, data_dir, table.name), datasets)
        for table, datasets in group_by_table(ALL_DATASETS).items()
    )
    return (
        counts.select(
            "dataset", "field", "snapshot_date", "n_rows", "n_absent", "n_empty"
        )
        .withColumn("share", F.expr("(n_rows - n_absent - n_empty) / n_rows"))
        .withColumn(
            "previous_share", F.lag("share").over(date_window("dataset", "field"))
        )
        .withColumn(
            "dropped",
            F.coalesce(
                F.col("share") < F.col("previous_share") * min_ratio, F.lit(False)
            ),
        )
    )


def prefix_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a network's stored prefix count differs from the total reported on its routing page.

    The page reports its totals separately from its lists, so they serve as control totals for the load.
    ``n_stored`` includes the ``n_unnamed`` records that have no prefix text. These never count towards a
    surplus, since another fetch on the same day may have stored the same rows with their text.
    """
    join_keys = ["asn", "ip_version", "snapshot_date"]
    expected_counts = daily_count_readings(
        read_table(spark, data_dir, "prefix_counts").filter("site = 'routing'")
    )
    stored_counts = (
        read_table(spark, data_dir, "prefixes")
        .withColumn("name", empty_as_null(F.lower(strip("prefix"))))
        .selectExpr(
            *join_keys,
            "name",
            "if(name IS NULL, struct(prefix, description), NULL) AS unnamed",
        )
        .distinct()
        .groupBy(*join_keys)
        .agg(F.count("*").alias("n_stored"), F.count("unnamed").alias("n_unnamed"))
    )
    status = "CASE WHEN n_stored = 0 THEN 'missing' WHEN n_stored < reading THEN 'short' ELSE 'surplus' END"
    return (
        expected_counts.join(stored_counts, join_keys, "left")
        .fillna(0, ["n_stored", "n_unnamed"])
        .filter("reading NOT BETWEEN n_stored - n_unnamed AND n_stored")
        .selectExpr(
            *join_keys,
            "reading AS n_stated",
            "n_stored",
            "n_unnamed",
            f"{status} AS status",
        )
    )


def _site_backlog(
    spark: SparkSession, data_dir: str, datasets: tuple[Dataset, ...], scratch: Scratch
) -> DataFrame:
    """Return one row per loaded or pending network and day with a complete page.

    Pending rows carry their page count (``n_pages``) and earliest landing time (``since``).
    """
    site = datasets[0].site
    keys = ["asn", "snapshot_date"]
    pages = (
        read_table(spark, data_dir, f"{site}_pages")
        .filter((F.col("http_status") == 200) & is_complete_html("html"))
        .withColumn("snapshot_date", utc_date("fetched_at"))
    )
    stored = (
        read_identities(spark, data_dir, datasets)
        .select(*keys)
        .distinct()
        .withColumn("loaded", F.lit(True))
    )
    landed = scratch.stage(
        lookup(pages.select("page_id", "landed_at", *keys), stored, keys, "left")
    )
    unloaded = landed.filter("loaded IS NULL")
    to_parse = pages.filter(F.col("snapshot_date").isin(collect_dates(unloaded))).join(
        unloaded, "page_id", "left_semi"
    )
    pending = (
        unloaded.join(
            extract_records(scratch.stage(to_parse), datasets).filter("pos = 0"),
            "page_id",
            "left_semi",
        )
        .groupBy(*keys)
        .agg(F.count("*").alias("n_pages"), F.min("landed_at").alias("since"))
    )
    return union_all(
        [landed.filter("loaded").select(*keys).distinct(), pending]
    ).withColumn("site", F.lit(site))


def load_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load backlog per site and day: networks with a complete landed page but no stored rows.

    A network's day counts as loaded if any of the site's datasets has a row for it. Only pages for the
    remaining days are parsed. Pages without records are excluded, since loading them would store nothing.
    """
    with Scratch(spark) as scratch:
        load_status = union_all(
            _site_backlog(spark, data_dir, datasets, scratch)
            for datasets in group_by_site(ALL_DATASETS).values()
        )
        daily_backlog = load_status.groupBy("site", "snapshot_date").agg(
            F.count("*").alias("n_networks"),
            F.count("n_pages").alias("n_waiting"),
            F.expr("coalesce(sum(n_pages), 0) AS n_waiting_pages"),
            F.min("since").alias("waiting_since"),
        )
        return stage(daily_backlog)
