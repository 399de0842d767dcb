"""Data quality checks for landed pages: validation, quarantine and layout drift detection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.functions.dates import utc_date
from netledger.functions.fetches import fetch_failed, is_complete_html
from netledger.functions.html import has
from netledger.functions.html_tidy import tidy_html
from netledger.operators.history import date_window
from netledger.operators.pages import tidy_pages, ensure_parallelism
from netledger.plans import registry_layout, routing_layout
from netledger.session import limit_arrow_batches
from netledger.sources.tables import read_site_pages
from netledger.storage import output_path

SITE_BLOCKS = {"registry": registry_layout.BLOCKS, "routing": routing_layout.BLOCKS}
MAX_PAGE_BYTES = 500_000


def _block_presence_map() -> Column:
    """Map each layout block of the row's ``site`` to whether it is present in the normalized ``page``."""
    return F.coalesce(
        *(
            F.when(
                F.col("site") == site,
                F.map_from_arrays(
                    F.lit(list(blocks)),
                    F.array([has("page", block) for block in blocks.values()]),
                ),
            )
            for site, blocks in SITE_BLOCKS.items()
        )
    )


def judge_pages(pages: DataFrame, max_bytes: int = MAX_PAGE_BYTES) -> DataFrame:
    """Add ``n_bytes`` and ``verdict`` (the first failed check, or 'ok'). Only pages that pass the prechecks are parsed."""
    precheck_error = (
        F.when(fetch_failed(), "http_error")
        .when(F.col("html").isNull() | ~F.col("html").rlike(r"(?U)\S"), "empty")
        .when(F.octet_length("html") > max_bytes, "oversize")
        .when(~is_complete_html("html"), "cut_off")
    )
    layout_verdict = F.when(
        F.array_max(F.map_values(_block_presence_map())), "ok"
    ).otherwise("no_block")
    limit_arrow_batches(pages.sparkSession)
    return (
        ensure_parallelism(pages, "page_id")
        .withColumns(
            {"n_bytes": F.octet_length("html").cast("long"), "verdict": precheck_error}
        )
        .withColumn("page", tidy_html(F.when(F.col("verdict").isNull(), F.col("html"))))
        .withColumn("verdict", F.coalesce("verdict", layout_verdict))
        .drop("page")
    )


def page_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes: int = MAX_PAGE_BYTES,
) -> DataFrame:
    """Split both sites' pages into accepted and quarantined partitions, and return each page's verdict.

    ``judged_pages/shelf=accepted`` and ``judged_pages/shelf=quarantine`` are written in a single
    pass, without staging the HTML.
    """
    validated_df = judge_pages(read_site_pages(spark, data_dir), max_bytes)
    labeled_df = validated_df.withColumn(
        "shelf", F.when(F.col("verdict") == "ok", "accepted").otherwise("quarantine")
    )
    path = output_path(spark, output_dir, "judged_pages")
    labeled_df.write.partitionBy("shelf").parquet(path)
    return (
        spark.read.schema(labeled_df.schema)
        .parquet(path)
        .select("site", "page_id", "asn", "n_bytes", "verdict")
    )


def layout_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily share of successfully fetched pages that contain each layout block.

    ``drift`` flags a relative drop of more than 10% from the previous snapshot date.
    """
    fetched_df = read_site_pages(spark, data_dir).filter(
        "http_status = 200 AND html <> ''"
    )
    daily_df = (
        tidy_pages(fetched_df)
        .withColumn("snapshot_date", utc_date("fetched_at"))
        .select(
            "site",
            "snapshot_date",
            F.explode(_block_presence_map()).alias("block", "found"),
        )
        .groupBy("site", "block", "snapshot_date")
        .agg(F.count("*").alias("n_pages"), F.count_if("found").alias("n_found"))
    )
    # Cross-multiply so that rounding error cannot flag a drop of exactly 10%.
    drift_condition = "10 * CAST(n_found AS decimal(19)) * before.n_pages < 9 * CAST(before.n_found AS decimal(19)) * n_pages"
    return daily_df.withColumn(
        "before",
        F.lag(F.struct("n_pages", "n_found")).over(date_window("site", "block")),
    ).selectExpr(
        *daily_df.columns,
        "n_found / n_pages AS share",
        "before.n_found / before.n_pages AS previous_share",
        f"coalesce({drift_condition}, false) AS drift",
    )
