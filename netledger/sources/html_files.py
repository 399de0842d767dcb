"""Load a directory of saved pages, laid out as ``<yyyy-MM-dd>/[<asn>_]<page_id>.html``, into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.functions.dates import parse_iso_date, utc_midnight
from netledger.functions.text import empty_as_null
from netledger.operators.loading import select_new_rows
from netledger.sinks.dated_tables import create_dated_table
from netledger.sources.tables import read_table, read_whole_files, table_path
from netledger.storage import Scratch, make_folder, stage

_PAGE_PATH_PATTERN = r"/([^/]+)/(?:([^/]+)_)?(-?[0-9]+)\.html\z"


def read_html_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each HTML file, unmodified, into one row. Fields that cannot be parsed from the path are null."""
    return read_whole_files(spark, folder, "*.html").select(
        F.regexp_extract("path", _PAGE_PATH_PATTERN, 3)
        .try_cast("long")
        .alias("page_id"),
        empty_as_null(F.regexp_extract("path", _PAGE_PATH_PATTERN, 2)).alias("asn"),
        parse_iso_date(F.regexp_extract("path", _PAGE_PATH_PATTERN, 1)).alias(
            "snapshot_date"
        ),
        F.col("path").alias("url"),
        F.col("modified_at").alias("landed_at"),
        F.col("text").alias("html"),
    )


def import_saved_pages(
    spark: SparkSession, files_dir: str, output_dir: str, site: str = "registry"
) -> DataFrame:
    """Append saved pages to the site's landing table in ``output_dir``, which feeds batch and streaming loads.

    Pages whose ID is already in the table are skipped. Returns the ``url`` of each file that was
    rejected because its path lacks a date, ASN or page ID.
    """
    table = f"{site}_pages"
    make_folder(spark, table_path(output_dir, table))
    existing_df = read_table(spark, output_dir, table)
    files_df = read_html_files(spark, files_dir)
    has_valid_path = F.expr(
        "page_id IS NOT NULL AND asn IS NOT NULL AND snapshot_date IS NOT NULL"
    )
    fetch_columns = {
        "fetched_at": utc_midnight("snapshot_date"),
        "http_status": F.lit(200),
    }
    pages_df = files_df.filter(has_valid_path).withColumns(fetch_columns)
    with Scratch(spark) as scratch:
        new_files_df = scratch.stage(
            select_new_rows(
                pages_df.select("page_id", "url"), existing_df, ["page_id"], ["url"]
            )
        )
        new_pages_df = pages_df.join(new_files_df, "url", "left_semi").select(
            existing_df.columns
        )
        new_pages_df.write.mode("append").parquet(table_path(output_dir, table))
    return stage(files_df.filter(~has_valid_path).select("url"))


def ingest_html_files(spark: SparkSession, folder: str, table_path: str) -> DataFrame:
    """Write the pages in ``folder`` to a new date-partitioned table, and return each stored page's size and checksum."""
    return create_dated_table(read_html_files(spark, folder), table_path).selectExpr(
        "page_id",
        "snapshot_date",
        "CAST(octet_length(html) AS bigint) AS n_bytes",
        "CAST(octet_length(html) - octet_length(replace(html, char(10))) AS bigint) AS n_line_feeds",
        "md5(html) AS html_md5",
    )
