"""Fixed schemas and readers for the input tables.

A data directory stores each table as ``<name>.parquet``: a single file, a directory of files, or a
date-partitioned directory. A warehouse has the same layout, so any report can run on the output of the loads.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.operators.combine import union_all
from netledger.storage import join_path

SITES = ("registry", "routing")

_LANDED_PAGES_SCHEMA = "page_id bigint, asn string, url string, fetched_at timestamp, landed_at timestamp, http_status int, html string"

SCHEMAS = {
    "networks": "asn string, net_name string, net_type string, country_code string",
    "pages": "page_id bigint, url string, html string",
    "registry_pages": _LANDED_PAGES_SCHEMA,
    "routing_pages": _LANDED_PAGES_SCHEMA,
    "prefix_counts": (
        "asn string, site string, snapshot_date date, ipv4_prefixes string, ipv6_prefixes string, "
        "last_updated string, content_key string"
    ),
    "public_peering": (
        "row_id bigint, asn string, snapshot_date date, exchange_name string, ipaddr4 string, ipaddr6 string, "
        "speed string, url string, content_key string"
    ),
    "private_peering": (
        "row_id bigint, asn string, snapshot_date date, facility string, country string, city string, "
        "url string, content_key string"
    ),
    "prefixes": "asn string, ip_version int, snapshot_date date, prefix string, description string, content_key string",
    "peers": (
        "asn string, ip_version int, snapshot_date date, description string, other_version string, peer string, "
        "content_key string"
    ),
    "exchange_presence": (
        "asn string, snapshot_date date, exchange_name string, country_code string, city string, ipv4 string, "
        "ipv6 string, content_key string"
    ),
    "snapshot_files": "file_id bigint, asn string, file_name string, written_at timestamp, csv_text string",
    "run_logs": "run_id bigint, line_no int, asn string, site string, log_line string",
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string, in order."""
    return [column.split()[0] for column in schema.split(",")]


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        spark.read.schema(SCHEMAS[name])
        .parquet(table_path(data_dir, name))
        .selectExpr(column_names(SCHEMAS[name]))
    )


def read_site_pages(
    spark: SparkSession, data_dir: str, sites: Iterable[str] = SITES
) -> DataFrame:
    """Read and union the landed pages of the given sites, adding a ``site`` column."""
    return union_all(
        read_table(spark, data_dir, f"{site}_pages").withColumn("site", F.lit(site))
        for site in sites
    )


def read_whole_files(spark: SparkSession, folder: str, name_glob: str) -> DataFrame:
    """Recursively read the ``path``, ``modified_at`` and ``text`` of each matching file under ``folder``.

    Files are read as binary, so their content is not split into lines or decoded by the reader.
    """
    files_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=name_glob)
        .load(folder)
    )
    return files_df.selectExpr(
        "path", "modificationTime AS modified_at", "CAST(content AS string) AS text"
    )
