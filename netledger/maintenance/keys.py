"""Audit, migrate and repair the content keys of the history tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.functions.keys import content_key
from netledger.functions.text import strip
from netledger.operators.combine import union_all
from netledger.operators.ordering import first_per_key
from netledger.plans.datasets import (
    PRIVATE_PEERING,
    PUBLIC_PEERING,
    ROW_KEY,
    STORED_TABLES,
)
from netledger.session import run_concurrently
from netledger.sinks.dated_tables import create_dated_table
from netledger.sources.tables import read_table
from netledger.storage import Scratch, output_path, stage, write_and_read


def content_key_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute every content key, write mismatches that would break deduplication, and count them per table and date.

    Only mismatch detection reads the data columns; the row totals scan just the date column.
    """
    audit_rows = union_all(
        read_table(spark, data_dir, table.name).select(
            F.lit(table.name).alias("table_name"),
            *ROW_KEY,
            table.expected_key().alias("expected_key"),
            F.to_json(F.struct(*table.columns)).alias("stored_row"),
        )
        for table in STORED_TABLES
    )
    path = output_path(spark, output_dir, "key_mismatches")
    mismatches = write_and_read(audit_rows.filter("content_key <> expected_key"), path)
    group_cols = ["table_name", "snapshot_date"]
    return (
        union_all(
            [
                audit_rows.select(*group_cols),
                mismatches.selectExpr(
                    *group_cols, "lower(content_key) = expected_key AS case_only"
                ),
            ]
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("count_if(case_only IS NULL) AS n_rows"),
            F.expr("count_if(case_only IS NULL) - count(case_only) AS n_ok"),
            F.expr("count_if(case_only) AS n_case_only"),
            F.expr("count_if(NOT case_only) AS n_wrong"),
        )
    )


def rekey_with_separator(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    separator: str = "|",
) -> DataFrame:
    """Migrate the ports to a delimited content key that includes the ASN and ignores surrounding whitespace.

    Writes the rekeyed table, deduplicated to the first row per new key, and a mapping from old keys to new keys.
    """
    key_parts = F.array(
        "asn",
        F.col("snapshot_date").cast("string"),
        *map(strip, PUBLIC_PEERING.key_fields),
    )
    ports = read_table(spark, data_dir, "public_peering").withColumnRenamed(
        "content_key", "old_key"
    )
    ports = ports.withColumn("new_key", content_key(key_parts, separator))
    key_map_cols = ["asn", "snapshot_date", "old_key", "new_key"]
    aggregations = {"n_rows": F.sum("n"), "n_old_keys": F.count_distinct("old_key")}
    with Scratch(spark) as scratch:
        deduplicated = scratch.stage(
            first_per_key(ports, key_map_cols, ["row_id"], n=F.count("*"))
        )

        def write_table() -> DataFrame:
            merged = stage(
                first_per_key(deduplicated, ["new_key"], ["row_id"], **aggregations)
            )
            rekeyed = merged.withColumnRenamed("new_key", "content_key").select(
                PUBLIC_PEERING.columns
            )
            create_dated_table(
                rekeyed, output_path(spark, output_dir, "public_peering.parquet")
            )
            return merged.select(
                "new_key", "row_id", "asn", "snapshot_date", "old_key", *aggregations
            )

        def write_key_map() -> None:
            deduplicated.select(key_map_cols).write.parquet(
                output_path(spark, output_dir, "key_map")
            )

        return run_concurrently(spark, [write_table, write_key_map])[0]


def stored_duplicate_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the facility history, keeping the first row per key and ignoring the case of ``content_key``.

    Removed rows are written separately. Returns the retained rows, each with its count of removed duplicates.
    """
    stored = read_table(spark, data_dir, "private_peering")
    normalized = stored.withColumn("content_key", F.lower("content_key"))
    deduplicated = stage(
        first_per_key(normalized, ROW_KEY, ["row_id"], n_removed=F.count("*") - 1)
    )
    repaired = deduplicated.select(PRIVATE_PEERING.columns)
    duplicates = stored.join(deduplicated, "row_id", "left_anti")
    run_concurrently(
        spark,
        [
            lambda: create_dated_table(
                repaired, output_path(spark, output_dir, "private_peering.parquet")
            ),
            lambda: duplicates.write.parquet(
                output_path(spark, output_dir, "removed_rows")
            ),
        ],
    )
    return deduplicated.select(*PRIVATE_PEERING.columns, "n_removed")
