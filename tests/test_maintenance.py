"""Test the maintenance jobs' writes and idempotency. Their results are validated against SQL elsewhere."""

from functools import reduce

import pytest
from pyspark.sql import functions as F

from netledger.maintenance import current_ports, keys
from netledger.operators.ordering import split_by_range
from netledger.plans.datasets import PRIVATE_PEERING
from netledger.sources.tables import read_table
from netledger.storage import stage
from tests.support.plain_pages import md5_key
from tests.support.tables import assert_rows, day, read_rows, collect_rows, write_tables


def test_key_audit_writes_mismatches(spark, tmp_path):
    key = md5_key(day(1), "192.0.2.0/24", None)
    rows = [
        ("AS1", 4, day(1), "192.0.2.0/24", None, stored_key)
        for stored_key in (key, key.upper(), "wrong")
    ]
    audit = keys.content_key_audit(
        spark, write_tables(tmp_path, prefixes=rows), str(tmp_path / "out")
    )
    assert_rows(audit, [("prefixes", day(1), 3, 1, 1, 1)])
    mismatches = spark.read.parquet(str(tmp_path / "out/key_mismatches"))
    assert_rows(
        mismatches.select("content_key", "expected_key"),
        [(key.upper(), key), ("wrong", key)],
    )


def test_rekeyed_table_and_key_map_cover_all_rows(spark, data_dir, tmp_path):
    result = keys.rekey_with_separator(spark, data_dir, str(tmp_path), separator=";")
    rekeyed = read_table(spark, str(tmp_path), "public_peering")
    assert_rows(
        rekeyed.select("row_id", "content_key"),
        collect_rows(result.select("row_id", "new_key")),
    )
    key_map = collect_rows(spark.read.parquet(str(tmp_path / "key_map")))
    stored = read_rows(data_dir, "public_peering")
    assert {row[:3] for row in key_map} == {
        (row["asn"], row["snapshot_date"], row["content_key"]) for row in stored
    }
    assert ("AS1", day(1), "k2", md5_key("AS1;2025-12-01;None;None;None")) in key_map


def test_duplicate_repair_accounts_for_all_rows_and_is_idempotent(
    spark, data_dir, tmp_path
):
    deduplicated = keys.stored_duplicate_repair(spark, data_dir, str(tmp_path))
    removed = spark.read.parquet(str(tmp_path / "removed_rows"))
    all_ids = [(row["row_id"],) for row in read_rows(data_dir, "private_peering")]
    assert_rows(deduplicated.select("row_id").union(removed.select("row_id")), all_ids)
    assert_rows(
        keys.stored_duplicate_repair(spark, str(tmp_path)),
        collect_rows(deduplicated.withColumn("n_removed", F.lit(0))),
    )


def test_port_merge_is_order_independent_and_idempotent(spark, data_dir):
    ports = read_table(spark, data_dir, "public_peering")
    empty_df = spark.createDataFrame([], current_ports.SCHEMA)
    older, newer = split_by_range(ports, "snapshot_date", 2)
    merged = reduce(
        lambda target, batch: stage(current_ports.merge_ports(target, batch)),
        [older, newer, older],
        empty_df,
    )
    assert_rows(merged, collect_rows(current_ports.merge_ports(empty_df, ports)))


@pytest.fixture
def facilities(spark, tmp_path):
    rows = [
        (2, "AS1", day(1), "Second", "", None, "u", "k1"),
        (1, "AS1", day(1), "First", "", None, "u", "k1"),
    ]
    rows.append((3, "AS1", day(1), "Other", "", None, "u", "K1"))
    return read_table(
        spark, write_tables(tmp_path, private_peering=rows), "private_peering"
    )
