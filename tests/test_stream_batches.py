"""Test how much data a streaming load reads per micro-batch."""

import pytest

from netledger.plans.datasets import PREFIXES, ROUTING_DATASETS
from netledger.plans.load import decide
from netledger.plans.records import extract_records, read_identities
from netledger.plans.warehouse import Warehouse
from netledger.sources.tables import read_table
from netledger.streaming import loads
from tests.support import plain_pages as plain
from tests.support.columns import get_executed_plan, settings
from tests.support.odd_rows import landed, build_table_block
from tests.support.reads import count_input_rows
from tests.support.tables import assert_rows, at, day, write_tables

HTML = build_table_block(
    "prefixes", "<tr><td><a>a</a><tr><td><a>b</a>"
) + build_table_block("peers6", "<tr><tr>")
EXISTING_ROWS = [("AS1", 4, day(1), "a", None, plain.md5_key(day(1), "a", None))] * 2


def test_appends_skip_the_journal_rows_of_other_tables(spark, tmp_path):
    n_rows, blocks = 4000, ("prefixes", "peers", "ix")
    rows_html = "".join(f"<tr><td><td>{number}" for number in range(n_rows))
    html = "".join(build_table_block(block, rows_html) for block in blocks)
    pages = read_table(
        spark, write_tables(tmp_path, routing_pages=[landed(1, html)]), "routing_pages"
    )
    loader = loads.BatchLoader(Warehouse(spark), ROUTING_DATASETS)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        n_read = count_input_rows(spark, lambda: loader(pages, 0))
    # Each journal row is read twice: once for its target table and once for the audit.
    assert n_read // (len(blocks) * n_rows) == 2


def test_batch_is_scanned_once_for_fetches_and_once_for_records(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, routing_pages=[landed(1, HTML, at(1))], prefixes=EXISTING_ROWS
    )
    pages = read_table(spark, data_dir, "routing_pages")
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    warehouse = Warehouse(spark).adopt(data_dir, [PREFIXES])
    loads.BatchLoader(warehouse, ROUTING_DATASETS)(
        pages.mapInArrow(count_scanned_rows, pages.schema), 0
    )
    assert rows_scanned.value == 2


@pytest.mark.parametrize("broadcast_threshold", ["-1", "10m"])
def test_journal_ordering_adds_no_sort_or_shuffle(spark, tmp_path, broadcast_threshold):
    data_dir = write_tables(
        tmp_path, routing_pages=[landed(1, HTML, at(1))], prefixes=EXISTING_ROWS
    )
    records = extract_records(
        read_table(spark, data_dir, "routing_pages"), ROUTING_DATASETS
    )
    stored = read_identities(spark, data_dir, ROUTING_DATASETS)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}):
        unordered, ordered = (
            get_executed_plan(step(records, stored))
            for step in (decide, loads.decide_by_dataset)
        )
    assert all(
        ordered.count(node) == unordered.count(node) for node in ("Sort [", "Exchange")
    )


def test_stream_audits_null_and_duplicate_pages(spark, tmp_path):
    pages = [
        *[landed(1, HTML, at(1))] * 2,
        landed(2, None),
        landed(3, ""),
        landed(4, HTML, at(1)),
    ]
    pages.append(landed(5, HTML, at(1), asn=None))
    data_dir = write_tables(
        tmp_path,
        routing_pages=pages,
        prefixes=[*EXISTING_ROWS, (None, 4, day(1), None, None, None)],
    )
    assert_rows(
        loads.stream_routing_load(spark, data_dir, deliveries=2).drop("snapshot_date"),
        [
            ("AS1", "prefix_v4", 6, 1, 5),
            ("AS1", "peer_v6", 6, 1, 5),
            (None, "prefix_v4", 2, 2, 0),
            (None, "peer_v6", 2, 1, 1),
        ],
    )
