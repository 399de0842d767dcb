"""Test that streaming results match batch results, even when micro-batches arrive out of order or are replayed."""

import datetime
from collections import Counter
from functools import partial

import pytest

from netledger.plans import datasets as ds
from netledger.plans.warehouse import Warehouse
from netledger.session import run_concurrently
from netledger.sinks import merged_tables
from netledger.sinks.merged_tables import UpsertTable
from netledger.sources.tables import read_table
from netledger.streaming import bounded_dedup, count_changes, fetch_monitors, loads
from netledger.streaming.landing import run_available
from tests.support import plain_pages as plain
from tests.support.odd_rows import (
    facility,
    landed,
    build_port_row,
    build_registry_page,
    build_table_block,
)
from tests.support.tables import (
    assert_rows,
    at,
    day,
    read_rows,
    collect_rows,
    write_tables,
)


def test_registry_stream_inserts_same_rows_as_batch_loads(spark, data_dir, tmp_path):
    inserted = list(plain.inserted(data_dir, "registry"))
    assert_rows(
        loads.stream_registry_load(spark, data_dir, str(tmp_path)),
        [record[:6] for record in inserted],
    )
    dataset_names = {dataset.name for dataset in ds.REGISTRY_DATASETS}
    initial_identities = [
        identity
        for identity in plain.stored_identities(data_dir)
        if identity[0] in dataset_names
    ]
    stored = Warehouse(spark, str(tmp_path)).identities(ds.REGISTRY_DATASETS, None)
    assert_rows(stored, initial_identities + [record.identity for record in inserted])


def test_routing_stream_audits_every_record_once(spark, data_dir):
    read_counts = Counter(
        (record.asn, record.date, record.dataset)
        for record in plain.records(data_dir, "routing")
    )
    insert_counts = Counter(
        (record.asn, record.date, record.dataset)
        for record in plain.inserted(data_dir, "routing")
    )
    expected = [
        (*key, n, insert_counts[key], n - insert_counts[key])
        for key, n in read_counts.items()
    ]
    assert_rows(loads.stream_routing_load(spark, data_dir), expected)


def test_partially_written_batch_completes_on_restart(spark, tmp_path, monkeypatch):
    pages = [
        landed(
            1,
            build_registry_page(
                ports=build_port_row() + build_port_row(), facilities=facility()
            ),
            at(1),
        )
    ]
    landing_dir = str(tmp_path / "landing")
    warehouse_dir = str(tmp_path / "warehouse")
    data_dir = write_tables(tmp_path / "data", registry_pages=pages)
    read_table(spark, data_dir, "registry_pages").write.parquet(
        f"{landing_dir}/registry_pages.parquet"
    )
    original_append = Warehouse.append

    def fail_on_private_peering(warehouse, table, *args):
        if table is ds.PRIVATE_PEERING:
            raise OSError("failure made up for the test")
        original_append(warehouse, table, *args)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made up for the test"
    ):
        patch.setattr(Warehouse, "append", fail_on_private_peering)
        run_available(loads.follow_registry_pages(spark, landing_dir, warehouse_dir))
    warehouse = Warehouse(spark, warehouse_dir)
    assert warehouse.identities(ds.REGISTRY_DATASETS, None).count() == 2

    run_available(loads.follow_registry_pages(spark, landing_dir, warehouse_dir))
    loader = loads.BatchLoader(warehouse, ds.REGISTRY_DATASETS)
    loader(read_table(spark, data_dir, "registry_pages"), batch_id=0)

    expected_audit = [
        ("registry_counts", 1, 1, 0),
        ("public_peering", 2, 1, 1),
        ("private_peering", 1, 1, 0),
    ]
    assert_rows(loader.audit.read_all().drop("asn", "snapshot_date"), expected_audit)
    assert_rows(
        warehouse.identities(ds.REGISTRY_DATASETS, None).select("dataset"),
        [row[:1] for row in expected_audit],
    )


def test_both_sites_load_into_one_warehouse_concurrently(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    warehouse_dir = str(tmp_path / "warehouse")
    routing_page = "Prefixes Originated (v4): 2"
    pages = {
        "registry_pages": [landed(1, build_registry_page())],
        "routing_pages": [landed(1, routing_page)],
    }
    data_dir = write_tables(tmp_path / "data", **pages)
    for table in pages:
        read_table(spark, data_dir, table).write.parquet(
            f"{landing_dir}/{table}.parquet"
        )

    jobs = [loads.follow_registry_pages, loads.follow_routing_pages]
    run_concurrently(
        spark,
        [
            partial(run_available, job(spark, landing_dir, warehouse_dir))
            for job in jobs
        ],
    )

    counts = Warehouse(spark, warehouse_dir).read(ds.PREFIX_COUNTS)
    assert_rows(
        counts.select("site", "ipv4_prefixes"), [("registry", None), ("routing", "2")]
    )


def test_bounded_dedup_emits_every_key_within_watermark_once(spark, data_dir):
    on_time_page_ids, max_event_time = set(), at(0)
    for row in sorted(
        read_rows(data_dir, "routing_pages"), key=lambda row: row["page_id"]
    ):
        if row["fetched_at"] > max_event_time - datetime.timedelta(hours=48):
            on_time_page_ids.add(row["page_id"])
        max_event_time = max(max_event_time, row["fetched_at"])
    incoming = [
        (
            record.page_id,
            (
                record.asn,
                int(record.dataset[-1]),
                record.date,
                record.key,
                *record.cells,
            ),
        )
        for record in plain.records(data_dir, "routing")
        if record.dataset.startswith("prefix_")
    ]

    emitted = collect_rows(bounded_dedup.stream_bounded_dedup(spark, data_dir))

    keys = {row[:4] for row in emitted}
    assert len(keys) == len(emitted)
    assert set(emitted) <= {row for _, row in incoming}
    assert keys >= {row[:4] for page_id, row in incoming if page_id in on_time_page_ids}


def test_bounded_dedup_does_not_reemit_key_evicted_from_state(spark, tmp_path):
    events = [
        ("old", at(1)),
        ("new", at(5)),
        ("just in time", at(3, seconds=1)),
        ("old", at(1)),
    ]
    pages = [
        landed(
            page_id,
            build_table_block("prefixes", f"<tr><td><a>{prefix}</a>"),
            fetched_at,
        )
        for page_id, (prefix, fetched_at) in enumerate(events)
    ]
    emitted = bounded_dedup.stream_bounded_dedup(
        spark, write_tables(tmp_path, routing_pages=pages), deliveries=4
    )
    assert_rows(emitted.select("prefix"), [("old",), ("new",), ("just in time",)])


def test_late_page_merges_two_sessions_across_midnight(spark, tmp_path):
    times = [
        at(2, minutes=-40),
        at(2, minutes=20),
        at(2, minutes=50, microseconds=1),
        at(2, minutes=-10),
    ]
    pages = [
        landed(page_id, None, fetched_at, status=200 + page_id)
        for page_id, fetched_at in enumerate(times)
    ]
    sessions = fetch_monitors.stream_refetch_sessions(
        spark, write_tables(tmp_path, registry_pages=pages)
    )
    assert_rows(
        sessions, [("AS1", times[0], times[1], 3, 2), ("AS1", times[2], times[2], 1, 1)]
    )


def test_upsert_is_idempotent_and_leaves_other_partitions_unchanged(spark, tmp_path):
    schema = "snapshot_date date, n bigint"
    table = UpsertTable(spark, str(tmp_path / "totals"), schema)

    def upsert_batch(batch_id, *rows):
        changes = spark.createDataFrame(rows, schema)
        table.upsert(
            batch_id,
            changes,
            lambda df: df.groupBy("snapshot_date").sum("n").toDF(*df.columns),
        )

    upsert_batch(0, (day(1), 1), (day(2), 1))
    paths_before = set(tmp_path.glob(f"totals/snapshot_date={day(1)}/*/*"))
    for batch_id in (1, 1, 2):
        upsert_batch(batch_id, (day(2), 10))

    assert_rows(table.read(), [(day(1), 1), (day(2), 21)])
    assert set(tmp_path.glob(f"totals/snapshot_date={day(1)}/*/*")) == paths_before
    versions = tmp_path.glob(f"totals/snapshot_date={day(2)}/*/_batch-*")
    assert sorted(path.name for path in versions) == ["_batch-1", "_batch-2"]


def test_scheduled_runs_retain_two_versions_and_rewrite_only_affected_buckets(
    spark, tmp_path, monkeypatch
):
    landing_dir = str(tmp_path / "landing")
    output_dir = tmp_path / "output"
    original_touch = merged_tables.touch

    def write_batch(day_number, n_networks):
        rows = [
            (f"AS{asn}", "routing", day(day_number), str(day_number), None, None, "key")
            for asn in range(n_networks)
        ]
        batch = read_table(
            spark,
            write_tables(tmp_path / str(day_number), prefix_counts=rows),
            "prefix_counts",
        )
        batch.write.parquet(f"{landing_dir}/prefix_counts.parquet/{day_number}")

    def run_stream():
        run_available(
            count_changes.follow_count_changes(spark, landing_dir, str(output_dir))
        )

    def write_marker_then_fail(*args):
        original_touch(*args)
        raise OSError("failure made up for the test")

    write_batch(1, n_networks=40)
    run_stream()
    write_batch(2, n_networks=40)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made up for the test"
    ):
        patch.setattr(merged_tables, "touch", write_marker_then_fail)
        run_stream()
    run_stream()
    paths_before = set(output_dir.glob("last_readings/*/*/*.parquet"))
    for day_number in (3, 4, 5):
        write_batch(day_number, n_networks=1)
        run_stream()

    assert (
        len(
            {
                path.parent.parent
                for path in set(output_dir.glob("last_readings/*/*/*.parquet"))
                - paths_before
            }
        )
        == 1
    )
    assert all(
        len(list(bucket.glob("*/_batch-*"))) == 2
        for bucket in output_dir.glob("last_readings/bucket=*")
    )
    expected = [(f"AS{asn}", 1, 2) for asn in range(40)] + [
        ("AS0", old, old + 1) for old in (2, 3, 4)
    ]
    assert_rows(
        count_changes.event_table(spark, str(output_dir)).read_all()[
            "asn", "old_count", "new_count"
        ],
        expected,
    )
