"""Test the batch loads against a reference that inserts each page's records row by row under a unique key."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from netledger.functions.fetches import is_complete_html
from netledger.plans import datasets as ds
from netledger.plans import jobs
from netledger.plans.load import read_existing_identities
from netledger.plans.records import extract_records
from netledger.plans.warehouse import Warehouse
from netledger.sinks.csv_snapshots import read_csv_snapshots
from netledger.sources.tables import read_table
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

SITE_JOBS = {
    "registry": jobs.registry_snapshot_job,
    "routing": jobs.routing_snapshot_job,
}

TABLE_LOADS = {
    jobs.registry_counts_load: [ds.REGISTRY_COUNTS],
    jobs.public_peering_load: [ds.PORTS],
    jobs.private_peering_load: [ds.FACILITIES],
    jobs.prefixes_load: [ds.PREFIX_V4, ds.PREFIX_V6],
    jobs.peers_load: [ds.PEER_V4, ds.PEER_V6],
    jobs.exchange_presence_load: [ds.EXCHANGES],
    jobs.routing_counts_load: [ds.ROUTING_COUNTS],
}


@pytest.fixture(scope="module", params=SITE_JOBS)
def site_run(request, spark, data_dir, tmp_path_factory):
    """Run a site's snapshot job and return the site name, output warehouse and audit DataFrame."""
    root = str(tmp_path_factory.mktemp("warehouse"))
    return (
        request.param,
        Warehouse(spark, root),
        SITE_JOBS[request.param](spark, data_dir, root),
    )


def test_audit_counts_pages_records_and_stored_rows(site_run, data_dir):
    site, warehouse, audit = site_run
    records = plain.records(data_dir, site)
    n_read = Counter((record.date, record.dataset) for record in records)
    n_pages = Counter(
        group
        for group, _ in {
            ((record.date, record.dataset), record.page_id) for record in records
        }
    )
    n_inserted = Counter(
        (record.date, record.dataset) for record in plain.inserted(data_dir, site)
    )
    n_existing = Counter(
        (date, dataset) for dataset, _, date, _ in plain.stored_identities(data_dir)
    )
    expected = [
        (
            *key,
            n_pages[key],
            n,
            n_inserted[key],
            n - n_inserted[key],
            n_existing[key] + n_inserted[key],
        )
        for key, n in n_read.items()
    ]
    assert_rows(audit, expected)
    assert_rows(
        warehouse.spark.read.parquet(warehouse.path("load_audit")).select(
            audit.columns
        ),
        expected,
    )


def test_snapshots_contain_all_records_and_distinguish_null_from_empty(
    site_run, data_dir
):
    site, warehouse, _ = site_run
    for dataset in ds.group_by_site(ds.ALL_DATASETS)[site]:
        path = warehouse.path("snapshots", dataset.name)
        dataset_records = [
            record
            for record in plain.records(data_dir, site)
            if record.dataset == dataset.name
        ]
        assert_rows(
            read_csv_snapshots(warehouse.spark, path, ["ASN", "Date", *dataset.header]),
            [
                (record.asn, str(record.date), *record.cells, record.date)
                for record in dataset_records
            ],
        )


def test_load_preserves_existing_rows_and_appends_new_rows(site_run, data_dir):
    site, warehouse, _ = site_run
    for table, datasets in ds.group_by_table(
        ds.group_by_site(ds.ALL_DATASETS)[site]
    ).items():
        scopes = {dataset.name: dataset.scope.values() for dataset in datasets}
        columns = [
            "asn",
            *datasets[0].scope,
            "snapshot_date",
            *table.fields,
            "content_key",
        ]
        existing_rows = [
            [row[column] for column in columns]
            for row in read_rows(data_dir, table.name)
        ]
        inserted_rows = [
            (
                record.asn,
                *scopes[record.dataset],
                record.date,
                *record.cells,
                record.key,
            )
            for record in plain.inserted(data_dir, site)
            if record.dataset in scopes
        ]
        assert warehouse.read(table).columns == table.columns
        assert_rows(
            warehouse.read(table).select(columns), existing_rows + inserted_rows
        )


def test_pages_without_records_are_quarantined(site_run, data_dir):
    site, warehouse, _ = site_run
    parsed_page_ids = {record.page_id for record in plain.records(data_dir, site)}
    expected = [
        (site, row["page_id"])
        for row in read_rows(data_dir, f"{site}_pages")
        if row["page_id"] not in parsed_page_ids
    ]
    assert_rows(
        warehouse.spark.read.parquet(warehouse.path("pages_without_records")).select(
            "site", "page_id"
        ),
        expected,
    )


@pytest.mark.parametrize("job", TABLE_LOADS, ids=lambda job: job.__name__)
def test_table_load_returns_inserted_rows(spark, data_dir, job):
    datasets = {dataset.name: dataset for dataset in TABLE_LOADS[job]}
    expected = []
    for record in plain.inserted(data_dir, TABLE_LOADS[job][0].site):
        if dataset := datasets.get(record.dataset):
            ip_version = (
                [dataset.scope["ip_version"]] if "ip_version" in dataset.scope else []
            )
            lineage = (
                [record.page_id]
                if dataset.table is ds.PREFIX_COUNTS
                else [record.page_id, record.pos]
            )
            expected.append(
                (
                    record.asn,
                    *ip_version,
                    record.date,
                    *record.cells,
                    record.key,
                    *lineage,
                )
            )
    assert expected
    assert_rows(job(spark, data_dir), expected)


@pytest.mark.parametrize("site", SITE_JOBS)
def test_extraction_reproduces_previously_stored_rows(spark, large_data_dir, site):
    datasets = ds.group_by_site(ds.ALL_DATASETS)[site]
    complete_pages = read_table(spark, large_data_dir, f"{site}_pages").filter(
        is_complete_html("html")
    )
    extracted = set(
        collect_rows(
            extract_records(complete_pages, datasets).select(
                "dataset", "asn", "snapshot_date", "cells"
            )
        )
    )
    extracted_snapshots = {record[:3] for record in extracted}
    for dataset in datasets:
        df = read_table(spark, large_data_dir, dataset.table.name).filter(
            dataset.in_scope()
        )
        stored = collect_rows(
            df.select(
                F.lit(dataset.name),
                "asn",
                "snapshot_date",
                F.array(*dataset.table.fields),
            )
        )
        comparable = {row for row in stored if row[:3] in extracted_snapshots}
        assert comparable and comparable <= extracted


def test_single_day_run_defaults_to_latest_snapshot_date(spark, data_dir):
    run_date = max(row["snapshot_date"] for row in read_rows(data_dir, "prefix_counts"))

    def count_per_network(get_records):
        records = [
            record
            for site in SITE_JOBS
            for record in get_records(data_dir, site)
            if record.date == run_date
        ]
        return Counter((run_date, record.asn, record.dataset) for record in records)

    n_inserted = count_per_network(plain.inserted)
    expected = [
        (*key, n, n_inserted[key], n - n_inserted[key])
        for key, n in count_per_network(plain.records).items()
    ]
    assert_rows(jobs.single_day_run(spark, data_dir), expected)


def test_row_outcome_report_classifies_inserts_and_duplicates(spark, data_dir):
    stored = set(plain.stored_identities(data_dir))
    first_page_ids = {}
    expected = []
    for record in plain.records(data_dir, "registry"):
        first_page_id = first_page_ids.get(record.identity)
        if record.identity in stored:
            outcome = "duplicate_stored"
        else:
            outcome = "inserted" if first_page_id is None else "duplicate_in_batch"
            first_page_ids.setdefault(record.identity, record.page_id)
        expected.append(
            (
                record.page_id,
                record.dataset,
                record.pos,
                *record[1:4],
                outcome,
                first_page_id,
            )
        )
    assert_rows(jobs.row_outcome_report(spark, data_dir), expected)


def test_rerun_skips_same_day_duplicates_and_inserts_next_day_rows(spark, tmp_path):
    html = build_registry_page(
        ports=build_port_row() + build_port_row(ipv4="192.0.2.2"), facilities=facility()
    )
    first_batch = [landed(1, html, at(1))]
    second_batch = [
        *first_batch,
        landed(2, html.replace("1G", "9G"), at(1, hours=23)),
        landed(3, html, at(2)),
    ]
    stored = [(41, "AS2", day(0), None, None, None, "5G", None, "key")]
    root = str(tmp_path / "warehouse")

    first_dir = write_tables(
        tmp_path / "first", registry_pages=first_batch, public_peering=stored
    )
    jobs.registry_snapshot_job(spark, first_dir, root)
    audit = jobs.registry_snapshot_job(
        spark, write_tables(tmp_path / "later", registry_pages=second_batch), root
    )

    port_audit = audit.filter("dataset = 'public_peering'").drop("dataset")
    assert_rows(port_audit, [(day(1), 2, 4, 0, 4, 2), (day(2), 1, 2, 2, 0, 2)])
    assert_rows(
        Warehouse(spark, root)
        .read(ds.PUBLIC_PEERING)
        .select("row_id", "snapshot_date", "ipaddr4", "speed"),
        [
            (41, day(0), None, "5G"),
            (42, day(1), "192.0.2.1", "1G"),
            (43, day(1), "192.0.2.2", "1G"),
            (44, day(2), "192.0.2.1", "1G"),
            (45, day(2), "192.0.2.2", "1G"),
        ],
    )


def test_single_day_run_does_not_read_or_modify_other_partitions(spark, tmp_path):
    html = build_table_block("prefixes", "<tr><td><a>192.0.2.0/24</a><td>Net")
    pages = [
        landed(1, html, at(2, microseconds=-1)),
        landed(2, html, at(2), landed_at=at(9)),
        landed(3, html, at(3)),
    ]
    data_dir = write_tables(tmp_path / "data", routing_pages=pages)
    root = tmp_path / "warehouse"
    jobs.single_day_run(spark, data_dir, str(root), day(1))
    first_day_files = [path for path in root.rglob(f"snapshot_date={day(1)}/part-*")]
    for path in first_day_files:
        path.write_text("made unreadable for the test")

    audit = jobs.single_day_run(spark, data_dir, str(root), str(day(2)))

    assert collect_rows(audit) == [(day(2), "AS1", "prefix_v4", 1, 1, 0)]
    assert {path.suffix for path in first_day_files} == {".csv", ".parquet"}
    assert all(map(Path.exists, first_day_files))


@pytest.mark.parametrize(
    ("max_broadcast", "whole_days"), [(0, [1, 2]), (2, [2]), (3, [])]
)
def test_existing_keys_are_filtered_by_asn_only_for_dates_with_few_pages(
    spark, tmp_path, max_broadcast, whole_days
):
    stored = [
        (asn, 4, day(n), None, None, "key") for asn in ("AS1", "AS2") for n in (1, 2, 3)
    ]
    pages = [landed(1, None, at(1)), landed(2, None, at(2)), landed(3, None, at(2))]
    data_dir = write_tables(tmp_path, routing_pages=pages, prefixes=stored)
    warehouse = Warehouse(spark).adopt(data_dir, [ds.PREFIXES])

    keys, dates = read_existing_identities(
        read_table(spark, data_dir, "routing_pages"),
        (ds.PREFIX_V4,),
        warehouse,
        max_broadcast,
    )

    assert dates == [day(1), day(2)]
    expected = [
        ("AS1", day(1)),
        ("AS1", day(2)),
        *(("AS2", day(n)) for n in whole_days),
    ]
    assert_rows(keys.select("asn", "snapshot_date"), expected)


@pytest.mark.parametrize("run_date", ["2026-02-30", "yesterday", "", 20260103, at(1)])
def test_single_day_run_rejects_invalid_run_date(spark, tmp_path, run_date):
    with pytest.raises(ValueError, match="run_date"):
        jobs.single_day_run(spark, str(tmp_path), str(tmp_path), run_date)
    assert not list(tmp_path.iterdir())


def test_load_rejects_target_table_not_partitioned_by_date(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    with pytest.raises(ValueError, match="not kept by date"):
        jobs.peers_load(spark, data_dir, data_dir)
