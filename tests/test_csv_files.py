"""Test the CSV jobs against the standard library's ``csv`` reader and writer."""

import csv
import datetime
import io
import os
from collections import defaultdict

import pytest

from netledger.maintenance import csv_files
from netledger.plans.datasets import PUBLIC_PEERING
from netledger.plans.warehouse import Warehouse
from netledger.sources import csv_archive
from netledger.sources.tables import read_table
from tests.support import plain_pages as plain
from tests.support.odd_rows import (
    BOM,
    CSV_FILES,
    FIRST_ID,
    REGISTRY_HTML,
    landed,
    build_port_row,
    build_registry_page,
)
from tests.support.tables import (
    assert_rows,
    at,
    day,
    read_rows,
    collect_rows,
    write_tables,
)

HEADERS = {
    "registry_counts": ["IPv4_Prefixes", "IPv6_Prefixes", "Last_Updated"],
    "public_peering": ["Exchange", "Ipaddr4", "Ipaddr6", "Speed", "Url"],
    "private_peering": ["Facility", "Country", "City", "Url"],
}


def _parse_strict_date(text):
    try:
        date = datetime.date.fromisoformat(text)
    except ValueError:
        return None
    return date if str(date) == text else None


def read_archived_records(data_dir):
    """Yield (file, pos, dataset, status, date, cells) for every data record, in file order."""
    for file in sorted(
        read_rows(data_dir, "snapshot_files"), key=lambda row: row["file_id"]
    ):
        text = (file["csv_text"] or "").removeprefix(BOM)
        header, *rows = list(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        ) or [[]]
        for dataset, columns in HEADERS.items():
            for pos, row in enumerate(
                rows if sorted(header) == sorted([*columns, "Date"]) else []
            ):
                cells, null_value = dict(zip(header, row)), (
                    "None" if dataset == "public_peering" else ""
                )
                if len(row) != len(header) or (row is rows[-1] and text.count('"') % 2):
                    yield file, pos, dataset, "bad_width", None, None
                elif date := _parse_strict_date(cells["Date"]):
                    values = [
                        None if cells[column] == null_value else cells[column]
                        for column in columns
                    ]
                    yield file, pos, dataset, "ok", date, values
                else:
                    yield file, pos, dataset, "bad_date", None, None


def read_archived_ports(data_dir):
    for file, pos, dataset, status, date, cells in read_archived_records(data_dir):
        if (dataset, status) == ("public_peering", "ok"):
            yield plain.Record(
                dataset,
                file["asn"],
                date,
                plain.md5_key(date, *cells[:3]),
                file["file_id"],
                pos,
                cells,
            )


def test_read_parses_records_and_quarantines_rejects(spark, data_dir, tmp_path):
    records = [
        (file["file_id"], *rest) for file, *rest in read_archived_records(data_dir)
    ]
    assert_rows(csv_archive.csv_snapshot_read(spark, data_dir, str(tmp_path)), records)

    rejects = set(
        collect_rows(
            spark.read.parquet(str(tmp_path / "csv_quarantine")).select(
                "file_id", "pos", "reason"
            )
        )
    )
    assert {reject for reject in rejects if reject[1] is not None} == {
        (file_id, pos, status)
        for file_id, pos, _, status, _, _ in records
        if status != "ok"
    }
    assert {
        (FIRST_ID + 2, None, "empty_file"),
        (FIRST_ID + 6, None, "unknown_header"),
    } <= rejects


def test_catalog_reports_invalid_file_names_separately(spark, data_dir, tmp_path):
    csv_archive.snapshot_file_catalog(spark, data_dir, str(tmp_path))
    invalid_names_df = spark.read.parquet(str(tmp_path / "badly_named_files")).filter(
        "asn = 'AS1'"
    )
    assert_rows(
        invalid_names_df.select("file_name"), [(name,) for name, _ in CSV_FILES[3:]]
    )


def test_backfill_inserts_missing_rows_idempotently(spark, data_dir, tmp_path):
    seen = set(plain.stored_identities(data_dir))
    expected = []
    for record in read_archived_ports(data_dir):
        if record.identity not in seen:
            seen.add(record.identity)
            expected.append(
                (
                    record.asn,
                    record.date,
                    *record.cells,
                    record.key,
                    record.page_id,
                    record.pos,
                )
            )
    assert_rows(csv_files.csv_backfill_load(spark, data_dir, str(tmp_path)), expected)
    assert_rows(csv_files.csv_backfill_load(spark, data_dir, str(tmp_path)), [])
    row_ids = collect_rows(
        Warehouse(spark, str(tmp_path)).read(PUBLIC_PEERING).select("row_id")
    )
    assert (
        len(set(row_ids))
        == len(row_ids)
        == len(read_rows(data_dir, "public_peering")) + len(expected)
    )
    rejects = collect_rows(spark.read.parquet(str(tmp_path / "csv_quarantine")))
    assert len(rejects) == len(set(rejects)) > 0


def test_reconcile_compares_archived_and_stored_keys(spark, data_dir):
    archive_index = defaultdict(set)
    file_ids = defaultdict(set)
    store_index = defaultdict(set)
    for record in read_archived_ports(data_dir):
        archive_index[record.asn, record.date].add(record.key)
        file_ids[record.asn, record.date].add(record.page_id)
    for row in read_rows(data_dir, "public_peering"):
        store_index[row["asn"], row["snapshot_date"]].add(row["content_key"])
    expected = []
    for group, csv_keys in archive_index.items():
        stored_keys = store_index[group]
        status = (
            "not_loaded"
            if not stored_keys
            else (
                "incomplete"
                if csv_keys - stored_keys
                else "extra" if stored_keys - csv_keys else "equal"
            )
        )
        expected.append(
            (
                *group,
                len(file_ids[group]),
                len(csv_keys & stored_keys),
                len(csv_keys - stored_keys),
                len(stored_keys - csv_keys),
                status,
            )
        )
    assert_rows(csv_files.csv_store_reconcile(spark, data_dir), expected)


def test_export_matches_csv_writer(spark, data_dir, tmp_path):
    expected = {}
    for row, page in plain.parsed_pages(data_dir, "registry_pages"):
        date = row["fetched_at"].date()
        for dataset, block in (
            ("public_peering", "list-exchanges"),
            ("private_peering", "list-facilities"),
        ):
            if page.block(block):
                records, buffer = (
                    plain.registry_records(page).get(dataset, []),
                    io.StringIO(),
                )
                csv_rows = [
                    [*(map(str, cells) if dataset == "public_peering" else cells), date]
                    for cells in records
                ]
                csv.writer(buffer).writerows([[*HEADERS[dataset], "Date"], *csv_rows])
                name = f"{row['asn']}_{dataset}_{date:%d_%b_%Y}.csv"
                expected[name] = (
                    row["asn"],
                    dataset,
                    date,
                    row["page_id"],
                    name,
                    len(records),
                    buffer.getvalue(),
                )
    assert_rows(
        csv_files.csv_snapshot_export(spark, data_dir, str(tmp_path)), expected.values()
    )
    written_files = {
        path.name: path.read_bytes()
        for path in tmp_path.glob("csv_export/*/*/files/*.csv")
    }
    assert written_files == {name: row[-1].encode() for name, row in expected.items()}


def test_export_import_round_trip_preserves_content_keys(spark, tmp_path):
    pages = [
        landed(page_id, html, at(1), f"AS{page_id}")
        for page_id, html in enumerate(REGISTRY_HTML)
    ]
    data_dir = write_tables(tmp_path / "data", registry_pages=pages)
    archive_dir = str(tmp_path / "archive")
    exported_df = csv_files.csv_snapshot_export(spark, data_dir, str(tmp_path))

    imported_df = csv_archive.import_csv_files(
        spark, str(tmp_path / "csv_export"), archive_dir, name_ending=".csv"
    )

    assert_rows(
        imported_df.select("asn", "file_name"),
        collect_rows(exported_df.select("asn", "file_name")),
    )
    ports_df = csv_files.extract_archived_ports(
        csv_archive.parse_archive(read_table(spark, archive_dir, "snapshot_files"))
    )
    page_records = [
        record
        for record in plain.records(data_dir, "registry")
        if record.dataset == "public_peering"
    ]
    assert_rows(
        ports_df.select("asn", "pos", "content_key"),
        [(record.asn, record.pos, record.key) for record in page_records],
    )


def test_reexport_overwrites_only_the_run_date_partition(spark, tmp_path):
    html = build_registry_page(ports=build_port_row())
    output_dir = tmp_path / "output with space"
    initial_dir = write_tables(
        tmp_path / "first",
        registry_pages=[landed(1, html, at(1)), landed(2, html, at(2))],
    )
    rerun_dir = write_tables(
        tmp_path / "again",
        registry_pages=[landed(3, html, at(2), "../AS2"), landed(4, html, at(3))],
    )
    csv_files.csv_snapshot_export(spark, initial_dir, str(output_dir))
    csv_files.csv_snapshot_export(spark, rerun_dir, str(output_dir), run_date=day(2))
    names = {day(1): "AS1_{}_01_Dec_2025.csv", day(2): "..%2FAS2_{}_02_Dec_2025.csv"}
    assert set(output_dir.rglob("*.csv")) == {
        output_dir
        / f"csv_export/dataset={dataset}/snapshot_date={date}/files"
        / name.format(dataset)
        for dataset in ("public_peering", "private_peering")
        for date, name in names.items()
    }


def test_failed_export_preserves_existing_files(spark, tmp_path, monkeypatch):
    def fail_write(*_):
        raise OSError("failure made up for the test")

    data_dir = write_tables(
        tmp_path / "data",
        registry_pages=[landed(1, build_registry_page(ports=build_port_row()))],
    )
    csv_files.csv_snapshot_export(spark, data_dir, str(tmp_path))
    monkeypatch.setattr(csv_files, "write_text_files", fail_write)
    with pytest.raises(OSError):
        csv_files.csv_snapshot_export(spark, data_dir, str(tmp_path))
    assert len(list(tmp_path.glob("csv_export/dataset=*/**/*.csv"))) == 2


def test_import_loads_whole_files_without_duplicates(spark, tmp_path):
    source_dir = tmp_path / "saved files"
    archive_dir = str(tmp_path / "archive")

    def write_file(name, text, written_at):
        (source_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (source_dir / name).write_bytes(text.encode())
        os.utime(source_dir / name, (written_at.timestamp(),) * 2)
        return (
            (source_dir / name).name.partition("_")[0],
            (source_dir / name).name,
            written_at,
            text,
        )

    contents = {
        "AS1_a.csv": f"{BOM}a\r\n\n b ",
        "old/AS1_b.CSV": "",
        "_x.gz": "x",
        ".hidden": "x",
        "Copy of 50% a:é*": "\0",
    }
    expected = [write_file(name, text, at(1)) for name, text in contents.items()]
    assert_rows(
        csv_archive.import_csv_files(spark, str(source_dir), archive_dir).drop(
            "file_id"
        ),
        expected,
    )

    expected.append(write_file("AS1_a.csv", "written again", at(2)))
    reimported_df = csv_archive.import_csv_files(spark, str(source_dir), archive_dir)
    assert_rows(reimported_df.drop("file_id"), expected)
    assert_rows(reimported_df.select("file_id"), zip(range(1, 7)))
