"""Tests for history rebuild and compaction, including crash recovery."""

import math
from collections import Counter, defaultdict

import pytest

from netledger.maintenance.compaction import compact_history
from netledger.maintenance.rebuild import history_rebuild
from netledger.plans.datasets import ALL_DATASETS, PEERS, PREFIXES
from netledger.plans.warehouse import Warehouse
from netledger.sinks import dated_tables
from netledger.sources.tables import read_table
from tests.support import plain_pages as plain
from tests.support.odd_rows import landed, build_table_block
from tests.support.reads import count_input_rows
from tests.support.tables import (
    assert_rows,
    at,
    day,
    read_rows,
    collect_rows,
    write_tables,
)


def test_rebuild_matches_reference_and_is_idempotent(spark, data_dir, tmp_path):
    stored, reparsed, rebuilt_snapshots = defaultdict(list), defaultdict(dict), set()
    for dataset in ALL_DATASETS:
        for row in read_rows(data_dir, dataset.table.name):
            if dataset.scope.items() <= row.items():
                cells = tuple(row[field] for field in dataset.table.fields)
                stored[row["asn"], row["snapshot_date"], dataset.name].append(
                    (row["content_key"], cells)
                )
    for site in ("registry", "routing"):
        pages = read_rows(data_dir, f"{site}_pages")
        complete_page_ids = {
            row["page_id"]
            for row in pages
            if row["http_status"] == 200 and "</html>" in (row["html"] or "").lower()
        }
        for record in plain.records(data_dir, site):
            reparsed[record.asn, record.date, record.dataset].setdefault(
                record.key, record.cells
            )
            if record.page_id in complete_page_ids:
                rebuilt_snapshots.add((record.asn, record.date, record.dataset))

    def count_changes(old, new):
        old_keys = {key for key, _ in old}
        changed_keys = {key for key, cells in old if new.get(key, cells) != cells}
        return (
            len(old),
            len(new),
            len(new.keys() - old_keys),
            len(old_keys - new.keys()),
            len(changed_keys),
        )

    expected = [
        (*snapshot, *count_changes(stored[snapshot], reparsed[snapshot]))
        for snapshot in rebuilt_snapshots
    ]
    assert_rows(history_rebuild(spark, data_dir, str(tmp_path)), expected)
    assert_rows(
        history_rebuild(spark, data_dir, str(tmp_path)),
        [(*row[:3], row[4], row[4], 0, 0, 0) for row in expected],
    )
    stored |= {snapshot: reparsed[snapshot].items() for snapshot in rebuilt_snapshots}
    identities = [
        (dataset, asn, date, key)
        for (asn, date, dataset), rows in stored.items()
        for key, _ in rows
    ]
    assert_rows(
        Warehouse(spark, str(tmp_path)).identities(ALL_DATASETS, None), identities
    )


def test_rebuild_recovers_from_crash_during_partition_overwrite(
    spark, tmp_path, monkeypatch
):
    key = plain.md5_key(day(1), "new", None)
    warehouse = tmp_path / "warehouse"
    unaffected_rows = [
        ("AS2", 4, day(1), "kept", None, "k"),
        ("AS1", 6, day(1), "kept", None, "k"),
    ]
    stored = [
        ("AS1", 4, day(1), "wrong", None, key),
        ("AS1", 4, day(1), "gone", None, "k"),
        *unaffected_rows,
    ]
    pages = [
        landed(
            1, build_table_block("prefixes", "<tr><td><a>new</a>") + "</html>", at(1)
        )
    ]
    data_dir = write_tables(tmp_path / "data", routing_pages=pages, prefixes=stored)

    def corrupt_partition_and_fail(_):
        for file in warehouse.glob("prefixes.parquet/snapshot_date=*/*.parquet"):
            if any(warehouse.glob("prefixes.parquet/_rewrite-*")):
                file.write_bytes(b"")
        raise OSError("failure made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(dated_tables, "_replacing", corrupt_partition_and_fail)
        history_rebuild(spark, data_dir, str(warehouse))
    history_rebuild(spark, data_dir, str(warehouse))
    assert_rows(
        Warehouse(spark, str(warehouse)).read(PREFIXES),
        [("AS1", 4, day(1), "new", None, key), *unaffected_rows],
    )


def test_rebuild_scans_pages_and_existing_rows_once(spark, tmp_path):
    n_pages, n_stored = 500, 1000
    html = build_table_block("prefixes", "<tr><td><a>new</a>") + "</html>"
    pages = [landed(page_id, html, at(1)) for page_id in range(n_pages)]
    stored = [("AS2", 4, day(1), "kept", None, str(i)) for i in range(n_stored)]
    data_dir = write_tables(tmp_path, routing_pages=pages, prefixes=stored)
    root = Warehouse(spark).adopt(data_dir, [PREFIXES]).root
    # Each page is read once and its record twice; each stored row is read from the original, staged and final files.
    min_input_rows = 3 * n_pages + 3 * n_stored
    assert (
        min_input_rows
        <= count_input_rows(spark, lambda: history_rebuild(spark, data_dir, root))
        < min_input_rows + 100
    )


def test_rebuild_matches_complete_pages_by_id_and_skips_null_keys(spark, tmp_path):
    def build_page(
        page_id, asn, prefix, closing_tag="</html>", fetched_at=at(1), status=200
    ):
        return (
            page_id,
            asn,
            "url",
            fetched_at,
            at(1),
            status,
            build_table_block("prefixes", f"<tr><td><a>{prefix}</a>") + closing_tag,
        )

    # Synthetic edge cases: truncated pages and null or duplicate keys.
    pages = [
        build_page(1, "AS1", "a", closing_tag="</HTML>"),
        build_page(1, "AS1", "a"),
        build_page(2, "AS1", "b", closing_tag=""),
    ]
    pages += [
        build_page(3, "AS2", "a", closing_tag=""),
        landed(3, "</html>"),
        build_page(None, "AS1", "c"),
        build_page(None, "AS3", "a"),
    ]
    pages += [
        build_page(4, None, "a"),
        build_page(5, "AS3", "a", fetched_at=None),
        build_page(6, "AS3", "a", status=None),
    ]
    pages += [build_page(7, "AS3", "a", closing_tag=""), landed(8, None), landed(9, "")]
    unaffected_rows = [
        (asn, 4, day(1), "kept", None, "k") for asn in (None, "AS3", "AS3")
    ]
    unaffected_rows += [
        ("AS1", None, day(1), "kept", None, "k"),
        ("AS1", 4, None, "kept", None, "k"),
    ]
    stored = [*unaffected_rows, *[("AS1", 4, day(1), None, None, None)] * 2]
    data_dir = write_tables(
        tmp_path,
        routing_pages=pages,
        registry_pages=[landed(7, "</html>")],
        prefixes=stored,
    )
    warehouse = Warehouse(spark)

    report = history_rebuild(spark, data_dir, warehouse.root)

    assert_rows(
        report,
        [
            ("AS1", day(1), "prefix_v4", 2, 3, 3, 1, 0),
            ("AS2", day(1), "prefix_v4", 0, 1, 1, 0, 0),
        ],
    )
    rebuilt_rows = [("AS1", "a"), ("AS1", "b"), ("AS1", "c"), ("AS2", "a")]
    rebuilt_rows = [
        (asn, 4, day(1), prefix, None, plain.md5_key(day(1), prefix, None))
        for asn, prefix in rebuilt_rows
    ]
    assert_rows(warehouse.read(PREFIXES), unaffected_rows + rebuilt_rows)


def test_rewrite_recovery_does_not_restore_dropped_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    schema = "name string, snapshot_date date"
    rows = [("old", day(1), True), ("new", day(1), False)]

    def inject_failure(_):
        raise OSError("failure made up for the test")

    with pytest.raises(OSError):
        dated_tables.rewrite_date_partitions(
            spark.createDataFrame(
                rows, f"{schema}, {dated_tables.DROPPED_COLUMN} boolean"
            ),
            path,
            inject_failure,
        )
    dated_tables.recover_rewrites(spark, path)
    assert_rows(spark.read.parquet(path), [("new", day(1))])


def test_compaction_meets_file_size_targets_and_preserves_rows(spark, tmp_path):
    target_bytes = 100_000
    path = tmp_path / "peers.parquet"
    dates = [day(1)] * 12_000 + [day(2)] * 40 + [day(3)]
    rows = [
        (f"AS{n % 7}", 4, date, None, "", "x", plain.md5_key(n // 2))
        for n, date in enumerate(dates)
    ]
    peers = read_table(spark, write_tables(tmp_path / "data", peers=rows), "peers")
    dated_tables.append_clustered(peers.repartition(20), str(path))
    sizes_before = {file: file.stat().st_size for file in path.glob("*/*.parquet")}

    report = collect_rows(compact_history(spark, str(tmp_path), target_bytes))

    sizes_after = {file: file.stat().st_size for file in path.rglob("*.parquet")}
    checksums = Counter()
    for row in rows:
        checksums[row[2]] += int(plain.md5_key("|".join(map(str, row)))[:8], 16)
    assert len(report) == 3 and max(sizes_after.values()) <= 2 * target_bytes
    for (
        _,
        date,
        n_files_before,
        n_bytes_before,
        n_files_after,
        n_rows,
        checksum,
    ) in report:
        old, new = (
            [size for file, size in sizes.items() if str(date) in file.parent.name]
            for sizes in (sizes_before, sizes_after)
        )
        assert (n_files_before, n_bytes_before, n_files_after) == (
            len(old),
            sum(old),
            len(new),
        )
        assert (n_files_after, n_rows, checksum) == (
            math.ceil(sum(old) / target_bytes),
            dates.count(date),
            checksums[date],
        )
    assert [file.parent.name for file in sizes_before.keys() & sizes_after.keys()] == [
        f"snapshot_date={day(3)}"
    ]
    assert_rows(Warehouse(spark, str(tmp_path)).read(PEERS), rows)


def test_compaction_rejects_tables_not_partitioned_by_date(spark, tmp_path):
    with pytest.raises(ValueError, match="not kept by date"):
        compact_history(spark, write_tables(tmp_path))
