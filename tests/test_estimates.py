"""Test that sketch estimates stay within their documented error bounds of the exact values."""

import datetime
import math
from collections import Counter, defaultdict

from netledger.reports import estimates
from tests.support.odd_rows import landed
from tests.support.tables import at, day, read_rows, collect_rows, write_tables


def get_week_start(date):
    return date - datetime.timedelta(days=date.weekday())


def test_distinct_prefixes_within_error_bounds(spark, data_dir, tmp_path):
    extra_rows = [
        ("AS1", 6, day(i % 3 + 1), f"2001:db8:{i:x}::/48", None, "key")
        for i in range(60_000)
    ]
    data_dir = write_tables(tmp_path, on_top_of=data_dir, prefixes=extra_rows)
    rows = [
        row for row in read_rows(data_dir, "prefixes") if (row["prefix"] or "").strip()
    ]
    periods, first_dates = defaultdict(list), {}
    for row in sorted(rows, key=lambda row: row["snapshot_date"]):
        version = row["ip_version"]
        date = row["snapshot_date"]
        for grain, start in (
            ("day", date),
            ("week", get_week_start(date)),
            ("all", first_dates.setdefault(version, date)),
        ):
            periods[version, grain, start].append(row["prefix"].strip().lower())

    result = collect_rows(estimates.approx_distinct_prefixes(spark, data_dir))

    assert sorted(row[:4] for row in result) == sorted(
        (*period, len(prefixes)) for period, prefixes in periods.items()
    )
    for row in result:
        exact_count = len(set(periods[row[:3]]))
        assert abs(row[4] - exact_count) <= max(2, 0.05 * exact_count)


def test_page_quantiles_within_error_bounds(spark, data_dir, tmp_path):
    delays = [i**2 % 9973 for i in range(20_000)]
    extra_rows = [
        landed(page_id, None, at(33), landed_at=at(33, seconds=delay))
        for page_id, delay in enumerate(delays, 100_000)
    ]
    data_dir = write_tables(tmp_path, on_top_of=data_dir, routing_pages=extra_rows)
    groups = defaultdict(list)
    for site in ("registry", "routing"):
        for row in read_rows(data_dir, f"{site}_pages"):
            date, delay = row["fetched_at"].date(), row["landed_at"] - row["fetched_at"]
            groups[site, date, "delay_seconds"].append(
                delay // datetime.timedelta(seconds=1)
            )
            if row["html"] is not None:
                groups[site, date, "html_bytes"].append(len(row["html"].encode()))

    result = collect_rows(estimates.approx_page_quantiles(spark, data_dir))

    expected = [
        (*group, percentile, len(values))
        for group, values in groups.items()
        for percentile in (50, 90, 99)
    ]
    assert sorted(row[:5] for row in result) == sorted(expected)
    for *group, percentile, n, estimate in result:
        min_rank = max((percentile - 1) * n // 100, 1)
        max_rank = math.ceil((percentile + 1) * n / 100)
        assert estimate in sorted(groups[tuple(group)])[min_rank - 1 : max_rank]


def test_frequent_peers_within_error_bounds(spark, data_dir, tmp_path):
    names = (
        [f"rare{i}" for i in range(39_441)]
        + ["at the limit"] * 200
        + ["above"] * 200
        + ["below"] * 159
    )
    extra_rows = [
        ("AS1", 4, day(60), None, None, name, "key") for name in sorted(names, key=hash)
    ]
    data_dir = write_tables(tmp_path, on_top_of=data_dir, peers=extra_rows)
    groups = defaultdict(Counter)
    for row in read_rows(data_dir, "peers"):
        if row["peer"]:
            groups[row["ip_version"], get_week_start(row["snapshot_date"])][
                row["peer"]
            ] += 1

    result = collect_rows(estimates.approx_frequent_peers(spark, data_dir))

    for version, week, peer, approx_rows, n_total in result:
        exact_counts = groups[version, week]
        assert n_total == exact_counts.total()
        assert (
            exact_counts[peer] >= 0.004 * n_total
            and abs(approx_rows - exact_counts[peer]) <= 0.001 * n_total
        )
    for group, exact_counts in groups.items():
        total = exact_counts.total()
        assert {peer for peer, n in exact_counts.items() if 200 * n >= total} <= {
            row[2] for row in result if row[:2] == group
        }
