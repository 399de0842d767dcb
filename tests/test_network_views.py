"""Test the network state export, link locations and joining plan against plain Python reference implementations."""

import datetime
from collections import Counter, defaultdict

from netledger.reports.exchanges import exchange_joining_plan
from netledger.reports.neighbours import peer_link_locations
from netledger.reports.network_state import LISTS, network_state_export
from tests.support.tables import (
    assert_rows,
    day,
    read_latest_rows,
    read_rows,
    write_tables,
)


def get_current_value_sets(data_dir, table, key_column, value_column):
    values_by_key = defaultdict(set)
    for row in read_latest_rows(data_dir, table):
        if row[key_column] is not None and row[value_column] is not None:
            values_by_key[row[key_column]].add(row[value_column])
    return values_by_key


def test_state_export_has_latest_lists_as_of_a_week_before_last_snapshot(
    spark, data_dir
):
    tables = [(read_rows(data_dir, table), fields) for table, fields in LISTS.values()]
    as_of = max(
        row["snapshot_date"] for rows, _ in tables for row in rows
    ) - datetime.timedelta(days=7)
    lists_by_asn = defaultdict(lambda: [set() for _ in tables])
    latest_dates = defaultdict(dict)
    for index, (rows, fields) in enumerate(tables):
        for row in sorted(rows, key=lambda row: row["snapshot_date"], reverse=True):
            date = row["snapshot_date"]
            if (
                date <= as_of
                and latest_dates[row["asn"]].setdefault(index, date) == date
            ):
                entry = tuple((row[field] or "").strip() for field in fields)
                lists_by_asn[row["asn"]][index].add(
                    entry if len(entry) > 1 else entry[0]
                )
    names = {row["asn"]: row["net_name"] for row in read_rows(data_dir, "networks")}
    expected = [
        (
            asn,
            as_of,
            names.get(asn),
            min(latest_dates[asn].values()),
            *(sorted(entries - {""}) for entries in lists),
        )
        for asn, lists in lists_by_asn.items()
    ]
    assert_rows(network_state_export(spark, data_dir), expected)


def test_link_locations(spark, data_dir):
    locations = [
        get_current_value_sets(data_dir, table, "asn", "url")
        for table in ("public_peering", "private_peering")
    ]
    links = {
        tuple(sorted({row["asn"], row["peer"] or row["asn"]}))
        for row in read_latest_rows(data_dir, "peers")
    }
    expected = []
    for a, b in (link for link in links if len(link) == 2):
        exchanges, facilities = (
            sorted(urls_by_asn[a] & urls_by_asn[b]) for urls_by_asn in locations
        )
        venue = ["neither", "exchange_only", "facility_only", "both"][
            bool(exchanges) + 2 * bool(facilities)
        ]
        is_known = all(
            any(urls_by_asn[asn] for urls_by_asn in locations) for asn in (a, b)
        )
        expected.append((a, b, exchanges, facilities, venue if is_known else "unknown"))
    assert len({row[-1] for row in expected}) == 5
    assert_rows(peer_link_locations(spark, data_dir), expected)


def test_joining_plan(spark, data_dir):
    day_counts = Counter(
        asn
        for asn, _ in {
            (row["asn"], row["snapshot_date"])
            for row in read_rows(data_dir, "public_peering")
        }
    )
    asn = max(sorted(day_counts), key=day_counts.get)
    members = get_current_value_sets(data_dir, "public_peering", "exchange_name", "asn")
    reached, expected = {asn}.union(
        *(asns for asns in members.values() if asn in asns)
    ), []
    for step in range(1, 11):
        best_exchange = max(
            sorted(members), key=lambda name: len(members[name] - reached)
        )
        if new_asns := members[best_exchange] - reached:
            reached |= new_asns
            expected.append(
                (
                    step,
                    asn,
                    best_exchange,
                    len(members[best_exchange]),
                    len(new_asns),
                    len(reached) - 1,
                )
            )
    assert expected
    assert_rows(exchange_joining_plan(spark, data_dir), expected)


def test_joining_plan_for_new_network_stops_at_full_coverage(spark, tmp_path):
    members = {"big": "abc", "inside big": "ab", "second": "cd", "third": "d"}
    ports = [
        (0, asn, day(1), name, None, None, None, None, "key")
        for name, asns in members.items()
        for asn in asns
    ]
    plan = exchange_joining_plan(
        spark, write_tables(tmp_path, public_peering=ports), asn="new"
    )
    assert_rows(plan, [(1, "new", "big", 3, 3, 3), (2, "new", "second", 2, 1, 4)])
