"""Test the prefix jobs against the standard library's ``ipaddress`` module."""

import ipaddress
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from netledger.reports import address_space, typed_views
from tests.support.tables import (
    assert_rows,
    day,
    read_latest_rows,
    read_rows,
    write_tables,
)


def parse(version, text):
    """Return the prefix's validation status and its CIDR block, which is None for an invalid prefix."""
    address_pattern = {4: "([0-9.]+)", 6: "([0-9a-fA-F:]+)"}.get(version, "(?!)")
    match = re.fullmatch(address_pattern + "/([0-9]{1,3})", (text or "").strip())
    try:
        interface = ipaddress.ip_interface(
            f"{match[1]}/{int(match[2])}" if match else ""
        )
    except ValueError:
        return "malformed", None
    return (
        ("valid", interface.network)
        if interface.ip == interface.network[0]
        else ("unaligned", None)
    )


def parse_valid_prefixes(rows):
    return [
        (block, row)
        for row in rows
        if (block := parse(row["ip_version"], row["prefix"])[1])
    ]


def get_current_origins(data_dir):
    origins = defaultdict(set)
    for block, row in parse_valid_prefixes(read_latest_rows(data_dir, "prefixes")):
        origins[block].add(row["asn"])
    return origins


@pytest.fixture(scope="module")
def dense_blocks(tmp_path_factory):
    """Write dense random subnets, addresses with many zero groups, and the IPv6 space split from /1 down to /128."""
    rng, blocks = random.Random(1), []
    for number in range(30):
        for base in map(ipaddress.ip_network, ("192.0.2.0/26", "2001:db8::/61")):
            subnets = [
                subnet for depth in range(2, 7) for subnet in base.subnets(depth)
            ]
            blocks += [
                (f"AS{number}", subnet)
                for subnet in rng.sample(subnets, 2 * number + 1)
            ]
    for bitmask in range(256):
        groups = ["a0" if bitmask >> group & 1 else "0" for group in range(8)]
        blocks.append(("AS97", ipaddress.ip_network(":".join(groups))))
    excluded = ipaddress.ip_network("2001:db8::5/128")
    complement = list(ipaddress.ip_network("::/0").address_exclude(excluded))
    blocks += [("AS98", block) for block in complement] + [
        ("AS99", block) for block in [*complement, excluded]
    ]
    rows = [
        (asn, block.version, day(1), block.exploded, None, "key")
        for asn, block in blocks
    ]
    return write_tables(tmp_path_factory.mktemp("blocks"), prefixes=rows)


@pytest.fixture(params=["data_dir", "dense_blocks"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_typed_prefixes_match_ipaddress(spark, tables):
    expected = []
    raw_prefix_counts = Counter(
        (row["ip_version"], row["prefix"]) for row in read_rows(tables, "prefixes")
    )
    for (version, text), n_rows in raw_prefix_counts.items():
        status, block = parse(version, text)
        details = (
            (str(block), block.prefixlen, block[0].packed.hex(), block[-1].packed.hex())
            if block
            else [None] * 4
        )
        if text is not None:
            expected.append((version, text, n_rows, status, *details))
    assert_rows(typed_views.prefixes_typed(spark, tables), expected)


def test_finds_longest_covering_prefix(spark, tables):
    origins = get_current_origins(tables)
    expected = []
    for block, asns in origins.items():
        supernets = [
            supernet
            for length in range(block.prefixlen)
            if (supernet := block.supernet(new_prefix=length)) in origins
        ]
        for asn in asns:
            details = None, None, None
            if supernets:
                covering_asn = (
                    asn
                    if asn in origins[supernets[-1]]
                    else min(origins[supernets[-1]])
                )
                details = str(supernets[-1]), covering_asn, covering_asn != asn
            expected.append((asn, block.version, str(block), len(supernets), *details))
    assert_rows(address_space.covering_prefix_lookup(spark, tables), expected)


def test_aggregation_matches_collapse_addresses(spark, tables):
    blocks_by_origin = defaultdict(list)
    for block, asns in get_current_origins(tables).items():
        for asn in asns:
            blocks_by_origin[asn, block.version].append(block)
    expected = [
        (*key, str(merged), sum(block.subnet_of(merged) for block in blocks))
        for key, blocks in blocks_by_origin.items()
        for merged in ipaddress.collapse_addresses(blocks)
    ]
    assert_rows(address_space.prefix_aggregation(spark, tables), expected)


def test_finds_multi_origin_prefixes(spark, data_dir):
    descriptions = defaultdict(set)
    for block, row in parse_valid_prefixes(read_latest_rows(data_dir, "prefixes")):
        descriptions[block].add(row["description"])
    expected = [
        (
            block.version,
            str(block),
            len(asns),
            sorted(asns),
            len(descriptions[block] - {None}),
        )
        for block, asns in get_current_origins(data_dir).items()
        if len(asns) > 1
    ]
    assert expected
    assert_rows(address_space.multi_origin_prefixes(spark, data_dir), expected)


@pytest.fixture(scope="module")
def contested_blocks(tmp_path_factory):
    """Write a few prefixes that many networks originate briefly, often with tied first-seen dates."""
    rng = random.Random(2)
    rows = [
        (
            f"AS{rng.randrange(40)}",
            4,
            day(rng.randrange(8)),
            f"192.0.2.{rng.randrange(30)}/32",
            None,
            "key",
        )
        for _ in range(300)
    ]
    return write_tables(tmp_path_factory.mktemp("contested"), prefixes=rows)


@pytest.mark.parametrize("tables", ["data_dir", "contested_blocks"], indirect=True)
def test_detects_prefix_origin_changes(spark, tables):
    rows = read_rows(tables, "prefixes")
    origin_dates = defaultdict(lambda: defaultdict(list))
    snapshot_dates = defaultdict(list)
    expected = []
    for row in rows:
        snapshot_dates[row["asn"], row["ip_version"]].append(row["snapshot_date"])
    for block, row in parse_valid_prefixes(rows):
        origin_dates[block][row["asn"]].append(row["snapshot_date"])
    for block, dates_by_asn in origin_dates.items():
        intervals = sorted(
            (min(dates), asn, max(dates)) for asn, dates in dates_by_asn.items()
        )
        for (_, from_asn, last_seen), (first_seen, to_asn, _) in pairwise(intervals):
            if last_seen < first_seen and last_seen < max(
                snapshot_dates[from_asn, block.version]
            ):
                expected.append(
                    (
                        block.version,
                        str(block),
                        from_asn,
                        to_asn,
                        last_seen,
                        first_seen,
                        (first_seen - last_seen).days,
                    )
                )
    assert_rows(address_space.prefix_origin_moves(spark, tables), expected)
