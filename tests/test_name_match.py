"""Test fuzzy matching of exchange names against a brute-force pairwise comparison."""

import random
import re
import unicodedata
from collections import defaultdict

import duckdb

from netledger.operators.combine import tiled_join
from netledger.reports import exchanges
from netledger.reports.exchanges import exchange_name_match
from tests.support.tables import assert_rows, day, read_rows, write_tables


def group_networks_by_name(data_dir, table):
    networks = defaultdict(set)
    for row in read_rows(data_dir, table):
        if row["exchange_name"] is not None:
            networks[row["exchange_name"]].add(row["asn"])
    return networks


def plain(name):
    return re.sub("[^a-z0-9]", "", unicodedata.normalize("NFKD", name).lower())


def test_name_match_agrees_with_brute_force(spark, data_dir):
    registry = group_networks_by_name(data_dir, "public_peering")
    expected = []
    for name, networks in group_networks_by_name(data_dir, "exchange_presence").items():
        candidates = [
            (
                duckdb.execute(
                    "SELECT levenshtein(?, ?)", [plain(name), plain(registry_name)]
                ).fetchone()[0],
                -len(shared),
                registry_name,
            )
            for registry_name in registry
            if (shared := networks & registry[registry_name])
            and plain(name)
            and plain(registry_name)
        ]
        distance, neg_shared_count, best_match = min(candidates, default=(3, 0, None))
        expected.append(
            (name, best_match, distance, -neg_shared_count)
            if distance <= 2
            else (name, None, None, None)
        )
    assert {distance for _, _, distance, _ in expected} == {0, 1, 2, None}
    assert_rows(exchange_name_match(spark, data_dir), expected)


def test_blocking_pairs_long_names_only_with_their_misspellings(
    spark, tmp_path, monkeypatch
):
    rng, join_results = random.Random(1), []

    def add_typos(name):
        for _ in range(2):
            pos = rng.randrange(len(name) + 1)
            name = name[:pos] + rng.choice(["", "z"]) + name[pos + rng.randrange(2) :]
        return name

    lengths = [72] * 2000 + list(range(12, 22)) * 50
    names = [
        "exchange" + "".join(rng.choices("abcdefghij", k=length)) for length in lengths
    ]
    name_by_misspelling = {add_typos(name): name for name in names}
    data_dir = write_tables(
        tmp_path,
        public_peering=[
            (row_id, "AS1", day(1), name, None, None, None, None, "key")
            for row_id, name in enumerate(names)
        ],
        exchange_presence=[
            ("AS1", day(1), name, None, None, None, None, "key")
            for name in name_by_misspelling
        ],
    )
    monkeypatch.setattr(
        exchanges,
        "tiled_join",
        lambda *args: join_results.append(tiled_join(*args)) or join_results[-1],
    )
    assert_rows(
        exchange_name_match(spark, data_dir).select("routing_name", "registry_name"),
        name_by_misspelling.items(),
    )
    assert join_results[0].select("a", "b").distinct().count() == len(names)
