"""Test the graph jobs against reference algorithms on an in-memory adjacency list."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from netledger.graph import communities, components, cores, hops, pagerank
from tests.support.tables import (
    assert_rows,
    day,
    read_latest_rows,
    collect_rows,
    write_tables,
)


def write_graph_tables(output_dir, edges):
    return write_tables(
        output_dir,
        peers=[(src, 4, day(1), None, None, dst, "key") for src, dst in edges],
    )


@pytest.fixture(scope="module")
def graph(data_dir):
    neighbours = defaultdict(set)
    for row in read_latest_rows(data_dir, "peers"):
        if row["peer"] and row["peer"] != row["asn"]:
            neighbours[row["asn"]].add(row["peer"])
            neighbours[row["peer"]].add(row["asn"])
    return dict(neighbours)


def distances(graph, source):
    hop_counts, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in graph[node] - hop_counts.keys():
            hop_counts[neighbour] = hop_counts[node] + 1
            queue.append(neighbour)
    return hop_counts


def test_connected_components_match_bfs(spark, data_dir, graph):
    expected = {}
    for node in sorted(graph):
        if node not in expected:
            reachable = distances(graph, node)
            expected |= {member: (member, node, len(reachable)) for member in reachable}
    assert_rows(components.peer_components(spark, data_dir), expected.values())


def test_connected_components_converge_on_long_chains(spark, tmp_path):
    ordered, shuffled = ([f"{prefix}{i:03d}" for i in range(200)] for prefix in "AB")
    random.Random(1).shuffle(shuffled)
    result = components.peer_components(
        spark, write_graph_tables(tmp_path, [*pairwise(ordered), *pairwise(shuffled)])
    )
    assert_rows(result, [(node, node[0] + "000", 200) for node in ordered + shuffled])


def test_pagerank_matches_power_iteration(spark, data_dir, graph):
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(20):
        contributions = {
            node: score / len(graph[node]) for node, score in scores.items()
        }
        scores = {
            node: 0.15 / len(graph) + 0.85 * sum(map(contributions.get, graph[node]))
            for node in graph
        }
    result = pagerank.peer_pagerank(spark, data_dir).collect()
    assert sorted((row.asn, row.degree) for row in result) == sorted(
        (node, len(graph[node])) for node in graph
    )
    assert {row.asn: row.score for row in result} == pytest.approx(scores, rel=1e-12)


def test_hops_from_hub_match_bfs(spark, data_dir, graph):
    hop_counts = distances(
        graph, min(graph, key=lambda node: (-len(graph[node]), node))
    )

    def get_predecessor(node):
        return min(
            (
                peer
                for peer in graph[node]
                if node in hop_counts and hop_counts[peer] < hop_counts[node]
            ),
            default=None,
        )

    assert_rows(
        hops.peer_hops_from_hub(spark, data_dir),
        [(node, hop_counts.get(node), get_predecessor(node)) for node in graph],
    )


def test_core_numbers_match_k_core_peeling(spark, data_dir, graph):
    remaining, expected, k = set(graph), [], 1
    while remaining:
        peeled = {node for node in remaining if len(graph[node] & remaining) <= k}
        expected += [(node, len(graph[node]), k) for node in peeled]
        remaining -= peeled
        k += not peeled
    assert_rows(cores.peer_core_numbers(spark, data_dir), expected)


def test_communities_are_connected_with_high_modularity(spark, data_dir, graph):
    rows = collect_rows(communities.peer_communities(spark, data_dir))
    labels = {asn: label for asn, label, *_ in rows}
    internal_graph = {
        node: {peer for peer in graph[node] if labels[peer] == labels[node]}
        for node in graph
    }
    degrees, internal_degrees = Counter(), Counter()
    for node in graph:
        degrees[labels[node]] += len(graph[node])
        internal_degrees[labels[node]] += len(internal_graph[node])
    members = {label: distances(internal_graph, label) for label in degrees}

    assert len(rows) == len(graph)
    for asn, label, size, degree, internal_degree, internal_ratio in rows:
        assert asn in members[label] and (label, size) == (
            min(members[label]),
            len(members[label]),
        )
        assert (degree, internal_degree) == (len(graph[asn]), len(internal_graph[asn]))
        assert internal_ratio == pytest.approx(internal_degrees[label] / degrees[label])
    modularity = sum(
        internal_degrees[label] / degrees.total()
        - (degrees[label] / degrees.total()) ** 2
        for label in degrees
    )
    assert modularity > 0.4


def test_communities_are_detected_despite_hub_connected_to_all_nodes(spark, tmp_path):
    regions = [[f"{region}{i}" for i in range(8)] for region in "ABCDE"]
    edges = [
        pair for region in regions for pair in combinations([*region, "carrier"], 2)
    ]
    result = communities.peer_communities(
        spark, write_graph_tables(tmp_path, edges)
    ).filter("asn <> 'carrier'")
    assert_rows(
        result.select("asn", "community"),
        [(node, region[0]) for region in regions for node in region],
    )


def test_communities_do_not_split_large_cliques(spark, tmp_path):
    cliques = [[f"{prefix}{i:03d}" for i in range(300)] for prefix in "ABCD"]
    data_dir = write_graph_tables(
        tmp_path, [pair for clique in cliques for pair in combinations(clique, 2)]
    )
    result = (
        communities.peer_communities(spark, data_dir)
        .select("community", "community_size")
        .distinct()
    )
    assert_rows(result, [(clique[0], 300) for clique in cliques])


CORE = [f"core{i:02d}" for i in range(40)]
CHAIN = [f"chain{i}" for i in range(9)]
CORE_WITH_CHAIN_EDGES = [*combinations(CORE, 2), *pairwise([CORE[0], *CHAIN])]


def test_chain_peeling_does_not_recompute_core(spark, tmp_path, monkeypatch):
    recomputed_counts, original_step = [], cores._step
    monkeypatch.setattr(
        cores,
        "_step",
        lambda edges, bounds, n: recomputed_counts.append(n)
        or original_step(edges, bounds, n),
    )
    result = cores.peer_core_numbers(
        spark, write_graph_tables(tmp_path, CORE_WITH_CHAIN_EDGES)
    ).drop("degree")
    assert_rows(result, [(node, 39) for node in CORE] + [(node, 1) for node in CHAIN])
    assert recomputed_counts == [49] + [1] * 7


def test_chain_traversal_does_not_rescan_core(spark, tmp_path, monkeypatch):
    scanned_counts, original_lookup = [], hops.lookup

    def lookup_spy(df, lookup_df, on, how):
        if how == "left_semi":
            scanned_counts.append(df.count())
        return original_lookup(df, lookup_df, on, how)

    monkeypatch.setattr(hops, "lookup", lookup_spy)
    result = hops.peer_hops_from_hub(
        spark, write_graph_tables(tmp_path, CORE_WITH_CHAIN_EDGES)
    ).filter("asn LIKE 'chain%'")
    assert_rows(
        result.drop("via"), [(node, distance) for distance, node in enumerate(CHAIN, 1)]
    )
    assert max(scanned_counts[3:]) < 2 * len(CHAIN)
