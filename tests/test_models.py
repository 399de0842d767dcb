"""Test that the models outperform their baselines on held-out data and handle limited training data."""

import math
from collections import Counter, defaultdict
from itertools import chain, permutations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from netledger.models import forecast, network_types, new_links, segments, selectors
from netledger.models.features import FOOTPRINT_COUNTS
from netledger.storage import Scratch
from tests.support.odd_rows import (
    landed,
    build_port_row,
    build_registry_page,
    build_table_block,
)
from tests.support.tables import assert_rows, day, read_rows, collect_rows, write_tables


def read_evaluation(spark, model_dir):
    return spark.read.json(str(model_dir / "evaluation")).first()


def test_classifier_outperforms_majority_class_baseline(
    spark, large_data_dir, tmp_path
):
    rows = network_types.network_type_classifier(
        spark, large_data_dir, str(tmp_path)
    ).collect()
    training_labels = Counter(
        row.net_type for row in rows if row.net_type and not row.held_out
    )
    held_out = [row for row in rows if row.net_type and row.held_out]
    accuracy = np.mean([row.predicted_type == row.net_type for row in held_out])
    baseline = np.mean(
        [training_labels.most_common(1)[0][0] == row.net_type for row in held_out]
    )

    assert sorted(row.asn for row in rows) == sorted(
        row["asn"] for row in read_rows(large_data_dir, "networks")
    )
    assert all(
        row.predicted_type in training_labels and 0 < row.confidence <= 1
        for row in rows
    )
    assert accuracy >= baseline + 0.15
    metrics = read_evaluation(spark, tmp_path / "network_types")
    assert (metrics.accuracy, metrics.baseline_accuracy) == pytest.approx(
        (accuracy, baseline)
    )


@pytest.mark.parametrize(("label", "confidence"), [(None, None), ("access", 1.0)])
def test_classifier_does_not_train_on_held_out_labels(
    spark, tmp_path, label, confidence
):
    # The split is hash-based: the MD5 of "a" starts with 0 (held out) and that of "b" with 9 (training).
    data_dir = write_tables(
        tmp_path, networks=[("a", None, "transit", None), ("b", None, label, None)]
    )
    expected = [
        ("a", True, "transit", label, confidence),
        ("b", False, label, label, confidence),
    ]
    assert_rows(network_types.network_type_classifier(spark, data_dir), expected)


def count_distinct_per_network(rows, column):
    return Counter(
        asn
        for asn, value in {(row["asn"], row[column]) for row in rows}
        if value is not None
    )


def test_clustering_cost_is_no_worse_than_size_quartile_baseline(
    spark, large_data_dir, tmp_path
):
    rows = sorted(
        collect_rows(
            segments.network_footprint_clusters(spark, large_data_dir, str(tmp_path))
        )
    )
    counts = [
        count_distinct_per_network(read_rows(large_data_dir, table), column)
        for table, column in FOOTPRINT_COUNTS.values()
    ]
    tracked_asns = sorted(row["asn"] for row in read_rows(large_data_dir, "networks"))
    assert [row[:5] for row in rows] == [
        (asn, *(count[asn] for count in counts)) for asn in tracked_asns
    ]

    def compute_inertia(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    points = np.log1p([row[1:5] for row in rows])
    assignments = np.array([row[5] for row in rows])
    clusters = [points[assignments == segment] for segment in range(4)]
    nearest_centroids = np.argmin(
        [((points - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters],
        axis=0,
    )
    assert np.mean(nearest_centroids == assignments) >= 0.95
    assert compute_inertia(clusters) <= compute_inertia(
        np.array_split(points[np.argsort(points.sum(axis=1), kind="stable")], 4)
    )
    assert spark.read.parquet(str(tmp_path / "segment_centres")).count() == 4


def test_identical_footprints_share_one_segment(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, networks=[(asn, None, None, None) for asn in "ab"]
    )
    assert_rows(
        segments.network_footprint_clusters(spark, data_dir),
        [(asn, 0, 0, 0, 0, 0) for asn in "ab"],
    )


def test_forecast_is_no_worse_than_last_value_baseline(spark, large_data_dir, tmp_path):
    counts = read_rows(large_data_dir, "prefix_counts")
    series_by_asn = defaultdict(dict)
    for row in counts:
        raw_count, series = (row["ipv4_prefixes"] or "").strip(), series_by_asn[
            row["asn"]
        ]
        if (
            row["site"] == "routing"
            and raw_count.isascii()
            and raw_count.isdigit()
            and len(raw_count) <= 9
        ):
            series[row["snapshot_date"]] = max(
                int(raw_count), series.get(row["snapshot_date"], 0)
            )
    end_date = max(row["snapshot_date"] for row in counts)
    expected = []
    for asn, series in series_by_asn.items():
        if training_dates := [date for date in series if (end_date - date).days >= 7]:
            expected += [
                (asn, date, series[date], series[max(training_dates)])
                for date in series.keys() - training_dates
            ]

    rows = collect_rows(
        forecast.prefix_count_forecast(spark, large_data_dir, str(tmp_path))
    )

    def compute_rmsle(column_index):
        return math.sqrt(
            np.mean(
                [math.log((1 + row[column_index]) / (1 + row[2])) ** 2 for row in rows]
            )
        )

    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert min(row[4] for row in rows) >= 0 and compute_rmsle(4) <= compute_rmsle(3)
    metrics = read_evaluation(spark, tmp_path / "prefix_forecast")
    assert (metrics.error, metrics.last_known_error) == pytest.approx(
        (compute_rmsle(4), compute_rmsle(3))
    )


def test_forecast_has_no_leakage_from_held_out_week(spark, tmp_path):
    def run_forecast(held_out_value):
        counts = [str(100 + 3 * n if n <= 23 else held_out_value) for n in range(1, 31)]
        rows = [
            ("AS1", "routing", day(n), count, None, None, "key")
            for n, count in enumerate(counts, 1)
        ]
        result = forecast.prefix_count_forecast(
            spark, write_tables(tmp_path / str(held_out_value), prefix_counts=rows)
        )
        return [row.forecast for row in result.orderBy("snapshot_date").collect()]

    predictions = run_forecast(0)
    assert predictions == pytest.approx(run_forecast(5000))
    assert predictions == sorted(predictions) and predictions[0] > 169


def test_forecast_features_cover_every_week_of_history(spark):
    readings = spark.range(-69, 8).selectExpr(
        "'AS1' AS asn", "id AS snapshot_date", "id AS day", "100 + id AS reading"
    )
    features = forecast.build_forecast_features(readings).select(
        "snapshot_date", "origin", "last_known"
    )
    assert_rows(
        features,
        [
            (origin + horizon, origin, 100 + origin)
            for origin in range(-63, 1, 7)
            for horizon in range(1, 8)
        ],
    )


def test_link_prediction_outperforms_degree_baseline_and_excludes_existing_links(
    spark, large_data_dir, tmp_path
):
    rows = new_links.peer_link_prediction(
        spark, large_data_dir, str(tmp_path)
    ).collect()
    peers = read_rows(large_data_dir, "peers")
    training_graph = defaultdict(set)
    full_graph = defaultdict(set)
    end_date = max(row["snapshot_date"] for row in peers)
    for row in peers:
        for src, dst in permutations({row["asn"], row["peer"] or row["asn"]}, 2):
            full_graph[src].add(dst)
            if (end_date - row["snapshot_date"]).days >= new_links.TEST:
                training_graph[src].add(dst)
    ranked_by_degree = sorted(
        training_graph, key=lambda asn: (-len(training_graph[asn]), asn)
    )
    baseline_hits = [
        dst
        in [
            asn
            for asn in ranked_by_degree
            if asn != src and asn not in training_graph[src]
        ][:10]
        for src in (row["asn"] for row in read_rows(large_data_dir, "networks"))
        for dst in full_graph[src] - training_graph[src]
    ]

    assert all(
        row.asn != row.candidate and row.candidate not in full_graph[row.asn]
        for row in rows
    )
    assert set(Counter(row.asn for row in rows).values()) == {10}
    metrics = read_evaluation(spark, tmp_path / "link_prediction")
    assert metrics.degree_only_recall == pytest.approx(np.mean(baseline_hits))
    assert metrics.recall > np.mean(baseline_hits) > 0.15


def test_link_prediction_matches_brute_force_scoring(spark, data_dir, tmp_path):
    country_by_asn = {
        row["asn"]: row["country_code"] for row in read_rows(data_dir, "networks")
    }
    links = {
        frozenset((row["asn"], row["peer"]))
        for row in read_rows(data_dir, "peers")
        if row["peer"]
    }
    groups = defaultdict(
        set,
        {
            asn: {("countries", code)} if code else set()
            for asn, code in country_by_asn.items()
        },
    )
    for src, dst in chain.from_iterable(permutations(link, 2) for link in links):
        groups[src].add(("neighbours", dst))
    degree = {
        asn: sum(kind == "neighbours" for kind, _ in memberships)
        for asn, memberships in groups.items()
    }
    group_sources = [
        ("exchanges", "public_peering", "exchange_name"),
        ("facilities", "private_peering", "url"),
    ]
    for kind, table, column in group_sources:
        for row in read_rows(data_dir, table):
            if row["asn"] in degree and row[column] is not None:
                groups[row["asn"]].add((kind, row[column]))

    result = new_links.peer_link_prediction(
        spark, data_dir, str(tmp_path), places=3, crowded_above=8
    )
    model = LogisticRegressionModel.load(str(tmp_path / "link_prediction/model"))
    weights, intercept, expected = model.coefficients.toArray(), model.intercept, []

    def score_pair(a, b):
        counts = [
            sum(kind == shared_kind for shared_kind, _ in groups[a] & groups[b])
            for kind in new_links.GROUP_KINDS
        ]
        scale = new_links.ALLOCATION_SCALE
        resource_allocation = sum(
            scale // degree[name]
            for kind, name in groups[a] & groups[b]
            if kind == "neighbours"
        )
        features = np.log1p(
            [*counts, 10 * resource_allocation / scale, degree[b], degree[a]]
        )
        return b, 1 / (1 + math.exp(-intercept - weights @ features)), *counts

    for a in country_by_asn:
        scored_pairs = [
            score_pair(a, b)
            for b in groups
            if b != a and frozenset((a, b)) not in links
        ]
        scored_pairs.sort(key=lambda pair: (-pair[1], -degree[pair[0]], pair[0]))
        expected += [(a, rank, *pair) for rank, pair in enumerate(scored_pairs[:10], 1)]
    assert_rows(result, [row for row in expected if row[1] <= 3])
    assert_rows(new_links.peer_link_prediction(spark, data_dir), expected)


def test_link_prediction_does_not_materialize_all_candidate_pairs(
    spark, tmp_path, monkeypatch
):
    """Staged tables stay bounded although small facilities yield 100,000 pairs and large exchanges nearly all 1M."""
    networks = range(1000)
    original_stage = Scratch.stage
    staged_counts = []
    ports = [
        (f"AS{n}", day(1), f"IX{bit}")
        for n in networks
        for bit in range(10)
        if n >> bit & 1
    ]
    data_dir = write_tables(
        tmp_path,
        networks=[(f"AS{n}", None, None, None) for n in networks],
        peers=[("AS0", 4, day(1), None, None, "AS1", "key")],
        public_peering=[
            (row_id, *row, None, None, None, None, "key")
            for row_id, row in enumerate(ports)
        ],
        private_peering=[
            (n, f"AS{n}", day(1), None, None, None, f"/fac/{n % 10}", "key")
            for n in networks
        ],
    )

    def stage_spy(scratch, df):
        staged_df = original_stage(scratch, df)
        staged_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(Scratch, "stage", stage_spy)
    assert new_links.peer_link_prediction(spark, data_dir, places=1).count() == len(
        networks
    )
    assert max(staged_counts) < 80_000


def test_selectors_are_proposed_for_renamed_blocks_and_swapped_columns(spark, tmp_path):
    original_html = build_registry_page(ports=build_port_row(speed="10G"))
    renamed_html = original_html.replace("list-exchanges", "ports").replace(
        "value speed", "rate"
    )
    data_dir = write_tables(
        tmp_path,
        registry_pages=[landed(1, original_html), landed(2, renamed_html)],
        routing_pages=[
            landed(
                1, build_table_block("prefixes", "<tr><td>Net<td><a>192.0.2.0/24</a>")
            ),
            landed(2, None),
        ],
        public_peering=[
            (
                1,
                "AS1",
                day(1),
                None,
                None,
                None,
                " 10G ",
                "https://registry.example/ix/1",
                "key",
            )
        ],
        prefixes=[("AS1", 4, day(1), "192.0.2.0/24", "Net", "key")],
    )
    assert_rows(
        selectors.selector_relearning(spark, data_dir).select(
            "field", "block", "selector", "status"
        ),
        [
            ("public_peering.speed", "div#list-exchanges", "div.value.speed", "in_use"),
            ("public_peering.url", "div#list-exchanges", "a::attr(href)", "in_use"),
            ("public_peering.speed", "div#ports", "div.rate", "proposed"),
            ("public_peering.url", "div#ports", "a::attr(href)", "proposed"),
            ("prefixes.description", "div#prefixes", "td:nth-child(1)", "proposed"),
            ("prefixes.prefix", "div#prefixes", "td:nth-child(2) a", "proposed"),
        ],
    )


def test_selectors_are_found_anywhere_on_the_page(spark, tmp_path):
    layouts = [
        f'<section class="ports">{build_port_row(speed="10G")}</section>',
        build_port_row(speed="10G"),
        '<div id="ports"><table><tbody><tr><th>Ports</tbody><tbody><tr><td>IX<td>10G</table></div>',
    ]
    pages = [
        landed(page_id, f"<body>{layout}</body>")
        for page_id, layout in enumerate(layouts)
    ]
    stored = [(1, "AS1", day(1), None, None, None, "10G", None, "key")]
    proposals = selectors.selector_relearning(
        spark, write_tables(tmp_path, registry_pages=pages, public_peering=stored)
    )
    assert_rows(
        proposals.filter("status = 'proposed'").select("block", "selector"),
        [
            ("section.ports", "div.value.speed"),
            ("body", "div.value.speed"),
            ("div#ports", "td:nth-child(2)"),
        ],
    )
