"""Test graph-based similarity search against brute-force pairwise comparison."""

import numpy as np
import pytest

from netledger.llm import vector_graph
from netledger.llm.embedding_duplicates import (
    GraphSearchConfig,
    embedding_duplicate_classes,
)
from netledger.llm.vector_shards import build_overlapping_shards
from netledger.storage import Scratch
from tests.llm.support import find_connected_components
from tests.support.tables import assert_rows, collect_rows


def create_embeddings_df(spark, rows):
    df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    ).coalesce(3)
    return df.selectExpr("*", "0 AS space", "0 AS node", "0 AS digest", "0 AS n_links")


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def vectors():
    """Generate isolated vectors, near-threshold pairs, a dense cluster, and an arc where only close neighbours match."""
    rng = np.random.default_rng(20)
    base_vectors = rng.normal(size=(700, 24))
    angles = np.linspace(0, 3, 30)[:, None]
    noisy_copies = base_vectors[:300] + rng.normal(size=(300, 24)) * rng.uniform(
        0.05, 0.25, (300, 1)
    )
    cluster = base_vectors[-1] + 0.12 * rng.normal(size=(400, 24))
    arc = np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1]
    return rng.permutation(
        np.vstack(
            [
                base_vectors,
                noisy_copies,
                cluster,
                arc,
                base_vectors[:20],
                base_vectors[:10] * 3,
            ]
        )
    )


def test_pruning_keeps_one_neighbour_in_each_direction():
    positions = np.array([0.0, 1, 2, 3, -5])
    graph = vector_graph.robust_prune(
        np.abs(positions[:, None] - positions), np.tile(np.arange(5), (5, 1)), 3, 1.2
    )
    assert graph[0].tolist() == [1, 4, 0]


def test_greedy_and_range_search_meet_recall_thresholds(vectors):
    points = l2_normalize(vectors)
    queries = np.arange(len(vectors))
    graph = vector_graph.build_graph(points, 24, 1.2, 0)
    in_range = points @ points.T >= 0.98
    assert (
        in_range[
            queries, vector_graph.greedy_search(points, graph, queries, 16)[:, 0]
        ].mean()
        >= 0.9
    )
    retrieved = vector_graph.range_search(points, graph, queries, 16, 0.98)
    assert (
        not (retrieved & ~in_range).any() and retrieved.sum() >= 0.99 * in_range.sum()
    )


@pytest.mark.parametrize(("shard_size", "least_recall"), [(2048, 1.0), (150, 0.95)])
def test_links_and_classes_are_consistent_with_brute_force(
    spark, vectors, shard_size, least_recall
):
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    adjacency = (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    components = np.array(
        list(
            find_connected_components(
                range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
            ).values()
        )
    )
    embeddings_df = create_embeddings_df(
        spark, list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    )

    result_df = embedding_duplicate_classes(
        embeddings_df,
        GraphSearchConfig(shard_size=shard_size, block_size=100, audit_every=5),
    )

    ids, n_links, class_ids, is_representative, recall = map(
        np.array, zip(*sorted(collect_rows(result_df)))
    )
    assert (
        ids.tolist() == list(range(len(vectors)))
        and (is_representative == (ids == class_ids)).all()
    )
    assert (
        n_links == (adjacency & (class_ids[:, None] == class_ids)).sum(axis=1)
    ).all()
    assert (components[class_ids] == components).all()
    assert (
        np.mean((n_links == adjacency.sum(axis=1))[adjacency.any(axis=1)])
        >= least_recall
        <= recall.min()
    )


def test_shard_size_is_bounded_for_collinear_vectors(spark):
    embeddings_df = spark.range(1, 601).selectExpr(
        "'all' AS shard", "id AS node", "array(id * 1D, id * 2D) AS embedding"
    )
    with Scratch(spark) as scratch:
        shards_df = build_overlapping_shards(embeddings_df, 100, 0, scratch)
        assert shards_df.groupBy("shard").count().filter("count > 100").isEmpty()
        assert shards_df.select("node").distinct().count() == 600


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    unmatched_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, 10)
    ]
    unmatched_rows += [
        (1, [1.0, 0.0], None),
        (2, [1.0, 0.0], None),
        (3, [1.0, 0.0], 2),
        (4, [1.0, 0.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    duplicate_rows = [
        (7, [1.0, 0.0], 1),
        (7, [1.0, 0.0], 1),
        (8, [1.0, -0.0], 1),
        (-9, [1e300, 1e298], 1),
    ]
    result_df = embedding_duplicate_classes(
        create_embeddings_df(spark, unmatched_rows + duplicate_rows)
    ).drop("audit_recall")
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in unmatched_rows] + [
        (vec_id, 2, -9, vec_id == -9) for vec_id, *_ in duplicate_rows
    ]
    assert_rows(result_df, expected)


def test_raises_when_recall_stays_below_minimum(spark):
    embeddings_df = create_embeddings_df(
        spark, [(0, [1.0, 0.0], 1), (1, [1.0, 0.01], 1)]
    )
    with pytest.raises(RuntimeError, match="after 2 attempts"):
        embedding_duplicate_classes(
            embeddings_df, GraphSearchConfig(min_recall=1.1, attempts=2)
        )


def test_empty_input_returns_no_rows(spark):
    assert_rows(embedding_duplicate_classes(create_embeddings_df(spark, [])), [])
