"""Tests for near-duplicate clustering against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pytest

from netledger.llm import superminhash
from netledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from netledger.llm.words import GOLDEN_RATIO_64, Shingles, mix64
from tests.llm.support import (
    find_connected_components,
    create_documents_df,
    collect_sorted_doc_ids,
    generate_text,
)
from tests.support.tables import assert_rows


def cluster_duplicates_brute_force(texts):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in tokenized
    ]
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in enumerate(shingle_sets)
            if shingles
        ],
        2,
    )
    links = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in pairs
        if 4 * len(left & right) >= 3 * len(left | right)
    ]
    components = find_connected_components(range(len(texts)), links)
    return [
        (doc_id, len(shingles), components[doc_id], components[doc_id] == doc_id)
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_signatures_match_reference_without_early_stopping(monkeypatch):
    def compute_reference_signature(elements, size):
        signature = [2**64 - 1] * size
        for element in elements:
            permutation = list(range(size))
            for rank in range(size):
                high, low = divmod(
                    int(
                        mix64(
                            np.array([element]) + (rank + 1) * GOLDEN_RATIO_64 % 2**64
                        )[0]
                    ),
                    2**32,
                )
                swap_index = rank + (high * (size - rank) >> 32)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                signature[permutation[rank]] = min(
                    signature[permutation[rank]], (rank << 32) + low
                )
        return signature

    monkeypatch.setattr(superminhash, "_ELEMENTS_AT_ONCE", 50)
    shingle_sets = Shingles(
        mix64(np.arange(144, dtype=np.uint64)), np.array([1, 0, 3, 120, 20, 0])
    )
    expected = [
        compute_reference_signature(hashes, 16)
        for hashes in np.split(shingle_sets.hashes, shingle_sets.starts()[1:])
    ]
    assert superminhash.compute_signatures(shingle_sets, 16).tolist() == expected


def test_signatures_estimate_similarity_with_less_variance_than_independent_hashes():
    elements = mix64(np.arange(2000 * 60, dtype=np.uint64)).reshape(2000, 60)
    left, right = (
        Shingles(subset.ravel(), np.full(2000, 45))
        for subset in (elements[:, :45], elements[:, 15:])
    )
    estimates = (
        superminhash.compute_signatures(left, 128)
        == superminhash.compute_signatures(right, 128)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 128


@pytest.mark.parametrize("block_documents", [16, 128])
def test_clusters_match_brute_force(spark, block_documents):
    rng = random.Random(2)
    original = generate_text(rng, 150)
    boilerplate = generate_text(rng, 64)
    long_text = generate_text(rng, 30_000)
    edit_chain = [generate_text(rng, 120)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    texts = [
        *(apply_random_edits(rng, original, rng.randint(0, 7)) for _ in range(150)),
        *(
            f"{boilerplate} {generate_text(rng, rng.randint(6, 60))}"
            for _ in range(150)
        ),
        *(generate_text(rng, rng.randint(1, 80)) for _ in range(40)),
        *edit_chain,
        *(long_text, apply_random_edits(rng, long_text, 300), long_text[:50_000]),
        *(
            "a b c d e f g",
            "a b c d e f g h",
            "a b c d e f",
            "x y",
            "X\t\vY ",
            "x\xa0y",
            "É",
            "é",
            "z " * 9,
            "z " * 5,
        ),
        *(None, None, "", " \n"),
    ]
    rng.shuffle(texts)
    clusters = near_duplicate_classes(
        create_documents_df(spark, texts),
        SimilarityConfig(block_documents=block_documents),
    )
    assert_rows(clusters, cluster_duplicates_brute_force(texts))


def test_large_clusters_and_shared_boilerplate_avoid_all_pairs_comparison(spark):
    """An all-pairs comparison would produce 50 million pairs for each half of the input."""
    rng = random.Random(3)
    base_text = generate_text(rng, 60)
    boilerplate = generate_text(rng, 30)
    unique_words_expr = (
        "array_join(transform(sequence(1, 12), word -> concat(id, '-', word)), ' ')"
    )
    text_expr = f"if(id < 10000, concat('{base_text} ', id), concat('{boilerplate} ', {unique_words_expr})) AS text"
    clusters = near_duplicate_classes(
        spark.range(20_000).selectExpr("id AS doc_id", text_expr)
    )
    assert (
        clusters.filter("component_id = if(doc_id < 10000, 0, doc_id)").count()
        == 20_000
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (5, "a b"),
        (-2, "A B"),
        (-2, "A B"),
        (None, "a b"),
        (7, None),
        (8, None),
        (9, "c"),
    ]
    documents = create_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns and collect_sorted_doc_ids(
        deduplicated
    ) == [-2, 7, 8, 9, None]


def test_rows_with_duplicate_or_null_ids_are_deduplicated_by_text(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, "c"),
        (None, "c"),
        (None, "d"),
        (2, None),
        (2, None),
        (3, "e"),
    ]
    assert_rows(
        drop_near_duplicates(create_documents_df(spark, rows)).select("doc_id", "text"),
        set(rows),
    )


def test_empty_input_returns_no_clusters(spark):
    assert_rows(near_duplicate_classes(create_documents_df(spark, [])), [])
