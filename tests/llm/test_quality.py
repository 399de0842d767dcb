"""The compression classifier on texts that it has not seen. The junk is made up for the tests."""

import random

import numpy as np
import pytest

from netledger.llm.quality import fit_quality_model, filter_by_quality
from tests.llm.support import (
    create_documents_df,
    collect_sorted_doc_ids,
    create_labels_df,
    generate_text,
)
from tests.support.columns import evaluate

SPAM_TOKENS = ["BUY!!", "$$$", "###", "CLICK", ">>"]


def example(rng, is_good, n_words=120):
    return (
        generate_text(rng, n_words)
        if is_good
        else generate_text(rng, n_words, SPAM_TOKENS)
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a quality model on training data with 10% label noise."""
    rng = random.Random(10)
    true_labels = [rng.random() < 0.6 for _ in range(1200)]
    noisy_labels = [int(is_good != (rng.random() < 0.1)) for is_good in true_labels]
    texts = [example(rng, is_good) for is_good in true_labels]
    return fit_quality_model(
        create_documents_df(spark, [*texts, None, "x"]),
        create_labels_df(spark, [*noisy_labels, 1, None]),
    )


def test_scores_are_calibrated_on_unseen_texts(spark, model):
    rng = random.Random(11)
    for is_good, expected_mean in ((True, 0.9), (False, 0.1)):
        scores = np.array(
            evaluate(spark, model.score, [example(rng, is_good) for _ in range(100)])
        )
        assert scores.mean() == pytest.approx(expected_mean, abs=0.06)
        assert np.mean((scores >= 0.7) == is_good) >= 0.97


def test_long_text_score_reflects_entire_document(spark, model):
    rng = random.Random(12)
    texts = [
        example(rng, is_prefix_good, 2000) + example(rng, not is_prefix_good, 200_000)
        for is_prefix_good in (True, False)
    ]
    mostly_bad_score, mostly_good_score = evaluate(spark, model.score, texts)
    assert mostly_bad_score < 0.5 < mostly_good_score


def test_filter_keeps_high_quality_rows_unchanged(spark, model):
    good_text, bad_text = (
        example(random.Random(13), is_good) for is_good in (True, False)
    )
    documents = create_documents_df(
        spark,
        [
            (1, good_text),
            (1, good_text),
            (None, good_text),
            (2, bad_text),
            (3, None),
            (4, ""),
        ],
    )
    filtered = filter_by_quality(documents, model)
    assert filtered.columns == documents.columns and collect_sorted_doc_ids(
        filtered
    ) == [1, 1, None]


@pytest.mark.parametrize(
    ("labels", "share"), [([], 1 / 2), ([1, 1, 1], 4 / 5), ([0], 1 / 3)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, share):
    model = fit_quality_model(
        create_documents_df(spark, list("abc")[: len(labels)]),
        create_labels_df(spark, labels),
    )
    assert evaluate(spark, model.score, ["any text", "", None]) == pytest.approx(
        [share, 0, 0]
    )
