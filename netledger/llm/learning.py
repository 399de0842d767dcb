"""Shared classifier utilities: bounded sampling of labelled rows and low-dimensional logistic regression."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_NEWTON_STEPS = 100


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the distinct ``text`` and ``label`` pairs of at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``label``. Null labels and empty texts are dropped, and a document with
    multiple labels gets the maximum. Sampling is hash-based, so it is deterministic across runs.
    """
    deduped_labels = (
        labels.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    matched_labels = deduped_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = documents.select("doc_id", "text").filter("text <> ''")
    return (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
        .distinct()
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit logistic regression to targets in [0, 1], L2-regularized towards ``prior``, with ``counts`` as sample weights."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return counts @ (
            np.logaddexp(0, log_odds) - targets * log_odds
        ) + l2_penalty / 2 * np.sum((weights - prior) ** 2)

    weights = prior
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + l2_penalty * (
            weights - prior
        )
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + l2_penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights
