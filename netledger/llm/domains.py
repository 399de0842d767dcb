"""Estimate per-domain probabilities for texts with a classifier trained on labelled documents.

The classifier is naive Bayes over hashed tokens. Log likelihoods are averaged per token and scaled by
an inverse temperature (``sharpness``) calibrated on a validation set. Mixed-domain texts therefore get
soft assignments, and posteriors fall back to the prior when the tokens do not predict the labels.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netledger.llm.batches import to_list_array, map_batches, map_texts
from netledger.llm.learning import sample_labelled_documents
from netledger.llm.words import NOT_SPACE, TokenizedBatch
from netledger.storage import Scratch

MAX_DOMAINS = 100
UNLABELLED = "all"
# Posteriors are quantized at this scale so that many documents share the same posterior vector.
POSTERIOR_SCALE = 1000

_BUCKET_BITS = 17
_SMOOTHING_WORDS = 10_000
# Shrinkage for short texts: at this word count, the mean log likelihood is halved.
_SHORT_TEXT_WORDS = 10
_SHARPNESS_GRID = np.append(0, np.geomspace(0.1, 30, 40))


def _hash_buckets(tokens: TokenizedBatch) -> np.ndarray:
    return (tokens.hashes() >> 64 - _BUCKET_BITS).view(np.int64)


def _mean_log_likelihoods(
    tokens: TokenizedBatch, log_likelihoods: np.ndarray
) -> np.ndarray:
    """Return the mean per-token log likelihood of each text under each domain."""
    buckets = _hash_buckets(tokens)
    has_tokens = tokens.counts > 0
    sums = np.zeros((len(tokens.counts), len(log_likelihoods)))
    for domain, weights in enumerate(log_likelihoods):
        sums[has_tokens, domain] = np.add.reduceat(
            weights[buckets], tokens.firsts[has_tokens], dtype=float
        )
    return sums / (tokens.counts[:, None] + _SHORT_TEXT_WORDS)


def _log_posteriors(
    mean_log_likelihoods: np.ndarray, log_priors: np.ndarray, sharpness: float
) -> np.ndarray:
    logits = log_priors + sharpness * mean_log_likelihoods
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


class DomainModel(NamedTuple):
    domains: list[str]
    log_priors: np.ndarray
    log_likelihoods: Broadcast
    sharpness: float

    def membership(self, text: Column) -> Column:
        """Return a struct of ``n_tokens`` (whitespace-delimited) and ``posteriors``, ordered as in ``domains``.

        A null or empty text has zero tokens, and its posteriors equal the prior.
        """

        def classify(texts: pa.Array) -> pa.Array:
            tokens = TokenizedBatch(texts, NOT_SPACE)
            scores = _mean_log_likelihoods(tokens, self.log_likelihoods.value)
            quantized = np.rint(
                np.exp(_log_posteriors(scores, self.log_priors, self.sharpness))
                * POSTERIOR_SCALE
            )
            posteriors = to_list_array(
                (quantized / quantized.sum(axis=1, keepdims=True)).ravel(),
                np.full(*quantized.shape),
            )
            return pa.record_batch(
                {"n_tokens": tokens.counts, "posteriors": posteriors}
            ).to_struct_array()

        return map_texts(text, classify, "n_tokens long, posteriors array<double>")


def _fit_log_likelihoods(examples: DataFrame, domains: list[str]) -> np.ndarray:
    """Estimate the smoothed log ratio of each hash bucket's per-domain frequency to its overall frequency."""

    def count_buckets(batch: pa.RecordBatch) -> dict:
        tokens = TokenizedBatch(batch["text"], NOT_SPACE)
        labels = (
            pc.index_in(batch["label"], pa.array(domains)).to_numpy().astype(np.int64)
        )
        cells, counts = np.unique(
            np.repeat(labels << _BUCKET_BITS, tokens.counts) + _hash_buckets(tokens),
            return_counts=True,
        )
        return {"cell": cells, "n": counts}

    totals = (
        map_batches(examples, count_buckets, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(domains), 1 << _BUCKET_BITS))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    overall_probs = (counts.sum(axis=0) + 0.01) / (
        counts.sum() + 0.01 * counts.shape[1]
    )
    domain_probs = (counts + _SMOOTHING_WORDS * overall_probs) / (
        counts.sum(axis=1, keepdims=True) + _SMOOTHING_WORDS
    )
    return (np.log(domain_probs / overall_probs) * counts.any(axis=0)).astype(
        np.float32
    )


def fit_domain_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> DomainModel:
    """Train on the full text of at most ``max_examples`` documents, using ``labels.label`` as the domain.

    About 20% are held out to calibrate the sharpness. With no examples, the model has a single domain, ``all``.
    """
    spark = documents.sparkSession
    with Scratch(spark) as scratch:
        string_labels = labels.select("doc_id", F.col("label").cast("string"))
        examples = scratch.stage(
            sample_labelled_documents(documents, string_labels, max_examples)
        )
        label_counts = dict(sorted(examples.groupBy("label").count().collect())) or {
            UNLABELLED: 1
        }
        if len(label_counts) > MAX_DOMAINS:
            raise ValueError(
                f"The labels name {len(label_counts)} domains; at most {MAX_DOMAINS} are supported."
            )
        domains = list(label_counts)
        log_priors = np.log(list(label_counts.values()))
        is_validation = F.pmod(F.xxhash64("text"), 5) == 0
        log_likelihoods = spark.sparkContext.broadcast(
            _fit_log_likelihoods(examples.filter(~is_validation), domains)
        )

        def evaluate_grid(batch: pa.RecordBatch) -> dict:
            scores = _mean_log_likelihoods(
                TokenizedBatch(batch["text"], NOT_SPACE), log_likelihoods.value
            )
            label_idx = (
                np.arange(len(batch)),
                pc.index_in(batch["label"], pa.array(domains)).to_numpy(),
            )
            grid_scores = [
                _log_posteriors(scores, log_priors, sharpness)[label_idx].sum()
                for sharpness in _SHARPNESS_GRID
            ]
            return {"sharpness": _SHARPNESS_GRID, "fit": grid_scores}

        batch_scores = map_batches(
            examples.filter(is_validation),
            evaluate_grid,
            "sharpness double, fit double",
        )
        grid_scores = dict(batch_scores.groupBy("sharpness").sum("fit").collect()) or {
            1.0: 0.0
        }
    # Pick the smallest sharpness within one nat of the best score, since separable data would push it to the grid maximum.
    sharpness = min(
        sharpness
        for sharpness, score in grid_scores.items()
        if score >= max(grid_scores.values()) - 1
    )
    return DomainModel(domains, log_priors, log_likelihoods, sharpness)
