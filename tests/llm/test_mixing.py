"""Tests that domain mixtures meet their token targets, or come as close as a grid search."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from netledger.llm.domains import fit_domain_model
from netledger.llm.mixing import MixtureConfig, document_rates, fit_rates, mix_documents
from tests.llm.support import (
    SYLLABLES,
    create_documents_df,
    create_labels_df,
    generate_text,
)
from tests.support.columns import evaluate
from tests.support.tables import assert_rows

VOCABULARIES = {"code": SYLLABLES[:5], "news": SYLLABLES[5:10], "web": SYLLABLES[10:]}
MEMBERSHIP_SCHEMA = "n_tokens long, posteriors array<double>"


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(14)
    domains = rng.choices(list(VOCABULARIES), [1, 2, 7], k=1500)
    return domains, [
        generate_text(rng, rng.randint(20, 80), VOCABULARIES[domain])
        for domain in domains
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    domains, texts = corpus
    return fit_domain_model(
        create_documents_df(spark, texts),
        create_labels_df(spark, [*domains[:500], None], "string"),
    )


def test_mixed_domain_text_gets_soft_membership(spark, model):
    rng = random.Random(15)
    mixed_texts = [
        f"{generate_text(rng, n, SYLLABLES[:5])} {generate_text(rng, 200 - n, SYLLABLES[5:10])}"
        for n in range(0, 201, 10)
    ]
    code_posteriors = [
        membership.posteriors[0]
        for membership in evaluate(spark, model.membership, mixed_texts)
    ]
    assert (
        code_posteriors[0] < 0.01
        and code_posteriors[-1] > 0.99
        and any(0.3 < posterior < 0.7 for posterior in code_posteriors)
    )


def test_sampled_token_counts_match_domain_weights(spark, corpus, model):
    (domains, texts), config = corpus, MixtureConfig(
        {"code": 1, "news": 2, "web": 1}, budget=0.8
    )
    documents = create_documents_df(spark, texts)
    rates = document_rates(documents, model, config).collect()
    total_tokens = sum(len(text.split()) for text in texts)
    expected, sampled = Counter(), Counter()
    for row in rates:
        expected.update(
            {
                domain: row.rate * row.n_tokens * posterior
                for domain, posterior in row.posteriors
            }
        )
        sampled[domains[row.doc_id]] += row.n_copies * len(texts[row.doc_id].split())

    targets = {
        "code": 0.2 * total_tokens,
        "news": 0.4 * total_tokens,
        "web": 0.2 * total_tokens,
    }
    assert expected == pytest.approx(targets, rel=1e-3) and sampled == pytest.approx(
        targets, rel=0.12
    )
    assert {row.domain: row.expected_tokens for row in rates} == pytest.approx(
        expected, abs=1
    )
    copies = [
        (row.doc_id, texts[row.doc_id], "extra", n + 1)
        for row in rates
        for n in range(row.n_copies)
    ]
    assert_rows(
        mix_documents(documents, model, config).select(
            "doc_id", "text", "pos", "epoch"
        ),
        copies,
    )


@pytest.mark.parametrize("weights", [{"a": 1, "b": 1}, {"a": 1}, {"a": 9, "b": 1}])
def test_soft_membership_rates_match_grid_search_loss(spark, weights):
    rows = [(100, [0.9, 0.1]), (300, [0.5, 0.5]), (600, [0.2, 0.8])]
    memberships = spark.createDataFrame(rows, MEMBERSHIP_SCHEMA)
    tokens = np.array([np.multiply(*row) for row in rows])
    plan = fit_rates(
        memberships, ["a", "b"], MixtureConfig(weights, max_rate=3, tolerance=1e-3)
    )
    rates = np.array(memberships.select(plan.rate(F.struct("*"))).collect()).ravel()

    def loss(rates):
        return (
            (rates @ tokens - list(plan.target_tokens.values())) ** 2
            / tokens.sum(axis=0)
        ).sum(axis=-1)

    assert rates.min() >= 0 and rates.max() <= 3
    assert (
        loss(rates)
        <= loss(np.array(list(product(np.linspace(0, 3, 61), repeat=3)))).min() + 0.05
    )


def test_assigns_rate_to_every_edge_case_row(spark, model):
    rows = [
        (1, None),
        (2, " "),
        (None, "ba"),
        (3, "ba"),
        (3, "ba"),
        (4, "ba " * 400_000),
    ]
    rates = document_rates(
        create_documents_df(spark, rows), model, MixtureConfig(flattening=1)
    )
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (None, 1, 1),
        (3, 1, 1),
        (3, 1, 1),
        (4, 400_000, 1),
    ]
    assert_rows(rates.select("doc_id", "n_tokens", "n_copies"), expected)
    assert_rows(mix_documents(create_documents_df(spark, []), model), [])


def test_samples_every_document_once_without_labels(spark):
    documents = create_documents_df(spark, ["a", "b c"])
    rates = document_rates(
        documents, fit_domain_model(documents, create_labels_df(spark, [], "string"))
    )
    assert_rows(rates.select("domain", "rate"), [("all", 1.0)] * 2)


def test_rejects_weights_for_unknown_domain(spark):
    with pytest.raises(ValueError, match="domains"):
        fit_rates(
            spark.createDataFrame([(1, [1.0])], MEMBERSHIP_SCHEMA),
            ["a"],
            MixtureConfig({"a": 1, "typo": 1}),
        )
