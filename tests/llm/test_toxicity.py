"""Tests for deobfuscation and toxicity scoring, using insults injected into synthetic text."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from netledger.llm import deobfuscation
from netledger.llm.toxicity import drop_toxic, fit_toxicity_model
from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    collect_sorted_doc_ids,
    create_labels_df,
    generate_text,
)
from tests.support.columns import assert_evaluates_to, evaluate

INSULTS = ["idiot", "loser", "stupid", "worthless", "fool"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "10$3r": "loser",
    "S T U P I D": "stupid",
    "s.t.u.p.1.d": "stupid",
    "idiooooot": "idiot",
    "fooooool": "fool",
    "w0rthle$$": "worthless",
    "st*pid": "stupid",
    "lo\N{ZERO WIDTH SPACE}ser": "loser",
    "l\N{CYRILLIC SMALL LETTER O}ser": "loser",
    "\N{FULLWIDTH LATIN SMALL LETTER F}ool": "fool",
    "s t u p i d f o o l": "stupid fool",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    labels = [int(doc_id % 5 == 0) for doc_id in range(500)]
    texts = [
        f"{generate_text(rng, 20)} {rng.choice(INSULTS) * label} {generate_text(rng, 20)}"
        for label in labels
    ]
    unlabelled = [" ".join(OBFUSCATED_INSULTS)] * 5
    return fit_toxicity_model(
        create_documents_df(spark, [*texts, None, "", *unlabelled]),
        create_labels_df(spark, [*labels, 1, None]),
    )


def test_deobfuscates_insults_and_preserves_plain_text(spark, model):
    unchanged_cases = {
        text: text
        for text in ("bade figo, kale!", "in 2024 for $15", "idiot-loser", "é ñ")
    }
    assert_evaluates_to(
        spark, model.restore, OBFUSCATED_INSULTS | unchanged_cases | {None: "", "": ""}
    )


def test_decoding_finds_minimum_cost_path(model):
    costs = model.character_costs.value

    def compute_path_cost(path):
        total = sum(channel_cost for *_, channel_cost in path)
        context = 0
        for symbol in [*(symbol for _, symbol, _ in path if symbol is not None), 0]:
            total += costs[context * 32 + symbol]
            context = (context * 32 + symbol) % 32**3 if symbol else 0
        return total

    rng = random.Random(8)
    for segment in ("".join(rng.choices("1030$ .ldoot", k=7)) for _ in range(40)):
        best_path = min(
            product(*deobfuscation.build_lattice(segment)), key=compute_path_cost
        )
        assert deobfuscation.decode(segment, memoryview(costs)) == "".join(
            text for text, *_ in best_path
        )


def test_single_obfuscated_insult_flags_text_of_any_length(spark, model):
    rng = random.Random(9)
    long_text = generate_text(rng, 200_000)
    toxic_texts = [
        *(
            f"{generate_text(rng, 30)} {insult}, {generate_text(rng, 5)}"
            for insult in OBFUSCATED_INSULTS
        ),
        f"{long_text} 1d10t",
    ]
    benign_texts = [
        *(generate_text(rng, 40) for _ in range(50)),
        long_text,
        "a1" * 20_000,
        "b " * 20_000,
        "c" * 50_000,
        "",
        None,
    ]
    assert min(evaluate(spark, model.score, toxic_texts)) >= 0.5
    assert all(0 <= score < 0.5 for score in evaluate(spark, model.score, benign_texts))


def test_drops_only_toxic_rows(spark, model):
    documents = create_documents_df(
        spark, [(1, "l0ser"), (2, "bade"), (2, "bade"), (None, "bade"), (3, None)]
    )
    filtered = drop_toxic(documents, model)
    assert filtered.columns == documents.columns and collect_sorted_doc_ids(
        filtered
    ) == [2, 2, 3, None]


@pytest.mark.parametrize(
    ("texts", "labels", "toxic"),
    [([], [], 0), (["a"], [], 0), (["a"], [0], 0), (["a", "b"], [1, 1], 1)],
)
def test_handles_insufficient_training_data(spark, texts, labels, toxic):
    documents = create_documents_df(spark, texts)
    scores = collect_by_doc_id(
        documents,
        fit_toxicity_model(documents, create_labels_df(spark, labels)).score(
            F.col("text")
        ),
    )
    assert [round(score) for score in scores.values()] == [toxic] * len(texts)
