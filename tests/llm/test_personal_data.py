"""Personal data by weak supervision. All people, addresses and numbers here are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from netledger.llm import personal_data
from tests.llm.support import collect_by_doc_id, create_documents_df
from tests.support.columns import get_executed_plan
from tests.support.tables import assert_rows

CASES = {
    "Dear Zorba Quill, thanks": [("name", "Zorba Quill")],
    "a talk by Maria Quill today": [("name", "Maria Quill")],
    "please call (212) 555-0147 soon": [("local_phone", "(212) 555-0147")],
    "call +1 (212) 555-0147": [("phone", "+1 (212) 555-0147")],
    "write to quill [at] example [dot] org": [
        ("spelled_email", "quill [at] example [dot] org")
    ],
    "ssn 123-45-6789": [("national_id", "123-45-6789")],
    "pay to GB82 WEST 1234 5698 7654 32 now": [
        ("bank_account", "GB82 WEST 1234 5698 7654 32")
    ],
    "born on 1984-03-09": [("birth_date", "1984-03-09")],
    "lives at 12 Quill Street now": [("address", "12 Quill Street")],
    "version 1.2.3.4": [("ip", "1.2.3.4")],
    "Blue Mountain, Anna Anna and Maria Quill Foundation": [],
    "order 212-555-0147 shipped 2020-03-09, part 000-45-6789": [],
    "serial 1234567890123456 and GB00 WEST 1234 5698 7654 32": [],
}


def test_voting_detects_ambiguous_pii_and_ignores_lookalikes(spark):
    spans = collect_by_doc_id(
        personal_data.find_personal_data(create_documents_df(spark, list(CASES) * 30)),
        "spans",
    )
    actual = {
        text: [(span.kind, text[span.start : span.end]) for span in spans[doc_id]]
        for doc_id, text in enumerate(CASES)
    }
    assert actual == CASES


def test_estimates_accuracies_from_vote_agreement_alone():
    rng = np.random.default_rng(6)
    accuracies = np.array([0.95, 0.7, 0.85, 0.75])
    true_labels = rng.choice([-1, 1], size=(50_000, 1))
    votes = np.where(
        rng.random((50_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 4)) < 0.7)
    estimates = personal_data.estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True), np.full(4, 0.8)
    )
    assert estimates == pytest.approx(accuracies, abs=0.015)


def test_handles_null_empty_duplicate_and_very_long_rows(spark):
    padding = " ".join(
        filler * 100_000 for filler in ("a", "7", "1.", "1-", "Ab ", "x@", "é")
    )
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b.c"),
        (3, "a@b.c"),
        (3, "a@b.c"),
        (4, "a@b.c " * 20_000),
        (5, padding + " a@b.c"),
    ]
    result = personal_data.find_personal_data(create_documents_df(spark, rows))
    end_offsets = F.filter("spans", lambda span: span.kind == "email").end
    expected = [
        (1, 0, None),
        (2, 0, None),
        (None, 1, 5),
        (3, 1, 5),
        (3, 1, 5),
        (4, 20_000, 119_999),
    ]
    assert_rows(
        result.select("doc_id", F.size(end_offsets), F.array_max(end_offsets)),
        [*expected, (5, 1, len(padding) + 6)],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(personal_data.find_personal_data(create_documents_df(spark, [])), [])


def test_masking_uses_no_python_udfs_or_shuffles(spark):
    result = personal_data.mask_personal_data(
        create_documents_df(spark, ["é a@b.org, 10.0.0.1!", "plain", None])
    )
    assert_rows(
        result.select("text", "n_chars"),
        [("é [EMAIL], [IP]!", 16), ("plain", 5), (None, None)],
    )
    assert not any(
        node in get_executed_plan(result) for node in ("Python", "Arrow", "Exchange")
    )
