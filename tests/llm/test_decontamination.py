"""Test benchmark overlap detection against a brute-force sliding-window reference."""

import random
import re
from fractions import Fraction

import pytest

from netledger.llm.decontamination import (
    OverlapConfig,
    compute_benchmark_overlap,
    drop_contaminated,
)
from tests.llm.support import create_documents_df, collect_sorted_doc_ids, generate_text
from tests.support.tables import assert_rows


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "1 AS window", "2 AS words"
    )


def find_contamination_brute_force(documents, items, containment):
    def tokenize(text):
        return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())

    def get_ngrams(sequence, length):
        return [
            sequence[start : start + length]
            for start in range(max(len(sequence) - length + 1, bool(sequence)))
        ]

    windows = [
        (item_id, window)
        for item_id, text in items
        for window in get_ngrams(tokenize(text), 10)
    ]
    for doc_id, text in documents:
        tokens, matched_positions, matched_item_ids = tokenize(text), set(), set()
        for item_id, window in windows:
            shingles = get_ngrams(window, 5)
            for start in range(len(tokens) - len(window) + 1):
                n_matches = sum(
                    tokens[start + offset : start + offset + len(shingle)] == shingle
                    for offset, shingle in enumerate(shingles)
                )
                if n_matches and n_matches >= containment * len(shingles):
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
        yield doc_id, len(tokens), sorted(matched_positions), sorted(
            matched_item_ids - {None}
        )


@pytest.mark.parametrize(
    "overlap",
    [OverlapConfig(), OverlapConfig(containment=Fraction(2, 3), max_filter_bytes=8)],
)
def test_overlap_matches_brute_force(spark, overlap):
    rng = random.Random(4)
    binary_texts = [
        " ".join(rng.choices("ab", k=length)) for length in (7, 10, 14, 60, 60, 9, 10)
    ]
    question = generate_text(rng, 25)
    shared_passage = generate_text(rng, 10)
    items = [
        *enumerate(binary_texts[:3]),
        (10, question),
        (10, question),
        (9, f"x {shared_passage}"),
        (11, f"{shared_passage} y"),
    ]
    items += [
        (12, "Éa, b_C"),
        (13, "solo"),
        (14, None),
        (15, "?!"),
        (None, "no id"),
        (16, "v w x y z"),
    ]
    texts = [
        *binary_texts[3:],
        question.upper().replace(" ", ",\n"),
        " ".join(question.split()[3:12]),
        f"q {shared_passage} {shared_passage}",
    ]
    texts += [
        f"{generate_text(rng, 2000)} {question}",
        "Éa b c",
        "éa b c",
        "SOLO solos solo",
        "v w x y",
        "v w x y z",
    ]
    documents = [
        *enumerate([*texts, "no id", None, "", "..."]),
        (0, texts[0]),
        (None, "solo"),
        (None, "clean"),
    ]

    result_df = compute_benchmark_overlap(
        create_documents_df(spark, documents),
        create_benchmark_df(spark, items),
        overlap,
    )

    assert_rows(
        result_df, find_contamination_brute_force(documents, items, overlap.containment)
    )


def test_detects_overlap_at_end_of_long_document(spark):
    item_text = generate_text(random.Random(5), 10)
    result_df = compute_benchmark_overlap(
        create_documents_df(spark, ["filler " * 500_000 + item_text]),
        create_benchmark_df(spark, [(1, item_text)]),
    )
    assert_rows(result_df, [(0, 500_010, list(range(500_000, 500_010)), [1])])


def test_drops_only_contaminated_rows(spark):
    documents_df = create_documents_df(
        spark,
        [(1, "a b c"), (2, "a c"), (2, "a c"), (3, None), (None, "b c"), (None, "c")],
    )
    clean_df = drop_contaminated(documents_df, create_benchmark_df(spark, [(1, "b c")]))
    assert clean_df.columns == documents_df.columns and collect_sorted_doc_ids(
        clean_df
    ) == [2, 2, 3, None]


def test_handles_empty_benchmark_or_documents(spark):
    assert_rows(
        compute_benchmark_overlap(
            create_documents_df(spark, ["a b"]), create_benchmark_df(spark, [])
        ),
        [(0, 2, [], [])],
    )
    assert_rows(
        compute_benchmark_overlap(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
        ),
        [],
    )
