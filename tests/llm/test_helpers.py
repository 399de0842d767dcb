"""Tests for tokenization, span, union-find and tiling helpers against reference implementations."""

import random
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from netledger.llm import grouping, spans
from netledger.llm.batches import map_batches
from netledger.llm.learning import fit_logistic, sample_labelled_documents, sigmoid
from netledger.llm.words import ALPHANUMERIC, NOT_SPACE, TokenizedBatch
from netledger.storage import Scratch
from tests.llm.support import (
    find_connected_components,
    create_documents_df,
    create_labels_df,
)
from tests.support.columns import assert_evaluates_to
from tests.support.tables import assert_rows, collect_rows

TEXT_FRAGMENTS = [
    "a",
    "B",
    "É",
    "é",
    "\0",
    " ",
    "\n",
    "\xa0",
    "-",
    "7",
    "x" * 7,
    "y" * 31,
    "\N{GLOBE WITH MERIDIANS}",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4), st.booleans())
@pytest.mark.parametrize(
    ("word_bytes", "pattern"),
    [(NOT_SPACE, rb"\S+"), (ALPHANUMERIC, rb"[a-z0-9\x80-\xff]+")],
)
def test_shingle_hashes_match_iff_words_match(
    word_bytes, pattern, texts, width, keep_short
):
    tokenized = [re.findall(pattern, (text or "").encode().lower()) for text in texts]
    ngrams = [
        list(zip(*(words[start:] for start in range(width)))) for words in tokenized
    ]
    ngrams = [
        doc_ngrams or [tuple(words)] * (keep_short and bool(words))
        for doc_ngrams, words in zip(ngrams, tokenized)
    ]
    flat_ngrams = [ngram for doc_ngrams in ngrams for ngram in doc_ngrams]

    shingles = TokenizedBatch(pa.array(texts, pa.string()), word_bytes).shingles(
        width, keep_short
    )

    assert shingles.counts.tolist() == [len(doc_ngrams) for doc_ngrams in ngrams]
    assert (
        len(set(flat_ngrams))
        == len(set(shingles.hashes))
        == len(set(zip(flat_ngrams, shingles.hashes)))
    )
    assert shingles.distinct().counts.tolist() == [
        len(set(doc_ngrams)) for doc_ngrams in ngrams
    ]


def test_word_spans_use_code_point_offsets():
    words = TokenizedBatch(
        pa.array(["é", None, "Éé, \N{GLOBE WITH MERIDIANS} X y"]), ALPHANUMERIC
    )
    assert [
        offsets.tolist() for offsets in words.spans(np.array([2]), np.array([1]), 2)
    ] == [[4], [7]]
    assert words.strings(np.array([3, 1])).to_pylist() == ["x", "Éé"]


def test_batches_respect_byte_limit_unless_single_row(spark):
    df = spark.range(100, numPartitions=1).selectExpr(
        "repeat('x', if(id = 50, 5000, 100)) AS text"
    )
    sizes = collect_rows(
        map_batches(
            df,
            lambda batch: {"n": [len(batch)], "size": [batch.nbytes]},
            "n long, size long",
            999,
        )
    )
    assert sum(n for n, _ in sizes) == 100 and all(
        n == 1 or size <= 999 for n, size in sizes
    )


def test_overlapping_spans_share_one_mask(spark):
    def mask(text):
        matches = F.flatten(
            F.array_compact(
                F.array(
                    *(
                        spans.find_regex_spans(text, pattern, 1)
                        for pattern in ("ab+c", "b", "cd")
                    )
                )
            )
        )
        return spans.mask_spans(text, F.sort_array(matches), lambda span: F.lit("#"))

    assert_evaluates_to(
        spark,
        mask,
        {None: None, "": "", "x": "x", "é abbcd é": "é # é", "bb cd": "## #"},
    )


@pytest.mark.parametrize("links_per_task", [40, grouping.LINKS_PER_TASK])
def test_components_are_independent_of_link_partitioning(spark, links_per_task):
    chain = random.Random(1).sample(range(-60, 60), 120)
    links = [
        *pairwise(chain),
        *((2**62, leaf) for leaf in range(100, 200)),
        (500, 501),
        (501, 500),
    ]
    with Scratch(spark) as scratch:
        components = grouping.compute_components(
            spark.createDataFrame(links, grouping.LINK_SCHEMA), scratch, links_per_task
        )
        assert_rows(
            components,
            find_connected_components(
                {node for link in links for node in link}, links
            ).items(),
        )


def test_tiles_pair_each_probe_with_every_member_once_in_bounded_blocks(spark):
    members = spark.range(90).selectExpr(
        "id DIV 80 AS `group`", "id AS node", "id < 30 AS is_probe", "0.1D AS load"
    )

    def cross_join(probes, candidates):
        left, right = np.meshgrid(probes["node"], candidates["node"])
        return {
            "one": left.ravel(),
            "other": right.ravel(),
            "rows": np.full(left.size, len(probes) + len(candidates)),
        }

    pairs = collect_rows(
        grouping.compare_in_tiles(
            members,
            members.select("node"),
            cross_join,
            "one long, other long, rows long",
        )
    )
    assert sorted(pair[:2] for pair in pairs) == [
        (left, right) for left in range(30) for right in range(80)
    ]
    assert max(n_rows for *_, n_rows in pairs) <= 35


def test_sample_is_bounded_and_has_only_labelled_texts(spark):
    documents = create_documents_df(spark, ["a", "b", None, "", "a", "c", "d"])
    labels = create_labels_df(spark, [1, None, 1, 1, 1, 0])
    assert_rows(sample_labelled_documents(documents, labels, 10), [("a", 1), ("c", 0)])
    assert sample_labelled_documents(documents, labels, 1).count() <= 1


def test_logistic_fit_recovers_weights_from_poor_initialization():
    features = np.random.default_rng(1).normal(size=(200, 3))
    true_weights = np.array([2.0, -1.0, 0.0])
    weights = fit_logistic(
        features, sigmoid(features @ true_weights), np.ones(200), np.full(3, 30.0), 1e-9
    )
    assert weights == pytest.approx(true_weights, abs=1e-4)
