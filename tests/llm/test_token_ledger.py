"""Tests for the token ledger's incremental totals against a full recount of the current documents."""

import random
from collections import defaultdict

import pytest

from netledger import storage
from netledger.llm.token_ledger import TokenLedger
from netledger.llm.tokenizer import Tokenizer, count_tokens
from tests.llm.support import create_documents_df, generate_text
from tests.support.tables import assert_rows

TOKEN_COUNTS_SCHEMA = (
    "doc_id long, source string, lang string, tokenizer string, n_tokens long"
)


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


def test_token_counts_match_direct_encoding(spark):
    tokenizer = Tokenizer.from_file()
    long_text = generate_text(random.Random(16), 150_000).replace("a ", "a \n\n  ")
    texts = [None, "", " ", "It's é \N{GLOBE WITH MERIDIANS} <|endoftext|>", long_text]
    encode = tokenizer.encoding().encode_ordinary
    expected = [
        (doc_id, "web", None, tokenizer.version, len(encode(text or "")))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(count_tokens(create_documents_df(spark, texts), tokenizer), expected)


def test_counts_tokens_in_very_long_whitespace_run(spark):
    counts = count_tokens(
        create_documents_df(spark, [" " * 3_000_000]), Tokenizer.from_file()
    )
    assert counts.first().n_tokens == 3_000_000


def test_totals_reflect_upserts_and_deletes(spark, ledger):
    rng, current_counts = random.Random(17), {}
    for batch_id in range(4):
        keys = rng.sample(
            [(doc_id, version) for doc_id in range(30) for version in ("v1", "v2")], 25
        )
        upserts = {
            key: (
                rng.choice(["a", "b", None]),
                rng.choice(["en", None]),
                rng.randrange(9),
            )
            for key in keys
        }
        deleted_ids = rng.sample(range(35), 8)
        rows = [
            (doc_id, source, lang, version, n)
            for (doc_id, version), (source, lang, n) in upserts.items()
        ]
        assert ledger.commit(
            str(batch_id),
            spark.createDataFrame(rows, TOKEN_COUNTS_SCHEMA),
            spark.createDataFrame(zip(deleted_ids), ["doc_id"]),
        )

        current_counts = {
            key: value
            for key, value in (current_counts | upserts).items()
            if key[0] not in deleted_ids
        }
        groups = defaultdict(list)
        for (_, version), (source, lang, n) in current_counts.items():
            groups[source, lang, version].append(n)
        assert_rows(
            ledger.totals(),
            [
                (*group, len(token_counts), sum(token_counts))
                for group, token_counts in groups.items()
            ],
        )


def test_batch_is_applied_exactly_once_after_failure_or_late_replay(
    spark, ledger, monkeypatch
):
    def create_counts_df(n_tokens):
        return spark.createDataFrame(
            [(1, "a", "en", "v1", n_tokens)], TOKEN_COUNTS_SCHEMA
        )

    def fail_publish(*_):
        raise OSError("failure made up for the test")

    ledger.commit("day/1", create_counts_df(5))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "publish_folder", fail_publish)
        ledger.commit("day/2", create_counts_df(7))
    assert_rows(ledger.totals().select("n_tokens"), [(5,)])

    assert ledger.commit("day/2", create_counts_df(7)) and not ledger.commit(
        "day/1", create_counts_df(5)
    )
    assert ledger.batch_ids() == ["day/1", "day/2"]
    assert_rows(ledger.totals().select("n_documents", "n_tokens"), [(1, 7)])


def test_rollup_handles_empty_batches_nulls_and_duplicates(spark, ledger):
    assert ledger.commit("nothing") and ledger.rollup().isEmpty()
    rows = [
        (1, "a", None, "v", 3),
        (1, "a", None, "v", 3),
        (1, "a", None, "v", 2),
        (2, "a", "en", "v", None),
    ]
    ledger.commit(
        "odd",
        spark.createDataFrame(
            [*rows, *[(None, "a", "en", "v", 10)] * 2], TOKEN_COUNTS_SCHEMA
        ),
    )
    totals_by_lang = [(None, 1, 3), ("en", 3, 20)]
    assert_rows(
        ledger.rollup().drop("tokenizer"),
        [
            *(
                ("a", lang, "source_and_lang", *totals)
                for lang, *totals in totals_by_lang
            ),
            *((None, lang, "lang", *totals) for lang, *totals in totals_by_lang),
            ("a", None, "source", 4, 23),
            (None, None, "all", 4, 23),
        ],
    )
