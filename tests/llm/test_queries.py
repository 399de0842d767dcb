"""The reports over a corpus folder, and the pipeline. Addresses and credentials here are made up for the tests."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from netledger.llm import queries
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    create_documents_df,
    generate_text,
)
from tests.support.tables import assert_rows, collect_rows

SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def write_corpus(spark, corpus_dir, texts=(), **tables):
    tables.setdefault(
        "documents",
        [(doc_id, text, "en", "web", None) for doc_id, text in enumerate(texts)],
    )
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(2).write.parquet(
            str(corpus_dir / f"{name}.parquet")
        )
    return str(corpus_dir)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}
PII_FRAGMENTS = [
    *"@.+- ()_a1\né\N{GLOBE WITH MERIDIANS}",
    "a@b.c",
    "1.2.",
    "255.",
    "256",
    "0" * 11,
    "4111 ",
    "+49 30",
]
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
SECRET_FRAGMENTS = [
    *"=: '\"\né\N{GLOBE WITH MERIDIANS}",
    "ToKen=",
    "api_key:",
    "\u017fecret=",
    "AKIA",
    "QQQQ7777",
    "0a" * 6,
]


@pytest.mark.parametrize(
    ("report", "kinds", "pieces"),
    [
        (queries.personal_data_report, PII_RULES, PII_FRAGMENTS),
        (queries.secret_report, SECRET_RULES, SECRET_FRAGMENTS),
    ],
)
def test_fixed_patterns_match_python_regex_reference(
    spark, tmp_path, report, kinds, pieces
):
    rng = random.Random(21)
    texts = [None, "", *("".join(rng.choices(pieces, k=60)) for _ in range(1500))]
    rows = sorted(collect_rows(report(spark, write_corpus(spark, tmp_path, texts))))
    for text, (_, *counts, digest, spans) in zip(texts, rows, strict=True):
        matches = {
            kind: list(filter(is_valid, re.finditer(pattern, text or "")))
            for kind, (pattern, is_valid) in kinds.items()
        }
        sorted_spans = sorted(
            ((kind, *match.span()) for kind in kinds for match in matches[kind]),
            key=lambda span: span[1],
        )
        expected_spans = [":".join(map(str, span)) for span in sorted_spans]
        assert (counts, digest) == (
            [len(matches[kind]) for kind in kinds],
            sha256(",".join(expected_spans)),
        ), text
        assert [
            span for span in spans.split(",") if span in expected_spans
        ] == expected_spans
    assert np.array([row[1:-2] for row in rows]).any(axis=0).all()


def test_contamination_digest_sorts_ids_lexicographically(spark, tmp_path):
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        ["a b c d", None],
        benchmark=[(9, "a b"), (10, "b c"), (11, "x")],
    )
    expected = [(0, 4, 3, 2, sha256("10,9"), True), (1, 0, 0, 0, sha256(""), False)]
    assert_rows(queries.contamination_report(spark, corpus_dir), expected)


CLASSIFIERS = [
    (queries.quality_scores, "quality", (4, 2), 0.7),
    (queries.toxicity_scores, "toxic", (5, 0), 0.5),
]


def is_held_out(doc_id, fold):
    return zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1]


@pytest.mark.parametrize(
    ("report", "fold"), [(report, fold) for report, _, fold, _ in CLASSIFIERS]
)
def test_held_out_labels_do_not_affect_scores(spark, tmp_path, report, fold):
    rng = random.Random(22)
    texts = [generate_text(rng, 30, SYLLABLES[doc_id % 2 :: 2]) for doc_id in range(80)]

    def compute_scores(flip_held_out):
        labels = [
            (doc_id, *[doc_id % 2 ^ (flip_held_out and is_held_out(doc_id, fold))] * 2)
            for doc_id in range(80)
        ]
        return sorted(
            collect_rows(
                report(
                    spark,
                    write_corpus(
                        spark, tmp_path / str(flip_held_out), texts, labels=labels
                    ),
                )
            )
        )

    assert compute_scores(False) == compute_scores(True)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(23)
    languages = ["en"] * 240 + ["de"] * 40 + ["en"] * 120
    texts = [
        generate_text(rng, 150, SYLLABLES[:8] if lang == "en" else SYLLABLES[8:])
        for lang in languages[:280]
    ]
    texts += [generate_text(rng, 150, ["BUY!!", "$$$", "###"]) for _ in range(120)]
    texts[250], texts[251], texts[253] = (
        texts[249],
        texts[249] + " ra",
        texts[253] + " token=a1b2c3",
    )
    texts[398:] = None, ""
    rows = [
        (doc_id, text, lang, None, text and len(text) or 0)
        for doc_id, (text, lang) in enumerate(zip(texts, languages))
    ]
    labels = [(doc_id, int(doc_id < 280), 0) for doc_id in range(400)]
    benchmark = [(1, " ".join(texts[252].split()[40:55]))]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=[*rows, rows[260]],
        labels=labels,
        benchmark=benchmark,
    )

    mixture = corpus_pipeline.run(spark, corpus_dir).collect()

    sampled_by_id = {row.doc_id: row for row in mixture}
    assert {doc_id for doc_id in sampled_by_id if doc_id >= 240} == set(
        range(240, 280)
    ) - {250, 251, 252}
    assert len({(row.doc_id, row.epoch) for row in mixture}) == len(mixture)
    assert sampled_by_id.pop(253).text.endswith(" [SECRET]") and all(
        row[:5] == rows[row.doc_id] for row in sampled_by_id.values()
    )
    assert np.mean([row.lang == "de" for row in mixture]) == pytest.approx(
        37**0.5 / (37**0.5 + 240**0.5), abs=0.04
    )


def test_stages_preserve_extra_columns(spark, tmp_path):
    documents = create_documents_df(spark, ["a", "b", "c"])
    corpus_dir = write_corpus(
        spark, tmp_path, labels=[(doc_id, 1, 0) for doc_id in range(3)]
    )
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        assert_rows(apply_stage(spark, documents, corpus_dir), collect_rows(documents))


def test_pipeline_on_empty_tables(spark, tmp_path):
    assert_rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path)), [])
