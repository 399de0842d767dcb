"""Tests for license detection against a brute-force scan of every window and template."""

import random
from fractions import Fraction

import pytest

from netledger.llm.license_scan import MatchConfig, find_licenses
from netledger.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.llm.support import collect_by_doc_id, create_documents_df, generate_text
from tests.support.tables import assert_rows


def test_detects_every_template_at_any_offset_without_false_positives(spark):
    rng = random.Random(18)
    templates = list(TEMPLATES) * 6
    texts = [
        f"{generate_text(rng, rng.randrange(70))} {template.text} {generate_text(rng, rng.randrange(9))}"
        for template in templates
    ]
    actual = collect_by_doc_id(
        find_licenses(create_documents_df(spark, texts)), "licenses"
    )
    assert actual == {
        doc_id: [template.license] for doc_id, template in enumerate(templates)
    }


def test_banding_matches_brute_force_window_scan(spark):
    def build_shingles(text):
        words = text.split()
        return list(zip(words, words[1:], words[2:]))

    rng = random.Random(19)
    strides = {9: 8, 19: 32, 60: 64}
    templates = [
        LicenseTemplate(str(length), "permissive", generate_text(rng, length))
        for length in strides
    ]
    noisy_notices = (
        " ".join(word if rng.random() < 0.9 else "x" for word in template.text.split())
        for template in templates * 100
    )
    texts = [
        f"{generate_text(rng, rng.randrange(99))} {notice} {generate_text(rng, 20)}"
        for notice in noisy_notices
    ]

    def matches_template(text, template):
        doc_shingles = build_shingles(text)
        template_shingles = set(build_shingles(template.text))
        stride = strides[int(template.license)]
        windows = (
            doc_shingles[start : start + 2 * stride]
            for start in range(0, len(doc_shingles), stride)
        )
        return any(
            10 * len(template_shingles.intersection(window))
            >= 7 * len(template_shingles)
            for window in windows
        )

    expected = {
        doc_id: [
            template.license
            for template in templates
            if matches_template(text, template)
        ]
        for doc_id, text in enumerate(texts)
    }
    assert 50 < sum(map(bool, expected.values())) < 250
    assert (
        collect_by_doc_id(
            find_licenses(
                create_documents_df(spark, texts),
                templates,
                MatchConfig(Fraction(7, 10)),
            ),
            "licenses",
        )
        == expected
    )


def test_reports_notice_offsets_and_most_restrictive_terms(spark):
    text = "é UNDER the\n * MIT license. " + "filler " * 300_000 + "All rights reserved"
    result = find_licenses(create_documents_df(spark, [text])).first()
    assert result.terms == "restricted"
    assert [text[notice.start : notice.end] for notice in result.notices] == [
        "UNDER the\n * MIT license",
        "All rights reserved",
    ]


def test_handles_null_empty_and_duplicate_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "CC BY 4.0"),
        (3, "CC BY 4.0"),
        (None, "CC BY 4.0"),
        (None, "GNU General Public License"),
    ]
    result = find_licenses(create_documents_df(spark, rows)).drop("notices")
    cc_by_match = ["CC-BY-4.0"], "permissive"
    assert_rows(
        result,
        [
            (1, [], None),
            (2, [], None),
            (3, *cc_by_match),
            (None, *cc_by_match),
            (None, [], None),
        ],
    )
    assert_rows(find_licenses(create_documents_df(spark, [])), [])


def test_rejects_template_shorter_than_a_shingle(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        find_licenses(
            create_documents_df(spark, []),
            [LicenseTemplate("X", "permissive", "two words")],
        )
