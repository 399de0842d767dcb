"""Edge-case tests for scalar column expressions."""

import datetime
import hashlib
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from netledger.functions import csv_text, dates, quantities, spelling, text
from netledger.functions.keys import content_key
from tests.support.columns import assert_evaluates_to, evaluate
from tests.support.odd_rows import NBSP

JANUARY_3 = datetime.date(2026, 1, 3)


def test_strip_and_words_handle_all_unicode_whitespace(spark):
    padded = [f"{space}a{space}b{space}" for space in text.WHITE_SPACE]
    assert evaluate(spark, text.strip, padded) == [value.strip() for value in padded]
    assert evaluate(spark, text.words, padded) == [["a", "b"]] * len(padded)
    assert_evaluates_to(
        spark,
        text.strip,
        {None: None, NBSP: "", "\N{ZERO WIDTH SPACE}": "\N{ZERO WIDTH SPACE}"},
    )


def test_content_key_concatenates_parts_with_optional_separator(spark):
    def md5(value):
        return hashlib.md5(value.encode()).hexdigest()

    cases = {None: md5("aNone"), "": md5("a"), f" {NBSP}": md5(f"a {NBSP}")}
    assert_evaluates_to(
        spark, lambda value: content_key(F.array(F.lit("a"), value)), cases
    )
    assert_evaluates_to(
        spark,
        lambda value: content_key(F.split(value, ",")),
        {"ab,c": md5("abc"), "a,bc": md5("abc")},
    )
    assert_evaluates_to(
        spark,
        lambda value: content_key(F.split(value, ","), "|"),
        {"ab,c": md5("ab|c"), "a,bc": md5("a|bc")},
    )


def test_date_parsing_and_formatting(spark):
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            "2026-02-30",
            "0000-01-01",
            "2026-1-3",
            "2026-01-03\n",
            "3 January 2026",
        ]
    )
    assert_evaluates_to(
        spark,
        dates.parse_iso_date,
        {"2026-01-03": JANUARY_3, "2026-01-03T00:00": None, **invalid_cases},
    )
    assert_evaluates_to(
        spark,
        dates.parse_written_date,
        {"3 Jan 2026": JANUARY_3, "03 Jan 2026": JANUARY_3, **invalid_cases},
    )
    assert_evaluates_to(
        spark,
        dates.parse_file_date,
        {"03_Jan_2026": JANUARY_3, "03_JAN_2026": None, "29_Feb_2026": None},
    )
    assert_evaluates_to(
        spark,
        lambda value: dates.format_file_date(value.cast("date")),
        {"2026-01-03": "03_Jan_2026"},
    )
    assert_evaluates_to(
        spark,
        dates.date_part,
        {"2026-01-03T10:00Z": "2026-01-03", "no time": "no time", None: None},
    )


def test_utc_date_ignores_session_time_zone(spark):
    cases = {
        "2026-01-03 23:59:59.999999Z": JANUARY_3,
        "2026-01-03 00:00:00Z": JANUARY_3,
    }
    cases["1969-12-31 23:59:59.5Z"] = datetime.date(1969, 12, 31)
    assert_evaluates_to(
        spark, lambda value: dates.utc_date(value.cast("timestamp")), cases
    )


def test_speed_and_prefix_count_parsing(spark):
    speeds = {
        "100M": 100,
        " 2.5G ": 2500,
        "1.2T": 1_200_000,
        "1.001G": 1001,
        "0.999M": 0,
    }
    assert_evaluates_to(
        spark,
        quantities.speed_mbps,
        speeds | dict.fromkeys(["10 G", "10g", "0", "G", ".5G", "", None]),
    )
    invalid_cases = dict.fromkeys(
        ["1,500", "", "+1", "1234567890", "\N{ARABIC-INDIC DIGIT ONE}", None]
    )
    assert_evaluates_to(
        spark,
        quantities.prefix_count,
        {"0": 0, f"007{NBSP}": 7, "999999999": 999_999_999, **invalid_cases},
    )


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.text(',"\r\n a'), min_size=2, max_size=4), min_size=20))
def test_csv_round_trip(spark, records):
    lines = F.transform(F.lit(records), lambda cells: csv_text.render_record(cells, ""))
    parsed = F.transform(
        csv_text.split_records(F.array_join(lines, "")), csv_text.split_cells
    )
    assert spark.range(1).select(parsed).first()[0] == records


def test_name_normalization(spark):
    cases = {
        "S\N{LATIN SMALL LETTER A WITH TILDE}o-IX (2)": "saoix2",
        "\N{LATIN SMALL LIGATURE FI}x": "fix",
        "--": "",
    }
    assert_evaluates_to(spark, spelling.plain_form, cases)


def test_similar_names_share_a_blocking_key_at_any_length(spark):
    for length in (
        1,
        5,
        *range(
            spelling.MAX_DELETION_KEY_LENGTH - 2, spelling.MAX_DELETION_KEY_LENGTH + 4
        ),
    ):
        name = ("abcdefghijk" * 7)[:length]
        variants = [
            name,
            name[1:],
            "x" + name,
            name + "y",
            name[:-1] + "z",
            "w" + name[1:],
        ]
        index_keys = evaluate(
            spark, lambda value: spelling.listed_spelling_keys(value, 2), variants
        )
        query_keys = evaluate(
            spark, lambda value: spelling.sought_spelling_keys(value, 2), variants
        )
        assert all(
            set(left) & set(right) for left, right in product(index_keys, query_keys)
        )
