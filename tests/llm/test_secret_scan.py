"""Secrets are found by what they are assigned to. All credentials here are made up for the tests."""

import pytest

from netledger.llm.secret_scan import find_secrets, mask_secrets, scan_text
from tests.llm.support import create_documents_df
from tests.support.tables import assert_rows

SECRET_VALUE = "x7Kp2mQ9#vL4"


def literals(text):
    return [
        (text[span.start : span.end], span.target)
        for span in scan_text(text)
        if span.kind == "literal"
    ]


@pytest.mark.parametrize(
    ("source", "target"),
    [
        ('dbPassword = "{}";', "dbPassword"),
        ("let api_key: &str = '{}'", "api_key"),
        ("signingKey := `{}`", "signingKey"),
        ('{{"user": "me", "client_secret": "{}"}}', "client_secret"),
        ("db:\n  pwd: {}\n", "pwd"),
        ("export AUTH_TOKEN={}", "AUTH_TOKEN"),
        ("run --passphrase={} now", "passphrase"),
        ("settings['smtp.pass'] = b'{}'", "smtp.pass"),
        ("array('credential' => '{}')", "credential"),
        ("<server><password>{}</password></server>", "password"),
        ('<add key="Secret" value="{}"/>', "Secret"),
        ("- name: DB_PASSWORD\n  value: {}", "DB_PASSWORD"),
        ('connection = "Server=db;Pwd={};Pooling=true"', "Pwd"),
        ("see postgres://me:{}@db.example/app", "password"),
        ("DATABASE_URL=postgres://me:{}@db.example/app", "password"),
        ("url=https://api.example/?access_token={}&page=2", "access_token"),
        ('a = "{}"\nb = a\nconnect(password=b)', "password"),
        ('A={}\nTOKEN="${{A}}"', "TOKEN"),
        ("$a = '{}'; $secret = $a;", "secret"),
    ],
)
def test_detects_literal_and_its_assignment_target(source, target):
    assert literals(source.format(SECRET_VALUE)) == [(SECRET_VALUE, target)]


def test_detects_concatenated_literals_and_ignores_overwritten_value():
    source = f'a = "{SECRET_VALUE}"\na = "x7Kp"\nb = "2mQ9"\ntoken = a + b + "vL4"'
    assert literals(source) == [("x7Kp", "token"), ("2mQ9", "token"), ("vL4", "token")]


@pytest.mark.parametrize(
    "source",
    [
        f'colour = "{SECRET_VALUE}"',
        f'password_file = "{SECRET_VALUE}"',
        f'tokenizer = "{SECRET_VALUE}"',
        f'if password == "{SECRET_VALUE}"',
        "password = read_secret_1(path)",
        'password = os.environ["DB_PASSWORD"]',
        "password = user_input",
        'password = "${UNDEFINED_1}"',
        'password = "<your password>"',
        'password = "********"',
        "The secret: patience.",
    ],
)
def test_ignores_non_secret_assignments(source):
    assert literals(source) == []


@pytest.mark.parametrize(
    "filler",
    ["a = a + a\n", "a=", 'a="', "a", "a://", "<a>", "a=b + ", "a=${b}", "a='x' "],
)
def test_scans_very_long_texts_without_truncation(filler):
    assert literals(f'a = "b"\n{filler * 50_000}\npwd = "{SECRET_VALUE}"') == [
        (SECRET_VALUE, "pwd")
    ]


def test_handles_null_empty_and_duplicate_rows(spark):
    documents = create_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (None, f"é pwd={SECRET_VALUE}"),
            (3, "a" * 24),
            (3, "a" * 24),
        ],
    )
    result = find_secrets(documents).select("doc_id", "spans.kind", "spans.start")
    assert_rows(
        result,
        [
            (1, [], []),
            (2, [], []),
            (None, ["literal"], [6]),
            (3, ["hex"], [0]),
            (3, ["hex"], [0]),
        ],
    )
    assert_rows(find_secrets(create_documents_df(spark, [])), [])


def test_masking_removes_all_secrets_and_preserves_other_data(spark):
    documents = create_documents_df(
        spark,
        [f'é token = "{"0a" * 20}" and pwd={SECRET_VALUE} end', "clean: text", None],
    )
    result = mask_secrets(documents)
    expected = [
        (0, 'é [SECRET]" and pwd=[SECRET] end', 32),
        (1, "clean: text", 11),
        (2, None, None),
    ]
    assert result.dtypes == documents.dtypes
    assert_rows(
        result.select("doc_id", "text", "n_chars", "old"),
        [(*row, "extra") for row in expected],
    )
    assert find_secrets(result).filter("size(spans) > 0").isEmpty()
