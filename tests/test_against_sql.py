"""Test that every job with a companion .sql file returns the same rows as that query in DuckDB."""

from pathlib import Path

import pytest

import netledger
from netledger.cli import find_jobs
from tests.support.tables import assert_rows, run_sql

SQL_FILES = sorted(Path(netledger.__file__).parent.rglob("*.sql"))


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda path: path.stem)
def test_job_matches_reference_sql(spark, data_dir, sql_file):
    columns, expected = run_sql(data_dir, sql_file.read_text())
    result_df = find_jobs()[sql_file.stem](spark, data_dir)
    assert expected
    assert result_df.columns == columns
    assert_rows(result_df, expected)
