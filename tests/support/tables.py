"""Helpers for writing small input tables and comparing results as tuples."""

import datetime
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from netledger.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(day_number: int) -> datetime.date:
    """Return the given day of December 2025; values above 31 roll over into January."""
    return datetime.date(2025, 11, 30) + datetime.timedelta(days=day_number)


def at(day_number: int, **offset) -> datetime.datetime:
    """Return midnight UTC on the given :func:`day`, plus an offset."""
    return datetime.datetime.combine(
        day(day_number), datetime.time(), datetime.UTC
    ) + datetime.timedelta(**offset)


def write_tables(
    data_dir: Path, on_top_of: str | None = None, **rows: list[tuple]
) -> str:
    """Write all tables as Parquet, including any rows from the ``on_top_of`` directory, and return the path."""
    data_dir.mkdir(exist_ok=True)
    for table, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(","))
            ]
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows.get(table, [])
        ]
        if on_top_of:
            records = read_rows(on_top_of, table) + records
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_latest_rows(data_dir: str, table: str) -> list[dict]:
    """Return the rows from each network's latest snapshot date."""
    rows = sorted(read_rows(data_dir, table), key=lambda row: row["snapshot_date"])
    latest_dates = {row["asn"]: row["snapshot_date"] for row in rows}
    return [row for row in rows if row["snapshot_date"] == latest_dates[row["asn"]]]


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return round(value, 11) if isinstance(value, float) else value


def collect_rows(df) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, with timestamps in UTC."""
    return [
        _normalize_value(row)
        for row in zip(*(column.to_pylist() for column in df.toArrow().columns))
    ]


def assert_rows(df, expected) -> None:
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(collect_rows(df))
    expected_counts = Counter(map(_normalize_value, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}\nmissing: {missing[:3]}"
