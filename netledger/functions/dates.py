"""Date and time helpers. All are independent of the session time zone, and unparseable text yields null."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from netledger.functions.text import empty_as_null, is_full_match

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000

# Date format used in snapshot file names.
FILE_DATE_FORMAT = "dd_MMM_yyyy"

YEAR_PATTERN = "(?!0000)[0-9]{4}"


def parse_run_date(run_date: datetime.date | str) -> datetime.date:
    """Parse a job's date parameter. Unlike the column parsers, this raises ``ValueError`` on an invalid date."""
    try:
        return datetime.datetime.strptime(str(run_date), "%Y-%m-%d").date()
    except ValueError:
        raise ValueError(
            f"run_date must be a date like 2026-01-03, not {run_date!r}."
        ) from None


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp at the start of the date in UTC."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * SECONDS_PER_DAY)


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date, "week")


def date_part(iso_timestamp: Column | str) -> Column:
    """Return the text before the first 'T', or the whole string if there is none."""
    return F.substring_index(iso_timestamp, "T", 1)


def format_file_date(date: Column | str) -> Column:
    """Format a date for a snapshot file name, e.g. '03_Jan_2026'."""
    return F.date_format(date, FILE_DATE_FORMAT)


def _try_parse_date(text: Column | str, pattern: str, date_format: str) -> Column:
    return F.when(is_full_match(text, pattern), F.try_to_date(text, date_format))


def parse_iso_date(text: Column | str) -> Column:
    """Parse a date in strict yyyy-MM-dd format, or return null if invalid."""
    return empty_as_null(
        F.regexp_extract(text, rf"\A{YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}\z", 0)
    ).try_cast("date")


def parse_written_date(text: Column | str) -> Column:
    """Parse a date like '3 Jan 2026' or '03 Jan 2026', or return null if invalid."""
    return _try_parse_date(text, "[0-9]{1,2} [A-Za-z]{3} " + YEAR_PATTERN, "d MMM yyyy")


def parse_file_date(text: Column | str) -> Column:
    """Parse a date in the exact format produced by :func:`format_file_date`, or return null if invalid."""
    return _try_parse_date(
        text, "[0-9]{2}_[A-Z][a-z]{2}_" + YEAR_PATTERN, FILE_DATE_FORMAT
    )
