"""Column expressions for the fetch status and timing of landed pages."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from netledger.functions.dates import parse_run_date


def fetch_failed() -> Column:
    """Check whether the fetch got no response or a non-200 status."""
    return ~F.col("http_status").eqNullSafe(200)


def is_complete_html(html: Column | str) -> Column:
    """Check whether the page contains a closing html tag."""
    return F.regexp_like(html, F.lit("(?i)</html>"))


def landing_delay_micros() -> Column:
    return F.unix_micros("landed_at") - F.unix_micros("fetched_at")


def fetched_on(run_date: datetime.date | str) -> Column:
    """Match pages fetched on the given UTC date, using a range filter to allow predicate pushdown."""
    start = datetime.datetime.combine(
        parse_run_date(run_date), datetime.time(), datetime.UTC
    )
    return (F.col("fetched_at") >= start) & (
        F.col("fetched_at") < start + datetime.timedelta(days=1)
    )
