"""Parse the log lines of past runs.

Example entry: ``29/12/2025 07:08:30 PM- root         - INFO     - Row 2 duplicate``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netledger.functions.arrays import evaluate_once
from netledger.functions.dates import YEAR_PATTERN
from netledger.functions.text import empty_as_null

# An entry starts with a UTC timestamp, followed by the logger, level and message.
TIME_FORMAT = "dd/MM/yyyy hh:mm:ss a"
TIME_PATTERN = f"[0-9]{{2}}/[0-9]{{2}}/{YEAR_PATTERN} (?:0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AP]M"
ENTRY_PATTERN = rf"(?s)\A({TIME_PATTERN})- (.*?) - (.*?) - (.*)"


def parse_log_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each log line into fields. ``logged_at`` is null unless the line is an entry; duplicates are kept."""
    timestamp, logger, level, message = (
        F.regexp_extract("log_line", ENTRY_PATTERN, group) for group in range(1, 5)
    )
    logged_at = F.try_to_timestamp(
        F.concat(empty_as_null(timestamp), F.lit(" Z")), F.lit(f"{TIME_FORMAT} X")
    )
    return lines_df.select(
        "run_id",
        "line_no",
        "asn",
        "site",
        evaluate_once(logged_at).alias("logged_at"),
        F.trim(logger).alias("logger"),
        F.trim(level).alias("log_level"),
        message.alias("message"),
    )


def log_entries(lines_df: DataFrame) -> DataFrame:
    return parse_log_lines(lines_df).filter("logged_at IS NOT NULL")
