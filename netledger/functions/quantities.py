"""Parse numeric values from page text. Unparseable text yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from netledger.functions.text import WHITE_SPACE_CLASS, empty_as_null

MBPS_PER_UNIT = {"M": 1, "G": 1_000, "T": 1_000_000}


def _extract_trimmed(text: Column | str, pattern: str) -> Column:
    """Return capture group 1 if the pattern matches the entire trimmed text, otherwise null."""
    return empty_as_null(
        F.regexp_extract(
            text, rf"\A{WHITE_SPACE_CLASS}*{pattern}{WHITE_SPACE_CLASS}*\z", 1
        )
    )


def prefix_count(text: Column | str) -> Column:
    """Parse 1-9 ASCII digits as an integer, ignoring surrounding whitespace."""
    return _extract_trimmed(text, "([0-9]{1,9})").cast("int")


def speed_mbps(text: Column | str) -> Column:
    """Parse a port speed like '100M', '2.5G' or '1.2T' into whole Mbit/s, rounding down."""
    amount = _extract_trimmed(text, r"([0-9]{1,6}(?:\.[0-9]{1,3})?)[MGT]").cast(
        "decimal(9,3)"
    )
    multipliers = F.create_map(
        *(F.lit(item) for pair in MBPS_PER_UNIT.items() for item in pair)
    )
    return (
        amount * F.try_element_at(multipliers, F.regexp_extract(text, "[MGT]", 0))
    ).cast("long")
