"""Content hash keys used to deduplicate incoming rows against those already stored."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from netledger.functions.text import NULL_TEXT


def content_key(parts: Column, separator: str = "") -> Column:
    """Return the lowercase hex MD5 of a concatenated string array, with nulls encoded as 'None'.

    The stored history was keyed without a separator, so ('ab', 'c') and ('a', 'bc') collide.
    This remains the default because keys for new rows must be compatible with existing ones.
    """
    return F.md5(F.array_join(parts, separator, NULL_TEXT))


def build_snapshot_key(fields: Column) -> Column:
    """Build a stored row's key from its ``snapshot_date`` (yyyy-MM-dd) followed by the array of key fields."""
    return content_key(F.array_prepend(fields, F.col("snapshot_date").cast("string")))
