"""Text cleaning functions. Null (missing) and '' (empty) stay distinct unless explicitly converted."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# String representation of null in content keys, port snapshots and published tables.
NULL_TEXT = "None"

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE_CLASS = r"\p{IsWhite_Space}"

_PRINTABLE_ASCII = ord("!"), ord("~")


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace.

    Trimming a character set decodes the whole string, so it is only a fallback for the few strings that
    do not start and end with printable ASCII after plain spaces are trimmed.
    """
    trimmed = F.trim(text)
    first = F.ascii(trimmed)
    last = F.ascii(F.substring(trimmed, -1, 1))
    is_fully_trimmed = first.between(*_PRINTABLE_ASCII) & last.between(
        *_PRINTABLE_ASCII
    )
    return F.when(is_fully_trimmed, trimmed).otherwise(
        F.btrim(trimmed, F.lit(WHITE_SPACE))
    )


def remove_line_feeds(text: Column | str) -> Column:
    return F.replace(text, F.lit("\n"))


def collapse_white_space(text: Column | str, also: str | None = None) -> Column:
    """Replace each run of Unicode whitespace and ``also`` matches with a single space, then trim the result."""
    separator = f"(?:{WHITE_SPACE_CLASS}|{also})" if also else WHITE_SPACE_CLASS
    # Skip single plain spaces to avoid one replacement per word.
    return F.trim(F.regexp_replace(text, f"{separator}(?:{separator}++|(?<! ))", " "))


def words(text: Column | str) -> Column:
    """Split on Unicode whitespace. Blank text returns an empty array."""
    return F.regexp_extract_all(text, F.lit(r"(?U)\S+"), 0)


def null_as_text(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(NULL_TEXT))


def null_as_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def empty_as_null(text: Column | str) -> Column:
    """Convert '' to null. Unlike ``nullif``, this evaluates the input only once, even inside a lambda."""
    return F.get(F.array_remove(F.array(text), ""), 0)


def is_non_empty(text: Column | str) -> Column:
    """Return a filter predicate for text that is neither null nor ''."""
    return (F.col(text) if isinstance(text, str) else text) != ""


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this does not ignore a trailing line feed."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def extract_first_match(text: Column | str, pattern: str) -> Column:
    """Return group 1 of the first match: null if there is no match, '' if the group is empty."""
    return F.when(
        F.regexp_like(text, F.lit(pattern)), F.regexp_extract(text, pattern, 1)
    )


def url_host(url: Column | str) -> Column:
    """Return the host verbatim, or null if the URL has no '://'. Unlike ``parse_url``, this accepts any characters."""
    return extract_first_match(url, "://([^/:?#]*)")


def absolute_url(host: Column, href: Column) -> Column:
    """Build an absolute URL from a site-relative link, or return null if the link is null."""
    return F.concat(F.lit("https://"), host, href)
