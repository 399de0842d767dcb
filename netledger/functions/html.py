"""Column expressions that select elements and extract content from the output of ``tidy_html``.

An element is a string column containing its tidy markup, so searches can be nested:
``text(find(find(page, Selector("nav")), LINK))``. Every function returns null for a null (missing)
element, so a missing block, cell or link propagates to a null field without failing the row.
"""

import re
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from netledger.functions.html_tidy import TAG_ESCAPES, TEXT_ESCAPES, escape
from netledger.functions.text import (
    WHITE_SPACE_CLASS,
    collapse_white_space,
    empty_as_null,
)

# Tags that do not separate words in visible text.
INLINE_TAGS = ("a", "b", "i", "span")

_TAGS = "(?:<[^>]*>)++"
# Matches an implicit end marker, a preserved-source marker, or an inline element's start or end tag.
_GAPLESS_TAG = (
    rf"<(?:/\d+>|(?:=|(?:/\d+ |/)?(?:{'|'.join(INLINE_TAGS)})(?=[ >]))[^>]*>)"
)
_BEFORE_BODY = r"(?s)\A(?:.*?(?=<body ))?+"


def _escape_literal(text: str) -> str:
    return re.escape(escape(text))


@dataclass(frozen=True)
class Selector:
    """Selects elements by tag name and optional conditions, e.g. ``Selector("div").with_class("ad")``.

    Multiple tag names can be given as ``"ul|ol"``.
    """

    tag: str
    conditions: str = ""

    def _where(self, start_tag_pattern: str) -> "Selector":
        return replace(self, conditions=f"{self.conditions}(?={start_tag_pattern})")

    def _where_attribute(self, name: str, value_pattern: str) -> "Selector":
        return self._where(f'[^>]*? {_escape_literal(name.lower())}="{value_pattern}')

    def with_attribute(self, name: str, value: str | None = None) -> "Selector":
        """Require the attribute to equal ``value``, or just to be present if no value is given."""
        return self._where_attribute(
            name, "" if value is None else _escape_literal(value) + '"'
        )

    def with_id(self, value: str) -> "Selector":
        return self.with_attribute("id", value)

    def with_class(self, name: str) -> "Selector":
        """Require the element's classes to include ``name``."""
        return self._where_attribute(
            "class", rf'(?:[^"]*\s)?{_escape_literal(name)}[\s"]'
        )

    def with_class_pattern(self, pattern: str) -> "Selector":
        """Require a regex match starting within the class attribute."""
        return self._where_attribute("class", f'[^"]*?(?:{pattern})')

    def with_only_text(self, pattern: str = "") -> "Selector":
        """Require non-empty text, no child elements, and a regex match starting within that text."""
        return self._where(rf"[^>]*+>(?=[^<]++</\d)[^<]*?(?:{pattern})")

    @property
    def opening(self) -> str:
        """Regex matching the prefix of any start tag with this name, up to its depth."""
        names = "|".join(map(_escape_literal, self.tag.lower().split("|")))
        return f"<(?:{names}) " if "|" in names else f"<{names} "

    @property
    def start_pattern(self) -> str:
        """Regex matching at each selected start tag, excluding the searched element's own tag at offset 0."""
        return rf"{self.opening}(?<!\A{self.opening}){self.conditions}"

    @property
    def element_pattern(self) -> str:
        """Regex matching a selected element from its start tag through its end marker."""
        skip_non_closing_slash = r"[^/]*/(?!(?<=</)\k<depth>[ >])"
        return rf"{self.start_pattern}(?<depth>\d++)(?:{skip_non_closing_slash})*+[^/]*/[^>]*>"


DIV = Selector("div")
LINK = Selector("a")
TABLE_BODY = Selector("tbody")
TABLE_ROW = Selector("tr")


def has(element: Column | str, selector: Selector) -> Column:
    """Check whether any descendant matches the selector."""
    return F.regexp_like(element, F.lit(selector.start_pattern))


def find(element: Column | str, selector: Selector) -> Column:
    """Return the first matching descendant, or null if there is none."""
    return empty_as_null(F.regexp_extract(element, selector.element_pattern, 0))


def find_all(element: Column | str, selector: Selector) -> Column:
    """Return all matching descendants in document order, including nested matches."""
    # Only the tag prefix is consumed, so the search continues inside each match. Using a lookbehind
    # instead of a leading lookahead lets the regex engine skip straight to the next tag prefix.
    pattern = (
        f"{selector.opening}(?<=(?=({selector.element_pattern})){selector.opening})"
    )
    return F.regexp_extract_all(element, F.lit(pattern))


def _skip_to_selector_pattern(selector: Selector, depth_group: str) -> str:
    """Build a regex that skips to the next matching start tag, or the end marker for the depth in ``depth_group``."""
    return rf"(?:[^<]*+(?!{selector.start_pattern}|</\k<{depth_group}>[ >])<)*+[^<]*+"


def find_in_columns(
    element: Column | str, row: Selector, column: Selector, index: int, target: Selector
) -> Column:
    """For each row in document order, return the first target in column ``index`` (zero-based), or null.

    The search scans forward from each row's start and copies only the target. Unclosed rows, each of
    which contains all later rows, therefore add no extra cost.
    """
    skip_to_column = rf"(?:{_skip_to_selector_pattern(column, 'row')}{column.start_pattern}){{{index + 1}}}(?<column>\d++)"
    pattern = rf"{row.start_pattern}(?<row>\d++)(?={skip_to_column}{_skip_to_selector_pattern(target, 'column')}({target.element_pattern})|)"
    return F.transform(
        F.regexp_extract_all(element, F.lit(pattern), 3),
        lambda match: F.when(match != "", match),
    )


def remove_descendants(element: Column | str, selector: Selector) -> Column:
    """Return the element with all matching descendants removed."""
    return F.regexp_replace(element, selector.element_pattern, "")


def table_rows(element: Column | str) -> Column:
    """Return the rows of the first table body."""
    return find_all(find(element, TABLE_BODY), TABLE_ROW)


def row_cells(row: Column | str) -> Column:
    """Return a table row's data cells. Access them with ``F.get``, which returns null when out of bounds."""
    return find_all(row, Selector("td"))


def find_text_elements(element: Column | str) -> Column:
    """Return all leaf elements that contain text, including the searched element itself if it is one."""
    return F.regexp_extract_all(element, F.lit(r"(?><[a-z][^>]*>[^<]+)</\d[^>]*>"), 0)


def _unescape(markup: Column, escapes: dict[str, str] = TAG_ESCAPES) -> Column:
    for character, entity in reversed(escapes.items()):
        markup = F.replace(markup, F.lit(entity), F.lit(character))
    return markup


def _extract_single_match(element: Column | str, pattern: str) -> Column:
    return F.get(F.regexp_extract_all(element, F.lit(pattern)), 0)


def text(element: Column | str, line_break: str = "") -> Column:
    """Concatenate all text in the element without trimming, replacing each ``br`` with ``line_break``."""
    if line_break:
        element = F.replace(
            element, F.lit("<br "), F.lit(escape(line_break, TEXT_ESCAPES) + "<br ")
        )
    return _unescape(F.regexp_replace(element, _TAGS, ""), TEXT_ESCAPES)


def texts(elements: Column, line_break: str = "") -> Column:
    """Apply :func:`text` to each element in an array."""
    return F.transform(elements, lambda element: text(element, line_break))


def get_attribute(element: Column | str, name: str) -> Column:
    """Return the value of an attribute on the element itself, or null if it is missing."""
    return _unescape(
        _extract_single_match(
            element, rf'\A[^>]*? {_escape_literal(name.lower())}="([^"]*)'
        )
    )


def tag_name(element: Column | str) -> Column:
    return F.regexp_extract(element, r"\A<(\S+)", 1)


def css_selector(element: Column | str) -> Column:
    """Build a CSS selector from the element's tag, classes and first ``data-`` attribute."""
    classes = F.regexp_replace(
        F.rtrim(get_attribute(element, "class")), r"\s*(\S+)", ".$1"
    )
    data_attribute = _unescape(
        _extract_single_match(element, r'\A[^>]*? (data-[^=]*="[^"]*")')
    )
    return F.concat_ws(
        "", tag_name(element), classes, F.concat(F.lit("["), data_attribute, F.lit("]"))
    )


def source_markup(element: Column | str) -> Column:
    """Return the element's original markup, or null unless ``tidy_html`` preserved it via ``keep_source_in``."""
    escaped_source = F.regexp_replace(element, "<(?:=([^>]+)>[^<]*|[^>]*>)", "$1")
    return F.when(F.contains(element, F.lit("<=>")), _unescape(escaped_source))


def visible_text(page: Column | str) -> Column:
    """Extract the visible text from the opening body tag onward, or from the whole page if it has none."""
    markup = F.regexp_replace(
        F.regexp_replace(page, _BEFORE_BODY, ""), _GAPLESS_TAG, ""
    )
    return _unescape(collapse_white_space(markup, also="<[^>]*>"), TEXT_ESCAPES)


def extract_digits_after_label(page: Column | str, label: str) -> Column:
    """Extract the ASCII digits immediately after the first ``label`` in the :func:`visible_text`.

    Return '' if no digits follow, or null if the label is missing. The search skips markup in and
    around the label and stops at the first match, so the visible text is never materialized.
    """
    no_gap = f"(?:{_GAPLESS_TAG})*+"
    gap = f"(?:{WHITE_SPACE_CLASS}|<[^>]*>)++(?=.)"
    label_pattern = no_gap.join(
        gap if char == " " else re.escape(escape(char, TEXT_ESCAPES)) for char in label
    )
    skip_to_label = (
        f"(?:[^<&{re.escape(label[0])}]+|<[^>]*>|(?!{label_pattern})(?:&[a-z]+;|.))*+"
    )
    digits = _extract_single_match(
        page, f"{_BEFORE_BODY}{skip_to_label}{label_pattern}((?:{no_gap}[0-9])*+)"
    )
    return F.regexp_replace(digits, _TAGS, "")
