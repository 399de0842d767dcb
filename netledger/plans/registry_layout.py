"""HTML selectors and field cleaning rules for registry pages.

Each ``*_records`` function parses a normalised page into an array of records. Each record is an array
of cells in its table's field order. The result is null if the page lacks the relevant block.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from netledger.functions.arrays import bind_value
from netledger.functions.dates import date_part
from netledger.functions.html import (
    DIV,
    LINK,
    Selector,
    get_attribute,
    find,
    find_all,
    find_in_columns,
    has,
    text,
    texts,
)
from netledger.functions.text import absolute_url, remove_line_feeds

HOST = "registry.example"

# Ids, classes, attributes and labels used in the site's markup.
BLOCKS = {
    "view_fields": DIV.with_class("view_fields"),
    "list-exchanges": DIV.with_id("list-exchanges"),
    "list-facilities": DIV.with_id("list-facilities"),
}
PROFILE_ROW = DIV.with_attribute("class", "row view_row")
LIST_ROW = DIV.with_attribute("class", "row item")
COLUMN = DIV.with_class_pattern("col")
FIELD_ATTRIBUTE = "data-edit-name"
COUNT_FIELDS = {
    "IPv4 Prefixes": "info_prefixes4",
    "IPv6 Prefixes": "info_prefixes6",
    "Last Updated": "updated",
}


def field_selector(name: str | None = None) -> Selector:
    return DIV.with_attribute(FIELD_ATTRIBUTE, name)


def profile_rows(page: Column) -> Column:
    return find_all(find(page, BLOCKS["view_fields"]), PROFILE_ROW)


def extract_list_records(
    page: Column, block: str, *fields: tuple[int, Selector]
) -> Column:
    """Return an array of field elements per row of a list block. Fields are (zero-based column, selector) pairs."""

    def extract_fields(element: Column) -> Column:
        return F.array(
            *(find_in_columns(element, LIST_ROW, COLUMN, *field) for field in fields)
        )

    def transpose(columns: Column) -> Column:
        return F.transform(
            columns[0],
            lambda _, row_index: F.transform(
                columns, lambda elements: elements[row_index]
            ),
        )

    return bind_value(bind_value(find(page, BLOCKS[block]), extract_fields), transpose)


def _texts_and_url(elements: Column) -> Column:
    """Return each element's text, followed by the absolute URL from the first element's ``href``."""
    return F.array_append(
        texts(elements), absolute_url(F.lit(HOST), get_attribute(elements[0], "href"))
    )


def _labelled_value(rows: Column, label: str, selector: Selector) -> Column:
    """Return the field's text from the first row that contains both the label and the field."""
    matching_rows = F.filter(
        rows, lambda row: has(row, selector) & text(row).contains(label)
    )
    return text(find(F.get(matching_rows, 0), selector))


def count_records(page: Column) -> Column:
    def parse_profile(rows: Column) -> Column:
        ipv4, ipv6, updated = (
            _labelled_value(rows, label, field_selector(name))
            for label, name in COUNT_FIELDS.items()
        )
        return F.when(
            rows.isNotNull(), F.array(F.array(ipv4, ipv6, date_part(updated)))
        )

    return bind_value(profile_rows(page), parse_profile)


def port_records(page: Column) -> Column:
    """Extract exchange ports. Only line feeds are removed, because other whitespace is part of the stored keys."""
    address_fields = (1, field_selector("ipaddr4")), (1, field_selector("ipaddr6"))
    rows = extract_list_records(
        page, "list-exchanges", (0, LINK), *address_fields, (2, DIV.with_class("speed"))
    )
    return F.transform(
        rows, lambda elements: F.transform(_texts_and_url(elements), remove_line_feeds)
    )


def facility_records(page: Column) -> Column:
    location_fields = (1, DIV.with_class("country")), (1, DIV.with_class("city"))
    return F.transform(
        extract_list_records(page, "list-facilities", (0, LINK), *location_fields),
        _texts_and_url,
    )
