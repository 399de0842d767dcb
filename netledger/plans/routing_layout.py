"""HTML selectors and field cleaning rules for routing site pages.

Each ``*_records`` function parses a normalised page into an array of records. Each record is an array
of cells in its table's field order. The result is null if the page lacks the relevant block.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from netledger.functions.arrays import bind_value
from netledger.functions.dates import parse_written_date
from netledger.functions.html import (
    DIV,
    LINK,
    find,
    row_cells,
    source_markup,
    table_rows,
    text,
    texts,
    extract_digits_after_label,
)
from netledger.functions.text import remove_line_feeds, strip, words

# Ids, labels and cell markup used in the site's pages.
EXCHANGE_BLOCK = "ix"
TABLE_BLOCKS = ("prefixes", "prefixes6", "peers", "peers6", EXCHANGE_BLOCK)
BLOCKS = {name: DIV.with_id(name) for name in (*TABLE_BLOCKS, "footer")}
COUNT_LABELS = ("Prefixes Originated (v4): ", "Prefixes Originated (v6): ")
ADDRESS_CELL_TAGS = '<td class="font-small">|</td>'
ADDRESS_BREAK = "<br/?>"


def _extract_table_records(
    page: Column, block: str, parse_row: Callable[[Column], Column]
) -> Column:
    return F.transform(
        F.transform(table_rows(find(page, BLOCKS[block])), row_cells), parse_row
    )


def prefix_records(page: Column, block: str) -> Column:
    def parse_prefix_row(cells: Column) -> Column:
        return F.array(
            text(find(F.get(cells, 0), LINK)), bind_value(text(F.get(cells, 1)), strip)
        )

    return _extract_table_records(page, block, parse_prefix_row)


def peer_records(page: Column, block: str) -> Column:
    def parse_peer_row(cells: Column) -> Column:
        return F.transform(
            texts(
                F.array(F.get(cells, 1), F.get(cells, 2), find(F.get(cells, 3), LINK))
            ),
            strip,
        )

    return _extract_table_records(page, block, parse_peer_row)


def _address_list(cell: Column) -> Column:
    """Return the cell's raw content with ``<br>`` tags as commas. Other markup is kept to match the stored keys."""
    return F.regexp_replace(
        F.regexp_replace(source_markup(cell), ADDRESS_CELL_TAGS, ""), ADDRESS_BREAK, ","
    )


def exchange_records(page: Column) -> Column:
    """Extract exchange records. The page must be normalised with the raw markup of ``EXCHANGE_BLOCK`` preserved."""

    def parse_exchange_row(cells: Column) -> Column:
        name_and_location = texts(
            F.array(find(F.get(cells, 0), LINK), F.get(cells, 1), F.get(cells, 2))
        )
        addresses = F.transform(
            F.array(F.get(cells, 3), F.get(cells, 4)), _address_list
        )
        return F.transform(
            F.concat(name_and_location, addresses),
            lambda value: strip(remove_line_feeds(value)),
        )

    return _extract_table_records(page, EXCHANGE_BLOCK, parse_exchange_row)


def count_records(page: Column) -> Column:
    """Extract prefix counts from the visible text and the date from the footer. Emit no record if all are missing."""
    counts = F.array(
        [extract_digits_after_label(page, label) for label in COUNT_LABELS]
    )
    date_text = F.array_join(
        F.slice(words(text(find(page, BLOCKS["footer"]))), 2, 3), " "
    )
    record = F.array_append(
        counts, bind_value(date_text, parse_written_date).cast("string")
    )
    return F.filter(F.array(record), lambda cells: F.exists(cells, F.isnotnull))
