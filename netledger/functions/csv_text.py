"""Column expressions for CSV text stored as one whole file per row.

``from_csv`` parses one record at a time and tolerates malformed input. Archive audits need to split a
file into records and check each record's actual field count, which these expressions support.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_END = "\r\n"


def split_records(file_text: Column | str) -> Column:
    """Split a file into non-empty records on unquoted CRLF or LF, dropping any byte order mark."""
    return F.regexp_extract_all(
        file_text, F.lit(r'(?!\A﻿)(?:[^"\r\n]+|\r(?!\n)|"[^"]*"?)++'), 0
    )


def split_cells(record: Column | str) -> Column:
    """Split a record into unquoted, untrimmed cells. Return null if a quote is unterminated."""
    cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(r'\G((?:[^",]+|"[^"]*")*+),'), 1
    )
    unquoted = F.transform(
        cells,
        lambda cell: F.replace(
            F.regexp_replace(cell, r'"((?:[^"]+|"")*+)"', "$1"), F.lit('""'), F.lit('"')
        ),
    )
    has_no_quotes = ~F.contains(record, F.lit('"'))
    quotes_balanced = F.regexp_count(record, F.lit('"')) % 2 == 0
    return F.when(has_no_quotes, F.split(record, ",")).when(quotes_balanced, unquoted)


def render_record(cells: Column, null_text: str) -> Column:
    """Serialize a CRLF-terminated CSV record, quoting only cells that contain a comma, quote or line break."""

    def quote_if_needed(cell: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(cell.rlike(r'[,"\r\n]'), quoted).otherwise(cell)

    return F.concat(
        F.array_join(F.transform(cells, quote_if_needed), ",", null_text),
        F.lit(LINE_END),
    )
