"""Spans of a text as arrays of structs, with built-in functions only.

``start`` and ``end`` count code points from 0, and ``end`` is exclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netledger.functions.arrays import bind_value


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it, by doubling; ``combine`` must take 0 as neutral.

    Appending to an array inside ``aggregate`` would copy it once per value.
    """

    def reach_back(totals: Column, step: Column) -> Column:
        distance = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            totals,
            lambda total, at: combine(
                total, F.coalesce(F.get(totals, at - distance), F.lit(0))
            ),
        )

    def all_steps(start: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(start) + 1).cast("int")),
            start,
            reach_back,
        )

    return bind_value(values, all_steps)


def find_regex_spans(text: Column, pattern: str, context: int) -> Column:
    """The leftmost non-overlapping matches of a pattern that never matches nothing; null if there are none.

    Each has its ``start``, ``end`` and ``value``, and up to ``context`` characters ``before`` and
    ``after`` it that belong to no other match.
    """

    def placed(values: Column, gaps: Column) -> Column:
        def match(end: Column, at: Column) -> Column:
            return F.struct(
                (end - F.length(values[at])).alias("start"),
                end.alias("end"),
                values[at].alias("value"),
                F.substring(gaps[at], -context, context).alias("before"),
                F.substring(gaps[at + 1], 1, context).alias("after"),
            )

        steps = F.transform(
            values, lambda value, at: F.length(gaps[at]) + F.length(value)
        )
        return F.transform(_prefix_scan(steps, lambda one, other: one + other), match)

    def all_placed(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            bind_value(F.split(text, pattern), lambda gaps: placed(values, gaps)),
        )

    return bind_value(F.regexp_extract_all(text, F.lit(pattern), 0), all_placed)


def mask_spans(text: Column, spans: Column, mask: Callable[[Column], Column]) -> Column:
    """The text with ``mask(span)`` in place of each span. They come sorted by start; overlapping ones share a mask."""

    def pieces(spans: Column, covered: Column) -> Column:
        def up_to(span: Column, at: Column) -> Column:
            done = F.coalesce(F.get(covered, at - 1), F.lit(0))
            return F.when(
                span.start >= done,
                F.concat(F.substr(text, done + 1, span.start - done), mask(span)),
            )

        return F.concat(
            F.array_join(F.transform(spans, up_to), ""),
            F.substr(text, F.array_max(covered) + 1),
        )

    def mask_all(spans: Column) -> Column:
        rewritten = bind_value(
            _prefix_scan(spans.end, F.greatest), lambda covered: pieces(spans, covered)
        )
        return F.when(F.size(spans) > 0, rewritten).otherwise(text)

    return bind_value(spans, mask_all)


def replace_text(documents: DataFrame, text: Column) -> DataFrame:
    """The documents with a new ``text``. Where it changed, ``n_chars`` follows if there is such a column."""
    others = [name for name in documents.columns if name != "text"]
    both = documents.select(F.struct("*").alias("old"), text.alias("new"))
    columns = {name: both.old[name] for name in others} | {"text": both.new}
    if "n_chars" in columns:
        resized = F.when(both.new != both.old.text, F.length("new")).otherwise(
            both.old.n_chars
        )
        columns["n_chars"] = resized.cast(documents.schema["n_chars"].dataType)
    return both.select(*(columns[name].alias(name) for name in documents.columns))
