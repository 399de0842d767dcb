"""Helpers for nested column expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark does no subexpression elimination inside lambdas."""
    return F.transform(F.array(value), func)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap the value in a one-row generator so the optimizer cannot inline its expression into each filter on it."""
    return F.explode(F.array(value))


def concat_tagged_arrays(
    arrays: Mapping[str, Column], tag_field: str, item_field: str
) -> Column:
    """Concatenate named arrays into one of (``tag_field``, ``pos``, ``item_field``) structs, skipping null arrays."""

    def tag_items(name: str, items: Column) -> Column:
        label = F.lit(name).alias(tag_field)
        return F.transform(
            items,
            lambda value, pos: F.struct(
                label, pos.alias("pos"), value.alias(item_field)
            ),
        )

    return F.flatten(
        F.array_compact(
            F.array([tag_items(name, items) for name, items in arrays.items()])
        )
    )
