"""Insert-if-absent logic shared by all loads.

Both sides are deduplicated by key before the join. The join then reuses the partitioning of the
two aggregations, and duplicates on either side cannot skew it.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netledger.functions.worker_memory import process_batches
from netledger.operators.ordering import first_per_key


def _distinct_keys(stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct stored keys, partitioned to match the output of :func:`first_per_key`."""
    return stored.select(*reversed(key)).distinct()


def select_new_rows(
    batch: DataFrame, stored: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the rows to insert: the first batch row for each key that is not already stored."""
    return first_per_key(batch, key, order_by).join(
        _distinct_keys(stored, key), list(key), "left_anti"
    )


def flag_new_rows(
    batch: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    **totals: Column
) -> DataFrame:
    """Return the first batch row for each key, with the key's row count ``n_read`` and an ``is_new`` flag."""
    stored_keys = _distinct_keys(stored, key).withColumn("is_new", F.lit(False))
    deduplicated = first_per_key(batch, key, order_by, n_read=F.count("*"), **totals)
    return deduplicated.join(stored_keys, list(key), "left").withColumn(
        "is_new", F.coalesce("is_new", F.lit(True))
    )


def audit_inserts(
    decisions: DataFrame, by: Sequence[str], **totals: Column
) -> DataFrame:
    """Aggregate the output of :func:`flag_new_rows` into counts of read, inserted and duplicate rows."""
    aggregates = {
        **totals,
        "n_read": F.sum("n_read"),
        "n_inserted": F.count_if("is_new"),
    }
    audit = decisions.groupBy(*by).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return audit.withColumn("n_duplicate", F.expr("n_read - n_inserted"))


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle or state.

    Streaming ``dropDuplicates`` shuffles every row, which would send all copies of a hot record to one task.
    """

    def deduplicate_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        # Avoid Arrow's built-in grouping and NumPy conversions, which would import pandas in every worker.
        codes = [
            np.from_dlpack(column.dictionary_encode("encode").indices)
            for column in batch.columns
        ]
        first_indices = np.sort(
            np.unique(np.column_stack(codes), axis=0, return_index=True)[1]
        ).astype(np.int64)
        yield batch.take(
            pa.Array.from_buffers(
                pa.int64(), len(first_indices), [None, pa.py_buffer(first_indices)]
            )
        )

    return rows.mapInArrow(
        lambda batches: process_batches(deduplicate_batch, batches), rows.schema
    )
