"""Run vectorized functions over size-bounded Arrow batches, regardless of the session's batch size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vectorized code allocates temporaries many times the size of its input, and these should fit in the CPU cache.
BATCH_BYTES = 1 << 20


def _split_batch(batch: pa.Array | pa.RecordBatch, max_bytes: int) -> Iterator:
    if batch.nbytes <= max_bytes or len(batch) <= 1:
        yield batch
    else:
        yield from _split_batch(batch.slice(0, len(batch) // 2), max_bytes)
        yield from _split_batch(batch.slice(len(batch) // 2), max_bytes)


def _resize_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for chunk in (
        chunk
        for batch in batches
        for chunk in _split_batch(batch, max_bytes)
        if len(chunk)
    ):
        if buffer and buffer_bytes + chunk.nbytes > max_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffer_bytes = [], 0
        buffer.append(chunk)
        buffer_bytes += chunk.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Map each batch to output columns with ``func``. Only single-row batches may exceed ``max_bytes``."""
    return df.mapInArrow(
        lambda batches: map(
            pa.record_batch, map(func, _resize_batches(batches, max_bytes))
        ),
        schema,
    )


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a text column in batches using an Arrow UDF.

    The UDF is marked nondeterministic only to stop the optimizer from duplicating it into a filter.
    """

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in _split_batch(texts, BATCH_BYTES)]
        )

    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()(text)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split the values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )
