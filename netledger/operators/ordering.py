"""Ordering and ranking operators that avoid sorting an entire group in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netledger.operators.combine import lookup
from netledger.storage import Scratch, stage

ROWS_PER_CHUNK = 100_000
ROWS_PER_TASK = 250_000
FIRST_CHUNK_ROWS = 16

# Number of low bits in which ``monotonically_increasing_id`` stores a row's position within its partition.
_POSITION_BITS = 33


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row for each key by ``order_by``, with optional aggregates over all of the key's rows.

    Partial aggregation collapses duplicates of a hot key before the shuffle. List key columns from
    coarse to fine: the aggregation sorts by the last column first, which then resolves most comparisons.
    """
    non_key_columns = [name for name in rows.columns if name not in key]
    first_row = F.min_by(F.struct(*non_key_columns), F.struct(*order_by)).alias(
        "_first"
    )
    grouped = rows.groupBy(*reversed(key)).agg(
        first_row, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select(*key, "_first.*", *aggregates)


def top_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based rank as ``place``.

    Spark also applies the limit before the shuffle, so each task sends at most ``limit`` rows per
    group regardless of the group's size.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(F.col("place") <= limit)


def number_rows(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add a ``row_number`` within groups of any size, or across all rows if ``group_by`` is empty.

    Rows are range-partitioned, so a large group spans many tasks. Only the per-partition counts go
    through a cumulative sum. Staging fixes the range boundaries, which are determined by sampling.
    """
    sorted_rows = rows.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    indexed = (scratch.stage if scratch else stage)(
        sorted_rows.withColumn("_mark", F.monotonically_increasing_id())
    )
    indexed = indexed.withColumn("_range", F.shiftright("_mark", _POSITION_BITS))
    partition_stats = indexed.groupBy(*group_by, "_range").agg(
        F.count("*").alias("_size"), F.max("_mark").alias("_last_mark")
    )
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*group_by).orderBy("_range")
    )
    offsets = partition_stats.select(
        *group_by, "_range", (cumulative_count - F.col("_last_mark")).alias("_shift")
    )
    return lookup(indexed, offsets, [*group_by, "_range"]).select(
        *rows.columns, F.expr("_mark + _shift").alias(output_column)
    )


def with_increasing_ids(
    rows: DataFrame,
    order_by: Sequence[str],
    output_column: str,
    reserve_ids: Callable[[int], int],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add unique ids that increase with ``order_by``, which must have no ties so that task retries are deterministic.

    Each range partition assigns ids from its own block, which needs only one shuffle but leaves
    gaps. ``reserve_ids`` takes the number of ids required and returns the last id already in use.
    """
    row_count = rows.count()
    num_partitions = row_count // rows_per_task + 1
    block_size = min(row_count, 2**_POSITION_BITS)
    first_id = (
        F.lit(reserve_ids(num_partitions * block_size) + 1)
        + F.spark_partition_id().cast("long") * block_size
    )
    position = F.monotonically_increasing_id() % 2**_POSITION_BITS
    return (
        rows.repartitionByRange(num_partitions, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(output_column, first_id + position)
    )


def join_top_rows(
    requests: DataFrame,
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    scratch: Scratch | None = None,
) -> DataFrame:
    """Join each request to the first ``wanted`` rows of its group, and add ``group_size``.

    Each group is split into chunks whose size grows with the square root of the rank. A small request
    joins to few rows regardless of group size, and a large one is spread across many tasks.
    """

    def get_chunk_index(rank: Column) -> Column:
        return F.floor(F.sqrt((rank - 1) / FIRST_CHUNK_ROWS))

    ranked = number_rows(rows, group_by, order_by, "_place", scratch).withColumn(
        "_chunk", get_chunk_index(F.col("_place"))
    )
    requests_with_size = lookup(
        requests,
        ranked.groupBy(*group_by).agg(F.count("*").alias("group_size")),
        group_by,
    )
    chunk_indices = F.sequence(
        F.lit(0).cast("long"), get_chunk_index(F.least("wanted", "group_size"))
    )
    joined = lookup(
        requests_with_size.withColumn("_chunk", F.explode(chunk_indices)),
        ranked,
        [*group_by, "_chunk"],
    )
    return joined.filter("_place <= wanted").drop("_place", "_chunk")


def forward_fill(
    rows: DataFrame,
    group_by: str,
    position_column: str,
    column: str,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Forward-fill nulls in ``column`` within each group, ordered by the integer ``position_column``.

    Positions must be unique within a group. Each group is filled in chunks of consecutive positions,
    and only each chunk's last non-null value is carried over to later chunks.
    """
    chunked = rows.withColumn(
        "_chunk", F.floor(F.col(position_column) / rows_per_chunk)
    )
    last_non_null = F.max_by(
        column, F.when(F.col(column).isNotNull(), F.col(position_column))
    )
    preceding_chunks_window = (
        Window.partitionBy(group_by)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_values = (
        chunked.groupBy(group_by, "_chunk")
        .agg(last_non_null.alias("_closing"))
        .select(
            group_by,
            "_chunk",
            F.last("_closing", ignorenulls=True)
            .over(preceding_chunks_window)
            .alias("_inherited"),
        )
        .filter("_inherited IS NOT NULL")
    )
    fill_window = (
        Window.partitionBy(group_by, "_chunk")
        .orderBy(position_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        chunked.withColumn(column, F.last(column, ignorenulls=True).over(fill_window))
        .join(carryover_values, [group_by, "_chunk"], "left")
        .withColumn(column, F.coalesce(column, "_inherited"))
        .select(*rows.columns)
    )


def split_by_range(rows: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Split rows into up to ``num_batches`` equal-width ranges of an integer or date column, in ascending order."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    if low is None:
        return []
    upper_bounds = sorted(
        {low + (high - low) * i // num_batches for i in range(1, num_batches + 1)}
    )
    lower_filters = [
        F.col(column) >= low,
        *(F.col(column) > upper_bound for upper_bound in upper_bounds),
    ]
    return [
        rows.filter(lower_filter & (F.col(column) <= upper_bound))
        for lower_filter, upper_bound in zip(lower_filters, upper_bounds)
    ]
