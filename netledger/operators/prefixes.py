"""Operators for address blocks, represented as ``ip_version`` and ``bits`` (see ``functions.addresses``).

A block has at most 128 supernets, so containment uses an equi-join on those instead of a range join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netledger.functions.addresses import parse_prefix
from netledger.operators.combine import lookup

_LIMB_BITS = 32
_LIMBS = 128 // _LIMB_BITS


def with_parsed_prefix(rows: DataFrame) -> DataFrame:
    """Parse ``prefix`` into ``verdict`` and ``bits``, using a generator so downstream filters do not re-parse it."""
    return rows.select(
        "*", F.inline(F.array(parse_prefix("prefix", F.col("ip_version"))))
    )


def valid_blocks(rows: DataFrame) -> DataFrame:
    """Keep rows with a valid ``prefix`` and replace that column with ``bits``."""
    return with_parsed_prefix(rows).filter("bits IS NOT NULL").drop("prefix", "verdict")


def containing_blocks(blocks: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Pair each distinct block with every containing block (``cover``) in its group, including itself.

    Only the prefix lengths present in the group (at most 129) are checked.
    """
    prefix_lengths = blocks.groupBy(*group_by).agg(
        F.collect_set(F.length("bits")).alias("lengths")
    )
    supernets = F.expr(
        "explode(transform(filter(lengths, n -> n <= length(bits)), n -> left(bits, n))) AS cover"
    )
    candidates = lookup(blocks, prefix_lengths, group_by).select(
        *group_by, "bits", supernets
    )
    return lookup(
        candidates,
        blocks.select(*group_by, F.col("bits").alias("cover")),
        [*group_by, "cover"],
        "left_semi",
    )


def _fully_covered_blocks(
    disjoint_blocks: DataFrame, group_by: Sequence[str], length_bounds: DataFrame
) -> DataFrame:
    """Return every block fully covered by ``disjoint_blocks``, including those blocks themselves.

    A block ``depth`` levels below an ancestor covers 2**-depth of it. These fractions are summed
    exactly, as a fixed-point number in 32-bit limbs.
    """
    ancestors = lookup(disjoint_blocks, length_bounds, group_by).selectExpr(
        *group_by,
        "bits",
        "n_listed",
        "explode(sequence(0, length(bits) - shortest)) AS depth",
    )
    limb_index_sql = f"greatest(depth - 1, 0) DIV {_LIMB_BITS}"
    coverage_sql = "0"
    for i in reversed(range(_LIMBS)):
        limb_sum_sql = f"sum(if({limb_index_sql} = {i}, shiftleft(1L, {(i + 1) * _LIMB_BITS} - depth), 0))"
        coverage_sql = (
            f"{limb_sum_sql} + shiftright(CAST({coverage_sql} AS bigint), {_LIMB_BITS})"
        )
    return (
        ancestors.withColumn("bits", F.expr("left(bits, length(bits) - depth)"))
        .groupBy(*group_by, "bits")
        .agg(F.sum("n_listed").alias("n_listed"), F.expr(coverage_sql).alias("share"))
        .filter(F.col("share") == 2**_LIMB_BITS)
    )


def aggregate_blocks(blocks: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Merge each group's distinct blocks into the fewest blocks that cover the same addresses.

    ``n_listed`` is the number of input blocks within each output block.
    """
    outermost_blocks = (
        containing_blocks(blocks, group_by)
        .groupBy(*group_by, "bits")
        .agg(F.min("cover").alias("cover"))
        .groupBy(*group_by, F.col("cover").alias("bits"))
        .agg(F.count("*").alias("n_listed"))
    )
    # n blocks cannot cover a supernet more than n times the size of the largest block.
    min_prefix_length = F.expr(
        "CAST(greatest(min(length(bits)) - ceil(log2(count(*))), 0) AS int) AS shortest"
    )
    covered_blocks = _fully_covered_blocks(
        outermost_blocks, group_by, blocks.groupBy(*group_by).agg(min_prefix_length)
    )
    # A fully covered block is maximal if and only if its sibling is not fully covered.
    return (
        covered_blocks.groupBy(
            *group_by,
            F.expr("if(bits = '', NULL, left(bits, length(bits) - 1)) AS parent"),
        )
        .agg(
            F.count("*").alias("halves"),
            F.min("bits").alias("bits"),
            F.min("n_listed").alias("n_listed"),
        )
        .filter("halves = 1")
        .select(*group_by, "bits", "n_listed")
    )
