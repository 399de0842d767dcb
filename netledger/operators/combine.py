"""Unions and joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TILE = 1000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup(
    rows: DataFrame, facts: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` (many per key) to ``facts`` (few per key), allowing skewed keys to be split across tasks.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle and nothing downstream relies on the join's partitioning. Aggregating ``facts`` on
    the join key breaks the first condition, and grouping by that key afterwards breaks the second.
    Also joining on the key's hash restores both. ``facts`` is still broadcast if its measured size is small.
    """
    key_hash = F.xxhash64(*on)
    joined = rows.withColumn("_route", key_hash).join(
        facts.withColumn("_route", key_hash), ["_route", *on], how
    )
    return joined.drop("_route")


def tiled_join(
    left: DataFrame, right: DataFrame, on: str, rows_per_tile: int = ROWS_PER_TILE
) -> DataFrame:
    """Run a salted many-to-many join that spreads each key's output across tasks in tiles of bounded size.

    AQE only measures a join's input, which stays small even when one key's output is huge.
    Keys that fit in one tile are not replicated. Both sides are read twice.
    """
    tile_counts = (
        union_all(
            [left.selectExpr(on, "1 AS _left"), right.selectExpr(on, "1 AS _right")]
        )
        .groupBy(on)
        .agg(
            *(
                F.ceil(F.count(side) / rows_per_tile).alias(f"{side}_tiles")
                for side in ("_left", "_right")
            )
        )
        .filter("_left_tiles > 0 AND _right_tiles > 0")
    )
    salted_key = [on, "_left", "_right"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(*rows.columns), f"{side}_tiles").alias(side)
        other_salts = F.expr(
            f"explode(sequence(0L, {other_side}_tiles - 1)) AS {other_side}"
        )
        return (
            lookup(rows, tile_counts, [on])
            .select(*rows.columns, salt, other_salts)
            .repartition(num_partitions, *salted_key)
        )

    return (
        salt_and_replicate(left, "_left", "_right")
        .join(salt_and_replicate(right, "_right", "_left"), salted_key)
        .drop("_left", "_right")
    )
