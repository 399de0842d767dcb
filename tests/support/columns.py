"""Helpers for evaluating column expressions and inspecting query plans."""

from contextlib import contextmanager

from pyspark.sql import functions as F


def evaluate(spark, expression, inputs):
    """Return the value of ``expression(column)`` for each input text, in input order."""
    df = spark.range(1).select(
        F.explode(F.lit(list(inputs)).cast("array<string>")).alias("text")
    )
    return [value for (value,) in df.select(expression(F.col("text"))).collect()]


def assert_evaluates_to(spark, expression, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases))) == cases


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values: dict):
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
