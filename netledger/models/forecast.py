"""Forecast how many IPv4 prefixes each network originates.

A single linear model for all networks predicts the change in log count since the last reading.
It has no intercept and is regularized towards zero, so without signal it predicts the last known value.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netledger.operators.history import daily_count_readings, last_date
from netledger.sources.tables import read_table
from netledger.storage import Scratch, join_path, output_path, write_and_read

HORIZON_DAYS = 7
RECENT_READINGS = 5
# Larger log changes are one-off outliers, clipped so they do not dominate the fit or get extrapolated.
MAX_LOG_CHANGE = 0.5


def _clip_change(change_expr: str) -> str:
    return f"least(greatest(coalesce({change_expr}, 0), -{MAX_LOG_CHANGE}), {MAX_LOG_CHANGE})"


def build_forecast_features(readings: DataFrame) -> DataFrame:
    """Build point-in-time features for each reading as of its forecast ``origin``, the day before its week starts.

    ``day`` and ``origin`` are offsets from the cutoff, so origin 0 is the forecast week and earlier
    weeks provide training examples. Expects at most one reading per network per day.
    """
    expanding_window = Window.partitionBy("asn").orderBy("day")
    rolling_window = expanding_window.rowsBetween(1 - RECENT_READINGS, 0)
    history_stats = F.struct(
        F.col("day").alias("last_day"),
        F.col("reading").alias("last_known"),
        (
            F.regr_sxy("level", "day").over(expanding_window)
            / (F.regr_sxx("level", "day").over(expanding_window) + 100)
        ).alias("slope"),
        F.reverse(F.collect_list("level").over(rolling_window)).alias("recent"),
    )
    prior_weeks_window = (
        Window.partitionBy("asn")
        .orderBy("origin")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    feature_exprs = [
        _clip_change("slope * (day - last_day)"),
        _clip_change("array_sort(recent)[CAST(size(recent) / 2 AS int)] - recent[0]"),
        _clip_change("(day - last_day) / 100"),
    ]
    return (
        readings.selectExpr(
            "*",
            "log1p(reading) AS level",
            f"day - 1 - pmod(day - 1, {HORIZON_DAYS}) AS origin",
        )
        .withColumn("known", history_stats)
        .withColumn("known", F.max("known").over(prior_weeks_window))
        .filter("known IS NOT NULL")
        .select("*", "known.*")
        .selectExpr(
            "origin",
            "asn",
            "snapshot_date",
            "reading AS actual",
            "last_known",
            f"array({', '.join(feature_exprs)}) AS features",
            f"{_clip_change('level - recent[0]')} AS label",
        )
    )


def _fit_model(examples: DataFrame) -> LinearRegressionModel:
    # Add one synthetic example per feature, with only that feature set and a zero label. This shrinks the
    # coefficients towards zero and allows fitting even when the history is too short to yield training data.
    prior_examples = examples.sparkSession.range(3, numPartitions=1).selectExpr(
        "transform(sequence(0, 2), index -> if(index = id, 0.5D, 0D)) AS features",
        "0D AS label",
    )
    training_data = (
        examples.select("features", "label")
        .union(prior_examples)
        .withColumn("features", array_to_vector("features"))
    )
    return LinearRegression(fitIntercept=False, solver="normal").fit(training_data)


def prefix_count_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the last stored week using only earlier data, and return the forecasts with the actual values.

    Saves the model, the forecasts, and the root mean squared log error of the model and a last-known-value baseline.
    """
    counts = read_table(spark, data_dir, "prefix_counts")
    readings = (
        daily_count_readings(counts.filter("site = 'routing'"))
        .filter("ip_version = 4")
        .withColumn(
            "day", F.datediff("snapshot_date", last_date(counts)) + HORIZON_DAYS
        )
    )
    path = output_path(spark, output_dir, "prefix_forecast")
    with Scratch(spark) as scratch:
        examples = scratch.stage(build_forecast_features(readings))
        _fit_model(examples.filter("origin < 0")).save(join_path(path, "model"))
        test_data = examples.filter("origin = 0").withColumn(
            "features", array_to_vector("features")
        )
        scored = LinearRegressionModel.load(join_path(path, "model")).transform(
            test_data
        )
        forecast_expr = f"greatest((1 + last_known) * exp({_clip_change('prediction')}) - 1, 0) AS forecast"
        forecasts = write_and_read(
            scored.selectExpr(
                "asn", "snapshot_date", "actual", "last_known", forecast_expr
            ),
            join_path(path, "predictions"),
        )
    forecasts.selectExpr(
        "count(*) AS n_forecasts",
        "sqrt(avg(pow(log1p(forecast) - log1p(actual), 2))) AS error",
        "sqrt(avg(pow(log1p(last_known) - log1p(actual), 2))) AS last_known_error",
    ).write.json(join_path(path, "evaluation"))
    return forecasts
