"""Time series of prefix counts declared in the registry and observed in routing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.operators.history import date_window, daily_count_readings, last_date
from netledger.sources.tables import read_table


def prefix_counts_daily_fill(
    spark: SparkSession, data_dir: str, max_days_carried: int = 6
) -> DataFrame:
    """Resample irregular readings to a daily series, forward-filling each for up to ``max_days_carried`` days."""
    counts_df = read_table(spark, data_dir, "prefix_counts")
    series_keys = ["asn", "site", "ip_version"]
    fill_end_date = F.least(
        F.lead("snapshot_date").over(date_window(*series_keys)) - 1,
        F.col("snapshot_date") + max_days_carried,
        "history_end",
    )
    return (
        daily_count_readings(counts_df)
        .withColumn("history_end", last_date(counts_df))
        .withColumn("days", F.datediff(fill_end_date, "snapshot_date"))
        .selectExpr(
            *series_keys,
            "snapshot_date",
            "reading",
            "explode(sequence(0, days)) AS days_carried"
        )
        .selectExpr(
            *series_keys,
            "snapshot_date + days_carried AS series_date",
            "reading AS prefix_count",
            "days_carried"
        )
    )


def prefix_limit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each observed prefix count with the network's latest declared limit as of that date."""
    declaration = F.expr(
        "if(declared IS NULL, NULL, struct(declared, snapshot_date AS declared_on))"
    )
    status = "CASE WHEN observed > declared THEN 'over' WHEN observed <= declared THEN 'within' ELSE 'undeclared' END"
    return (
        daily_count_readings(read_table(spark, data_dir, "prefix_counts"))
        .groupBy("asn", "ip_version", "snapshot_date")
        .agg(
            F.expr("max(reading) FILTER (WHERE site = 'routing') AS observed"),
            F.expr("max(reading) FILTER (WHERE site = 'registry') AS declared"),
        )
        .withColumn(
            "in_force",
            F.last(declaration, ignorenulls=True).over(
                date_window("asn", "ip_version")
            ),
        )
        .filter("observed IS NOT NULL")
        .select("asn", "ip_version", "snapshot_date", "observed", "in_force.*")
        .withColumn("status", F.expr(status))
    )
