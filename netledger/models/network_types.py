"""Classify networks by type based on their peering footprint."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.functions.quantities import speed_mbps
from netledger.models.features import FOOTPRINT_COUNTS, with_distinct_counts
from netledger.sources.tables import read_table
from netledger.storage import Scratch, join_path, output_path, write_and_read

MAX_TYPES = 100

FEATURE_COUNTS = {
    **FOOTPRINT_COUNTS,
    "n_ports": ("public_peering", "ipaddr4"),
    "n_countries": ("private_peering", "country"),
    "n_prefixes_v6": ("prefixes", "if(ip_version = 6, prefix, NULL)"),
    "n_peers_v6": ("peers", "if(ip_version = 6, peer, NULL)"),
}


def _build_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``features`` for every watched network, flagging about 25% as ``held_out`` based on a hash of the ASN."""
    speeds = (
        read_table(spark, data_dir, "public_peering")
        .groupBy("asn")
        .agg(F.avg(F.log1p(speed_mbps("speed"))).alias("log_speed"))
    )
    feature_exprs = [
        *(f"log1p({name})" for name in FEATURE_COUNTS),
        *(f"sign({name})" for name in FOOTPRINT_COUNTS),
        "coalesce(log_speed, 0)",
    ]
    return (
        with_distinct_counts(spark, data_dir, FEATURE_COUNTS)
        .join(speeds, "asn", "left")
        .selectExpr(
            "asn",
            "md5(asn) < '4' AS held_out",
            "net_type",
            f"array({', '.join(feature_exprs)}) AS features",
        )
    )


def train_classifier(labelled_examples: DataFrame, path: str) -> None:
    """Save the label counts and, given at least two labels, a logistic regression with labels indexed by frequency."""
    label_counts = labelled_examples.groupBy("net_type").count()
    labels = _labels_by_frequency(
        write_and_read(label_counts, join_path(path, "labels"))
    )
    if len(labels) > 1:
        label_index = F.array_position(F.lit(labels), F.col("net_type")) - 1
        training_data = labelled_examples.select(
            array_to_vector("features").alias("features"), label_index.alias("label")
        )
        LogisticRegression(family="multinomial", regParam=0.003, tol=1e-4).fit(
            training_data
        ).save(join_path(path, "model"))


def _labels_by_frequency(label_counts: DataFrame) -> list[str]:
    counts = label_counts.take(MAX_TYPES + 1)
    if len(counts) > MAX_TYPES:
        raise ValueError(
            f"The watch list has more than {MAX_TYPES} kinds of network; net_type should be a label."
        )
    return [
        label
        for label, _ in sorted(counts, key=lambda row: (-row["count"], row["net_type"]))
    ]


def classify(examples: DataFrame, path: str) -> DataFrame:
    """Add the saved model's ``predicted_type`` and ``confidence``, and its majority class as ``commonest_type``."""
    labels = _labels_by_frequency(
        examples.sparkSession.read.parquet(join_path(path, "labels"))
    )
    if len(labels) > 1:
        model = LogisticRegressionModel.load(join_path(path, "model"))
        scored = model.transform(
            examples.withColumn("features", array_to_vector("features"))
        )
        scored = scored.withColumn(
            "confidence", F.array_max(vector_to_array("probability"))
        )
    else:
        confidence = F.lit(1 if labels else None).cast("double")
        scored = examples.withColumns(
            {"prediction": F.lit(0), "confidence": confidence}
        )
    label_names = F.lit(labels).cast("array<string>")
    return scored.withColumns(
        {
            "predicted_type": F.get(label_names, F.col("prediction").cast("int")),
            "commonest_type": F.get(label_names, 0),
        }
    )


def network_type_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the type of every watched network, including those with no label in the watch list.

    Saves the model, the predictions, and the holdout accuracy of the model and a majority-class baseline.
    """
    path = output_path(spark, output_dir, "network_types")
    with Scratch(spark) as scratch:
        examples = scratch.stage(_build_examples(spark, data_dir))
        train_classifier(examples.filter("NOT held_out AND net_type IS NOT NULL"), path)
        output_cols = ["asn", "held_out", "net_type", "predicted_type", "confidence"]
        scored = classify(examples, path).select(*output_cols, "commonest_type")
        predictions = write_and_read(scored, join_path(path, "predictions"))
    predictions.filter("held_out AND net_type IS NOT NULL").selectExpr(
        "count(*) AS n_held_out",
        "avg(CAST(predicted_type = net_type AS int)) AS accuracy",
        "avg(CAST(commonest_type = net_type AS int)) AS baseline_accuracy",
    ).write.json(join_path(path, "evaluation"))
    return predictions.select(output_cols)
