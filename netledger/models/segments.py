"""Cluster networks by footprint using k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.models.features import FOOTPRINT_COUNTS, with_distinct_counts
from netledger.session import run_concurrently
from netledger.storage import Scratch, output_path, stage

# k-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
KMEANS_RESTARTS = 4


def fit_centres(points: DataFrame, segments: int) -> list[list[float]]:
    """Fit up to ``segments`` k-means centres on the ``point`` column, sorted by ascending footprint."""
    with Scratch(points.sparkSession) as scratch:
        weighted_points = scratch.stage(
            points.groupBy("point").count().sortWithinPartitions("point")
        )
        if weighted_points.count() <= segments:
            return sorted((row["point"] for row in weighted_points.collect()), key=sum)
        training_data = weighted_points.withColumn("features", array_to_vector("point"))
        estimators = [
            KMeans(k=segments, seed=seed, weightCol="count", maxIter=50, tol=1e-3)
            for seed in range(KMEANS_RESTARTS)
        ]
        models = run_concurrently(
            points.sparkSession,
            [partial(estimator.fit, training_data) for estimator in estimators],
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted((centre.tolist() for centre in best_model.clusterCenters()), key=sum)


def network_footprint_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 4
) -> DataFrame:
    """Return each watched network's footprint and segment, and save the cluster centres.

    Segments group similar networks for comparison. Counts are log-transformed so that a few very
    large networks do not form their own clusters.
    """
    footprints = stage(
        with_distinct_counts(spark, data_dir, FOOTPRINT_COUNTS).select(
            "asn", *FOOTPRINT_COUNTS
        )
    )
    points = footprints.withColumn(
        "point", F.array([F.log1p(name) for name in FOOTPRINT_COUNTS])
    )
    centres = F.lit(fit_centres(points, segments)).cast("array<array<double>>")
    segment_centres = spark.range(1, numPartitions=1).select(
        F.posexplode(centres).alias("segment", "centre")
    )
    segment_centres.write.parquet(output_path(spark, output_dir, "segment_centres"))

    def squared_distance(centre):
        diffs = F.zip_with("point", centre, lambda x, y: x - y)
        return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)

    return points.withColumn(
        "distances", F.transform(centres, squared_distance)
    ).selectExpr(
        *footprints.columns,
        "CAST(array_position(distances, array_min(distances)) - 1 AS int) AS segment"
    )
