"""PageRank by power iteration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.graph.edges import load_current_edges
from netledger.operators.combine import lookup
from netledger.storage import Scratch, stage

# Iterations in one query plan reuse a single shuffle of the edges, but too many make planning slow.
ITERATIONS_PER_PLAN = 5


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``score`` after a fixed number of iterations from uniform scores."""
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.stage(edges)
        degrees = scratch.stage(edges.groupBy("node").agg(F.count("*").alias("degree")))
        uniform_score = 1 / max(degrees.count(), 1)
        scores = degrees.withColumn("score", F.lit(uniform_score))
        new_score = ((1 - damping) * uniform_score + damping * F.sum("share")).alias(
            "score"
        )
        for iteration in range(iterations):
            if iteration and iteration % ITERATIONS_PER_PLAN == 0:
                scores = scratch.stage(scores)
                scratch.keep_only(edges, scores)
            contribs = scores.selectExpr("node AS neighbour", "score / degree AS share")
            scores = (
                lookup(edges, contribs, ["neighbour"])
                .groupBy("node")
                .agg(F.count("*").alias("degree"), new_score)
            )
        return stage(scores)


def peer_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each network's PageRank in the current neighbour graph. Scores sum to 1."""
    with Scratch(spark) as scratch:
        return pagerank(load_current_edges(spark, data_dir, scratch)).withColumnRenamed(
            "node", "asn"
        )
