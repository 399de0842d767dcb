"""Cluster vectors into overlapping shards of bounded size, so that near neighbours almost always share a shard."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netledger.llm.words import mix64
from netledger.operators.combine import lookup
from netledger.storage import Scratch

SHARDS_PER_VECTOR = 2
MAX_CLUSTERS = 256
# Approximate sample size per shard for fitting centroids, and block size per task for assigning all its vectors.
SAMPLE_VECTORS = 8192
BLOCK_VECTORS = 1024

_LLOYD_STEPS = 8


def to_unit_vectors(embeddings: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a float64 matrix of L2-normalised rows."""
    values = embeddings.combine_chunks().flatten().to_numpy().astype(float)
    return _l2_normalise(
        values.reshape(len(embeddings), len(values) // max(len(embeddings), 1))
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, leaving zero vectors unchanged.

    Dividing by the largest absolute component first prevents overflow when squaring.
    """
    max_abs = np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _fit_centroids(sample: pa.Table) -> pa.Table:
    """Fit spherical k-means on the mean-centred sample, so that even tightly packed near-duplicates split evenly."""
    vectors = to_unit_vectors(sample.sort_by("lot")["embedding"])
    mean = vectors.mean(axis=0)
    directions = _l2_normalise(vectors - mean)
    centroids = directions[: sample["n_clusters"][0].as_py()]
    for _ in range(_LLOYD_STEPS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (directions @ centroids.T).argmax(axis=1), directions)
        centroids = _l2_normalise(sums + centroids)
    first = sample.slice(0, 1)
    return pa.table(
        {
            "shard": first["shard"],
            "n_blocks": first["n_blocks"],
            "mean": [mean],
            "centres": [centroids.ravel()],
        }
    )


def _assign_to_centroids(block: pa.Table, fitted: pa.Table) -> pa.Table:
    """Emit each vector once for each of its nearest centroids. Jitter breaks ties so every split makes progress."""
    rows = block.select(["shard", "node", "embedding"])
    if not len(block):
        return rows
    mean = fitted["mean"][0].values.to_numpy()
    centroids = fitted["centres"][0].values.to_numpy().reshape(-1, len(mean))
    jitter = mix64(
        block["lot"].to_numpy().view(np.uint64)[:, None]
        + np.arange(len(centroids), dtype=np.uint64)
    )
    similarities = (
        to_unit_vectors(block["embedding"]) - mean
    ) @ centroids.T + jitter * 2.0**-94
    clusters = np.argsort(-similarities, axis=1)[:, :SHARDS_PER_VECTOR]
    shard_names = pa.array(
        [f"{block['shard'][0]}/{cluster}" for cluster in range(len(centroids))]
    )
    replicas = rows.take(np.repeat(np.arange(len(block)), clusters.shape[1]))
    return replicas.set_column(0, "shard", shard_names.take(clusters.ravel()))


def _split_shards(vectors: DataFrame, shard_size: int, seed: int) -> DataFrame:
    """Split each shard into clusters of about half ``shard_size``. The ``count`` column holds the shard's row count."""
    count = F.col("count")
    row_hash = F.xxhash64("shard", "node", F.lit(seed))
    rows = vectors.withColumns(
        {
            "lot": row_hash,
            "n_clusters": F.least(
                F.ceil(2 * SHARDS_PER_VECTOR * count / shard_size), F.lit(MAX_CLUSTERS)
            ),
            "n_blocks": F.ceil(count / BLOCK_VECTORS),
        }
    )
    centroids = (
        rows.filter(F.pmod("lot", count) < SAMPLE_VECTORS)
        .groupBy("shard")
        .applyInArrow(
            _fit_centroids,
            "shard string, n_blocks long, mean array<double>, centres array<double>",
        )
        .withColumn("block", F.expr("explode(sequence(0L, n_blocks - 1))"))
    )
    blocks = rows.selectExpr(
        "shard", "node", "embedding", "lot", "pmod(lot, n_blocks) AS block"
    )
    schema = vectors.select("shard", "node", "embedding").schema
    return (
        blocks.groupBy("shard", "block")
        .cogroup(centroids.groupBy("shard", "block"))
        .applyInArrow(_assign_to_centroids, schema)
    )


def build_overlapping_shards(
    vectors: DataFrame, shard_size: int, seed: int, scratch: Scratch
) -> DataFrame:
    """Split shards of (``shard``, ``node``, ``embedding``) rows until none has more than ``shard_size`` rows.

    Each level has up to 256 times as many shards and twice as many rows. Centroids are cogrouped
    only with their own shard's blocks, so nothing is broadcast, and one label may hold all the vectors.
    """
    finished = []
    while not (
        oversized := scratch.stage(
            vectors.groupBy("shard").count().filter(F.col("count") > shard_size)
        )
    ).isEmpty():
        finished.append(lookup(vectors, oversized, ["shard"], "left_anti"))
        vectors = scratch.stage(
            _split_shards(lookup(vectors, oversized, ["shard"]), shard_size, seed)
        )
    return reduce(DataFrame.unionByName, finished, vectors)
