"""Detect near-duplicate embeddings by range search in a robust-pruned flat graph.

1. Deduplicate identical vectors into one node, and partition each label's nodes into overlapping shards.
2. Build a pruned graph per shard, and merge each node's adjacency lists across shards.
3. Within each shard, run a greedy search of the merged graph from the medoid for every node, then expand
   through all neighbours in range. Union-find merges the resulting links across shards.
4. Verify each component by blockwise comparison, which counts its links exactly without materializing
   a row per pair. This is the only step whose compute cost is quadratic in the size of a duplicate cluster.
5. Measure recall against brute-force results for a fixed query set. While it is below the target,
   retry the search with different shards and a wider beam, accumulating the links.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netledger.llm.batches import to_list_array
from netledger.llm.grouping import (
    LINK_SCHEMA,
    compare_in_tiles,
    compute_components,
    local_connected_components,
)
from netledger.llm.vector_graph import build_adjacency, build_graph, range_search
from netledger.llm.vector_shards import build_overlapping_shards, to_unit_vectors
from netledger.operators.combine import lookup
from netledger.storage import Scratch, stage

_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class GraphSearchConfig:
    """Graph search settings. Vectors are linked when their cosine similarity is at least ``cosine``.

    The recall audit compares each vector whose id is divisible by ``audit_every`` with every vector of
    its label, so increase ``audit_every`` for larger tables. ``shard_size`` and ``block_size`` bound task memory.
    """

    cosine: float = 0.98
    degree: int = 24
    alpha: float = 1.2
    beam: int = 16
    shard_size: int = 2048
    block_size: int = 1024
    audit_every: int = 100
    min_recall: float = 0.9
    attempts: int = 3


def _with_comparison_keys(embeddings: DataFrame) -> DataFrame:
    """Add the blocking key ``space`` and the content hash ``digest``. Both are null for invalid rows."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    blocking_key = F.concat(
        F.hex(F.col("label").cast("string")), F.lit("x"), F.size("embedding")
    )
    digest_parts = (
        F.xxhash64(F.lit(seed), "space", "embedding").alias(f"half_{seed}")
        for seed in (1, 2)
    )
    keyed = embeddings.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.when(is_valid, blocking_key).alias("space"),
    )
    return keyed.withColumn(
        "digest", F.when(F.col("space").isNotNull(), F.struct(*digest_parts))
    )


def _build_merged_graph(
    shards: DataFrame, config: GraphSearchConfig, attempt: int
) -> DataFrame:
    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        graph = build_graph(
            to_unit_vectors(shard["embedding"]), config.degree, config.alpha, attempt
        )
        neighbours = to_list_array(
            shard["node"].to_numpy()[graph.ravel()], np.full(*graph.shape)
        )
        return pa.table({"node": shard["node"], "neighbours": neighbours})

    adjacency_lists = shards.groupBy("shard").applyInArrow(
        build_shard_graph, "node long, neighbours array<long>"
    )
    merged_neighbours = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("neighbours")))
    )
    return adjacency_lists.groupBy("node").agg(merged_neighbours.alias("neighbours"))


def _search_links(
    nodes: DataFrame, config: GraphSearchConfig, attempt: int, scratch: Scratch
) -> DataFrame:
    """Return a spanning forest of each shard's matches. Edges leaving a shard are traversed in the shard that built them."""

    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node").combine_chunks()
        ids = shard["node"].to_numpy()
        vectors = to_unit_vectors(shard["embedding"])
        targets = (
            pc.index_in(pc.list_flatten(shard["neighbours"]), shard["node"])
            .fill_null(-1)
            .to_numpy()
        )
        sources = pc.list_parent_indices(shard["neighbours"]).to_numpy()
        graph = build_adjacency(sources[targets >= 0], targets[targets >= 0], len(ids))
        forests = []
        for queries in np.array_split(
            np.arange(len(ids)), len(ids) // _QUERY_BATCH_SIZE + 1
        ):
            rows, matches = np.nonzero(
                range_search(
                    vectors, graph, queries, config.beam << attempt, config.cosine
                )
            )
            forests.append(
                pa.table(local_connected_components(ids[queries[rows]], ids[matches]))
            )
        return pa.table(
            local_connected_components(
                *(column.to_numpy() for column in pa.concat_tables(forests).columns)
            )
        )

    vectors = nodes.selectExpr("space AS shard", "node", "embedding")
    shards = scratch.stage(
        build_overlapping_shards(vectors, config.shard_size, attempt, scratch)
    )
    with_neighbours = shards.join(_build_merged_graph(shards, config, attempt), "node")
    return (
        with_neighbours.groupBy("shard")
        .applyInArrow(search_shard, LINK_SCHEMA)
        .filter("node <> component")
    )


def _count_exact_links(
    members: DataFrame, nodes: DataFrame, config: GraphSearchConfig
) -> DataFrame:
    """Compute ``n_links`` per probe: the exact count of non-identical vectors in its group that meet the threshold."""

    def count_links(probes: pa.Table, candidates: pa.Table) -> dict:
        in_range = probes["node"].to_numpy()[:, None] != candidates["node"].to_numpy()
        if in_range.size:
            in_range &= (
                to_unit_vectors(probes["embedding"])
                @ to_unit_vectors(candidates["embedding"]).T
                >= config.cosine
            )
        return {
            "node": probes["node"],
            "n_links": in_range @ candidates["n_copies"].to_numpy(),
        }

    weighted = members.withColumn("load", F.lit(1 / config.block_size))
    node_data = nodes["node", "embedding", "n_copies"]
    counts = compare_in_tiles(
        weighted, node_data, count_links, "node long, n_links long"
    ).filter("n_links > 0")
    return counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def _search_until_target_recall(
    nodes: DataFrame, config: GraphSearchConfig, scratch: Scratch
) -> tuple[DataFrame, float | None]:
    """Return the linked nodes with their ``component`` and ``n_links``, and the mean recall over audited nodes."""
    queries = nodes.selectExpr("space AS `group`", "node", "is_audited AS is_probe")
    ground_truth = scratch.stage(
        _count_exact_links(queries, nodes, config).withColumnRenamed(
            "n_links", "n_true"
        )
    )
    components = None
    for attempt in range(config.attempts):
        links = _search_links(nodes, config, attempt, scratch)
        components = compute_components(
            links.union(components) if attempt else links, scratch
        )
        members = components.selectExpr(
            "component AS `group`", "node", "true AS is_probe"
        )
        linked_nodes = scratch.stage(
            components.join(_count_exact_links(members, nodes, config), "node", "left")
        )
        recall = (
            ground_truth.join(linked_nodes, "node", "left")
            .agg(F.expr("avg(coalesce(n_links, 0) / n_true)"))
            .first()[0]
        )
        if recall is None or recall >= config.min_recall:
            return linked_nodes, recall
    raise RuntimeError(
        f"Recall is {recall:.3f} after {config.attempts} attempts; raise the degree or the shard size."
    )


def embedding_duplicate_classes(
    embeddings: DataFrame, config: GraphSearchConfig = GraphSearchConfig()
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (its component's minimum id), ``kept`` and ``audit_recall``.

    Only vectors with the same ``label`` and dimension are compared, by double-precision cosine similarity.
    A vector that is null or zero, has a null or non-finite element, or lacks a label or id is never linked
    and is kept. Duplicate rows count as one vector, but each gets an output row. ``audit_recall`` is the same
    in all rows, and null if no audited vector has a ground-truth link.
    """
    keyed = _with_comparison_keys(embeddings)
    with Scratch(embeddings.sparkSession) as scratch:
        nodes = scratch.stage(
            keyed.filter("digest IS NOT NULL")
            .groupBy("digest", "space", "embedding")
            .agg(
                F.min("vec_id").alias("node"),
                F.count_distinct("vec_id").alias("n_copies"),
                F.bool_or(F.col("vec_id") % config.audit_every == 0).alias(
                    "is_audited"
                ),
            )
        )
        linked_nodes, recall = _search_until_target_recall(nodes, config, scratch)
        per_digest = nodes.select("digest", "node", "n_copies").join(
            linked_nodes, "node", "left"
        )
        classes = lookup(
            keyed.select("vec_id", "digest"), per_digest, ["digest"], "left"
        ).selectExpr(
            "vec_id",
            "coalesce(n_links, 0) + coalesce(n_copies - 1, 0) AS n_links",
            "coalesce(component, node, vec_id) AS component_id",
        )
        extra_columns = {
            "kept": F.expr("vec_id <=> component_id"),
            "audit_recall": F.round(F.lit(recall).cast("double"), 6),
        }
        return stage(classes.withColumns(extra_columns))
