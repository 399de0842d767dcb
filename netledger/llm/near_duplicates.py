"""Near-duplicate detection using SuperMinHash, LSH banding, exact Jaccard verification and union-find.

Buckets are never expanded into all pairs, and their size is not capped:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is verified against the pivot (minimum node ID) of each of its buckets. This connects a
   cluster of near-duplicates at a cost linear in its size.
3. A bucket that still spans several components may contain more links. A node outside its dominant
   component is pruned if too few of its shingles occur in the other components there, which rules out
   documents that share only boilerplate. The remaining nodes are verified against all members, in tiles.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netledger.llm.batches import to_list_array, map_batches
from netledger.llm.grouping import (
    LINK_SCHEMA,
    compare_in_tiles,
    compute_components,
    local_connected_components,
)
from netledger.llm.superminhash import compute_band_keys, compute_signatures
from netledger.llm.words import NOT_SPACE, Shingles, TokenizedBatch
from netledger.operators.combine import lookup
from netledger.storage import Scratch, stage


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold and LSH parameters for near-duplicate detection.

    A pair at the threshold shares no band with probability ``(1 - threshold ** rows_per_band) ** bands``,
    about five in a million by default. The block sizes bound a task's memory and do not change the result.
    """

    threshold: Fraction = Fraction(3, 4)
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 4
    block_documents: int = 128
    block_shingles: int = 250_000

    def sets(self, texts: pa.Array | pa.ChunkedArray) -> Shingles:
        return (
            TokenizedBatch(texts, NOT_SPACE)
            .shingles(self.shingle_words, keep_short=True)
            .distinct()
        )

    def is_reached(self, numerator, denominator):
        """Check ``numerator / denominator >= threshold`` using integer arithmetic. Accepts arrays or columns."""
        return (
            numerator * self.threshold.denominator
            >= denominator * self.threshold.numerator
        )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = similarity.sets(batch["text"])
        band_keys = compute_band_keys(
            compute_signatures(
                shingle_sets, similarity.bands * similarity.rows_per_band
            ),
            similarity.rows_per_band,
        )
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": shingle_sets.counts,
            "digest": [
                xxhash.xxh3_128_digest(hashes)
                for hashes in np.split(shingle_sets.hashes, shingle_sets.starts()[1:])
            ],
            "buckets": to_list_array(
                band_keys.ravel(), np.full(len(band_keys), similarity.bands)
            ),
        }

    return map_batches(
        texts,
        sketch_batch,
        "doc_id long, n_shingles long, digest binary, buckets array<long>",
    )


def _assign_nodes(sketches: DataFrame) -> DataFrame:
    """Set ``node`` to the minimum ``doc_id`` with the same shingle set. Only that document keeps its buckets."""
    keyed = sketches.withColumn(
        "digest", F.expr("if(n_shingles > 0 AND doc_id IS NOT NULL, digest, NULL)")
    )
    representatives = keyed.groupBy("digest").agg(F.min("doc_id").alias("first"))
    return lookup(keyed, representatives, ["digest"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(first, doc_id) AS node",
        "if(doc_id = first, buckets, NULL) AS buckets",
    )


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per node and multi-node ``bucket``, with the bucket's minimum node ID as ``pivot``."""
    banded = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    bucket_stats = banded.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("bucket_size")
    )
    return lookup(banded, bucket_stats.filter("bucket_size > 1"), ["bucket"])


def _find_verified_links(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Link each probe's ``component`` to the components of group members that meet the Jaccard threshold."""

    def compare_tile(probes: pa.Table, candidates: pa.Table) -> dict:
        probe_sets = similarity.sets(probes["text"])
        candidate_sets = similarity.sets(candidates["text"])
        vocabulary, codes = np.unique(
            np.concatenate([probe_sets.hashes, candidate_sets.hashes]),
            return_inverse=True,
        )
        *codes_by_probe, codes = np.split(codes, np.cumsum(probe_sets.counts))
        overlap = np.zeros((len(probes), len(candidates)), np.int64)
        offsets = candidate_sets.starts()
        for i, probe_codes in enumerate(codes_by_probe):
            in_probe = np.zeros(len(vocabulary), bool)
            in_probe[probe_codes] = True
            overlap[i] = np.add.reduceat(in_probe[codes], offsets, dtype=np.int64)
        probe_idx, candidate_idx = np.nonzero(
            similarity.is_reached(
                overlap, probe_sets.counts[:, None] + candidate_sets.counts - overlap
            )
        )
        return local_connected_components(
            probes["component"].to_numpy()[probe_idx],
            candidates["component"].to_numpy()[candidate_idx],
        )

    load = F.greatest(
        F.lit(1 / similarity.block_documents),
        F.col("n_shingles") / similarity.block_shingles,
    )
    links = compare_in_tiles(
        members.withColumn("load", F.least(load, F.lit(1.0))),
        texts,
        compare_tile,
        LINK_SCHEMA,
    )
    return links.filter("node <> component")


def _group_by_pivot(bucketed: DataFrame) -> DataFrame:
    """Build one comparison group per pivot, with the pivot as its only probe."""
    members = bucketed.selectExpr("pivot AS `group`", "node", "n_shingles").distinct()
    return members.selectExpr("*", "node AS component", "node = `group` AS is_probe")


def _find_unresolved_nodes(bucketed: DataFrame, components: DataFrame) -> DataFrame:
    """Return nodes in buckets with an unverified pair of components, in one ``group`` per dominant component."""
    assigned = bucketed.filter("bucket_size > 2").join(components, "node", "left")
    assigned = assigned.withColumn("component", F.coalesce("component", "node"))
    mixed_buckets = (
        assigned.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max_by(component, (count, component)) AS `group`"),
            F.count("*").alias("n_components"),
        )
        .filter("n_components > 1")
    )
    return (
        lookup(assigned, mixed_buckets, ["bucket"])
        .select("group", "node", "n_shingles", "component")
        .distinct()
    )


def _mark_probes(
    unresolved: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Mark nodes outside the dominant component as probes if they overlap enough with their group's other components.

    Overlap with all other components combined bounds the overlap with any one set, so this pruning loses no links.
    """

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = similarity.sets(batch["text"])
        id_columns = {name: batch[name] for name in ("group", "node", "component")}
        return id_columns | {
            "shingles": to_list_array(
                shingle_sets.hashes.view(np.int64), shingle_sets.counts
            )
        }

    schema = "`group` long, node long, component long, shingles array<long>"
    shingled = scratch.stage(
        map_batches(unresolved.join(texts, "node"), shingle_batch, schema)
    )
    shingles = shingled.select(
        "group", "node", "component", F.explode("shingles").alias("shingle")
    )
    shingle_flags = shingles.groupBy("group", "shingle").agg(
        F.expr("min(component) < max(component) AS is_shared")
    )
    shared_counts = (
        lookup(
            shingles.filter("component <> `group`"),
            shingle_flags.filter("is_shared"),
            ["group", "shingle"],
        )
        .groupBy("group", "node")
        .agg(F.count("*").alias("n_shared"))
    )
    is_probe = similarity.is_reached(
        F.coalesce("n_shared", F.lit(0)), F.col("n_shingles")
    )
    return unresolved.join(shared_counts, ["group", "node"], "left").withColumn(
        "is_probe", is_probe
    )


def _find_duplicate_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    bucketed = scratch.stage(_shared_buckets(nodes))
    texts = scratch.stage(
        texts.toDF("node", "text").join(
            bucketed.select("node").distinct(), "node", "left_semi"
        )
    )
    components = compute_components(
        _find_verified_links(_group_by_pivot(bucketed), texts, similarity), scratch
    )
    unresolved = scratch.stage(_find_unresolved_nodes(bucketed, components))
    if unresolved.isEmpty():
        return components
    members = scratch.stage(_mark_probes(unresolved, texts, similarity, scratch))
    return compute_components(
        components.union(_find_verified_links(members, texts, similarity)), scratch
    )


def near_duplicate_classes(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (minimum ID in its cluster) and ``kept``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased, and represented by its distinct shingles.
    A text shorter than one shingle becomes a single shingle. Documents are linked when their Jaccard
    similarity meets the threshold. Rows with no words or a null ID are never linked and are kept. Rows
    with a duplicate ID each produce an output row, all in the same cluster.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    with Scratch(documents.sparkSession) as scratch:
        nodes = scratch.stage(
            _assign_nodes(scratch.stage(_compute_sketches(texts, similarity)))
        )
        scratch.keep_only(nodes)
        clusters = nodes.join(
            _find_duplicate_components(nodes, texts, similarity, scratch),
            "node",
            "left",
        )
        clusters = clusters.selectExpr(
            "doc_id", "n_shingles", "coalesce(component, node) AS component_id"
        )
        return stage(clusters.withColumn("kept", F.expr("doc_id <=> component_id")))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the minimum-ID document in each cluster, with all columns, and deduplicate on ``doc_id`` and ``text``.

    The exact deduplication only compares texts for IDs that occur more than once.
    """
    grouped_by_id = near_duplicate_classes(documents, similarity).groupBy("doc_id")
    id_stats = grouped_by_id.agg(
        F.count("*").alias("n_rows"), F.every("kept").alias("kept")
    )
    flagged_ids = stage(id_stats.filter("n_rows > 1 OR NOT kept"))
    join_condition = documents.doc_id.eqNullSafe(flagged_ids.doc_id)
    duplicate_ids = flagged_ids.filter("kept")
    unique_documents = documents.join(flagged_ids, join_condition, "left_anti")
    if duplicate_ids.isEmpty():
        return unique_documents
    return unique_documents.union(
        documents.join(duplicate_ids, join_condition, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )
