"""Connected components by union-find, and blockwise comparison of large groups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netledger.graph.components import connected_components
from netledger.graph.edges import symmetrize_edges
from netledger.llm.batches import map_batches
from netledger.operators.combine import lookup
from netledger.storage import Scratch

LINK_SCHEMA = "node long, component long"
LINKS_PER_TASK = 1_000_000
_BYTES_PER_LINK = 17


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> dict[str, np.ndarray]:
    """Run union-find on one task's links, mapping each ``node`` to its ``component`` (the minimum reachable id)."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, len(src))
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return {"node": nodes, "component": nodes[parents]}


def compute_components(
    links: DataFrame, scratch: Scratch, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component`` (the minimum reachable id).

    Each task reduces at most ``links_per_task`` links to a spanning forest. A node belongs to at most one
    tree per task, so only the roots of trees that share a node need to be merged across tasks.
    """
    links = scratch.stage(links)
    forests = map_batches(
        links.coalesce(links.count() // links_per_task + 1),
        lambda batch: local_connected_components(
            batch[0].to_numpy(), batch[1].to_numpy()
        ),
        LINK_SCHEMA,
        links_per_task * _BYTES_PER_LINK,
    )
    roots = F.collect_set("component")
    node_roots = scratch.stage(
        forests.groupBy("node").agg(
            F.array_min(roots).alias("root"), roots.alias("roots")
        )
    )
    root_links = node_roots.filter("size(roots) > 1").select("root", F.explode("roots"))
    if root_links.isEmpty():
        return node_roots.selectExpr("node", "root AS component")
    root_components = connected_components(
        symmetrize_edges(root_links).distinct(), scratch
    ).toDF("root", "component")
    return scratch.stage(
        lookup(node_roots, root_components, ["root"], "left").selectExpr(
            "node", "coalesce(component, root) AS component"
        )
    )


def compare_in_tiles(
    members: DataFrame,
    node_data: DataFrame,
    compare: Callable[[pa.Table, pa.Table], dict],
    schema: str,
) -> DataFrame:
    """Apply ``compare(probes, members)`` to bounded-size tiles covering every probe-member pair in each group.

    ``members`` is read twice and has ``group``, ``node``, ``is_probe`` and ``load`` (the fraction of a block
    the node occupies). ``node_data`` supplies extra columns, joined on ``node``. Large groups are distributed
    across tasks by tile, and pairs are never materialized as rows.
    """
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum("load")).alias("member_blocks"),
        F.expr("ceil(sum(load) FILTER (WHERE is_probe)) AS probe_blocks"),
    )

    def build_tiles_sql(side: str, other_side: str) -> str:
        blocks = {side: f"pmod(xxhash64(node), {side}_blocks)", other_side: "block"}
        tile_fields = f"{blocks['probe']} AS probe_block, {blocks['member']} AS member_block, {side == 'probe'} AS probing"
        return f"transform(sequence(0L, {other_side}_blocks - 1), block -> struct({tile_fields}))"

    def compare_tile(tile: pa.Table) -> pa.Table:
        return pa.table(
            compare(
                tile.filter(tile["probing"]), tile.filter(pc.invert(tile["probing"]))
            )
        )

    tiles_sql = f"inline({build_tiles_sql('member', 'probe')} || if(is_probe, {build_tiles_sql('probe', 'member')}, array()))"
    return (
        lookup(members, block_counts.filter("probe_blocks > 0"), ["group"])
        .join(node_data, "node")
        .selectExpr("*", tiles_sql)
        .groupBy("group", "probe_block", "member_block")
        .applyInArrow(compare_tile, schema)
    )
