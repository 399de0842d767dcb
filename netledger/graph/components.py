"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al. 2014).

The iteration count is logarithmic in path length. Each node's neighbours are aggregated to their
minimum and never collected, so high-degree nodes do not cause task skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.graph.edges import load_current_edges
from netledger.operators.combine import lookup
from netledger.storage import Scratch, stage


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach each child to its parent's minimum parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("child", "parent")
    with_min_parent = lookup(edges, grandparents, ["parent"], "left")
    return with_min_parent.selectExpr(
        "child", "coalesce(least, parent) AS parent"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each child and all its other parents to its minimum parent."""
    with_min_parent = lookup(edges, _min_parents(edges), ["child"])
    return with_min_parent.selectExpr(
        "if(parent = least, child, parent) AS child", "least AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every child has exactly one parent and no children of its own."""
    nodes = edges.selectExpr("stack(2, child, true, parent, false) AS (node, is_child)")
    return (
        nodes.groupBy("node")
        .agg(F.expr("any(is_child) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def connected_components(edges: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Return each ``node`` with its ``component`` (the minimum reachable node), staged in ``scratch`` if provided."""
    with Scratch(edges.sparkSession) as local_scratch:
        parent_edges = local_scratch.stage(
            edges.filter("node > neighbour").toDF("child", "parent")
        )
        while not _is_star_forest(parent_edges):
            parent_edges = local_scratch.stage(_small_star(_large_star(parent_edges)))
            local_scratch.keep_only(parent_edges)
        roots = (
            parent_edges.select("parent", "parent").toDF("child", "parent").distinct()
        )
        return (scratch.stage if scratch else stage)(
            parent_edges.union(roots).toDF("node", "component")
        )


def peer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's component, labelled by minimum ASN, and its size. Small components are isolated groups."""
    with Scratch(spark) as scratch:
        members = connected_components(load_current_edges(spark, data_dir, scratch))
    sizes = members.groupBy("component").agg(F.count("*").alias("component_size"))
    return lookup(members, sizes, ["component"]).selectExpr(
        "node AS asn", "component", "component_size"
    )
