"""Build the edge list of the current neighbour graph."""

from pyspark.sql import DataFrame, SparkSession

from netledger.operators.history import latest_snapshot
from netledger.sources.tables import read_table
from netledger.storage import Scratch


def symmetrize_edges(pairs: DataFrame) -> DataFrame:
    """Expand each row of a two-column DataFrame into (``node``, ``neighbour``) edges in both directions."""
    src, dst = pairs.columns
    return pairs.selectExpr(
        f"stack(2, {src}, {dst}, {dst}, {src}) AS (node, neighbour)"
    )


def load_current_edges(
    spark: SparkSession, data_dir: str, scratch: Scratch
) -> DataFrame:
    """Load deduplicated, symmetric edges from each network's latest snapshot, whichever side reports them.

    Every algorithm in this package expects edges in this format.
    """
    peerings = latest_snapshot(read_table(spark, data_dir, "peers"), scratch).filter(
        "peer <> '' AND peer <> asn"
    )
    return symmetrize_edges(peerings.select("asn", "peer")).distinct()
