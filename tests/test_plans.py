"""Test that query plans keep the properties they need to scale."""

from fractions import Fraction

from pyspark.sql import functions as F

from netledger.functions.fetches import fetched_on
from netledger.operators import loading, overlap
from netledger.operators.combine import lookup, tiled_join
from netledger.operators.ordering import top_per_group
from netledger.plans.datasets import ROUTING_DATASETS
from netledger.plans.records import extract_records
from netledger.sources.tables import read_table
from netledger.storage import stage
from tests.support.columns import get_executed_plan, settings
from tests.support.tables import day

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_large_scan_parses_once_without_shuffle_and_pushes_down_date_filter(
    spark, data_dir
):
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        pages = read_table(spark, data_dir, "routing_pages").filter(fetched_on(day(32)))
        plan = get_executed_plan(
            extract_records(pages, ROUTING_DATASETS).filter("cells[0] IS NOT NULL")
        )
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan
    assert "GreaterThanOrEqual(fetched_at" in plan and "landed_at" not in plan


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark):
    ids = spark.range(60_000, numPartitions=8)
    df = ids.selectExpr("if(id % 3 = 0, 0, id % 500) AS key", "xxhash64(id) AS value")
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, NO_BROADCAST_CONF | small_partition_conf):
        joined = lookup(df, df.groupBy("key").agg(F.max("value").alias("top")), ["key"])
        assert "skew=true" in get_executed_plan(
            joined.groupBy("key").agg(F.expr("count_if(value = top)"))
        )


def test_insert_if_absent_shuffles_each_side_once(spark):
    batch, stored = (
        spark.range(size).selectExpr("id DIV 3 AS key", "id AS pos")
        for size in (100, 50)
    )
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(loading.flag_new_rows(batch, stored, ["key"], ["pos"]))
    assert plan.count("Exchange hashpartitioning") == 2


def test_top_per_group_applies_limit_before_shuffle(spark):
    plan = get_executed_plan(
        top_per_group(
            spark.range(100).selectExpr("id DIV 50 AS team", "id"), ["team"], ["id"], 3
        )
    )
    assert "WindowGroupLimit" in plan.split("Exchange")[1]


def test_item_shared_by_all_owners_does_not_cause_join_explosion(spark):
    """A naive self-join on the shared item would produce ten billion rows."""
    n_owners = 100_000
    memberships = stage(
        spark.range(n_owners).selectExpr(
            "id AS owner", "explode(array(-1, id DIV 2)) AS item"
        )
    )
    no_exclusions = spark.range(0).selectExpr("id AS a", "id AS b")
    assert overlap.pairs_sharing_multiple_items(memberships).count() == n_owners / 2
    assert (
        overlap.find_similar_sets(memberships, Fraction(7, 10)).count() == n_owners / 2
    )
    assert overlap.top_overlaps(memberships, no_exclusions, 2).count() == 2 * n_owners


def test_sets_of_frequent_items_generate_few_candidate_pairs(spark, monkeypatch):
    """Each item has about 400 owners, so joining on single items would generate over 500,000 candidate pairs."""
    items_expr = "explode(array_distinct(transform(sequence(1, 6), n -> pmod(xxhash64(id, n), 60)))) AS item"
    memberships = stage(spark.range(4000).selectExpr("id AS owner", items_expr))
    candidates = []
    monkeypatch.setattr(
        overlap,
        "tiled_join",
        lambda *args: candidates.append(tiled_join(*args)) or candidates[-1],
    )
    overlap.find_similar_sets(memberships, Fraction(7, 10))
    assert candidates[0].count() < 100_000
