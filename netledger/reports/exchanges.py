"""Exchange reports: cross-site reconciliation, member overlap and recommendations."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.functions.spelling import (
    listed_spelling_keys,
    plain_form,
    sought_spelling_keys,
)
from netledger.functions.text import is_non_empty, strip
from netledger.operators.combine import lookup, tiled_join, union_all
from netledger.operators.history import (
    latest_dates,
    latest_snapshot,
    unpivot_ip_versions,
)
from netledger.operators.ordering import top_per_group
from netledger.operators.overlap import (
    common_items,
    pairs_sharing_multiple_items,
    with_set_sizes,
)
from netledger.reports.typed_views import explode_addresses
from netledger.sources.tables import read_table
from netledger.storage import Scratch, stage


def exchange_address_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest exchange addresses between the two sites, for networks present on both."""
    ports = read_table(spark, data_dir, "public_peering")
    presence = read_table(spark, data_dir, "exchange_presence")
    routing_dates = latest_dates(presence).toDF("asn", "routing_date")
    dates = latest_dates(ports).toDF("asn", "registry_date").join(routing_dates, "asn")

    def filter_to_date(df: DataFrame, date_col: str) -> DataFrame:
        return lookup(
            df,
            dates.withColumn("snapshot_date", F.col(date_col)),
            ["asn", "snapshot_date"],
        )

    port_addresses = unpivot_ip_versions(
        F.lower(strip("ipaddr4")), F.lower(strip("ipaddr6")), "address"
    )
    registry = (
        filter_to_date(ports, "registry_date")
        .select(*dates.columns, port_addresses)
        .filter(is_non_empty("address"))
    )
    routing = explode_addresses(
        filter_to_date(presence, "routing_date"), *dates.columns
    )
    status = """CASE WHEN every(in_registry) THEN 'registry_only'
                     WHEN any(in_registry) THEN 'both'
                     ELSE 'routing_only' END"""
    return (
        union_all(
            [
                registry.withColumn("in_registry", F.lit(True)),
                routing.withColumn("in_registry", F.lit(False)),
            ]
        )
        .groupBy(*registry.columns)
        .agg(F.expr(status).alias("status"))
        .select(
            "asn", "ip_version", "address", "status", "registry_date", "routing_date"
        )
    )


def exchange_name_match(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match each routing exchange name to the closest registry name that shares a network with it.

    Distinct names are matched by edit distance first; only those few candidate pairs are checked for shared networks.
    """
    listings = union_all(
        read_table(spark, data_dir, table)
        .filter("exchange_name IS NOT NULL")
        .selectExpr(
            f"struct('{site}' AS site, exchange_name AS name) AS owner", "asn AS item"
        )
        for site, table in (
            ("routing", "exchange_presence"),
            ("registry", "public_peering"),
        )
    )
    memberships = stage(listings.distinct())
    names = stage(
        memberships.select("owner")
        .distinct()
        .withColumn("plain", plain_form("owner.name"))
    )

    def index_names(
        site: str, side: str, blocking_keys_fn: Callable[[Column, int], Column]
    ) -> DataFrame:
        site_names = names.filter((F.col("owner.site") == site) & is_non_empty("plain"))
        key = F.explode(blocking_keys_fn(F.col("plain"), max_distance)).alias("key")
        return stage(
            site_names.select(
                F.col("owner").alias(side), F.col("plain").alias(f"plain_{side}"), key
            )
        )

    similar_pairs = (
        tiled_join(
            index_names("routing", "a", sought_spelling_keys),
            index_names("registry", "b", listed_spelling_keys),
            "key",
        )
        .select(
            "a",
            "b",
            F.levenshtein("plain_a", "plain_b", max_distance).alias("distance"),
        )
        .filter("distance >= 0")
        .distinct()
    )
    candidates = (
        common_items(with_set_sizes(similar_pairs, memberships), memberships)
        .groupBy(
            F.col("a.name").alias("routing_name"),
            F.col("b.name").alias("registry_name"),
            "distance",
        )
        .agg(F.count("*").alias("n_shared"))
    )
    best_matches = top_per_group(
        candidates,
        ["routing_name"],
        ["distance", F.desc("n_shared"), "registry_name"],
        1,
    )
    routing_names = names.filter("owner.site = 'routing'").selectExpr(
        "owner.name AS routing_name"
    )
    return routing_names.join(best_matches.drop("place"), "routing_name", "left")


def exchange_member_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exchange pairs that share at least two current members, to assess the benefit of joining both."""
    ports = latest_snapshot(read_table(spark, data_dir, "public_peering")).filter(
        "exchange_name IS NOT NULL"
    )
    members = stage(
        ports.selectExpr("exchange_name AS owner", "asn AS item").distinct()
    )
    return with_set_sizes(pairs_sharing_multiple_items(members), members).selectExpr(
        "a AS exchange_a",
        "b AS exchange_b",
        "size_a AS n_a",
        "size_b AS n_b",
        "n_shared",
        "n_shared / (size_a + size_b - n_shared) AS jaccard",
    )


def _most_frequent_asn(ports: DataFrame) -> str | None:
    date_counts = ports.groupBy("asn").agg(
        F.count_distinct("snapshot_date").alias("n_dates")
    )
    return next(
        (row.asn for row in date_counts.orderBy(F.desc("n_dates"), "asn").take(1)), None
    )


def exchange_joining_plan(
    spark: SparkSession, data_dir: str, asn: str = "", steps: int = 10
) -> DataFrame:
    """Recommend exchanges for a network to join, greedily picking the one that reaches the most new networks.

    ``asn`` defaults to the network with the most days of port data. The plan stops early once no
    exchange adds a network. Each step processes only the memberships of networks not yet reached.
    """
    ports = read_table(spark, data_dir, "public_peering")
    asn, plan = asn or _most_frequent_asn(ports), []
    with Scratch(spark) as scratch:
        latest_ports = latest_snapshot(ports, scratch).filter(
            "exchange_name IS NOT NULL"
        )
        members = scratch.stage(latest_ports.select("exchange_name", "asn").distinct())
        own_exchanges, remaining = members.filter(members.asn == asn), members.filter(
            members.asn != asn
        )
        reached = (
            lookup(remaining, own_exchanges.select("exchange_name"), ["exchange_name"])
            .select("asn")
            .distinct()
        )
        n_reached = reached.count()
        while len(plan) < steps:
            remaining = scratch.stage(lookup(remaining, reached, ["asn"], "left_anti"))
            scratch.keep_only(members, remaining)
            if not (
                best := remaining.groupBy("exchange_name")
                .count()
                .orderBy(F.desc("count"), "exchange_name")
                .first()
            ):
                break
            n_reached += best["count"]
            plan.append((len(plan) + 1, asn, *best, n_reached))
            reached = remaining.filter(
                remaining.exchange_name == best.exchange_name
            ).select("asn")
        plan_df = spark.createDataFrame(
            plan,
            "step int, asn string, exchange_name string, n_new long, n_reached long",
        )
        result = plan_df.join(
            members.groupBy("exchange_name").agg(F.count("*").alias("n_members")),
            "exchange_name",
        )
        return stage(
            result.select(
                "step", "asn", "exchange_name", "n_members", "n_new", "n_reached"
            )
        )
