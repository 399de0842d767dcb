"""Predict new peering links between networks.

A logistic regression scores each pair on its shared neighbours, exchanges and facilities, whether both
networks are in the same country, and their degrees. Sharing a large carrier is a weak signal, so shared
neighbours are also weighted by inverse degree (resource allocation index, Zhou et al. 2009). The model is
trained on all links that appeared in a past two-week window and a weighted negative sample of unlinked pairs.

The coefficients for overlap features and candidate degree are constrained to be non-negative. Among
candidates with the same overlap, only those with the highest degree can therefore rank in the top k,
which gives the model's exact top k without a self-join on any large group.
"""

from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.operators.combine import lookup, union_all
from netledger.operators.history import last_date
from netledger.operators.ordering import (
    ROWS_PER_TASK,
    join_top_rows,
    number_rows,
    top_per_group,
)
from netledger.operators.overlap import (
    HOT_ITEM_THRESHOLD,
    pairs_sharing_multiple_items,
    with_item_frequency,
)
from netledger.session import run_concurrently
from netledger.sources.tables import read_table
from netledger.storage import Scratch, exists, join_path, output_path, write_and_read

# Snapshot cutoffs for training, testing and prediction, in days before the end of the history.
TRAIN, TEST, PREDICT = 21, 7, 0

GROUP_KINDS = ("neighbours", "exchanges", "facilities", "countries")
SHARED_COUNT_COLUMNS = [f"n_shared_{kind}" for kind in GROUP_KINDS]
# Fixed-point scale for the resource allocation index. Integer arithmetic keeps sums exact and preserves ties.
ALLOCATION_SCALE = 10**9

# Feature expression -> lower bound on its coefficient. Bounds must be finite for the model to be saved.
FEATURES = {
    **{
        f"log1p({expr})": 0.0
        for expr in (
            *SHARED_COUNT_COLUMNS,
            f"10 * allocation / {ALLOCATION_SCALE}",
            "degree_b",
        )
    },
    "log1p(degree_a)": -1000.0,
}

# A network in at most this many large groups (``crowds``) is indexed under every combination of them.
MAX_COMBINED_LARGE_GROUPS = 10
# To limit skew, a network's pairs get one extra salt bucket per this many group memberships.
GROUPS_PER_PART = 500

# A shared group's contribution to each pair aggregate, decoded from the group's ``code``.
_ITEM_CONTRIBUTIONS = {
    **{
        col_name: f"if(code % {len(GROUP_KINDS)} = {index}, 1, 0)"
        for index, col_name in enumerate(SHARED_COUNT_COLUMNS)
    },
    "allocation": f"code div {len(GROUP_KINDS)} % {ALLOCATION_SCALE + 1}",
}


class _GraphSnapshot(NamedTuple):
    """Point-in-time snapshot of the peering graph.

    ``nodes`` has one row per network (``owner``) with its ``degree``, ``watched`` flag, ``n_groups`` and
    sorted large-group codes (``crowds``). ``groups`` has one row per membership, with an ``item`` struct of
    ``kind``, ``name`` and ``size`` and a ``crowded`` flag for large groups. ``links`` has every edge (``a``,
    ``b``) in the full history, in both directions, with its ``age`` in days.
    """

    days_ago: int
    nodes: DataFrame
    groups: DataFrame
    links: DataFrame

    def links_gained(self, until_days_ago: int) -> DataFrame:
        """Return watched networks' links added after this snapshot, up to and including ``until_days_ago``."""
        new_links = self.links.filter(
            F.col("age").between(until_days_ago, self.days_ago - 1)
        ).select("a", "b")
        return lookup(
            new_links, self.nodes.filter("watched").selectExpr("owner AS a"), ["a"]
        )

    def unlinked(self, pairs: DataFrame, days_ago: int) -> DataFrame:
        return pairs.filter("a <> b").join(
            self.links.filter(F.col("age") >= days_ago), ["a", "b"], "left_anti"
        )

    def side(self, name: str) -> DataFrame:
        """Return the nodes eligible for one side of a pair: watched networks for ``a``, all networks for ``b``."""
        attribute_exprs = (
            f"{attribute} AS {attribute}_{name}"
            for attribute in ("degree", "n_groups", "crowds")
        )
        return (self.nodes.filter("watched") if name == "a" else self.nodes).selectExpr(
            f"owner AS {name}", *attribute_exprs
        )


def _read_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each network's group memberships by ``kind`` and ``name``, with ``age`` in days since first seen."""
    peers = read_table(spark, data_dir, "peers")
    links = peers.filter("peer <> '' AND peer <> asn")
    sources = [
        links.selectExpr("stack(2, asn, peer, peer, asn)", "snapshot_date"),
        read_table(spark, data_dir, "public_peering").select(
            "asn", "exchange_name", "snapshot_date"
        ),
        read_table(spark, data_dir, "private_peering").select(
            "asn", "url", "snapshot_date"
        ),
    ]
    return (
        union_all(
            df.toDF("owner", "name", "day").withColumn("kind", F.lit(kind))
            for kind, df in zip(GROUP_KINDS, sources)
        )
        .filter("name IS NOT NULL")
        .groupBy("owner", "kind", "name")
        .agg(F.min("day").alias("first_seen"))
        .select(
            "owner",
            "kind",
            "name",
            F.greatest(F.datediff(last_date(peers), "first_seen"), F.lit(0)).alias(
                "age"
            ),
        )
    )


def _encode_item(item_id: Column | int = 0) -> Column:
    """Pack the ``_ITEM_CONTRIBUTIONS`` of ``item`` into one integer. ``item_id`` disambiguates otherwise equal codes."""
    kind_index = F.array_position(F.lit(list(GROUP_KINDS)), F.col("item.kind")) - 1
    allocation = F.expr(
        f"if(item.kind = 'neighbours', {ALLOCATION_SCALE} div item.size, 0)"
    )
    return (
        (allocation + item_id * (ALLOCATION_SCALE + 1)) * len(GROUP_KINDS) + kind_index
    ).alias("code")


def _with_large_groups(
    nodes: DataFrame, groups: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add ``n_groups`` and ``crowds``. Large groups are few enough to fit in one row, unlike a hub's full group list."""
    large_groups = number_rows(
        groups.filter("crowded").select("item").distinct(),
        [],
        ["item"],
        "number",
        scratch,
    )
    encoded_groups = lookup(
        groups,
        large_groups.select("item", _encode_item(F.col("number"))),
        ["item"],
        "left",
    )
    groups_by_owner = encoded_groups.groupBy("owner").agg(
        F.count("*").alias("n_groups"),
        F.expr("sort_array(collect_set(code)) AS crowds"),
    )
    coalesce_exprs = (
        "coalesce(n_groups, 0) AS n_groups",
        "coalesce(crowds, array()) AS crowds",
    )
    return nodes.join(groups_by_owner, "owner", "left").selectExpr(
        *nodes.columns, *coalesce_exprs
    )


def _build_graph_snapshot(
    listings: DataFrame,
    networks: DataFrame,
    crowded_above: int,
    scratch: Scratch,
    days_ago: int,
) -> _GraphSnapshot:
    memberships = listings.filter(F.col("age") >= days_ago)
    degrees = (
        memberships.filter("kind = 'neighbours'")
        .groupBy("owner")
        .agg(F.count("*").alias("degree"))
    )
    watched = networks.selectExpr("asn AS owner", "true AS watched")
    nodes = scratch.stage(
        degrees.join(watched, "owner", "full").fillna({"degree": 0, "watched": False})
    )
    countries = networks.selectExpr(
        "asn AS owner", "'countries' AS kind", "country_code AS name"
    )
    groups = union_all(
        [
            lookup(memberships, nodes.select("owner"), ["owner"]),
            countries.filter("name IS NOT NULL"),
        ]
    )
    groups = with_item_frequency(
        groups.selectExpr("owner", "struct(kind, name) AS item")
    )
    item = F.col("item").withField("size", F.col("n_owners")).alias("item")
    groups = scratch.stage(
        groups.select(
            "owner", item, (F.col("n_owners") > crowded_above).alias("crowded")
        )
    )
    links = listings.filter("kind = 'neighbours'").selectExpr(
        "owner AS a", "name AS b", "age"
    )
    return _GraphSnapshot(
        days_ago,
        scratch.stage(_with_large_groups(nodes, groups, scratch)),
        groups,
        links,
    )


def _shared_large_groups() -> Column:
    return F.array_intersect("crowds_a", "crowds_b").alias("crowds")


def _large_group_totals() -> dict[str, Column]:
    """Sum the contributions of a pair's shared large groups to ``SHARED_COUNT_COLUMNS`` and ``allocation``."""
    return {
        name: F.expr(f"aggregate(crowds, 0L, (total, code) -> total + {contribution})")
        for name, contribution in _ITEM_CONTRIBUTIONS.items()
    }


def _build_pair_features(graph: _GraphSnapshot, pairs: DataFrame) -> DataFrame:
    """Compute degrees, ``SHARED_COUNT_COLUMNS`` and ``allocation`` for ``pairs`` and all pairs sharing a small group.

    Only pairs whose ``a`` is watched are included. Extra columns in ``pairs`` are null for the other pairs.

    The co-occurrence rows far outnumber all others, so they carry the attributes of both nodes and are
    shuffled only once. Each network's pairs are co-located, so its top candidates can be selected without
    reshuffling the rest. Hub networks are salted across several partitions.
    """
    extra_cols = [name for name in pairs.columns if name not in ("a", "b")]
    small_groups = graph.groups.filter("NOT crowded")
    members = {}
    for side in "ab":
        members[side] = lookup(
            small_groups.selectExpr(f"owner AS {side}", "item"),
            graph.side(side),
            [side],
        )
        pairs = lookup(pairs, graph.side(side), [side])
    cooccurrences = (
        members["a"].withColumn("code", _encode_item()).join(members["b"], "item")
    )
    max_cooccurrences = small_groups.agg(F.sum("item.size")).first()[0] or 0
    n_partitions = max(
        max_cooccurrences // ROWS_PER_TASK,
        pairs.sparkSession.sparkContext.defaultParallelism,
    )
    salt = F.expr(f"pmod(xxhash64(b), n_groups_a div {GROUPS_PER_PART} + 1) AS part")
    aggregations = (
        F.expr(f"coalesce(sum({contribution}), 0) AS {name}")
        for name, contribution in _ITEM_CONTRIBUTIONS.items()
    )
    return (
        union_all([cooccurrences, pairs])
        .filter("a <> b")
        .select(
            "a",
            salt,
            "b",
            "degree_a",
            "degree_b",
            _shared_large_groups(),
            "code",
            *extra_cols,
        )
        .repartition(n_partitions, "a", "part")
        .groupBy("a", "part", "b", "degree_a", "degree_b", "crowds")
        .agg(*aggregations, *(F.max(name).alias(name) for name in extra_cols))
        .withColumns(
            {name: F.col(name) + total for name, total in _large_group_totals().items()}
        )
        .drop("part", "crowds")
    )


def _build_training_examples(
    graph: _GraphSnapshot, negatives_per_network: int, scratch: Scratch
) -> DataFrame:
    """Label new links as positives and sample negatives per watched network by degree, with inverse-probability weights."""
    link_endpoints = graph.groups.filter("item.kind = 'neighbours'").selectExpr(
        "owner AS b", "item.name"
    )
    sampling_pool = union_all([graph.nodes.selectExpr("owner AS b"), link_endpoints])
    pool_size = max(sampling_pool.count(), 1)
    draws = graph.nodes.filter("watched").selectExpr(
        "owner AS a", f"explode(sequence(1, {negatives_per_network})) AS n"
    )
    sampled_pairs = (
        draws.select("a", (F.pmod(F.xxhash64("a", "n"), pool_size) + 1).alias("ticket"))
        .join(
            number_rows(sampling_pool, [], ["b", "name"], "ticket", scratch), "ticket"
        )
        .groupBy("a", "b")
        .agg(F.count("*").alias("n_draws"))
    )
    pairs = union_all(
        [graph.links_gained(TEST), graph.unlinked(sampled_pairs, TEST)]
    ).withColumn("chosen", F.lit(True))
    return (
        _build_pair_features(graph, pairs)
        .filter("chosen")
        .selectExpr(
            f"array({', '.join(FEATURES)}) AS features",
            "if(n_draws IS NULL, 1, 0) AS label",
            f"coalesce(n_draws * {pool_size} / ({negatives_per_network} * (degree_b + 1)), 1) AS weight",
        )
    )


def _train_model(examples: DataFrame, model_path: str) -> None:
    """Fit and save a model on the staged examples, but only if both classes are present."""
    if examples.select("label").distinct().count() == 2:
        lower_bounds = Matrices.dense(1, len(FEATURES), list(FEATURES.values()))
        estimator = LogisticRegression(
            weightCol="weight", regParam=1e-6, lowerBoundsOnCoefficients=lower_bounds
        )
        estimator.fit(
            examples.withColumn("features", array_to_vector("features"))
        ).save(model_path)


def _log_odds(spark: SparkSession, model_path: str) -> Column:
    """Return the saved model's log odds of a link as a column expression, or negative infinity if there is no model."""
    if not exists(spark, model_path):
        return F.lit(float("-inf"))
    model = LogisticRegressionModel.load(model_path)
    terms = (
        F.expr(feature) * float(coefficient)
        for feature, coefficient in zip(FEATURES, model.coefficients)
    )
    return sum(terms, model.intercept)


def _candidate_limit(places: int) -> Column:
    """Return how many candidates a watched network needs so ``places`` remain after excluding it and its neighbours."""
    return F.when(F.col("watched"), F.col("degree") + places + 1)


def _large_group_combinations() -> Column:
    """Explode ``crowds`` into all its subsets or, above the size limit, just the empty set, singletons and full set."""
    empty_subset = "array(CAST(array() AS array<bigint>))"
    all_subsets = f"aggregate(crowds, {empty_subset}, (made, code) -> made || transform(made, codes -> array_append(codes, code)))"
    fallback_subsets = (
        f"{empty_subset} || transform(crowds, code -> array(code)) || array(crowds)"
    )
    return F.explode(
        F.expr(
            f"if(size(crowds) <= {MAX_COMBINED_LARGE_GROUPS}, {all_subsets}, {fallback_subsets})"
        )
    )


def _join_top_degree_members(
    queries: DataFrame, members: DataFrame, scratch: Scratch
) -> DataFrame:
    """Join each query row to the top ``wanted`` members of its ``combination`` by degree, aliased as ``b``."""
    candidates = members.selectExpr(
        "combination", "owner AS b", "degree AS degree_b", "crowds AS crowds_b"
    )
    return join_top_rows(
        queries, candidates, ["combination"], [F.desc("degree_b"), "b"], scratch
    ).drop("group_size")


def _combinations_to_search(node_classes: DataFrame, scratch: Scratch) -> DataFrame:
    """Pair each equivalence class that needs candidates with every ``combination`` that may contain some.

    If two classes share several large groups and either has too many to enumerate, each also searches the other's full set.
    """
    query_classes = node_classes.filter("wanted IS NOT NULL")
    base_combinations = query_classes.withColumn(
        "combination", _large_group_combinations()
    )
    over_limit_classes = node_classes.filter(
        F.size("crowds") > MAX_COMBINED_LARGE_GROUPS
    ).selectExpr("leader AS owner")
    if over_limit_classes.isEmpty():
        return base_combinations
    overlapping_pairs = pairs_sharing_multiple_items(
        node_classes.selectExpr("leader AS owner", "explode(crowds) AS item"),
        scratch,
        over_limit_classes,
    )
    overlapping_pairs = scratch.stage(
        overlapping_pairs.selectExpr(
            "stack(2, a, b, b, a) AS (leader, other)"
        ).distinct()
    )
    extra_combinations = lookup(
        overlapping_pairs,
        node_classes.selectExpr("leader AS other", "crowds AS combination"),
        ["other"],
    )
    return base_combinations.unionByName(
        lookup(extra_combinations.drop("other"), query_classes, ["leader"])
    )


def _large_group_candidates(
    graph: _GraphSnapshot, log_odds: Column, places: int, scratch: Scratch
) -> DataFrame:
    """Generate candidates that could rank in the top ``places`` while sharing only large groups, or no groups.

    Networks with identical large groups form an equivalence class. Every network indexed under the combination
    that a candidate shares with a class has at least as much overlap, so only the highest-degree ones can qualify.
    """
    nodes = graph.nodes.withColumn("wanted", _candidate_limit(places))
    node_classes = nodes.groupBy("crowds").agg(
        F.min("owner").alias("leader"), F.max("wanted").alias("wanted")
    )
    node_classes = scratch.stage(node_classes)
    class_queries = _combinations_to_search(node_classes, scratch).withColumnRenamed(
        "crowds", "crowds_a"
    )
    class_candidates = (
        _join_top_degree_members(
            class_queries,
            nodes.withColumn("combination", _large_group_combinations()),
            scratch,
        )
        .select("leader", "b", "degree_b", "combination", _shared_large_groups())
        .filter("size(crowds) <= size(combination)")
        .withColumns({**_large_group_totals(), "degree_a": F.lit(0)})
        .select("leader", "b", "degree_b", log_odds.alias("score"))
        .distinct()
    )
    network_queries = lookup(
        nodes.filter("watched"), node_classes.drop("wanted"), ["crowds"]
    )
    top_candidates = join_top_rows(
        network_queries,
        scratch.stage(class_candidates),
        ["leader"],
        _ranking_order(),
        scratch,
    )
    return top_candidates.selectExpr("owner AS a", "b")


def _ranking_order() -> list[Column | str]:
    return [F.desc("score"), F.desc("degree_b"), "b"]


def _top_by_model(
    graph: _GraphSnapshot, log_odds: Column, places: int, scratch: Scratch
) -> DataFrame:
    """Return each watched network's top-scoring unlinked candidates with their rank (``place``), ``score`` and features."""
    existing_links = graph.links.filter(F.col("age") >= graph.days_ago).selectExpr(
        "a", "b", "true AS linked"
    )
    pairs = _build_pair_features(
        graph,
        union_all(
            [_large_group_candidates(graph, log_odds, places, scratch), existing_links]
        ),
    )
    scored = pairs.filter("linked IS NULL").withColumn(
        "score", 1 / (1 + F.exp(-log_odds))
    )
    return top_per_group(scored, ["a"], _ranking_order(), places)


def _top_by_degree(graph: _GraphSnapshot, places: int, scratch: Scratch) -> DataFrame:
    """Return each watched network's highest-degree unlinked candidates. The empty combination matches every node."""
    all_nodes = graph.nodes.withColumns(
        {"combination": F.slice("crowds", 1, 0), "wanted": _candidate_limit(places)}
    )
    candidates = _join_top_degree_members(
        all_nodes.filter("watched"), all_nodes, scratch
    ).selectExpr("owner AS a", "b", "degree_b")
    return top_per_group(
        graph.unlinked(candidates, graph.days_ago), ["a"], _ranking_order()[1:], places
    )


def _evaluate_model(
    graph: _GraphSnapshot, log_odds: Column, places: int, scratch: Scratch
) -> DataFrame:
    """Compute recall on links added since the snapshot, for both the model and a degree-only baseline."""
    rankings = {
        "by_model": _top_by_model(graph, log_odds, places, scratch),
        "by_degree": _top_by_degree(graph, places, scratch),
    }
    flagged_rankings = [
        ranking.selectExpr("a", "b", f"1 AS {flag}")
        for flag, ranking in rankings.items()
    ]
    flagged_pairs = union_all(
        [*flagged_rankings, graph.links_gained(PREDICT).withColumn("gained", F.lit(1))]
    )
    return (
        flagged_pairs.groupBy("a", "b")
        .agg(*(F.max(flag).alias(flag) for flag in (*rankings, "gained")))
        .selectExpr(
            "count(by_model) AS n_suggested",
            "count(gained) AS n_new_links",
            "count(gained, by_model) AS n_foreseen",
            "try_divide(count(gained, by_model), count(gained)) AS recall",
            "try_divide(count(gained, by_degree), count(gained)) AS degree_only_recall",
        )
    )


def peer_link_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    places: int = 10,
    negatives_per_network: int = 50,
    crowded_above: int = HOT_ITEM_THRESHOLD,
) -> DataFrame:
    """Predict each watched network's most likely new peers, with the two-week link probability and shared group counts.

    Training samples at most ``negatives_per_network`` negative examples per watched network. The
    ``crowded_above`` threshold does not affect the result. Saves the model, the predictions, and the
    recall of the model and a degree-only baseline on new links from the held-out final week.
    """
    path = output_path(spark, output_dir, "link_prediction")
    with Scratch(spark) as scratch:
        listings = scratch.stage(_read_memberships(spark, data_dir))
        networks = read_table(spark, data_dir, "networks")
        build_graph = partial(
            _build_graph_snapshot, listings, networks, crowded_above, scratch
        )
        train_graph, test_graph, current_graph = run_concurrently(
            spark,
            [partial(build_graph, days_ago) for days_ago in (TRAIN, TEST, PREDICT)],
        )
        _train_model(
            scratch.stage(
                _build_training_examples(train_graph, negatives_per_network, scratch)
            ),
            join_path(path, "model"),
        )
        log_odds = _log_odds(spark, join_path(path, "model"))

        def evaluate() -> None:
            _evaluate_model(test_graph, log_odds, places, scratch).write.json(
                join_path(path, "evaluation")
            )

        def predict() -> DataFrame:
            top_candidates = _top_by_model(current_graph, log_odds, places, scratch)
            predictions = top_candidates.selectExpr(
                "a AS asn", "place", "b AS candidate", "score", *SHARED_COUNT_COLUMNS
            )
            return write_and_read(predictions, join_path(path, "predictions"))

        return run_concurrently(spark, [predict, evaluate])[0]
