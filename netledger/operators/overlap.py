"""Exact set overlap and similarity joins that avoid generating all owner pairs for a frequent item.

Sets are represented as memberships: distinct rows of non-null ``owner`` and ``item``. Memberships are
read several times, so pass a staged table. Owner pairs use the columns ``a`` and ``b``.
"""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netledger.operators.combine import lookup, tiled_join, union_all
from netledger.operators.ordering import join_top_rows, number_rows, top_per_group
from netledger.storage import Scratch, stage

# Items with more owners than this are treated as hot, and their owners are not paired exhaustively.
HOT_ITEM_THRESHOLD = 256
# Maximum set size for two-item and three-item join keys; larger sets would generate too many keys.
MAX_KEYED_SIZES = {2: 128, 3: 16}


def _as_pair_side(side: str, rows: DataFrame, *columns: str) -> DataFrame:
    """Rename columns for one side of a pair, e.g. ``owner`` to ``a`` and ``size`` to ``size_a``."""
    return rows.withColumnsRenamed(
        {"owner": side, **{name: f"{name}_{side}" for name in columns}}
    )


def with_item_frequency(memberships: DataFrame) -> DataFrame:
    """Add ``n_owners``, the number of owners of the row's item."""
    return lookup(
        memberships,
        memberships.groupBy("item").agg(F.count("*").alias("n_owners")),
        ["item"],
    )


def with_set_sizes(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add ``size_a`` and ``size_b``."""
    sizes = memberships.groupBy("owner").agg(F.count("*").alias("size"))
    return lookup(
        lookup(pairs, _as_pair_side("a", sizes, "size"), ["a"]),
        _as_pair_side("b", sizes, "size"),
        ["b"],
    )


def common_items(sized_pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return one row per pair and shared ``item``. Only the smaller set is expanded, so large sets stay cheap."""
    oriented_pairs = sized_pairs.selectExpr(
        "*",
        "if(size_a <= size_b, a, b) AS owner",
        "if(size_a <= size_b, b, a) AS other",
    )
    smaller_set_items = lookup(
        oriented_pairs, memberships.select("owner", "item"), ["owner"]
    )
    shared_items = lookup(
        smaller_set_items,
        memberships.selectExpr("owner AS other", "item"),
        ["other", "item"],
        "left_semi",
    )
    return shared_items.drop("owner", "other")


def group_identical_sets(memberships: DataFrame) -> DataFrame:
    """Return each owner with its set ``size`` and ``leader``, the minimum owner with an identical set.

    Sets are compared by a 128-bit digest aggregated from item hashes, so no set has to be collected.
    """
    digest_halves = (
        F.bit_xor(F.xxhash64(F.lit(seed), "item")).alias(f"half_{seed}")
        for seed in (1, 2)
    )
    digests = memberships.groupBy("owner").agg(
        F.count("*").alias("size"), *digest_halves
    )
    digest_columns = ["size", "half_1", "half_2"]
    leaders = digests.groupBy(*digest_columns).agg(F.min("owner").alias("leader"))
    return lookup(digests, leaders, digest_columns).select("owner", "size", "leader")


def pairs_sharing_multiple_items(
    memberships: DataFrame,
    scratch: Scratch | None = None,
    owners: DataFrame | None = None,
) -> DataFrame:
    """Return all pairs (``a < b``) that share at least two items, with the count as ``n_shared``.

    Each owner's most frequent item is excluded from the self-join. Owners that share two items still
    match on the less frequent one, while an item that nearly everyone owns generates no pairs. Of a
    pair's two excluded items, only the less frequent can be shared, so one lookup completes the count.

    If ``owners`` is given, return only their pairs, with each of them as ``a`` and all its matches as ``b``.
    """
    ranked = with_item_frequency(memberships).select(
        "owner", "item", F.struct("n_owners", "item").alias("rank")
    )
    most_frequent_items = ranked.groupBy("owner").agg(F.max("rank").alias("held"))
    prefix_items = (
        lookup(ranked, most_frequent_items, ["owner"])
        .filter("rank < held")
        .drop("rank")
    )
    prefix_items = (scratch.stage if scratch else stage)(prefix_items)
    probe_items = (
        prefix_items
        if owners is None
        else lookup(prefix_items, owners, ["owner"], "left_semi")
    )
    candidates = (
        tiled_join(
            _as_pair_side("a", probe_items, "held"),
            _as_pair_side("b", prefix_items, "held"),
            "item",
        )
        .filter("a < b" if owners is None else "a <> b")
        .groupBy(
            "a",
            "b",
            F.expr("least(held_a, held_b).item AS item"),
            F.expr("if(held_a < held_b, b, a) AS owner"),
        )
        .agg(F.count("*").alias("n_met"))
    )
    return (
        lookup(
            candidates,
            memberships.selectExpr("owner", "item", "1 AS n_held"),
            ["owner", "item"],
            "left",
        )
        .selectExpr("a", "b", "n_met + coalesce(n_held, 0) AS n_shared")
        .filter("n_shared >= 2")
    )


def _prefix_keys(
    ranked: DataFrame, min_overlap: Fraction, filters_by_width: Mapping[int, Column]
) -> DataFrame:
    """Generate join keys from each set's prefix, i.e. its rarest items.

    Any set that shares at least ``min_overlap`` of this set must contain one item of the prefix, two
    items of the prefix extended by one, and so on. ``filters_by_width`` maps the number of items in
    a key to a predicate that selects the items eligible for such keys.
    """

    def is_in_prefix(extension: int) -> Column:
        return (
            F.expr("size - place + 1") + extension
        ) * min_overlap.denominator >= F.col("size") * min_overlap.numerator

    def build_keys(width: int, items: DataFrame) -> DataFrame:
        keys = items.filter(is_in_prefix(0)).selectExpr(
            "owner", "size", "place AS last_place", "xxhash64(item) AS key"
        )
        for extension in range(1, width):
            next_items = items.filter(is_in_prefix(extension)).select(
                "owner", "item", "place"
            )
            extended_keys = keys.join(next_items, "owner").filter("last_place < place")
            keys = extended_keys.selectExpr(
                "owner", "size", "place AS last_place", "xxhash64(key, item) AS key"
            )
        return keys.drop("last_place")

    return union_all(
        build_keys(width, ranked.filter(predicate))
        for width, predicate in filters_by_width.items()
    )


def _find_similar_distinct_sets(
    memberships: DataFrame, threshold: Fraction, crowded_above: int
) -> DataFrame:
    """Find similar sets using prefix filtering (Bayardo et al. 2007, Wang et al. 2012).

    Items are strictly ordered by ascending frequency, and ``memberships`` must include each set's
    ``size``. Two small sets whose rarest shared item is hot are joined on their two or three rarest
    shared items, which avoids pairing all sets that contain only frequent items.
    """
    size = F.col("size")
    smaller_min_overlap = 2 * threshold / (1 + threshold)
    is_hot = F.col("n_owners") > crowded_above
    key_width, larger_filters = F.lit(1), {1: F.lit(True)}
    for width, max_size in MAX_KEYED_SIZES.items():
        overlap_covers_width = (
            size * smaller_min_overlap.numerator
            > (width - 1) * smaller_min_overlap.denominator
        )
        key_width = F.when(
            is_hot & overlap_covers_width & (size <= max_size), width
        ).otherwise(key_width)
        larger_filters[width] = is_hot & (size <= max_size // threshold)
    smaller_filters = {width: key_width == width for width in larger_filters}
    with Scratch(memberships.sparkSession) as scratch:
        ranked = number_rows(
            with_item_frequency(memberships),
            ["owner"],
            ["n_owners", "item"],
            "place",
            scratch,
        )
        ranked = scratch.stage(ranked)
        smaller_keys = _as_pair_side(
            "a",
            stage(_prefix_keys(ranked, smaller_min_overlap, smaller_filters)),
            "size",
        )
        larger_keys = _as_pair_side(
            "b", stage(_prefix_keys(ranked, threshold, larger_filters)), "size"
        )

    def meets_threshold(numerator: str, denominator: str) -> str:
        return f"({numerator}) * {threshold.denominator} >= ({denominator}) * {threshold.numerator}"

    candidates = (
        tiled_join(smaller_keys, larger_keys, "key")
        .filter(
            f"(size_a < size_b OR size_a = size_b AND a < b) AND {meets_threshold('size_a', 'size_b')}"
        )
        .drop("key")
        .distinct()
    )
    return (
        common_items(candidates, memberships)
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("n_shared"))
        .selectExpr("a", "b", "n_shared", "size_a + size_b - n_shared AS n_either")
        .filter(meets_threshold("n_shared", "n_either"))
    )


def find_similar_sets(
    memberships: DataFrame,
    threshold: Fraction,
    min_size: int = 1,
    crowded_above: int = HOT_ITEM_THRESHOLD,
) -> DataFrame:
    """Return all pairs (``a < b``) whose ``jaccard`` similarity is at least ``threshold``, with ``n_shared``.

    Identical sets are deduplicated for the search and expanded back to their owners in the result.
    """
    owners = stage(group_identical_sets(memberships).filter(F.col("size") >= min_size))
    distinct_sets = stage(
        lookup(memberships, owners.filter("owner = leader").drop("leader"), ["owner"])
    )
    leader_pairs = _find_similar_distinct_sets(distinct_sets, threshold, crowded_above)
    leader_pairs = leader_pairs.withColumnsRenamed({"a": "leader_a", "b": "leader"})
    cross_group_matches = lookup(
        leader_pairs, _as_pair_side("a", owners.drop("size"), "leader"), ["leader_a"]
    )
    same_group_matches = owners.selectExpr(
        "owner AS a",
        "leader AS leader_a",
        "leader",
        "size AS n_shared",
        "size AS n_either",
    )
    return (
        tiled_join(
            stage(cross_group_matches.unionByName(same_group_matches)),
            _as_pair_side("b", owners.drop("size")),
            "leader",
        )
        .filter("leader_a <> leader OR a < b")
        .selectExpr(
            "least(a, b) AS a",
            "greatest(a, b) AS b",
            "n_shared",
            "n_shared / n_either AS jaccard",
        )
    )


def _hot_item_candidates(
    hot_memberships: DataFrame, candidate_limits: DataFrame
) -> DataFrame:
    """For each owner ``a``, return the candidates ``b`` that could rank in its top ``wanted`` on hot items alone.

    Candidates that share one item tie, so only that item's first owners by name can qualify. Those
    that share more are grouped by identical sets of hot items, and only the first owners by name in
    the top groups can qualify.
    """
    single_item_pairs = join_top_rows(
        _as_pair_side("a", lookup(hot_memberships, candidate_limits, ["owner"])),
        _as_pair_side("b", hot_memberships),
        ["item"],
        ["b"],
    )

    owners = stage(group_identical_sets(hot_memberships).filter("size >= 2"))
    leaders = owners.filter("owner = leader")
    overlaps = pairs_sharing_multiple_items(
        stage(lookup(hot_memberships, leaders.select("owner"), ["owner"]))
    )
    symmetric_overlaps = overlaps.selectExpr(
        "stack(2, a, b, b, a) AS (leader, partner)", "n_shared"
    )
    partners = stage(
        symmetric_overlaps.unionByName(
            leaders.selectExpr("leader", "leader AS partner", "size AS n_shared")
        )
    )
    requests = _as_pair_side("a", owners.join(candidate_limits, "owner"))
    top_groups = join_top_rows(
        requests, partners, ["leader"], [F.desc("n_shared"), "partner"]
    ).drop("group_size")
    multi_item_pairs = join_top_rows(
        top_groups,
        owners.selectExpr("owner AS b", "leader AS partner"),
        ["partner"],
        ["b"],
    )
    return single_item_pairs.select("a", "b").unionByName(
        multi_item_pairs.select("a", "b")
    )


def top_overlaps(
    memberships: DataFrame,
    excluded_pairs: DataFrame,
    places: int,
    crowded_above: int = HOT_ITEM_THRESHOLD,
) -> DataFrame:
    """For each owner ``a``, return the top ``places`` other owners ``b`` by number of shared items.

    Ties are broken by name and ``excluded_pairs`` are skipped. The result includes ``place``,
    ``n_shared`` and ``first_item``. Items that are not hot are self-joined directly, producing at most
    ``crowded_above`` rows per membership. Hot items contribute only the few candidates that could
    still rank in the top, so the result does not depend on ``crowded_above``.
    """
    with_frequency = stage(with_item_frequency(memberships))
    non_hot_memberships = with_frequency.filter(
        F.col("n_owners") <= crowded_above
    ).select("owner", "item")
    hot_memberships = with_frequency.filter(F.col("n_owners") > crowded_above).select(
        "owner", "item"
    )
    shared_items = _as_pair_side("a", non_hot_memberships).join(
        _as_pair_side("b", non_hot_memberships), "item"
    )
    if not hot_memberships.isEmpty():
        excluded_pairs = stage(excluded_pairs)
        # Request extra candidates because self-matches and excluded pairs are filtered out later.
        candidate_limits = (
            union_all(
                [
                    hot_memberships.select("owner"),
                    excluded_pairs.selectExpr("a AS owner", "b"),
                ]
            )
            .groupBy("owner")
            .agg((F.count("b") + places + 1).alias("wanted"))
        )
        candidates = (
            _hot_item_candidates(hot_memberships, candidate_limits)
            .unionByName(shared_items.drop("item"))
            .distinct()
        )
        shared_items = union_all(
            [
                shared_items,
                common_items(
                    with_set_sizes(candidates, hot_memberships), hot_memberships
                ),
            ]
        )
    overlaps = (
        shared_items.filter("a <> b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("n_shared"), F.min("item").alias("first_item"))
        .join(excluded_pairs, ["a", "b"], "left_anti")
    )
    return top_per_group(overlaps, ["a"], [F.desc("n_shared"), "b"], places)
