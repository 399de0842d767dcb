"""Test the operators against brute-force results, with group sizes that force them to split their work."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from netledger.operators import combine, loading, ordering, overlap
from netledger.storage import stage
from tests.support.tables import assert_rows, day, collect_rows


@pytest.fixture(scope="module")
def sets():
    """Return skewed item sets by owner: a few very common items, one near-complete set and some identical sets."""
    rng = random.Random(3)
    items_by_owner = {
        f"o{owner}": {
            f"i{item}" for item in range(40) if rng.random() < 1.5 / (item + 2)
        }
        for owner in range(90)
    }
    items_by_owner["giant"] = {f"i{item}" for item in range(1, 200)}
    items_by_owner |= {
        f"copy{number}": {"i0", "i1", "i5", "i30", "i31"} for number in range(12)
    }
    items_by_owner |= {
        "near": {"i0", "i1", "i5", "i30", "i31", "i32"},
        "alone": {"own"},
    }
    return {owner: items for owner, items in sorted(items_by_owner.items()) if items}


@pytest.fixture(scope="module")
def memberships(spark, sets):
    return stage(
        spark.createDataFrame(
            [(owner, item) for owner in sets for item in sets[owner]], ["owner", "item"]
        )
    )


def test_pairs_sharing_multiple_items(memberships, sets):
    expected = [
        (a, b, n)
        for a, b in combinations(sets, 2)
        if (n := len(sets[a] & sets[b])) >= 2
    ]
    assert_rows(overlap.pairs_sharing_multiple_items(memberships), expected)


def test_pairs_sharing_multiple_items_for_owner_subset(spark, memberships, sets):
    owner_subset = list(sets)[::3]
    expected = [
        (a, b, n)
        for a in owner_subset
        for b in sets
        if a != b and (n := len(sets[a] & sets[b])) >= 2
    ]
    owners = spark.createDataFrame([(owner,) for owner in owner_subset], ["owner"])
    assert_rows(
        overlap.pairs_sharing_multiple_items(memberships, owners=owners), expected
    )


@pytest.mark.parametrize(("min_size", "crowded_above"), [(3, 1000), (1, 6)])
@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(7, 10)])
def test_similar_sets(memberships, sets, threshold, min_size, crowded_above):
    eligible_owners = [owner for owner in sets if len(sets[owner]) >= min_size]
    sizes = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(eligible_owners, 2)
    ]
    expected = [
        (a, b, shared, shared / union)
        for a, b, shared, union in sizes
        if Fraction(shared, union) >= threshold
    ]
    assert_rows(
        overlap.find_similar_sets(memberships, threshold, min_size, crowded_above),
        expected,
    )


@pytest.mark.parametrize("crowded_above", [0, 12, 1000])
def test_top_overlaps_are_independent_of_hot_key_threshold(
    spark, memberships, sets, crowded_above
):
    rng = random.Random(4)
    excluded = {
        (a, b)
        for a in sets
        for b in sets
        if rng.random() < (0.9 if a in ("o1", "copy1") else 0.02)
    }
    expected = []
    for a in sets:
        shared = {
            b: sets[a] & sets[b]
            for b in sets
            if b != a and (a, b) not in excluded and sets[a] & sets[b]
        }
        top_matches = sorted(shared, key=lambda b: (-len(shared[b]), b))[:3]
        expected += [
            (a, b, len(shared[b]), min(shared[b]), rank)
            for rank, b in enumerate(top_matches, 1)
        ]
    result = overlap.top_overlaps(
        memberships, spark.createDataFrame(list(excluded), ["a", "b"]), 3, crowded_above
    )
    assert_rows(result, expected)


def test_tiled_join_matches_inner_join_and_spreads_hot_key_across_partitions(spark):
    left = spark.range(90).selectExpr("if(id < 80, 0, id) AS key", "id AS a")
    right = spark.range(85).selectExpr("if(id < 50, 0, id) AS key", "id AS b")
    joined = combine.tiled_join(left, right, "key", rows_per_tile=10)
    assert_rows(joined, collect_rows(left.join(right, "key")))
    partition_sizes = Counter(collect_rows(joined.select(F.spark_partition_id())))
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_number_rows_within_groups_that_span_partitions(spark):
    df = spark.range(200_000).selectExpr(
        "if(id < 150000, 0, id DIV 7) AS team", "md5(CAST(id AS string)) AS name"
    )
    expected = df.selectExpr(
        "*", "CAST(row_number() OVER (PARTITION BY team ORDER BY name DESC) AS bigint)"
    )
    numbered = ordering.number_rows(df, ["team"], [F.desc("name")], "place")
    assert len(numbered.inputFiles()) > 2
    assert numbered.count() == 200_000 and numbered.exceptAll(expected).isEmpty()


def test_increasing_ids_stay_within_reserved_range_across_partitions(spark):
    reserved_counts = []

    def reserve_ids(count):
        reserved_counts.append(count)
        return 70

    df = spark.range(500).selectExpr("md5(CAST(id AS string)) AS name")
    numbered = ordering.with_increasing_ids(
        df, ["name"], "row_id", reserve_ids, rows_per_task=90
    )
    ids = [row_id for _, row_id in sorted(collect_rows(numbered))]
    assert ids == sorted(set(ids)) and len(ids) == 500
    assert ids[0] == 71 and 70 + 500 < ids[-1] <= 70 + reserved_counts[0]


def test_join_top_rows_across_chunks(spark):
    df = spark.range(400).selectExpr("id DIV 300 AS team", "id")
    requests = [
        (team, limit)
        for team in (0, 1, 2)
        for limit in (1, 16, 17, 64, 65, 299, 10**12)
    ]
    members = {0: range(299, -1, -1), 1: range(399, 299, -1), 2: []}
    result = ordering.join_top_rows(
        spark.createDataFrame(requests, ["team", "wanted"]),
        df,
        ["team"],
        [F.desc("id")],
    )
    expected = [
        (team, n, len(members[team]), member)
        for team, n in requests
        for member in members[team][:n]
    ]
    assert_rows(result, expected)


def test_deduplicates_within_batches_without_shuffle(spark):
    df = spark.range(600, numPartitions=2).selectExpr(
        "nullif(id % 3, 0) AS key", "'same' AS value"
    )
    assert_rows(
        loading.deduplicate_within_batches(df),
        [(key, "same") for key in (None, 1, 2)] * 2,
    )


def test_forward_fill_across_chunks(spark):
    rng = random.Random(5)
    last_values = defaultdict(lambda: None)
    expected = []
    rows = [
        (rng.randrange(3), line, line if rng.random() < 0.1 else None)
        for line in range(-50, 250)
    ]
    for run, line, value in rows:
        last_values[run] = last_values[run] if value is None else value
        expected.append((run, line, last_values[run]))
    df = spark.createDataFrame(rows, "run int, line int, value int")
    assert_rows(
        ordering.forward_fill(df, "run", "line", "value", rows_per_chunk=7), expected
    )


@pytest.mark.parametrize(
    "values",
    [
        [5],
        [-3, 0, 0, 1, 2**62],
        [day(1), day(2)],
        [day(number) for number in range(11)],
    ],
)
def test_split_by_range_returns_every_row_once_in_order(spark, values):
    batches = ordering.split_by_range(
        spark.range(1).select(F.explode(F.lit(values)).alias("value")), "value", 3
    )
    assert len(batches) <= 3
    assert [
        value for batch in batches for (value,) in sorted(collect_rows(batch))
    ] == values


@settings(max_examples=4, deadline=None)
@given(
    st.lists(st.integers(0, 9), min_size=5),
    st.lists(st.integers(0, 9)),
    st.integers(0, 5),
)
def test_insert_if_absent_invariants(spark, incoming_keys, stored_keys, split_pos):
    def build_df(keys):
        return spark.range(1).select(
            F.posexplode(F.lit(keys).cast("array<int>")).alias("pos", "key")
        )

    def select_new(batch, stored):
        return loading.select_new_rows(batch, stored, ["key"], ["pos"])

    batch = build_df(incoming_keys)
    stored = build_df(stored_keys)
    expected = [
        (key, incoming_keys.index(key)) for key in set(incoming_keys) - set(stored_keys)
    ]
    assert_rows(select_new(batch, stored), expected)
    assert_rows(select_new(batch, stored.unionByName(select_new(batch, stored))), [])

    first_part = select_new(batch.filter(F.col("pos") < split_pos), stored)
    assert_rows(
        first_part.union(
            select_new(
                batch.filter(F.col("pos") >= split_pos), stored.unionByName(first_part)
            )
        ),
        expected,
    )

    audit = loading.audit_inserts(
        loading.flag_new_rows(batch, stored, ["key"], ["pos"]), []
    )
    assert_rows(
        audit, [(len(incoming_keys), len(expected), len(incoming_keys) - len(expected))]
    )
