"""Tests comparing distributed operators with brute force, using limits low enough to exercise every splitting path."""

import random
import statistics
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, lit
from pantrylake.operators.as_of import with_next_event
from pantrylake.operators.components import connected_components
from pantrylake.operators.edit_distance import fuzzy_join, fuzzy_self_join
from pantrylake.operators.itemsets import frequent_itemsets, frequent_pairs
from pantrylake.operators.joins import fan_out_join, lookup_join
from pantrylake.operators.numbering import assign_dense_ids
from pantrylake.operators.quantiles import median, quantile, rank_values
from pantrylake.operators.ranking import top_per_group
from pantrylake.operators.reachability import shortest_paths
from pantrylake.operators.set_similarity import similar_sets
from pantrylake.operators.sliced_window import (
    SLICE,
    SlicedWindow,
    over_preceding,
    over_following,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    session_settings,
    create_dataframe,
)

CLUSTER_LIKE_CONFIG = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(autouse=True)
def several_tasks(spark):
    with session_settings(spark, CLUSTER_LIKE_CONFIG):
        yield


@pytest.fixture
def draw() -> random.Random:
    return random.Random(7)


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_costs, costs = costs, [i]
        for j, right_char in enumerate(right, 1):
            costs.append(
                min(
                    previous_costs[j] + 1,
                    costs[-1] + 1,
                    previous_costs[j - 1] + (left_char != right_char),
                )
            )
    return costs[-1]


def generate_misspellings(rng: random.Random, count: int) -> list[str]:
    """Generate distinct strings by applying up to three random edits to a few base strings."""
    texts = set()
    while len(texts) < count:
        text = rng.choice(
            ["", "abab", "aaaaaaaaaa", "the same long stem, é\U0001f95b, and more"]
        )
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", "a", "b", "\U0001f95b"])
                + text[position + rng.randint(0, 1) :]
            )
        texts.add(text)
    return sorted(texts)


def test_dense_ids_follow_sort_order_with_skewed_values(spark, draw):
    values = [draw.choice([5, 5, draw.randrange(100)]) for _ in range(500)]
    numbered_df = assign_dense_ids(
        create_dataframe(spark, zip(values), "value int"),
        "id",
        order=["value"],
        first=10,
    )
    assert_same_rows(numbered_df, enumerate(sorted(values), 10))


def test_unordered_dense_ids_are_contiguous_and_stable_after_repartition(spark):
    numbered_df = assign_dense_ids(
        spark.range(0, 900, numPartitions=9).filter("id NOT BETWEEN 150 AND 449"),
        "row_no",
    )
    assert sorted(row_no for row_no, _ in collect_rows(numbered_df)) == list(
        range(1, 601)
    )
    assert_same_rows(numbered_df.repartition(3), numbered_df)


def test_dense_ids_are_stable_when_task_retries_reorder_rows(spark):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch.take(np.random.default_rng().permutation(batch.num_rows))
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")

    df = spark.range(0, 400, numPartitions=4).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    numbered_df = assign_dense_ids(df, "row_no", first=0)
    assert [sorted(column) for column in zip(*collect_rows(numbered_df))] == [
        list(range(400))
    ] * 2
    assert collect_rows(numbered_df) == collect_rows(numbered_df.select("*"))


def test_lookup_join_splits_skewed_key_between_aggregations_on_join_key(spark):
    df = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, id, -1) AS key", "xxhash64(id) AS load"
    )
    joined_df = (
        lookup_join(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max("load"), F.sum("count"))
    )
    skew_config = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_config):
        assert {row[0]: row[2] for row in joined_df.collect()}[-1] == 40_000**2
    assert "skew=true" in get_physical_plan(joined_df)


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    df = create_dataframe(spark, [(None,), (1,)], "key int")
    lookup_df = create_dataframe(spark, [(None, "x")], "key int, found string")
    assert_same_rows(
        lookup_join(df, lookup_df, "key", "left"), [(None, None), (1, None)]
    )
    assert_same_rows(
        lookup_join(df, lookup_df, "key", "left", match_nulls=True),
        [(None, "x"), (1, None)],
    )


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types for id"):
        lookup_join(spark.range(3), create_dataframe(spark, [(1,)], "id int"), "id")


@pytest.mark.parametrize(
    ("broadcast_bytes", "strategy"),
    [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")],
)
def test_fan_out_join_matches_plain_join_above_and_below_broadcast_threshold(
    spark, broadcast_bytes, strategy
):
    left_df = spark.range(90).selectExpr("id", "nullif(greatest(id % 10, 6), 9) AS key")
    right_df = left_df.withColumnRenamed("id", "partner")
    joined_df = fan_out_join(
        left_df, right_df, "key", broadcast_bytes, pairs_per_tile=500
    )
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert strategy in get_physical_plan(joined_df)


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).selectExpr("id % 2 AS parity", "id"),
        ["parity"],
        [desc("id")],
        2,
    )
    assert_same_rows(top_df, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])
    assert "2, Partial" in get_physical_plan(top_df)


def test_sliced_window_matches_plain_window_and_splits_skewed_group(spark, draw):
    teams = [draw.choice([1, 1, 1, None, draw.randrange(30)]) for _ in range(700)]
    rows = [
        (team, position, draw.choice([None, position * 7 % 50]))
        for position, team in enumerate(teams)
    ]
    df = create_dataframe(spark, rows, "team int, at int, value int")
    window = SlicedWindow(["team"], ["at"])
    sliced_df = window.slice(df)
    preceding_window = (
        Window.partitionBy("team")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    following_window = preceding_window.rowsBetween(1, Window.unboundedFollowing)
    expected_columns = {
        "total": coalesce(F.sum("value").over(preceding_window), lit(0)),
        "highest": F.max("value").over(preceding_window),
        "lowest": F.min("value").over(following_window),
    }
    result_df = window.add(
        sliced_df,
        total=over_preceding("sum", "value"),
        highest=over_preceding("max", "value"),
        lowest=over_following("min", "value"),
    )
    assert_same_rows(result_df.drop(SLICE), df.withColumns(expected_columns))
    assert sliced_df.filter("team = 1").select(SLICE).distinct().count() >= 4


def test_order_statistics_are_exact(spark, draw):
    groups = {
        size: sorted(float(draw.randrange(-50, 50)) for _ in range(size))
        for size in (1, 2, 5, 600)
    }
    df = create_dataframe(
        spark,
        [(team, value) for team in groups for value in groups[team]],
        "team int, value double",
    )
    result_df = (
        rank_values(df, ["team"], "value")
        .groupBy("team")
        .agg(median("value"), quantile("value", 0.25))
    )
    expected = [
        (team, statistics.median(values), values[(len(values) - 1) // 4])
        for team, values in groups.items()
    ]
    assert_same_rows(result_df, expected)


def test_next_event_is_earliest_at_or_after_timestamp(spark, draw):
    lookups, events = (
        [
            (draw.choice([0, 0, draw.randrange(9)]), draw.randrange(200))
            for _ in range(150)
        ]
        for _ in "ab"
    )
    result_df = with_next_event(
        create_dataframe(spark, lookups, "key int, at int"),
        create_dataframe(spark, events, "key int, due int"),
        "key",
        "at",
        "due",
    )
    upcoming = {
        (key, ts): [due for event_key, due in events if event_key == key and due >= ts]
        for key, ts in lookups
    }
    assert_same_rows(
        result_df,
        [(*lookup, min(upcoming[lookup], default=None)) for lookup in lookups],
    )


def test_connected_components_on_long_chain_star_and_self_loop(spark, draw):
    chain = draw.sample([f"c{i:03d}" for i in range(200)], 200)
    spokes = [f"s{i:03d}" for i in range(100)]
    edges = [
        *zip(chain, chain[1:]),
        *[("zhub", spoke) for spoke in spokes],
        ("loop", "loop"),
        ("x", None),
    ]
    draw.shuffle(edges)
    result_df = connected_components(
        create_dataframe(spark, edges, "a string, b string"), edges_per_merge=16
    )
    assert_same_rows(
        result_df,
        [
            *[(node, "c000") for node in chain],
            *[(node, "s000") for node in [*spokes, "zhub"]],
        ],
    )


def test_shortest_paths_on_cycle_with_shortcut_and_tail(spark):
    edges = [
        *[(node, (node + 1) % 11) for node in range(11)],
        (2, 7),
        (5, 20),
        (20, 21),
        (30, 30),
    ]
    expected, frontier = {}, set(edges)
    while frontier:
        expected |= dict.fromkeys(frontier, max(expected.values(), default=0) + 1)
        frontier = {
            (origin, dst)
            for origin, via in frontier
            for src, dst in edges
            if src == via
        } - expected.keys()
    result_df = shortest_paths(create_dataframe(spark, edges, "a int, b int"))
    assert_same_rows(
        result_df, [(*path, distance) for path, distance in expected.items()]
    )


def test_fuzzy_self_join_finds_all_matches_within_groups(spark, draw):
    rows = [(draw.choice("aaab"), text) for text in generate_misspellings(draw, 160)]
    pairs = [
        (left[0], left[1], right[1])
        for left, right in combinations(rows, 2)
        if left[0] == right[0]
    ]
    expected = [
        (*pair, distance)
        for pair in pairs
        if (distance := edit_distance(*pair[1:])) <= 2
    ]
    assert_same_rows(
        fuzzy_self_join(
            create_dataframe(spark, rows, "`group` string, text string"), bucket_size=3
        ),
        expected,
    )


def test_fuzzy_join_finds_all_matches_between_tables(spark, draw):
    left = generate_misspellings(draw, 100)
    right = generate_misspellings(draw, 60)
    expected = [
        (*pair, distance)
        for pair in product(left, right)
        if (distance := edit_distance(*pair)) <= 2
    ]
    result_df = fuzzy_join(
        *[create_dataframe(spark, zip(side), "text string") for side in (left, right)],
        bucket_size=3,
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_similar_sets_finds_all_pairs_among_duplicates_and_near_duplicates(
    spark, draw, threshold
):
    sets = [set(draw.sample(range(14), draw.randint(3, 12))) for _ in range(120)]
    sets += [{*range(9), *draw.choice([[], [100 + i]])} for i in range(60)] + [
        set(range(200, 500))
    ] * 2
    expected = [
        (left_id, right_id, similarity)
        for (left_id, left), (right_id, right) in combinations(enumerate(sets), 2)
        if min(len(left), len(right)) >= 5
        and (similarity := len(left & right) / len(left | right)) >= threshold
    ]
    df = create_dataframe(
        spark,
        [(owner, item) for owner, items in enumerate(sets) for item in items],
        "owner int, item int",
    )
    assert_same_rows(
        similar_sets(df, threshold, min_size=5, bucket_size=4).owner_pairs(
            owners_per_tile=7
        ),
        expected,
    )


def test_frequent_itemsets_respects_max_size_with_duplicated_long_basket(spark, draw):
    baskets = [
        sorted(draw.sample(range(12), draw.randint(1, 6))) for _ in range(200)
    ] + [list(range(10, 40))] * 100
    counts = Counter(
        subset
        for items in baskets
        for size in (1, 2, 3)
        for subset in combinations(items, size)
    )
    result_df = frequent_itemsets(
        create_dataframe(spark, enumerate(baskets), "basket_id int, items array<int>"),
        8,
        max_size=3,
    )
    assert_same_rows(
        result_df,
        [(list(subset), count) for subset, count in counts.items() if count >= 8],
    )


def test_frequent_pairs_counts_all_pairs_in_long_baskets_without_collect_list(
    spark, draw
):
    baskets = [
        sorted(draw.sample(range(12), draw.randint(1, 6))) for _ in range(50)
    ] + [list(range(5, 105))] * 2
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    result_df = frequent_pairs(
        create_dataframe(spark, rows, "basket int, item int"), 2, items_per_tile=16
    )
    assert_same_rows(
        result_df,
        [
            (*pair, n, *map(item_counts.get, pair))
            for pair, n in pair_counts.items()
            if n >= 2
        ],
    )
    assert "collect_list" not in get_physical_plan(result_df)
