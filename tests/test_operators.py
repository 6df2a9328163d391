"""Test the generic operators against brute-force implementations on data with one hot key."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    last,
    lit,
    spark_partition_id,
)

from tests.support import assert_rows_equal, reference_page_rank, collect_rows
from tillworks.operators import baskets, graphs, timelines
from tillworks.operators.frames import explode_range, literal_frame
from tillworks.operators.joins import lookup, salted_join
from tillworks.operators.running import with_range_blocks, with_preceding_aggregates
from tillworks.operators.skew import find_hot_keys
from tillworks.sources.scratch import materialize


def skewed_keys(count: int, n_keys: int, seed: int = 1) -> list[int]:
    """Generate random keys, drawing the hot key 0 with probability 1/3."""
    rng = random.Random(seed)
    return [0 if rng.random() < 1 / 3 else rng.randint(1, n_keys) for _ in range(count)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    fact_df = materialize(
        literal_frame(spark, list(enumerate(skewed_keys(900, 300))), "id int, k int")
    )
    lookup_df = literal_frame(
        spark, [(k, v) for k in range(0, 300, 2) for v in "ab"], "k int, v string"
    )
    joined_df = salted_join(fact_df, lookup_df, "k", how, by="id")
    assert_rows_equal(
        joined_df, fact_df.join(lookup_df, "k", how).select(*joined_df.columns)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_large):
    fact_df = materialize(
        literal_frame(spark, list(enumerate(skewed_keys(900, 300))), "id int, k int")
    )
    lookup_df = literal_frame(spark, [(k,) for k in range(301)], "k int")
    partition_ids_df = salted_join(fact_df, lookup_df, "k", by="id").select(
        "k", spark_partition_id()
    )
    rows_per_partition = Counter(
        partition_id for key, partition_id in collect_rows(partition_ids_df) if key == 0
    )
    assert max(rows_per_partition.values()) < 0.4 * rows_per_partition.total()


def test_salted_join_matches_int_and_bigint_keys(spark, as_if_large):
    fact_df = materialize(
        literal_frame(spark, [(n, 0) for n in range(50)], "id int, k int")
    )
    lookup_df = literal_frame(spark, [(0,)], "k bigint")
    assert salted_join(fact_df, lookup_df, "k", by="id").count() == 50


def test_null_safe_join_matches_null_keys(spark):
    fact_df = literal_frame(spark, [(1, 0), (2, None), (3, 7)], "id int, k int")
    lookup_df = literal_frame(spark, [(0, "zero"), (None, "null")], "k int, v string")
    expected = [(1, 0, "zero"), (2, None, "null"), (3, 7, None)]
    assert_rows_equal(lookup(fact_df, lookup_df, ["k"], "left"), expected)


@pytest.mark.parametrize(
    ("n_partitions", "expected"), [(4, {0: 400}), (1000, {0: 4000, 1: 32})]
)
def test_hot_key_threshold_decreases_with_more_partitions(
    spark, configure, n_partitions, expected
):
    configure({"spark.sql.shuffle.partitions": n_partitions})
    keys_df = literal_frame(
        spark, [(k,) for k in [0] * 1000 + [1] * 8 + [*range(2, 994)]], "k int"
    )
    hot_keys = find_hot_keys(keys_df, ["k"])
    actual = dict(
        collect_rows(keys_df.filter(hot_keys.is_hot()).select("k", hot_keys.n_parts()))
    )
    assert actual == pytest.approx(expected, rel=0.05)


def test_explode_range_emits_all_values_across_chunks(spark):
    ranges = [(1, 1), (5, 4), (-3, 25), (None, 3)]
    ranges_df = literal_frame(spark, ranges, "low int, high int")
    exploded_df = explode_range(ranges_df, col("low"), col("high"), "n", piece=7)
    assert_rows_equal(
        exploded_df,
        [(low, high, n) for low, high in ranges[:3] for n in range(low, high + 1)],
    )


@pytest.mark.parametrize("descending", [False, True])
def test_blockwise_running_aggregates_match_single_window(
    spark, as_if_large, descending
):
    records = [(key, n, n % 7 or None) for n, key in enumerate(skewed_keys(400, 20))]
    df = literal_frame(spark, records, "k int, n int, value int")
    value = col("value")
    window = Window.partitionBy("k").orderBy(desc("n") if descending else "n")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        coalesce(F.sum(value).over(preceding_window), lit(0)),
        last(value, True).over(preceding_window),
    )
    actual_df = with_preceding_aggregates(
        with_range_blocks(df, ["k", "n"]),
        ["k"],
        ["n"],
        sums={"total": value},
        lasts={"last": value},
        descending=descending,
    )
    assert_rows_equal(actual_df, expected_df)


def random_events(seed: int, count: int = 120) -> list[tuple]:
    rng = random.Random(seed)
    start = datetime(1969, 12, 31, 23, 58)
    timestamps = (
        start + timedelta(seconds=rng.randint(0, 600) / 2) for _ in range(count)
    )
    events = list(zip(skewed_keys(count, 6, seed), timestamps, strict=True))
    cold_key_events = [
        (100 + n // 3, start + timedelta(seconds=rng.randint(0, 9))) for n in range(600)
    ]
    return [
        *events,
        *events[:5],
        *cold_key_events,
        (None, start),
        (0, None),
        (100, None),
    ]


def event_time_gaps(
    key, reference_ts, events: list[tuple]
) -> list[tuple[float, datetime]]:
    """Return (seconds from ``reference_ts``, timestamp) for each event of ``key``, skipping nulls."""
    timestamps = (
        ts
        for event_key, ts in events
        if event_key == key and None not in (key, reference_ts, ts)
    )
    return [((ts - reference_ts).total_seconds(), ts) for ts in timestamps]


@pytest.fixture(scope="module")
def timeline_sides(spark):
    left_events = random_events(1)
    right_events = random_events(2)
    dfs = (
        literal_frame(spark, left_events, "k int, a timestamp_ntz"),
        literal_frame(spark, right_events, "k int, b timestamp_ntz"),
    )
    return left_events, right_events, (*dfs, "k", (col("a"), col("b")))


def test_following_events_match_within_delay_bounds(timeline_sides):
    left_events, right_events, join_args = timeline_sides
    expected = [
        (k, a, [b for gap, b in event_time_gaps(k, a, right_events) if 3 <= gap <= 20])
        for k, a in left_events
    ]
    delay = timelines.DelayBounds(3, 20)
    assert_rows_equal(
        timelines.join_following(*join_args, delay),
        [(k, a, b) for k, a, matches in expected for b in matches or [None]],
    )
    assert_rows_equal(
        timelines.flag_following(*join_args, delay, {"any": lit(True)}),
        [(k, a, bool(matches)) for k, a, matches in expected],
    )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_allows_exact_timestamp_matches(timeline_sides, forward):
    left_events, right_events, join_args = timeline_sides
    select_nearest, sign = (min, 1) if forward else (max, -1)
    expected = [
        (
            k,
            a,
            select_nearest(
                (
                    b
                    for gap, b in event_time_gaps(k, a, right_events)
                    if sign * gap >= 0
                ),
                default=None,
            ),
        )
        for k, a in left_events
    ]
    assert_rows_equal(timelines.asof_join(*join_args, forward=forward), expected)


def test_session_ends_only_when_inactivity_gap_is_exceeded(spark):
    start = datetime(2026, 1, 1)
    times = [start + timedelta(seconds=n) for n in (0, 10, 20, 30.000001, 39, 100)]
    events_df = literal_frame(
        spark, [(1, ts) for ts in times], "k int, time timestamp_ntz"
    )
    partial_sessions_df = timelines.build_partial_sessions(
        events_df, "k", "time", 10, {"n": lit(1)}
    )
    assert_rows_equal(
        timelines.merge_sessions(partial_sessions_df, "k", 10),
        [
            (1, times[0], times[2], 3),
            (1, times[3], times[4], 2),
            (1, times[5], times[5], 1),
        ],
    )


def random_baskets() -> list[set[int]]:
    rng = random.Random(3)
    sizes = [rng.randint(1, 6) for _ in range(60)]
    return [set(rng.choices(range(12), range(12, 0, -1), k=size)) for size in sizes]


def make_baskets_df(spark, transactions: list[set[int]]):
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(transactions)
        for item in items
    ]
    return literal_frame(spark, rows + rows[:9], "basket int, item int")


@pytest.mark.parametrize("tile", [2, baskets.TILE_SIZE])
def test_frequent_pair_counts_are_exact_regardless_of_tile_size(spark, tile):
    transactions = [
        *random_baskets(),
        set(range(30)),
        set(range(5, 40)),
        set(range(28, 45)),
    ]
    item_counts = Counter(item for items in transactions for item in items)
    pair_counts = Counter(
        pair for items in transactions for pair in combinations(sorted(items), 2)
    )
    assert_rows_equal(
        baskets.find_frequent_pairs(make_baskets_df(spark, transactions), tile),
        [
            (a, b, n, item_counts[a], item_counts[b], len(transactions))
            for (a, b), n in pair_counts.items()
            if n > 1
        ],
    )


def test_large_basket_does_not_cause_pair_explosion(spark):
    large_basket_df = spark.range(100_000).select(
        lit(-1).alias("basket"), col("id").alias("item")
    )
    two_item_baskets_df = large_basket_df.select(
        floor(col("item") / 2).alias("basket"), "item"
    )
    assert (
        baskets.find_frequent_pairs(large_basket_df.union(two_item_baskets_df)).count()
        == 50_000
    )


def test_finds_frequent_itemsets_of_all_sizes(spark):
    transactions = [*random_baskets(), *[set(range(20, 25))] * 4, set(range(12))]
    itemset_counts = Counter(
        itemset
        for items in transactions
        for size in range(2, len(items) + 1)
        for itemset in combinations(sorted(items), size)
    )
    assert_rows_equal(
        baskets.frequent_sets(
            make_baskets_df(spark, transactions), min_baskets=3, one_in=20
        ),
        [
            (list(itemset), n, len(transactions))
            for itemset, n in itemset_counts.items()
            if n >= 4
        ],
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(5).sample(range(300), 300)
    star = [(1000, leaf) for leaf in range(1001, 1400)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *star,
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
    ]
    nodes_by_component = defaultdict(set)
    edges_df = literal_frame(spark, edges, "src bigint, dst bigint")
    for node, component in collect_rows(graphs.connected_components(edges_df)):
        nodes_by_component[component].add(node)
    expected = [set(range(300)), set(range(1000, 1400)), {2000, 2001}]
    assert sorted(nodes_by_component.values(), key=min) == expected


@pytest.mark.parametrize(
    "edges",
    [
        list(zip(skewed_keys(500, 150, 1), skewed_keys(500, 200, 2), strict=True)),
        [
            *((leaf, 0) for leaf in range(100, 400)),
            *((n, n + 1) for n in range(20)),
            (20, 19),
        ],
        [(1, 2)],
    ],
    ids=["random with a hub", "a hub that feeds a chain and a loop", "one edge"],
)
def test_page_rank_matches_reference_within_tolerance(spark, edges):
    actual = collect_rows(
        graphs.page_rank(literal_frame(spark, edges, "src int, dst int"))
    )
    out_degree, in_degree = (
        Counter(endpoints) for endpoints in zip(*edges, strict=True)
    )
    expected = reference_page_rank(edges)
    assert_rows_equal(
        [row[:3] for row in actual],
        [(node, in_degree[node], out_degree[node]) for node in expected],
    )
    assert {row[0]: row[3] for row in actual} == pytest.approx(expected, rel=0.01)
    assert sum(row[3] for row in actual) == pytest.approx(1)
