"""Test the skew-resistant operators against plain Spark or brute-force reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, groupby, pairwise, permutations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lead,
    row_number,
    spark_partition_id,
    when,
)

from clickmart.operators import cooccurrence, joins
from clickmart.operators.cooccurrence import find_top_cooccurring_items
from clickmart.operators.graphs import connected_components, propagate
from clickmart.operators.ranking import exact_quantiles, with_running_totals, top_k
from clickmart.operators.sequences import (
    with_running_max,
    collapse_consecutive_runs,
    with_next_row,
)
from clickmart.workspace import materialize
from tests.compare import assert_rows_equal, collect_rows
from tests.rows import make_df


@pytest.fixture
def skewed(spark):
    """Return 600 rows in 8 partitions. A third have the key "hot", and a few have a null or empty key."""
    row_id = col("id")
    key = (
        when(row_id % 3 == 0, "hot")
        .when(row_id == 1, "")
        .when(row_id > 9, row_id.cast("string"))
    )
    return spark.range(600, numPartitions=8).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return make_df(
        spark,
        [("hot", 1), ("", 2), ("10", 3), ("10", 4), ("unused", 5), (None, 6)],
        "key string, entry int",
    )


def test_broadcast_is_decided_by_measured_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1_000)
    assert joins.fits_broadcast(make_df(spark, [("short",), (None,)], "key string"))
    assert joins.fits_broadcast(make_df(spark, [], "key string"))
    assert not joins.fits_broadcast(make_df(spark, [("long" * 300,)], "key string"))
    assert not joins.fits_broadcast(spark.range(100))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_and_bloom_filter_joins_match_plain_join(
    skewed, lookup, how, without_broadcast
):
    expected_df = skewed.join(lookup, "key", how)
    assert_rows_equal(
        joins.lookup_join(skewed, lookup, "key", how).select(*expected_df.columns),
        collect_rows(expected_df),
    )
    assert_rows_equal(
        joins.sparse_join(skewed, {"key": lookup}, how).select(*expected_df.columns),
        collect_rows(expected_df),
    )


def test_hot_key_is_detected_and_spread_across_partitions(
    spark, skewed, lookup, without_broadcast
):
    hot_keys = joins.HotKeys.of(skewed, "key")
    assert hot_keys.values == ("hot",)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        key_partitions = collect_rows(
            hot_keys.join(skewed, lookup).select("key", spark_partition_id())
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        max(
            Counter(
                partition_id for key, partition_id in key_partitions if key == "hot"
            ).values()
        )
        <= 100
    )


@pytest.mark.parametrize("words", [1, joins.FILTER_WORDS])
def test_bloom_filter_split_preserves_rows_and_matches_even_when_saturated(
    spark, skewed, words, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    lookup_keys = {"", *map(str, range(100))}
    candidate_df, unmatched_df = joins.split_by_bloom_filter(
        skewed, {"key": make_df(spark, [(key,) for key in lookup_keys], "key string")}
    )
    assert_rows_equal(candidate_df.union(unmatched_df), collect_rows(skewed))
    assert lookup_keys.isdisjoint(key for _, key in collect_rows(unmatched_df))


def test_bloom_filter_excludes_unmatched_keys(skewed, lookup):
    candidate_df, _ = joins.split_by_bloom_filter(skewed.dropna(), {"key": lookup})
    assert {key for _, key in collect_rows(candidate_df)} == {"hot", "", "10"}


def test_top_k_ranks_start_at_one_per_group(spark):
    df = make_df(
        spark, [("a", 3), ("a", 1), ("a", 2), (None, 9)], "key string, value int"
    )
    assert_rows_equal(
        top_k(df, ["key"], [desc("value")], 2), [("a", 3, 1), ("a", 2, 2), (None, 9, 1)]
    )


def test_running_totals_carry_across_range_partitions(spark):
    rng = random.Random(1)
    rows = sorted((rng.choice([0, 0, rng.randrange(50)]), n) for n in range(500))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        totals = with_running_totals(
            make_df(spark, rows, "value int, id int"),
            ["value", "id"],
            {"total": col("value")},
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_rows_equal(
        totals,
        [
            (*row, total)
            for row, total in zip(rows, accumulate(value for value, _ in rows))
        ],
    )


def test_exact_quantiles_match_nearest_rank_method(spark):
    rng, percents = random.Random(2), [1, 50, 99, 100]
    groups = {
        "wide": [round(rng.gauss(0, 1) * 10 ** rng.randrange(12)) for _ in range(501)],
        "tied": [7] * 99 + [8],
        "single": [-3],
    }
    counts = [
        (name, value, count)
        for name, values in groups.items()
        for value, count in Counter(values).items()
    ]
    expected = [
        (name, percent, sorted(values)[math.ceil(len(values) * percent / 100) - 1])
        for name, values in groups.items()
        for percent in percents
    ]
    histogram = make_df(spark, counts, "name string, value bigint, count bigint")
    assert_rows_equal(exact_quantiles(histogram, ["name"], percents), expected)


@pytest.mark.parametrize("chunk_size", [1, 10, 1_000])
def test_chunked_sequence_operators_match_window_functions(spark, chunk_size):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot", "hot", "", str(n)]), n, rng.randrange(n + 5))
        for n in range(200)
    ]
    df = make_df(spark, rows, "key string, place int, value int")
    window = Window.partitionBy("key").orderBy("place")
    chunk = floor(col("place") / chunk_size)
    expected_next_df = df.select(
        "place", lead("place").over(window), row_number().over(window) == 1
    )
    result_df = with_next_row(df, ["key"], ["place"], chunk).select(
        "place", col("next.place").alias("next"), "is_first"
    )
    assert_rows_equal(result_df, collect_rows(expected_next_df))
    expected_max_df = df.withColumn("peak", F.max("value").over(window))
    assert_rows_equal(
        with_running_max(df, ["key"], "place", chunk, "value", "peak"),
        collect_rows(expected_max_df),
    )


@pytest.mark.parametrize("chunk_size", [1, 7, 1_000])
def test_collapsed_runs_are_independent_of_chunk_size(spark, chunk_size):
    rng = random.Random(5)
    rows = sorted(
        (rng.choice("aab"), position, rng.choice([1, 1, 1, 2, 3]), 1)
        for position in range(200)
    )
    runs = (list(run) for _, run in groupby(rows, lambda row: (row[0], row[2])))
    df = make_df(spark, rows, "key string, place int, value int, n int")
    chunk = floor(col("place") / chunk_size)
    assert_rows_equal(
        collapse_consecutive_runs(df, ["key"], "place", chunk, "value", ["n"]),
        [(*run[0][:3], len(run)) for run in runs],
    )


def test_propagate_matches_repeated_multiplication_on_skewed_graph(
    spark, without_broadcast
):
    rng = random.Random(4)
    edges = [
        (rng.choice([0, rng.randrange(30)]), rng.randrange(30), rng.random())
        for _ in range(150)
    ]
    values = {0: 1.0}
    for _ in range(7):
        next_values = defaultdict(float)
        for source, target, weight in edges:
            if source in values:
                next_values[target] += weight * values[source]
        values = next_values
    initial_df = make_df(spark, [(0, 1.0)], "node int, value double")
    assert_rows_equal(
        propagate(
            make_df(spark, edges, "source int, target int, weight double"),
            initial_df,
            7,
        ),
        values.items(),
    )


def test_connected_components_handles_long_chains_and_large_stars(
    spark, without_broadcast
):
    chain = [f"chain {n}" for n in range(60)]
    star = [f"star {n}" for n in range(60)]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        ("", "x"),
        ("x", ""),
        ("alone", "alone"),
    ]
    components = defaultdict(set)
    for node, component in collect_rows(
        connected_components(make_df(spark, edges, "a string, b string"))
    ):
        components[component].add(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, ["", "x"]])
    )
    assert all(component in members for component, members in components.items())


@pytest.mark.parametrize("ordinary_size", [1, 6, 128])
def test_top_cooccurring_items_match_brute_force_pair_counts(spark, ordinary_size):
    rng = random.Random(ordinary_size)
    catalog = ["", *(f"p{n:02}" for n in range(60))]
    baskets = [
        rng.sample(catalog, size)
        for size in [1, 2, 2, 3, 4, 5, 6] * 4 + [7, 20, 20, 30, 55]
    ]
    baskets += [baskets[-2], [f"apart {n}" for n in range(12)]]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    ranked = defaultdict(list)
    for (item, other_item), count in sorted(
        pair_counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        ranked[item].append((item, other_item, count, len(ranked[item]) + 1))
    items = make_df(
        spark,
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        "basket int, item string",
    )
    assert_rows_equal(
        find_top_cooccurring_items(items, 3, ordinary_size),
        [row for rows in ranked.values() for row in rows[:3]],
    )


def test_cooccurrence_does_not_materialize_pairs_for_large_overlapping_baskets(
    spark, monkeypatch
):
    incidence_matrix = np.random.default_rng(1).permuted(
        np.tile(np.arange(2_000) < 1_000, (20, 1)), axis=1
    )
    materialized = []
    monkeypatch.setattr(
        cooccurrence,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    result_df = find_top_cooccurring_items(
        make_df(spark, np.argwhere(incidence_matrix).tolist(), "basket int, item int"),
        3,
    )
    pair_counts = incidence_matrix.T.astype(float) @ incidence_matrix
    np.fill_diagonal(pair_counts, 0)
    top_items = np.argsort(-pair_counts, axis=1, kind="stable")[:, :3].tolist()
    expected = [
        (a, b, int(pair_counts[a, b]), rank)
        for a, row in enumerate(top_items)
        for rank, b in enumerate(row, 1)
    ]
    assert_rows_equal(result_df, expected)
    assert max(df.count() for df in materialized) <= incidence_matrix.sum()


def test_broadcast_is_skipped_when_disabled_in_session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    candidate_df, unmatched_df = joins.split_by_bloom_filter(
        session.range(9), {"id": session.range(1)}
    )
    assert (
        joins.fits_broadcast(candidate_df),
        candidate_df.count(),
        unmatched_df.count(),
    ) == (False, 9, 0)
