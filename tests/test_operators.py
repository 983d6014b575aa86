"""Tests for the generic operators: results against brute force, and query plans under key skew."""

import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    lit,
    sort_array,
    spark_partition_id,
    when,
)

from lakelens.functions.vectors import l2_normalize
from lakelens.operators import clustering, joins, neighbours, ordered, quality, ranking
from lakelens.operators.components import connected_components
from lakelens.operators.neighbours import NeighbourSpec
from lakelens.operators.set_similarity import Banding, find_similar_sets
from tests.support import final_plan, settings, table, collect_tuples

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
FIXED_PARTITIONS = {**NO_BROADCAST, "spark.sql.adaptive.enabled": False}


def create_skewed_df(spark, n_rows: int):
    key = when(col("id") < n_rows // 3, 0).otherwise(col("id") % 1000)
    return spark.range(n_rows).repartition(8, "id").select("id", key.alias("key"))


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_top_per_group_applies_limit_before_the_shuffle(spark):
    top_df = ranking.top_per_group(
        create_skewed_df(spark, 9000), ["key"], [desc("id")], 2
    )
    assert collect_tuples(top_df.filter("key = 1"), "rank", "id") == [
        (1, 8001),
        (2, 7001),
    ]
    assert "row_number(), 2, Partial" in final_plan(top_df)


@pytest.mark.parametrize("by_counter", [True, False])
def test_running_totals_carry_across_blocks(spark, by_counter):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "b", None]), n * 500 - 9000, rng.randint(-5, 9))
        for n in range(900)
    ]
    expected = {}
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    ):
        _, positions, values = zip(*group)
        expected.update(zip(positions, accumulate(values)))
    block = ordered.counter_block("n") if by_counter else None
    df = table(spark, "g string, n bigint, v int", rows)
    totals_df = ordered.with_running_total(df, ["g"], ["n"], col("v"), "total", block)
    assert collect_tuples(totals_df, "n", "total") == sorted(expected.items())


def test_row_numbering_distributes_a_single_group_across_tasks(spark):
    with settings(spark, FIXED_PARTITIONS):
        numbered_df = ordered.with_row_numbers(
            spark.range(400_000), [], ["id"], "n", ordered.counter_block("id")
        )
        assert numbered_df.filter("n != id + 1").isEmpty()
        assert largest_task_share(numbered_df.filter("n > 0")) < 0.3


def test_ordered_list_concatenates_blocks_in_order(spark):
    df = table(
        spark,
        "g int, n bigint, v string",
        [(1, 10**9, "c"), (1, 5, "b"), (1, -1, "a"), (2, 0, "z")],
    )
    assert collect_tuples(ordered.collect_ordered_list(df, "g", "n", "v", "vs")) == [
        (1, ["a", "b", "c"]),
        (2, ["z"]),
    ]


@pytest.mark.parametrize("join", [joins.lookup, joins.lookup_with_nulls])
def test_lookups_allow_aqe_skew_join_optimization(spark, join):
    low_thresholds = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    aggregated_df = (
        spark.range(1000)
        .groupBy(col("id").alias("key"))
        .agg(F.max("id").alias("value"))
    )
    with settings(spark, NO_BROADCAST | low_thresholds):
        assert "skew=true" in final_plan(
            join(create_skewed_df(spark, 60_000), aggregated_df, ["key"], "left")
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, how):
    skewed_df = create_skewed_df(spark, 60_000).withColumn(
        "key", when(col("id") < 50_000, col("key"))
    )
    lookup_df = spark.range(500).selectExpr("id as key", "id * 2 as value")
    assert collect_tuples(
        joins.salted_lookup(skewed_df, lookup_df, ["key"], "id", how)
    ) == collect_tuples(skewed_df.join(lookup_df, "key", how))


def test_salting_spreads_a_hot_key(spark):
    skewed_df = create_skewed_df(spark, 600_000)
    lookup_df = spark.range(1000).selectExpr("id as key")
    with settings(spark, FIXED_PARTITIONS):
        assert largest_task_share(skewed_df.join(lookup_df, "key")) > 1 / 3
        assert (
            largest_task_share(joins.salted_lookup(skewed_df, lookup_df, ["key"], "id"))
            < 0.2
        )


def test_salting_scales_bucket_size_instead_of_hot_key_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(joins, "TOTAL_SALTS", 150)
    skewed_df = create_skewed_df(spark, 60_000)
    lookup_df = spark.range(1000).selectExpr("id as key")
    with settings(spark, FIXED_PARTITIONS):
        joined_df = joins.salted_lookup(skewed_df, lookup_df, ["key"], "id")
        assert joined_df.count() == 60_000 and largest_task_share(joined_df) < 0.2


def test_lookup_rejects_join_key_types_that_hash_differently(spark):
    with pytest.raises(TypeError):
        joins.lookup(table(spark, "k int", []), table(spark, "k bigint", []), ["k"])


@pytest.mark.parametrize("measured", [joins.broadcast_if_small, joins.store_for_join])
def test_only_a_small_table_is_broadcast(spark, measured):
    df = spark.range(1000)
    with settings(spark, NO_BROADCAST):
        assert "BroadcastHashJoin" in final_plan(df.join(measured(df), "id"))
        assert "BroadcastHashJoin" not in final_plan(df.join(measured(df, 100), "id"))


def test_key_filter_prefilters_before_the_shuffle_when_keys_exceed_broadcast_limit(
    spark,
):
    keys_df = spark.range(0, 200_000, 7).selectExpr("id", "id % 3 as kind")
    with settings(spark, NO_BROADCAST):
        filtered_df = joins.build_key_filter(keys_df, max_bytes=0)(
            spark.range(100_000).selectExpr("id", "id % 2 as kind")
        )
        plan = final_plan(filtered_df)
    assert collect_tuples(filtered_df) == [
        (n, n % 2) for n in range(0, 100_000, 7) if n % 2 == n % 3
    ]
    assert (
        plan.index("SortMergeJoin")
        < plan.index("Exchange hashpartitioning")
        < plan.index("BroadcastHashJoin")
    )


def test_tiled_join_matches_plain_join_with_bounded_tile_size(spark):
    left_df = table(
        spark,
        "key int, a int",
        [(min(n, 3), n) for n in range(200)] + [(8, n) for n in range(90)],
    )
    right_df = table(
        spark,
        "key int, b int",
        [(min(n, 3), n) for n in range(1, 150)] + [(9, n) for n in range(90)],
    )
    assert collect_tuples(
        joins.tiled_join(left_df, right_df, "key", "a", "b", 20)
    ) == collect_tuples(left_df.join(right_df, "key"))
    for tiled_df in joins.assign_join_tiles(left_df, right_df, "key", "a", "b", 20):
        assert (
            tiled_df.groupBy("key", *joins.TILE_COLUMNS)
            .count()
            .agg(F.max("count"))
            .first()[0]
            <= 40
        )


def test_rule_evaluating_to_null_counts_as_a_violation(spark):
    df = table(spark, "n int", [(2,), (3,), (-1,), (None,)])
    rules = {"positive": col("n") > 0, "even": col("n") % 2 == 0}
    assert collect_tuples(df.filter(quality.passes_rules(rules))) == [(2,)]
    both_rules = ["even", "positive"]
    assert collect_tuples(quality.find_violations(df, rules)) == [
        (None, both_rules),
        (-1, both_rules),
        (3, ["even"]),
    ]


@pytest.mark.parametrize("max_edges_in_a_task", [0, 10_000])
def test_connected_components_of_chains_stars_and_cycles(spark, max_edges_in_a_task):
    chain = random.Random(2).sample(range(300), 300)
    edges = [("x", a, b) for a, b in zip(chain, chain[1:])] + [
        ("x", 1000, n) for n in range(1001, 1200)
    ]
    edges += [
        ("y", 1, 2),
        ("y", 2, 3),
        ("y", 3, 1),
        ("y", 2, 1),
        ("y", 7, 8),
        ("y", 9, 9),
    ]
    edges_df = table(spark, "scope string, a bigint, b bigint", edges)
    labels_df = connected_components(edges_df, "scope", max_edges_in_a_task)
    components_df = labels_df.groupBy("scope", "component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    expected = [
        ("x", list(range(300))),
        ("x", list(range(1000, 1200))),
        ("y", [1, 2, 3]),
        ("y", [7, 8]),
    ]
    assert collect_tuples(components_df, "scope", "nodes") == expected


@pytest.mark.parametrize("n_sets", [10**3, 10**9])
def test_lsh_banding_finds_pairs_at_the_threshold_for_any_input_size(spark, n_sets):
    # Sets 2n and 2n + 1 share 15 of their 25 distinct members (Jaccard similarity 0.6).
    members = expr(
        "transform(sequence(0, 19), i -> xxhash64(id div 2, i + 5 * (id % 2)))"
    )
    sets_df = spark.range(2000).select(
        col("id").alias("set_id"), members.alias("members")
    )
    is_ordered = col("left_set_id") < col("right_set_id")
    pairs = set(
        collect_tuples(
            find_similar_sets(
                sets_df, Banding.fitting(n_sets, 0.6), 0.6, lit(True), is_ordered
            )
        )
    )
    assert pairs <= {(n, n + 1, 0.6) for n in range(0, 2000, 2)} and len(pairs) >= 975


def generate_clustered_vectors(n_vectors: int, dim: int) -> np.ndarray:
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(25, dim))[
        rng.integers(25, size=n_vectors)
    ] + 0.3 * rng.normal(size=(n_vectors, dim))
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


@pytest.mark.parametrize("max_broadcast", [100, 3])
def test_exact_neighbours_with_filters_and_many_duplicate_vectors(spark, max_broadcast):
    vectors = generate_clustered_vectors(5000, 37)
    vectors[::3] = vectors[0]
    points = [(n, "ab"[n % 2], vector.tolist()) for n, vector in enumerate(vectors)]
    kind_filters = [[], ["a"], ["b", "a"], ["c"]]
    queries = [
        (n, kind_filters[n % 4], (vectors[n] * (-1) ** (n // 8)).tolist())
        for n in range(12)
    ]
    expected = []
    for query, allowed_kinds, vector in queries:
        scores = (vectors.astype(float) * vector).sum(axis=1)
        nearest = sorted(
            (-scores[n], n)
            for n, kind, _ in points
            if not allowed_kinds or kind in allowed_kinds
        )[:7]
        expected += [(query, rank, n) for rank, (_, n) in enumerate(nearest, 1)]
    neighbours_df = neighbours.find_exact_neighbours(
        table(spark, "query int, kinds array<string>, vector array<float>", queries),
        table(
            spark, "point int, kind string, vector array<float>", points[::-1]
        ).repartition(2),
        NeighbourSpec("query", "point", 7, {"kinds": "kind"}),
        max_broadcast,
    )
    assert collect_tuples(neighbours_df, "query", "rank", "point") == expected


@pytest.mark.parametrize("is_clustered", [True, False])
def test_approximate_neighbours_adapt_search_depth_to_maintain_recall(
    spark, is_clustered
):
    unclustered = l2_normalize(np.random.default_rng(1).normal(size=(2500, 64))).astype(
        np.float32
    )
    vectors = generate_clustered_vectors(2500, 16) if is_clustered else unclustered
    points_df = table(
        spark, "point bigint, vector array<float>", enumerate(vectors.tolist())
    )
    queries_df = points_df.withColumnRenamed("point", "query")
    neighbours_df = neighbours.find_approximate_neighbours(
        queries_df, points_df, NeighbourSpec("query", "point", 3)
    )
    nearest = np.argsort(-(vectors @ vectors.T), axis=1)[:, :3]
    assert (
        sum(
            point in nearest[query]
            for query, point in collect_tuples(neighbours_df, "query", "point")
        )
        >= 0.9 * nearest.size
    )


def test_fit_centroids_with_fewer_distinct_vectors_than_clusters(spark):
    points_df = table(spark, "vector array<float>", [([0.1, 0.7],), ([3.0, 4.0],)] * 20)
    assert np.allclose(
        sorted(clustering.fit_centroids(points_df, 40, 8).tolist()),
        [[0.1, 0.7], [3, 4]],
    )
