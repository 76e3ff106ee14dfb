"""Test operators that avoid all-pairs comparison against brute-force implementations."""

from itertools import combinations
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, lit

from meterloom.operators import graph, neighbours
from meterloom.operators.graph import connected_components, link_by_two_shared_sets
from meterloom.operators.neighbours import (
    ForestConfig,
    find_neighbour_candidates,
    search_subtree,
)
from meterloom.operators.overlaps import earliest_overlap
from meterloom.sinks.scratch import materialize
from tests.compare import collect_sorted_rows


def find_expected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return sorted(
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    )


def test_earliest_overlap(spark, either_way):
    rng, intervals = Random(1), []
    for number in range(500):
        start = rng.randrange(3000)
        length = rng.choices([0, 1, 5, 40, 3000], [20, 30, 40, 9, 1])[0]
        intervals.append((rng.choice("aaab"), start, start + length, number))
    intervals.append(("alone", 3, 3, 0))
    df = spark.createDataFrame(
        intervals, "key string, low long, high long, number long"
    )
    assert collect_sorted_rows(
        earliest_overlap(df, ["key"], "low", "high", "number")
    ) == sorted(
        (
            key,
            number,
            min(n for k, a, b, n in intervals if k == key and a <= high and low <= b),
        )
        for key, low, high, number in intervals
    )


def test_connected_components_on_shuffled_chain_star_and_random_edges(spark):
    rng = Random(2)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_sorted_rows(components_df) == find_expected_components(edges)


@pytest.mark.parametrize("seed", [3, 4, 5])
def test_linking_by_two_shared_sets_matches_brute_force_components(spark, seed):
    rng = Random(seed)
    member_sets = {
        str(member): {
            str(int(80 * rng.random() ** 2)) for _ in range(rng.choice([1, 2, 3, 6]))
        }
        for member in range(120)
    }
    memberships = [
        (member, name) for member, names in member_sets.items() for name in names
    ]
    edges_df = link_by_two_shared_sets(
        spark.createDataFrame(memberships, "member string, set string")
    )
    pairs = [
        (a, b)
        for a, b in combinations(member_sets, 2)
        if len(member_sets[a] & member_sets[b]) >= 2
    ]
    assert (
        find_expected_components(collect_sorted_rows(edges_df))
        == find_expected_components(pairs)
        != []
    )


def test_edge_count_is_linear_when_all_members_share_two_sets(spark):
    memberships_df = spark.range(50_000).select(
        col("id").cast("string").alias("member"), explode(lit(["x", "y"])).alias("set")
    )
    assert link_by_two_shared_sets(memberships_df).count() == 49_999


def test_intermediate_row_counts_stay_linear_with_dense_memberships(spark, monkeypatch):
    rng, row_counts = Random(7), []
    dense = [
        (f"d{m}", f"c{s}") for m in range(100) for s in range(200) if rng.random() < 0.9
    ]
    sparse = [
        (f"g{m}", f"c{s}")
        for m in range(300)
        for s in rng.sample(range(200), 1 + m % 2)
    ]

    def materialize_spy(df, label):
        materialized_df = materialize(df, label)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    edges_df = link_by_two_shared_sets(
        spark.createDataFrame(dense + sparse, "member string, set string")
    )
    assert len(find_expected_components(collect_sorted_rows(edges_df))) == 100 + 150 - 1
    assert max(row_counts) <= len(dense + sparse)


def test_finds_edge_missed_by_adjacent_sets_and_set_leaders(spark):
    member_sets = {
        "a": "135",
        "b": "125",
        "first leader": "1wxy",
        "second leader": "5pqr",
    }
    memberships = [
        (member, name) for member, names in member_sets.items() for name in names
    ]
    edges_df = link_by_two_shared_sets(
        spark.createDataFrame(memberships, "member string, set string")
    )
    assert find_expected_components(collect_sorted_rows(edges_df)) == [("b", "a")]


def find_five_nearest_neighbors(spark, vectors, owners, config):
    points = pd.DataFrame({"owner": owners.astype(str), "vector": vectors.tolist()})
    points_df = spark.createDataFrame(points.reset_index(names="id"))
    candidates = find_neighbour_candidates(points_df, 5, config).toArrow().to_pandas()
    assert not candidates.duplicated(["id", "peer_id"]).any()
    exact_distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    exact_distances[owners[:, None] == owners] = np.inf
    assert np.allclose(
        candidates["distance"], exact_distances[candidates["id"], candidates["peer_id"]]
    )
    nearest = candidates.sort_values(["id", "distance"]).groupby("id").head(5)
    return (
        nearest["distance"].to_numpy().reshape(len(owners), 5),
        np.sort(exact_distances)[:, :5],
        len(candidates),
    )


def test_single_leaf_returns_exact_neighbours(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(600, 3))
    owners = rng.integers(0, 40, 600)
    actual, expected, _ = find_five_nearest_neighbors(
        spark, vectors, owners, ForestConfig(leaf_points=600)
    )
    assert np.allclose(actual, expected)


@pytest.mark.parametrize("task_points", [400, 50_000])
def test_forest_has_high_recall_and_bounded_candidates_with_duplicate_vectors(
    spark, task_points
):
    rng = np.random.default_rng(6)
    config = ForestConfig(task_points=task_points)
    vectors = np.vstack(
        [rng.normal(size=(1000, 24)).cumsum(axis=1), np.full((500, 24), 99.0)]
    )
    actual, expected, candidate_count = find_five_nearest_neighbors(
        spark, vectors, np.arange(len(vectors)) // 3, config
    )
    assert (actual <= 1.1 * expected[:, [-1]]).mean() > 0.98
    assert candidate_count <= 5 * config.trees(len(vectors)) * len(vectors)


def test_finds_five_neighbours_when_nearby_points_have_same_owner(spark):
    vectors = np.vstack(
        [np.random.default_rng(8).normal(size=(900, 4)), np.full((5, 4), 50.0)]
    )
    config = ForestConfig(leaf_points=20, task_points=100)
    actual, expected, _ = find_five_nearest_neighbors(
        spark, vectors, np.arange(905) // 900, config
    )
    assert np.allclose(actual[:900], expected[:900])


def test_comparisons_per_point_grow_logarithmically(monkeypatch):
    original_nearest = neighbours._NodePoints.nearest
    comparisons_per_point = {}

    def nearest_spy(node_points, queries, candidates, count):
        comparisons_per_point[size] += len(queries) * len(candidates) / size
        return original_nearest(node_points, queries, candidates, count)

    monkeypatch.setattr(neighbours._NodePoints, "nearest", nearest_spy)
    for size in (4000, 32_000):
        vectors, comparisons_per_point[size] = (
            np.random.default_rng(9).normal(size=(size, 24)),
            0,
        )
        points = pd.DataFrame(
            {"id": range(size), "owner": range(size), "vector": list(vectors)}
        )
        matches = pd.concat(
            search_subtree(
                points.assign(node=tree), points[:0], 5, ForestConfig().leaf_points
            )
            for tree in range(ForestConfig().trees(size))
        )
        matches = (
            matches[matches["id"] < 200]
            .drop_duplicates()
            .sort_values(["id", "distance"])
        )
        distances = matches.groupby("id").head(5)["distance"].to_numpy().reshape(200, 5)
        fifth_nearest = [
            np.sort(np.linalg.norm(vectors - vector, axis=1))[5]
            for vector in vectors[:200]
        ]
        assert (distances.T <= 1.1 * np.array(fifth_nearest)).mean() > 0.95
    assert comparisons_per_point[32_000] < 1.5 * comparisons_per_point[4000] < 1500
