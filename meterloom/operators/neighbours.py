"""Approximate nearest neighbour search using a forest of random projection trees.

Each tree recursively bisects the points along the line through two of them, then compares the
points within each leaf. Leaf size is bounded, even for identical points, and the number of trees
is close to the tree depth, so comparisons per point grow logarithmically with the number of
points. See Dasgupta and Freund, "Random Projection Trees" (2008).

Subtrees that fit in one task are built locally. Larger nodes are split several levels per job,
with every task deriving the same splits from a shared sample of the node.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from meterloom.operators.keys import attach, anti_join
from meterloom.sinks.scratch import materialize

_NODE_POINTS_SCHEMA = "id long, owner string, vector array<double>, node long"
_SAMPLE_POINTS = 1024
_MIN_SAMPLE_POINTS = 16


@dataclass(frozen=True)
class ForestConfig:
    """Sizing parameters for the random projection forest.

    Attributes:
        leaf_points: Maximum number of points per leaf.
        extra_trees: Number of trees in addition to one per level. More trees improve accuracy.
        task_points: Approximate number of points per task.
    """

    leaf_points: int = 96
    extra_trees: int = 2
    task_points: int = 50_000

    def trees(self, num_points: int) -> int:
        """Return the number of trees to build, or 1 if all points fit in a single leaf."""
        depth = math.ceil(math.log2(max(1, num_points / self.leaf_points)))
        return depth + self.extra_trees if depth else 1


def find_neighbour_candidates(
    points_df: DataFrame, k: int, config: ForestConfig = ForestConfig()
) -> DataFrame:
    """Return distinct (``id``, ``peer_id``, ``distance``) neighbour candidates for each point.

    Each point gets at least ``k`` candidates, or all eligible points if there are fewer. Distances
    are exact Euclidean distances. The caller is responsible for selecting the nearest per id.

    Args:
        points_df: A materialized table with a unique bigint ``id``, a string ``owner`` and a
            ``vector``. Points with the same owner are never paired.
    """
    fallback_pdf = _collect_fallback_points(points_df, k)

    def search_node(node_pdf: pd.DataFrame) -> pd.DataFrame:
        return search_subtree(node_pdf, fallback_pdf, k, config.leaf_points)

    root_ids = sequence(lit(1).cast("long"), lit(config.trees(points_df.count())))
    assigned_df = points_df.select(
        "id", "owner", "vector", explode(root_ids).alias("node")
    )
    while True:
        large_nodes_df = (
            assigned_df.groupBy("node")
            .count()
            .where(F.col("count") > config.task_points)
        )
        if large_nodes_df.isEmpty():
            break
        large_nodes_df = materialize(large_nodes_df, "crowded-nodes")
        unsplit_df = anti_join(assigned_df, large_nodes_df, ["node"])
        split_df = _split_large_nodes(
            attach(assigned_df, large_nodes_df, ["node"]), config.task_points
        )
        assigned_df = materialize(unsplit_df.unionByName(split_df), "tree-nodes")
    candidates_df = assigned_df.groupBy("node").applyInPandas(
        search_node, "id long, peer_id long, distance double"
    )
    return candidates_df.groupBy("id", "peer_id").agg(
        F.min("distance").alias("distance")
    )


def search_subtree(
    node_pdf: pd.DataFrame, fallback_pdf: pd.DataFrame, k: int, leaf_points: int
) -> pd.DataFrame:
    """Find each point's ``k`` nearest neighbours in its leaf or the lowest ancestor with enough."""
    points_pdf = pd.concat(
        [
            node_pdf.sort_values("id"),
            fallback_pdf[~fallback_pdf["id"].isin(node_pdf["id"])],
        ]
    )
    node_points = _NodePoints(points_pdf, node_pdf["node"].iloc[0])
    neighbours = np.zeros((len(node_pdf), k), int)
    distances = np.full((len(node_pdf), k), np.inf)

    def fill_neighbours(indices: np.ndarray, candidates: np.ndarray) -> None:
        incomplete = indices[np.isinf(distances[indices]).any(axis=1)]
        for start in range(0, len(incomplete), leaf_points):
            batch = incomplete[start : start + leaf_points]
            limit = min(k, len(candidates))
            neighbours[batch, :limit], distances[batch, :limit] = node_points.nearest(
                batch, candidates, limit
            )

    def split_and_search(indices: np.ndarray) -> None:
        if len(indices) > leaf_points:
            is_left = node_points.below_median(indices, indices)
            split_and_search(indices[is_left])
            split_and_search(indices[~is_left])
        fill_neighbours(indices, indices)

    split_and_search(np.arange(len(node_pdf)))
    fill_neighbours(np.arange(len(node_pdf)), np.arange(len(points_pdf)))
    row, col = np.nonzero(np.isfinite(distances))
    ids = points_pdf["id"].to_numpy()
    pairs = {
        "id": ids[row],
        "peer_id": ids[neighbours[row, col]],
        "distance": distances[row, col],
    }
    return pd.DataFrame(pairs)


class _NodePoints:
    """Points of a tree node, indexed by row position, with an RNG seeded by the node id."""

    def __init__(self, points_pdf: pd.DataFrame, node: int) -> None:
        self._vectors = np.stack(points_pdf["vector"])
        self._owners = pd.factorize(points_pdf["owner"])[0]
        self._lots = pd.util.hash_array(points_pdf["id"].to_numpy() ^ node)
        self._random = np.random.default_rng(int(node) % 2**64)

    def below_median(self, indices: np.ndarray, sample: np.ndarray) -> np.ndarray:
        """Flag points below the sample median on a random projection, breaking ties by id hash."""
        start, end = self._vectors[self._random.choice(sample, 2, replace=False)]

        def project(subset: np.ndarray) -> np.ndarray:
            return np.nan_to_num(
                ((self._vectors[subset] - start) * (end - start)).sum(axis=1)
            )

        median_idx = sample[
            np.lexsort((self._lots[sample], project(sample)))[[len(sample) // 2]]
        ]
        projected = project(indices)
        threshold = project(median_idx)
        return (projected < threshold) | (projected == threshold) & (
            self._lots[indices] < self._lots[median_idx]
        )

    def nearest(
        self, indices: np.ndarray, candidates: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return each point's ``k`` nearest candidates and distances (infinite for the same owner)."""
        left, right = (
            self._vectors[subset] - self._vectors[indices[0]]
            for subset in (indices, candidates)
        )
        scores = (right**2).sum(axis=1) - 2 * left @ right.T
        scores[self._owners[indices, None] == self._owners[candidates]] = np.inf
        neighbours = candidates[np.argpartition(scores, k - 1, axis=1)[:, :k]]
        distances = np.linalg.norm(
            self._vectors[indices, None] - self._vectors[neighbours], axis=2
        )
        return neighbours, np.where(
            self._owners[indices, None] == self._owners[neighbours], np.inf, distances
        )


def _collect_fallback_points(points_df: DataFrame, k: int) -> pd.DataFrame:
    """Collect a small set of points that gives every owner ``k`` candidates, if that many exist."""
    rank = row_number().over(Window.partitionBy("owner").orderBy("id"))
    capped_df = (
        points_df.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")
    )
    return capped_df.orderBy("id").limit(2 * k).toArrow().to_pandas()


def _split_large_nodes(points_df: DataFrame, task_points: int) -> DataFrame:
    """Reassign the points of oversized nodes to child nodes; ``count`` holds the node size."""
    point_hash = xxhash64("id", "node")
    num_buckets = ceil(F.col("count") / task_points)
    bucketed_df = points_df.withColumns(
        {"lane": pmod(point_hash, num_buckets), "is_sample": lit(False)}
    )
    sample_df = points_df.where(pmod(point_hash, "count") < _SAMPLE_POINTS).withColumns(
        {"lane": explode(sequence(lit(0), num_buckets - 1)), "is_sample": lit(True)}
    )
    by_bucket = bucketed_df.unionByName(sample_df).groupBy("node", "lane")
    return by_bucket.applyInPandas(
        lambda pdf: _assign_child_nodes(pdf, task_points), _NODE_POINTS_SCHEMA
    )


def _assign_child_nodes(bucket_pdf: pd.DataFrame, task_points: int) -> pd.DataFrame:
    """Bisect a node until each child fits in a task or has too few sampled points to split.

    All hash buckets (``lane``) of a node share one sample, so they compute identical splits.
    """
    bucket_pdf, node = bucket_pdf.sort_values("id"), bucket_pdf["node"].iloc[0]
    node_points = _NodePoints(bucket_pdf, node)
    is_sample = bucket_pdf["is_sample"].to_numpy()
    split_threshold = max(
        _MIN_SAMPLE_POINTS,
        0.7 * is_sample.sum() * task_points / bucket_pdf["count"].iloc[0],
    )

    def iter_children(indices: np.ndarray) -> Iterator[np.ndarray]:
        is_left = node_points.below_median(indices, indices[is_sample[indices]])
        for half in (indices[is_left], indices[~is_left]):
            yield from (
                iter_children(half)
                if is_sample[half].sum() > split_threshold
                else [half]
            )

    child_labels = np.zeros(len(bucket_pdf), np.int64)
    for label, indices in enumerate(iter_children(np.arange(len(bucket_pdf)))):
        child_labels[indices] = label
    child_ids = pd.util.hash_array(
        pd.util.hash_array(child_labels).view(np.int64) ^ node
    ).view(np.int64)
    return bucket_pdf.assign(node=child_ids).loc[
        ~is_sample, ["id", "owner", "vector", "node"]
    ]
