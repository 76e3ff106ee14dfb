"""Shard assignment by weighted rendezvous hashing over a hierarchy of regions, racks and bays.

At each level, every child draws an exponential arrival time from a hash of the key, with its
capacity as the rate. The earliest is selected, as in the straw buckets of Weil et al., "CRUSH"
(2006).

If levels were weighted by their active shards, adding a shard would move rows to its whole region,
mostly onto existing shards. Instead, traversal uses capacities with rejection sampling: the
selected bay is accepted with probability weight / capacity. A rejection advances only that region's
arrival time. Each shard thus receives rows in proportion to its weight, and rows move only into or
out of subtrees whose weights change, or into a newly added region.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from meterloom.llm.arrays import splitmix64
from meterloom.llm.corpus import ROW_KEY, ROW_NO, ledger
from meterloom.llm.ordering import (
    RANDOM_KEY,
    with_random_key,
    with_exclusive_prefix_sum,
)
from meterloom.sinks.scratch import materialize

_CLOCK, _RACK, _BAY, _ACCEPTANCE = range(4)


@dataclass(frozen=True)
class Topology:
    """A hierarchy of regions, racks and bays. Bays hold the shards and are numbered sequentially.

    Attributes:
        capacities: Maximum weight of each bay, indexed by region, rack and bay. Irregular trees
            are zero-padded.
        weights: Current weight of each bay, in the same shape. Zero marks an unused bay or a
            drained shard.
    """

    capacities: np.ndarray
    weights: np.ndarray

    def __post_init__(self) -> None:
        if self.capacities.ndim != 3 or self.weights.shape != self.capacities.shape:
            raise ValueError(
                "capacities and weights need the same shape: regions, racks, bays"
            )
        if (self.weights < 0).any() or (self.weights > self.capacities).any():
            raise ValueError("a weight has to lie between zero and its bay's capacity")
        if not self.weights.any():
            raise ValueError("at least one shard needs a weight")

    @classmethod
    def regular(
        cls, num_shards: int, racks_per_region: int = 2, bays_per_rack: int = 4
    ) -> "Topology":
        """Build a topology of equally weighted shards, using as many regions as needed."""
        num_regions = math.ceil(num_shards / (racks_per_region * bays_per_rack))
        capacities = np.ones((num_regions, racks_per_region, bays_per_rack))
        is_active = np.arange(capacities.size).reshape(capacities.shape) < num_shards
        return cls(capacities, capacities * is_active)

    def place(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id for each 64-bit key."""
        rack_capacities = self.capacities.sum(axis=2)
        region_capacities = rack_capacities.sum(axis=1)
        shards = np.zeros(len(keys), np.int32)
        pending = np.arange(len(keys))
        seeds = _derive_hashes(
            splitmix64(keys)[:, None], np.arange(len(region_capacities))
        )
        arrival_times = _hash_to_exponential(
            _derive_hashes(seeds, _CLOCK), region_capacities
        )
        while len(pending):
            region = arrival_times[pending].argmin(axis=1)
            seed = seeds[pending, region]
            rack = _choose_weighted_child(
                _derive_hashes(seed, _RACK), rack_capacities[region]
            )
            bay = _choose_weighted_child(
                _derive_hashes(seed, _BAY), self.capacities[region, rack]
            )
            path = region, rack, bay
            shards[pending] = np.ravel_multi_index(path, self.weights.shape)

            threshold = (
                _hash_to_uniform(_derive_hashes(seed, _ACCEPTANCE))
                * self.capacities[path]
            )
            rejected = threshold > self.weights[path]
            pending = pending[rejected]
            region = region[rejected]
            seed = splitmix64(seed[rejected])
            seeds[pending, region] = seed
            arrival_times[pending, region] += _hash_to_exponential(
                _derive_hashes(seed, _CLOCK), region_capacities[region]
            )
        return shards

    def shard_of(self, key: Column | str) -> Column:
        """Return a shard id column for a key of any type. Null is treated as a regular key."""

        def place(hashes: pa.Array) -> pa.Array:
            return pa.array(self.place(hashes.to_numpy()))

        return arrow_udf(place, "int")(xxhash64(key))


def build_shard_manifest(
    docs: DataFrame,
    topology: Topology,
    *extra_cols: Column,
    key: str = "doc_id",
    seed: int = 0
) -> DataFrame:
    """Build a manifest with ``doc_id``, any ``extra_cols``, ``shard`` and ``slot`` for each row.

    The shard depends only on the ``key`` column, so use ``text`` to co-locate identical texts.
    Rows with equal keys share a shard, as do rows with null keys. Slots give each shard a
    reproducible random order and are contiguous from 0, even with duplicate rows. No shard is
    sorted in a single task. Texts aren't shuffled, so they may be null or of any length. Other
    columns only affect the random order. Empty input produces empty output.
    """
    entries = ledger(docs, "doc_id", *extra_cols, topology.shard_of(key).alias("shard"))
    keyed_entries = materialize(with_random_key(entries, seed), "drawn")
    return with_exclusive_prefix_sum(keyed_entries, "slot", lit(1), "shard").drop(
        ROW_KEY, ROW_NO, RANDOM_KEY
    )


def write_shards(
    docs: DataFrame, topology: Topology, path: str, key: str = "doc_id"
) -> None:
    """Write the documents to a new Parquet table partitioned by shard.

    The rebalance hint gives a small shard one file and splits a large one across many tasks.
    """
    sharded_docs = docs.withColumn("shard", topology.shard_of(key))
    sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _derive_hashes(seeds: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Derive hashes that are independent of the seeds and of hashes with any other salt."""
    return splitmix64(seeds ^ splitmix64(np.atleast_1d(salt)))


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return ((hashes >> np.uint64(12)) + 0.5) / 2.0**52


def _hash_to_exponential(hashes: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Map hashes to exponential samples. A rate of zero gives infinity."""
    with np.errstate(divide="ignore"):
        return -np.log(_hash_to_uniform(hashes)) / rates


def _choose_weighted_child(seeds: np.ndarray, capacities: np.ndarray) -> np.ndarray:
    """Sample one child index per seed, weighted by the corresponding row of capacities."""
    children = np.arange(capacities.shape[1])
    return _hash_to_exponential(
        _derive_hashes(seeds[:, None], children), capacities
    ).argmin(axis=1)
