import zlib
from collections import Counter

import numpy as np
import pytest

from meterloom.llm.queries import shard_layout
from meterloom.llm.sharding import Topology, build_shard_manifest, write_shards
from tests.compare import collect_sorted_rows
from tests.llm.documents import corpus, make_edge_case_rows

KEYS = np.arange(-30_000, 30_000)


@pytest.mark.parametrize("shards", [1, 3, 8, 16, 17, 21])
def test_adding_shard_keeps_balance_and_moves_keys_only_to_new_shard(shards):
    before, after = (
        Topology.regular(count).place(KEYS) for count in (shards, shards + 1)
    )
    assert set(after[before != after]) == {shards}
    np.testing.assert_allclose(np.bincount(after), len(KEYS) / (shards + 1), rtol=0.08)


def test_placement_follows_weights_and_draining_rack_moves_only_its_keys():
    capacities = np.array([[[4.0, 4], [2, 0]], [[1, 3], [2, 2]]])
    weights = np.array([[[4.0, 1], [2, 0]], [[1, 3], [0.5, 2]]])
    shard_ids = Topology(capacities, weights).place(KEYS)
    key_fractions = np.bincount(shard_ids) / len(KEYS)
    np.testing.assert_allclose(
        key_fractions, weights.ravel() / weights.sum(), atol=0.006
    )
    weights[1, 0] = 0
    moved = Topology(capacities, weights).place(KEYS) != shard_ids
    assert (moved == np.isin(shard_ids, [4, 5])).all()


@pytest.mark.parametrize("weight", [-1, 0, 2])
def test_rejects_invalid_weights(weight):
    with pytest.raises(ValueError, match="weight"):
        Topology(np.ones((1, 1, 1)), np.full((1, 1, 1), weight))


def test_slots_are_contiguous_and_deterministic_with_many_duplicates(spark, set_option):
    docs = corpus(spark, [*map(str, range(600)), *[(None, "again", None)] * 300])
    manifest = collect_sorted_rows(
        build_shard_manifest(docs, Topology.regular(4)), "shard", "slot", "doc_id"
    )
    counts = Counter(shard for shard, *_ in manifest)
    assert [row[:2] for row in manifest] == [
        (s, n) for s in range(4) for n in range(counts[s])
    ]
    set_option("spark.sql.shuffle.partitions", 3)
    rebuilt_df = build_shard_manifest(docs.repartition(7), Topology.regular(4))
    assert collect_sorted_rows(rebuilt_df, "shard", "slot", "doc_id") == manifest


def test_shard_layout_handles_edge_case_rows(spark, odd_dir):
    layout_df = shard_layout(spark, odd_dir)
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text, _ in make_edge_case_rows()
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "key") for doc_id, text in encoded
    ]
    assert Counter(
        collect_sorted_rows(layout_df, "doc_id", "size", "text_crc32", "law")
    ) == Counter(expected)
    placements = set(collect_sorted_rows(layout_df, "doc_id", "shard", "grown_shard"))
    assert len(placements) == len(dict(encoded))
    assert all(
        shard < 16 and grown_shard in (shard, 16)
        for _, shard, grown_shard in placements
    )


def test_write_shards_colocates_identical_texts(spark, odd_docs, tmp_path):
    write_shards(odd_docs, Topology.regular(4), str(tmp_path / "shards"), key="text")
    stored = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), "text", "shard"
    )
    assert len(stored) == len(make_edge_case_rows()) and len(set(stored)) == len(
        dict(stored)
    )
    assert {shard for _, shard in stored} == {0, 1, 2, 3}
