import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from meterloom.llm import mixing
from meterloom.llm.mixing import MixSettings, plan_mix
from meterloom.llm.presets import assign_round_robin_weights
from meterloom.llm.queries import source_mix
from meterloom.llm.splitting_tree import (
    assign_blocks_to_shards,
    sample_hypergeometric,
    permute_index,
)
from meterloom.operators.hot_keys import GROUP_ROWS_OPTION
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.documents import corpus, make_edge_case_rows, write_corpus

SMALL_MIX_SETTINGS = MixSettings(block_words=20, min_shards=5)


@pytest.mark.parametrize(
    ("total", "marked", "drawn"), [(20, 7, 12), (9, 9, 4), (5000, 900, 2500)]
)
def test_samples_follow_hypergeometric_distribution(spark, total, marked, drawn):
    arguments = (lit(value).cast("long") for value in (total, marked, drawn))
    sample_col = sample_hypergeometric(*arguments, col("id")).alias("draw")
    samples = np.array(collect_sorted_rows(spark.range(4000).select(sample_col)))
    outcomes = range(min(marked, drawn) + 1)
    combination_counts = [
        math.comb(marked, k) * math.comb(total - marked, drawn - k) for k in outcomes
    ]
    expected_cdf = np.cumsum(
        [count / math.comb(total, drawn) for count in combination_counts]
    )
    assert np.abs((samples <= outcomes).mean(axis=0) - expected_cdf).max() < 0.03


@pytest.mark.parametrize("size", [1, 2, 1000])
def test_permute_index_is_bijective(spark, size):
    permuted_col = permute_index(col("id"), lit(size), lit(7))
    indices, permuted = np.array(
        collect_sorted_rows(spark.range(size).select("id", permuted_col))
    ).T
    assert sorted(permuted) == list(indices) and (permuted == indices).sum() < 8


def test_assigns_each_block_once_to_balanced_well_mixed_shards(spark):
    quotas = {0: 7000, 1: 3000, 2: 1, 3: 0}
    assignments = collect_sorted_rows(
        assign_blocks_to_shards(
            spark.createDataFrame(quotas.items(), ["urn", "blocks"]), 21, 0
        )
    )
    assert [row[:2] for row in assignments] == [
        (u, b) for u, n in quotas.items() for b in range(n)
    ]
    assert set(Counter(shard for *_, shard in assignments).values()) == {476, 477}
    second_urn_counts = list(
        Counter(shard for urn, _, shard in assignments if urn == 1).values()
    )
    # A uniform shuffle gives a standard deviation of 9.8.
    assert len(second_urn_counts) == 21 and 5 < np.std(second_urn_counts) < 15


def test_excess_quota_of_capped_sources_is_redistributed_by_weight(spark, tmp_path):
    source_sizes = {"B": 90, "a": 8, "é": 1, None: 1}
    sources = [source for source, count in source_sizes.items() for _ in range(count)]
    data_dir = write_corpus(
        tmp_path, [(n, f"word{n}", source) for n, source in enumerate(sources)]
    )
    report = source_mix(spark, data_dir)
    # With weights 1, 2, 3, 1, every source except the first is capped at three times its size.
    by_target = report.groupBy("source_size", "target").agg(
        F.sum("taken"), F.max("taken")
    )
    assert collect_sorted_rows(by_target) == [
        (1, 3.0, 6, 3),
        (8, 24.0, 24, 3),
        (90, 70.0, 70, 1),
    ]
    assert "Python" not in get_physical_plan(report)


def test_skewed_source_meets_target_regardless_of_partitioning(
    spark, set_option, monkeypatch
):
    monkeypatch.setattr(mixing, "_URNS", 2)
    max_words = 37
    rows = [
        (n, "w " * (1 + n % max_words), "hot" if n % 2 else f"s{n % 8}")
        for n in range(600)
    ]
    docs = corpus(spark, [*rows, *[(7, "one repeated row", "s2")] * 200])
    mix = plan_mix(docs, assign_round_robin_weights(docs), SMALL_MIX_SETTINGS)
    for _, target, sampled_words in collect_sorted_rows(
        mix.report().groupBy("source", "target").sum("taken")
    ):
        assert abs(sampled_words - target) <= max_words / 2
    placements = collect_sorted_rows(mix.placements, "shard", "slot", "row_key")
    shard_sizes = Counter(shard for shard, *_ in placements)
    assert [row[:2] for row in placements] == [
        (s, n) for s in range(5) for n in range(shard_sizes[s])
    ]

    set_option("spark.sql.shuffle.partitions", 3)
    repartitioned_mix = plan_mix(
        docs.repartition(7), assign_round_robin_weights(docs), SMALL_MIX_SETTINGS
    )
    assert (
        collect_sorted_rows(repartitioned_mix.placements, "shard", "slot", "row_key")
        == placements
    )


def test_edge_case_rows_are_sampled_intact_with_expected_counts(spark, odd_docs):
    weights = spark.createDataFrame(
        [("s1", 1), ("s2", 1), (None, 1)], "source string, weight int"
    )
    mix = plan_mix(odd_docs, weights, SMALL_MIX_SETTINGS)
    assert mix.report().count() == len(make_edge_case_rows())
    sampled_df = mix.rows(odd_docs)
    assert sampled_df.dtypes == odd_docs.dtypes
    eligible_rows = [
        row
        for row in make_edge_case_rows()
        if row[2] in ("s1", "s2", None) and (row[1] or "").split()
    ]
    assert Counter(
        collect_sorted_rows(sampled_df, "doc_id", "text", "source")
    ) == Counter(eligible_rows * 3)
    placements = mix.rows(odd_docs, "shard", "slot").select("shard", "slot").collect()
    assert all(
        b.slot == 0 or b == (a.shard, a.slot + 1) for a, b in pairwise(placements)
    )


def test_hot_key_is_salted_without_changing_the_mix(spark, odd_docs, set_option):
    duplicate_index = explode(sequence(lit(1), lit(300)))
    duplicates_df = odd_docs.filter("doc_id = 1").withColumn("twin", duplicate_index)
    docs = odd_docs.filter("source = 's1' AND length(text) > 10").union(
        duplicates_df.drop("twin")
    )
    mix = plan_mix(
        docs,
        spark.createDataFrame([("s1", 1)], ["source", "weight"]),
        SMALL_MIX_SETTINGS,
    )
    unsalted_df = mix.rows(docs)
    expected = unsalted_df.collect()

    set_option(GROUP_ROWS_OPTION, 8)
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    salted_df = mix.rows(docs)
    assert "_salt" in get_physical_plan(salted_df) and "_salt" not in get_physical_plan(
        unsalted_df
    )
    assert salted_df.dtypes == docs.dtypes and salted_df.collect() == expected
    assert len(expected) == docs.count()
