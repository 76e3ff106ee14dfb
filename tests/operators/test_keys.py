import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, spark_partition_id, when

from meterloom.operators.hot_keys import attach_salted
from meterloom.operators.keys import (
    semi_join,
    attach,
    first_per_key,
    last_per_key,
    anti_join,
)
from meterloom.operators.spans import explode_range, merge_spans
from tests.builders import at
from tests.compare import assert_frames_equal, get_physical_plan, collect_sorted_rows


def test_joins_are_null_safe(spark):
    df = spark.createDataFrame([("a", 1), (None, 2), ("", 3)], "key string, id int")
    lookup_df = spark.createDataFrame(
        [(None, "none"), ("a", "first")], "key string, fact string"
    )
    assert collect_sorted_rows(
        attach(df, lookup_df, ["key"], "left"), "id", "fact"
    ) == [
        (1, "first"),
        (2, "none"),
        (3, None),
    ]
    assert collect_sorted_rows(semi_join(df, lookup_df, ["key"]), "id") == [(1,), (2,)]
    assert collect_sorted_rows(anti_join(df, lookup_df, ["key"]), "id") == [(3,)]


def test_first_and_last_per_key_sort_nulls_last(spark):
    df = spark.createDataFrame(
        [(None, None, "z"), (None, 2, None), (None, 10, "y")],
        "key string, place int, note string",
    )
    assert collect_sorted_rows(first_per_key(df, ["key"], ["place"])) == [
        (None, 2, None)
    ]
    assert collect_sorted_rows(last_per_key(df, ["key"], ["place"])) == [
        (None, None, "z")
    ]


def test_skew_join_splits_hot_key_when_aggregate_cannot_be_broadcast(spark, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    set_option("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    set_option("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k")
    set_option("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    key = when(col("id") % 4 > 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(400_000, numPartitions=8).select(key, "id")
    joined_df = attach(df, df.groupBy("key").agg(avg("id").alias("mean")), ["key"])
    spread_df = joined_df.groupBy("key").agg(
        F.max(col("id") - col("mean")).alias("spread")
    )
    max_spread_df = spread_df.agg(F.max("spread"))
    max_spread_df.collect()
    assert "skew=true" in get_physical_plan(max_spread_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_keys_and_preserves_result(
    spark, set_option, tiny_groups, how
):
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    set_option("spark.sql.adaptive.enabled", "false")
    hot_key = when(col("id") % 3 == 1, 0)
    key = when(col("id") % 3 == 0, col("id")).otherwise(hot_key).alias("key")
    df = spark.range(9000, numPartitions=16).select(key)
    lookup_df = spark.range(0, 9000, 2).select(
        col("id").alias("key"), (-col("id")).alias("fact")
    )
    joined_df = attach_salted(df, lookup_df, ["key"], how)
    assert_frames_equal(joined_df, attach(df, lookup_df, ["key"], how))
    hot_df = joined_df.withColumn("task", spark_partition_id()).filter(
        "key IS NULL OR key = 0"
    )
    assert hot_df.groupBy("key", "task").count().agg(F.max("count")).first()[0] < 1500


def test_merges_nested_spans_and_spans_within_max_gap(spark):
    bounds = [(0, 1000), (200, 210), (1100, 1100), (1200.001, 1300), (1350, 1350)]
    spans_df = spark.createDataFrame(
        [("k", at(start), at(end), 1) for start, end in bounds],
        "key string, started_at timestamp, ended_at timestamp, size long",
    )
    assert collect_sorted_rows(merge_spans(spans_df, ["key"], 100, size=F.sum)) == [
        ("k", at(0), at(1100), 3),
        ("k", at(1200.001), at(1350), 2),
    ]


def test_explode_range_crosses_blocks_and_skips_reversed_or_null_bounds(spark):
    bounds_df = spark.createDataFrame(
        [(-5, 3000), (7, 6), (None, 1)], "low long, high long"
    )
    exploded_df = explode_range(bounds_df, col("low"), col("high"), "n")
    assert collect_sorted_rows(exploded_df, "n") == [(n,) for n in range(-5, 3001)]
