"""Test ordered operators against brute-force results on skewed keys and timestamps."""

from datetime import timedelta
from operator import gt, le
from random import Random
from statistics import fmean, median, pstdev

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lag, lead, lit, when

from meterloom.operators import quantiles
from meterloom.operators.asof import with_latest, with_next
from meterloom.operators.hot_keys import GROUP_ROWS_OPTION, PARTS_OPTION
from meterloom.operators.rolling import with_preceding_moments
from meterloom.operators.series import (
    MAX,
    MIN,
    SUM,
    WindowFrame,
    RunningAggregate,
    Series,
)
from meterloom.operators.slicing import MARGIN_COL, SLICE_COL, plan_slices
from meterloom.operators.smoothing import with_ewma
from meterloom.operators.trailing import with_trailing_aggregates
from meterloom.sinks.scratch import materialize
from tests.builders import at
from tests.compare import assert_frames_equal, get_physical_plan, collect_sorted_rows

SCHEMA = "key string, ts timestamp, id long, x double"


def events(seed, count=400):
    rng = Random(seed)
    keys = rng.choices(["hot", "warm", "", None, "rare"], [50, 25, 10, 14, 1], k=count)
    timestamps = [at(rng.choice([600, rng.randrange(60) * 50])) for _ in keys]
    return [
        (k, t, n, float(rng.randrange(50)))
        for n, (k, t) in enumerate(zip(keys, timestamps))
    ]


@pytest.fixture
def gappy(spark):
    rows = [
        (k, None if n % 9 == 0 else t, n, None if n % 4 else x)
        for k, t, n, x in events(1)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_lag_lead_and_running_aggregates_match_native_window(gappy, either_way):
    x = col("x")
    window = Window.partitionBy("key").orderBy(asc_nulls_last("ts"), "id")
    first = Window.unboundedPreceding
    last = Window.unboundedFollowing
    series = Series.of(gappy, ["key"], ["ts", "id"]).with_neighbours(["x"], ["id"])
    actual = series.with_running(
        so_far=RunningAggregate(SUM, col("previous_x")),
        earlier=RunningAggregate(MAX, x, WindowFrame.EARLIER),
        later=RunningAggregate(MIN, x, WindowFrame.LATER),
        overall=RunningAggregate(SUM, x, WindowFrame.ALL),
    )
    expected = gappy.withColumns(
        {"previous_x": lag("x").over(window), "next_id": lead("id").over(window)}
    ).withColumns(
        {
            "so_far": F.sum("previous_x").over(window.rowsBetween(first, 0)),
            "earlier": F.max(x).over(window.rowsBetween(first, -1)),
            "later": F.min(x).over(window.rowsBetween(1, last)),
            "overall": F.sum(x).over(window.rowsBetween(first, last)),
        }
    )
    assert_frames_equal(actual.rows, expected)


def test_rejects_window_frame_exceeding_series_reach(gappy):
    with pytest.raises(ValueError, match="reach"):
        Series.of(gappy, ["key"], ["id"]).with_context(lambda df: df, before=2)


def test_hot_key_is_sliced_evenly_with_identical_timestamps(spark, set_option):
    set_option(GROUP_ROWS_OPTION, 2000)
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 500).alias("key")
    df = spark.range(300_000).select(key, lit(at(0)).alias("ts"), "id")
    assigned = plan_slices(df, ["key"], ["ts", "id"], 30, df).assign(df).toPandas()
    hot_rows = assigned[assigned["key"] == -1]
    slice_sizes = hot_rows.groupby(SLICE_COL).size()
    assert slice_sizes.index.tolist() == list(range(len(slice_sizes)))
    assert slice_sizes.max() < 100_000 / 16
    margin_sizes = (
        hot_rows[hot_rows[MARGIN_COL] != 0].groupby([SLICE_COL, MARGIN_COL]).size()
    )
    assert len(margin_sizes) == 2 * (len(slice_sizes) - 1)
    assert 30 <= margin_sizes.min() <= margin_sizes.max() < slice_sizes.median() / 4
    assert assigned[assigned["key"] != -1][SLICE_COL].nunique() == 1


def test_slice_planning_scales_to_large_partition_counts(spark, set_option):
    set_option(GROUP_ROWS_OPTION, 8)
    set_option(PARTS_OPTION, 2500)
    df = spark.range(200_000).select(lit("hot").alias("key"), "id")
    series = Series.of(df, ["key"], ["id"]).with_neighbours(["id"])
    totals_df = series.with_running(
        total=RunningAggregate(SUM, col("previous_id"))
    ).rows
    assert totals_df.where("2 * total = id * (id - 1)").count() == 199_999


def test_chained_steps_share_one_shuffle(gappy):
    series = Series.of(gappy, ["key"], ["ts", "id"]).with_neighbours(["x"])
    totals_df = series.with_running(
        so_far=RunningAggregate(SUM, col("previous_x"))
    ).rows
    assert (
        get_physical_plan(totals_df.groupBy("key").agg(F.max("so_far"))).count(
            "Exchange"
        )
        == 1
    )


def test_lag_on_sliced_key_scans_input_once(gappy, tiny_groups):
    materialized_df = materialize(gappy, "rows")
    plan = get_physical_plan(
        Series.of(materialized_df, ["key"], ["id"]).with_neighbours(["x"]).rows
    )
    assert f"hashpartitioning({SLICE_COL}" in plan
    assert (plan.count("FileScan"), plan.count(" Exchange ")) == (1, 1)


def test_as_of_joins_find_the_nearest_event(spark, either_way):
    left_rows = events(2)
    right_rows = events(3, count=80)
    left_df = spark.createDataFrame(left_rows, SCHEMA)
    right_df = spark.createDataFrame(right_rows, SCHEMA)

    def find_nearest_id(select, compare, key, as_of):
        candidates = [
            (ts, row_id)
            for k, ts, row_id, _ in right_rows
            if k == key and compare(ts, as_of)
        ]
        return select(candidates)[1] if candidates else None

    for join, select, compare in ((with_latest, max, le), (with_next, min, gt)):
        joined_df = join(left_df, right_df, ["key"], "found").withColumn(
            "match", col("found.id")
        )
        expected = [
            (row_id, find_nearest_id(select, compare, key, ts))
            for key, ts, row_id, _ in left_rows
        ]
        assert collect_sorted_rows(joined_df, "id", "match") == expected


@pytest.mark.parametrize("include_end", [True, False])
def test_trailing_aggregates_respect_window_bounds(spark, either_way, include_end):
    left_rows = events(4, count=150)
    right_rows = events(5)

    def aggregate_window(key, end):
        start = end - timedelta(seconds=250)
        excluded_ts = start if include_end else end
        values = [
            x
            for k, t, _, x in right_rows
            if k == key and start <= t <= end and t != excluded_ts
        ]
        return (sum(values), min(values)) if values else (None, None)

    result_df = with_trailing_aggregates(
        spark.createDataFrame(left_rows, SCHEMA),
        spark.createDataFrame(right_rows, SCHEMA),
        ["key"],
        250,
        {"total": (SUM, col("x")), "least": (MIN, col("x"))},
        row_id="id",
        include_end=include_end,
    )
    expected = [
        (row_id, *aggregate_window(key, ts)) for key, ts, row_id, _ in left_rows
    ]
    assert collect_sorted_rows(result_df, "id", "total", "least") == expected


@pytest.mark.parametrize("lengths", [[30], [7], [4, 6, 12]])
def test_rolling_moments_are_numerically_stable_after_large_outlier(
    spark, either_way, lengths
):
    rng = Random(8)
    values = [1e6 + rng.random() for _ in range(300)]
    values[40], values[120], values[200:250] = 1e15, None, [0.1] * 50
    df = spark.createDataFrame(
        [("k", None, n, x) for n, x in enumerate(values)], SCHEMA
    )
    series = Series.of(df, ["key"], ["id"], reach=max(lengths))
    for row in with_preceding_moments(series, col("x"), lengths).collect():
        for n in lengths:
            preceding = [
                x for x in values[max(0, row.id - n) : row.id] if x is not None
            ]
            assert row[f"count_{n}"] == len(preceding)
            actual = (row[f"mean_{n}"], row[f"deviation_{n}"])
            if len(preceding) < n:
                assert actual == (None, None)
            else:
                assert actual == pytest.approx(
                    (fmean(preceding), pstdev(preceding)), rel=1e-8, abs=0
                )


def test_quantiles_are_exact(spark, either_way):
    rows = events(6)
    ranked_df = quantiles.ranked(
        spark.createDataFrame(rows, SCHEMA), ["key"], "x", "id"
    )
    result_df = ranked_df.groupBy("key").agg(
        quantiles.median("x"), quantiles.percentile("x", 95)
    )
    assert result_df.count() == len({row[0] for row in rows})
    for key, p50, p95 in result_df.collect():
        values = sorted(x for k, _, _, x in rows if k == key)
        assert p50 == median(values)
        assert p95 == values[-(-95 * len(values) // 100) - 1]


@pytest.mark.parametrize("alpha", [0.1, 0.9])
def test_ewma_matches_pandas_across_blocks_and_slices(spark, either_way, alpha):
    rows = events(7, count=6000)
    pdf = pd.DataFrame(rows, columns=["key", "ts", "id", "x"]).sort_values(["ts", "id"])
    expected = pdf.groupby("key", dropna=False)["x"].transform(
        lambda values: values.ewm(alpha=alpha, adjust=False).mean()
    )
    result_df = with_ewma(
        spark.createDataFrame(rows, SCHEMA), ["key"], ["ts", "id"], "x", alpha, "s"
    )
    smoothed = [value for _, value in collect_sorted_rows(result_df, "id", "s")]
    assert smoothed == pytest.approx(expected.sort_index().tolist(), rel=1e-12)


@pytest.mark.parametrize("first", [1000.0, 1e280])
def test_ewma_propagates_state_across_all_blocks(spark, either_way, first):
    df = spark.range(12_000).select(
        "id",
        lit("k").alias("key"),
        when(col("id") == 0, first).otherwise(0.0).alias("x"),
    )
    expected = first
    for _, smoothed in collect_sorted_rows(
        with_ewma(df, ["key"], ["id"], "x", 0.1, "s"), "id", "s"
    ):
        assert smoothed == pytest.approx(expected, rel=1e-10, abs=1e-320)
        expected *= 0.9
