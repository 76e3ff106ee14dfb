"""Tests that compare sketch estimates and samples against exact results."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, left, lit, timestamp_seconds, when

from meterloom.plans.profiles import queries
from meterloom.plans.profiles.columns import stratified_sample
from meterloom.plans.profiles.sketches import (
    QUANTILES,
    find_heavy_hitter_devices,
    build_daily_id_sketches,
    estimate_distinct_counts,
)
from meterloom.sources.tables import read_feed
from tests.builders import at
from tests.compare import load_readings_as_pandas, collect_sorted_rows


@pytest.fixture(params=["sample", "awkward"])
def tables_dir(request, data_root, awkward_dir):
    return f"{data_root}/sf0.1" if request.param == "sample" else awkward_dir


def test_approx_quantiles_are_within_rank_error_bound(spark, tables_dir):
    readings = load_readings_as_pandas(tables_dir, "device_type", "ts", "value")
    groups = readings.groupby(["device_type", "day"])["value"]
    estimates = queries.approx_value_quantiles(spark, tables_dir).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        values = groups.get_group((row.device_type, row.day_utc))
        assert row.value_count == len(values)
        assert row.p01 <= row.p50 <= row.p95 <= row.p99
        for name, quantile in QUANTILES.items():
            assert (values == row[name]).any()
            assert (values < row[name]).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.001) * len(values) - 1


def test_distinct_counts_are_within_five_percent(spark, tables_dir):
    readings = load_readings_as_pandas(tables_dir, "ts")
    estimates = queries.approx_distinct_counts(spark, tables_dir).collect()
    days = readings["day"]
    assert {row.day_utc: row.reading_count for row in estimates} == dict(
        days.value_counts()
    )
    for row in estimates:
        for period, lookback_days in (("day", 0), ("week", 6)):
            period_readings = readings[
                days.between(row.day_utc - timedelta(lookback_days), row.day_utc)
            ]
            assert row[f"devices_{period}"] == pytest.approx(
                period_readings["device_id"].nunique(), rel=0.05
            )
            assert row[f"batches_{period}"] == pytest.approx(
                period_readings["batch_id"].nunique(), rel=0.05
            )


def test_duplicates_and_repartitioning_do_not_change_distinct_counts(spark):
    def collect_estimates(df):
        return collect_sorted_rows(
            estimate_distinct_counts(build_daily_id_sketches(df)).drop("reading_count")
        )

    day = timestamp_seconds(col("id") % 3 * 86_400)
    id_string = col("id").cast("string")
    readings = spark.range(30_000, numPartitions=1).select(
        day.alias("ts"),
        left(id_string, lit(1)).alias("device_id"),
        id_string.alias("batch_id"),
    )
    baseline = collect_estimates(readings)
    assert [row[1] for row in baseline] == [10, 9, 9]
    assert [row[4] for row in baseline] == pytest.approx(
        [10_000, 20_000, 30_000], rel=0.02
    )
    assert (
        collect_estimates(readings.union(readings))
        == collect_estimates(readings.repartition(7))
        == baseline
    )


def test_finds_all_heavy_hitters_and_excludes_low_volume_devices(spark, tables_dir):
    readings = load_readings_as_pandas(tables_dir, "device_id", "ingested_at")
    counts = readings.groupby([readings["ingested_at"].dt.date, "device_id"]).size()
    shares = counts / counts.groupby(level=0).transform("sum")
    heavy_hitters = {
        row[:2]: row
        for row in queries.approx_chatty_devices(spark, tables_dir).collect()
    }
    assert (
        set(shares[shares >= 0.02].index)
        <= set(heavy_hitters)
        <= set(shares[shares >= 0.01].index)
    )
    for key, row in heavy_hitters.items():
        assert row.day_rows == counts[key[0]].sum()
        assert abs(row.estimated_rows - counts[key]) <= 0.01 * row.day_rows


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    device_id = when(col("id") % 50 == 0, "chatty").otherwise(col("id").cast("string"))
    readings = spark.range(500_000).select(
        device_id.alias("device_id"), lit(at(0)).alias("ingested_at")
    )
    heavy_hitters = collect_sorted_rows(
        find_heavy_hitter_devices(readings), "device_id", "estimated_rows"
    )
    assert heavy_hitters == [("chatty", pytest.approx(10_000, abs=750))]


def test_stratified_sample_is_uniform_within_strata_and_deterministic(
    spark, tables_dir
):
    readings = load_readings_as_pandas(tables_dir)
    sampled_readings = queries.stratified_reading_sample(spark, tables_dir)
    stratum_size_by_id = dict(
        collect_sorted_rows(sampled_readings, "reading_id", "stratum_rows")
    )
    for _, ids in readings.groupby(["device_type", "state"], dropna=False)[
        "reading_id"
    ]:
        sampled_ids = ids[ids.isin(stratum_size_by_id)]
        assert len(sampled_ids) == min(100, len(ids))
        assert {stratum_size_by_id[reading_id] for reading_id in sampled_ids} == {
            len(ids)
        }
        assert len(ids) < 1000 or 25 <= (sampled_ids <= ids.median()).sum() <= 75
    repartitioned = read_feed(spark, tables_dir).repartition(3, "ts")
    assert collect_sorted_rows(stratified_sample(repartitioned), "reading_id") == [
        (reading_id,) for reading_id in stratum_size_by_id
    ]
