"""Tests for model accuracy on held-out data and for data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, lit, pmod, when, xxhash64

from meterloom.plans.definitions import load_sql_definition
from meterloom.plans.metering.hourly import device_hours
from meterloom.plans.models import device_types, faults, load_shapes, queries, usage
from meterloom.schemas import DEVICE_HOUR_KEY, MEASURE_COLUMNS
from meterloom.settings import DEFAULT_CUTOFF
from meterloom.sinks.scratch import materialize
from meterloom.sources.tables import read_feed, read_table
from tests.builders import HOUR, at, device, make_readings_df, registry, sample
from tests.compare import (
    assert_frames_equal,
    load_readings_as_pandas,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def large(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.01"


def to_pandas(df):
    return df.toArrow().to_pandas()


def perturb_readings_from(readings, start_ts):
    should_perturb = col("ts") >= lit(start_ts)
    return readings.withColumns(
        {
            name: when(should_perturb, col(name) * 3 + 1).otherwise(col(name))
            for name in MEASURE_COLUMNS
        }
    )


def compute_hourly_mean_rates(tables_dir, *group_keys):
    readings = load_readings_as_pandas(tables_dir, "device_id", "ts", "rate")
    return (
        readings.groupby([*group_keys, readings["ts"].dt.hour])["rate"]
        .mean()
        .unstack()
        .dropna()
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_outperforms_mean_baseline(spark, data_root, scale):
    result = to_pandas(queries.device_usage_forecast(spark, f"{data_root}/{scale}"))
    predictions = result[["forecast_units", "naive_units"]]
    errors = predictions.sub(result["actual_units"], axis=0).abs().sum()
    assert np.isfinite(result["forecast_units"]).all()
    assert errors["forecast_units"] <= 0.6 * errors["naive_units"]


def test_forecast_covers_devices_with_enough_history_without_leakage(spark, small):
    readings = read_feed(spark, small)
    hourly = to_pandas(device_hours(readings)).dropna(subset="delivered_units")
    before_cutoff = hourly["hour_utc"] < DEFAULT_CUTOFF
    history = (
        hourly[before_cutoff]
        .groupby("device_id")["delivered_units"]
        .agg(["size", "mean"])
    )
    expected = hourly[~before_cutoff].join(history, "device_id").query("size >= 24")
    expected = expected.set_index(list(DEVICE_HOUR_KEY)).sort_index()

    result = usage.backtest_usage_forecast(device_hours(readings), DEFAULT_CUTOFF)
    actual = to_pandas(result).set_index(list(DEVICE_HOUR_KEY)).sort_index()
    assert actual.index.equals(expected.index)
    assert np.allclose(actual["actual_units"], expected["delivered_units"])
    assert np.allclose(actual["naive_units"], expected["mean"])
    perturbed_result = usage.backtest_usage_forecast(
        device_hours(perturb_readings_from(readings, DEFAULT_CUTOFF)), DEFAULT_CUTOFF
    )
    assert_frames_equal(
        perturbed_result.drop("actual_units"), result.drop("actual_units")
    )


def test_imputation_outperforms_mean_baseline_on_held_out_hours(spark, large):
    hourly = materialize(device_hours(read_feed(spark, large)), "hourly")
    is_held_out = pmod(xxhash64(*DEVICE_HOUR_KEY), lit(20)) == 0
    devices = read_table(spark, large, "devices")
    means = (
        hourly.where(~is_held_out)
        .groupBy("device_id")
        .agg(avg("delivered_units").alias("mean"))
    )
    result = to_pandas(
        usage.impute_silent_hours(hourly.where(~is_held_out), devices)
        .join(
            hourly.where(is_held_out).select(*DEVICE_HOUR_KEY, "delivered_units"),
            list(DEVICE_HOUR_KEY),
        )
        .join(means, "device_id")
    )
    predictions = result[["estimated_units", "typical_units", "mean"]]
    errors = predictions.sub(result["delivered_units"], axis=0).abs().sum()
    assert len(result) > 1000
    assert errors["estimated_units"] <= errors["typical_units"] <= 0.5 * errors["mean"]


def test_every_silent_hour_gets_a_finite_estimate(spark, awkward_dir):
    estimates = to_pandas(queries.silent_hour_estimates(spark, awkward_dir))
    silent_hours = run_sql(
        load_sql_definition("rule_device_silence"), awkward_dir
    ).to_pandas()
    assert sorted(zip(estimates["device_id"], estimates["hour_utc"])) == sorted(
        zip(silent_hours["device_id"], silent_hours["ts"])
    )
    assert np.isfinite(estimates["estimated_units"]).all()


def test_imputation_falls_back_to_peers_except_before_first_reading(spark):
    sparse_samples = [sample(hour * HOUR) for hour in (1, 3)]
    peer_samples = [
        sample(hour * HOUR + second, device_id="d2")
        for hour in range(4)
        for second in (0, 8)
    ]
    estimates = usage.impute_silent_hours(
        device_hours(make_readings_df(spark, *sparse_samples, *peer_samples)),
        registry(spark),
    )
    assert collect_sorted_rows(
        estimates, "hour_utc", "estimated_units", "before_first_reading"
    ) == [
        (at(0), 0.0, True),
        (at(2 * HOUR), 8.0, False),
    ]


def test_fault_prediction_meets_minimum_roc_auc(spark, large):
    result = to_pandas(queries.fault_prediction(spark, large))
    is_positive = result["fault_next_hour"]
    roc_auc = (
        result["risk"].rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()
    assert is_positive.sum() >= 200
    assert roc_auc >= 0.7


def test_fault_prediction_scores_fault_free_hours_with_next_hour_data(
    spark, awkward_dir
):
    readings = load_readings_as_pandas(awkward_dir, "device_id", "ts")
    is_fault = readings["state"] == "FAULT"
    fault_flags = dict(
        is_fault.groupby([readings["device_id"], readings["hour"]]).any()
    )
    expected = [
        (device_id, hour, fault_flags[device_id, hour + pd.Timedelta(hours=1)])
        for (device_id, hour), has_fault in fault_flags.items()
        if not has_fault
        and hour >= DEFAULT_CUTOFF
        and (device_id, hour + pd.Timedelta(hours=1)) in fault_flags
    ]
    result = collect_sorted_rows(queries.fault_prediction(spark, awkward_dir))
    assert [row[:3] for row in result] == expected != []
    assert all(0 <= row[3] <= 1 for row in result)


def test_fault_risk_does_not_use_future_measurements(spark, small):
    readings = read_feed(spark, small)
    is_cutoff_hour = col("hour_utc") == lit(DEFAULT_CUTOFF)
    perturbed = perturb_readings_from(readings, at(25 * HOUR))
    assert_frames_equal(
        faults.backtest_fault_model(perturbed, DEFAULT_CUTOFF).where(is_cutoff_hour),
        faults.backtest_fault_model(readings, DEFAULT_CUTOFF).where(is_cutoff_hour),
    )


def test_type_inference_meets_minimum_accuracy(spark, large):
    result = to_pandas(queries.device_type_inference(spark, large))
    valid_readings = load_readings_as_pandas(large, "device_id", "ts").query(
        "0 <= value <= 1000"
    )
    assert len(result) == (valid_readings["device_id"].value_counts() >= 30).sum()
    assert result["predicted_type"].notna().all()
    labelled = result.dropna()
    assert (labelled["predicted_type"] == labelled["registered_type"]).mean() >= 0.85


@pytest.mark.parametrize("block_types", [1, 1024])
def test_type_inference_has_no_label_leakage(spark, block_types):
    values_by_device = {
        "a1": 10.0,
        "a2": 11.0,
        "b1": 500.0,
        "b2": 520.0,
        "odd": 480.0,
        "new": 12.0,
    }
    samples = [
        sample(second, device_id=device_id, value=value, rate=None)
        for device_id, value in values_by_device.items()
        for second in range(30)
    ]
    labels = {"a1": "low", "a2": "low", "b1": "high", "b2": "high", "odd": "only one"}
    devices = registry(
        spark,
        *(device(device_id, device_type=label) for device_id, label in labels.items()),
    )
    inferred = device_types.infer_types(
        make_readings_df(spark, *samples), devices, block_types=block_types
    )
    predicted = dict(collect_sorted_rows(inferred, "device_id", "predicted_type"))
    assert predicted == labels | {"odd": "high", "new": "low"}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_clustering_converges_with_low_inertia(spark, data_root, scale):
    profiles = compute_hourly_mean_rates(f"{data_root}/{scale}", "device_id")
    z_scores = profiles.sub(profiles.mean(axis=1), axis=0).div(
        profiles.std(axis=1, ddof=0), axis=0
    )
    result = to_pandas(queries.load_profile_clusters(spark, f"{data_root}/{scale}"))
    result = result.set_index("device_id").sort_index()
    assert result.index.equals(z_scores.index)
    assert set(result["cluster_id"]) <= {0, 1, 2, 3}
    centroids = z_scores.groupby(result["cluster_id"]).mean().to_numpy()
    min_distances = np.linalg.norm(
        z_scores.to_numpy()[:, None] - centroids, axis=2
    ).min(axis=1)
    assert np.allclose(result["distance"], min_distances)
    assert (min_distances**2).sum() <= 0.5 * (
        (z_scores - z_scores.mean()) ** 2
    ).to_numpy().sum()


def test_clustering_excludes_flat_and_incomplete_profiles_and_groups_identical_ones(
    spark,
):
    rates_by_device = {
        "rising": range(24),
        "twin": range(24),
        "flat": [3] * 24,
        "short": range(23),
    }
    samples = [
        sample(hour * HOUR, device_id=device_id, rate=float(rate))
        for device_id, profile in rates_by_device.items()
        for hour, rate in enumerate(profile)
    ]
    readings = make_readings_df(
        spark, *samples, sample(23 * HOUR, device_id="short", rate=np.nan)
    )
    assert collect_sorted_rows(load_shapes.cluster_devices(readings)) == [
        ("rising", 0, 0.0),
        ("twin", 0, 0.0),
    ]
    peers = load_shapes.find_similar_days(readings).where(col("device_id") == "twin")
    assert collect_sorted_rows(peers, "peer_rank", "peer_device_id") == [
        (1, "rising"),
        (2, "flat"),
    ]


def test_distinct_profiles_get_separate_clusters_when_fewer_than_k(spark):
    samples = [
        sample(
            hour * HOUR,
            device_id=f"d{device_index}",
            rate=float(hour == device_index % 3),
        )
        for device_index in range(6)
        for hour in range(24)
    ]
    clustered = load_shapes.cluster_devices(make_readings_df(spark, *samples))
    assert collect_sorted_rows(clustered, "cluster_id", "distance") == [
        (n // 2, 0.0) for n in range(6)
    ]


def test_similar_days_approximate_exact_nearest_neighbours(spark, large):
    profiles = compute_hourly_mean_rates(large, "device_id", "day")
    vectors = profiles.to_numpy()
    device_codes = profiles.index.codes[0]
    exact_distances = np.array(
        [np.linalg.norm(vectors - vector, axis=1) for vector in vectors]
    )
    exact_distances[device_codes[:, None] == device_codes] = np.inf
    result = to_pandas(queries.similar_device_days(spark, large))
    query_indices, peer_indices = (
        profiles.index.get_indexer(pd.MultiIndex.from_frame(result[columns]))
        for columns in (["device_id", "day_utc"], ["peer_device_id", "peer_day"])
    )
    assert (
        len(set(zip(query_indices, peer_indices))) == len(result) == 5 * len(profiles)
    )
    assert np.allclose(result["distance"], exact_distances[query_indices, peer_indices])
    assert (
        result["distance"] <= 1.1 * np.sort(exact_distances)[query_indices, 4]
    ).mean() >= 0.98
