"""Test iterative signal queries against loop-based reference implementations."""

import numpy as np
import pytest

from meterloom.operators.hot_keys import GROUP_ROWS_OPTION
from meterloom.plans.signals import queries
from meterloom.plans.signals.clipping import compute_clipped_bands
from meterloom.plans.signals.shifts import detect_level_shifts
from tests.builders import HOUR, at, make_readings_df, sample
from tests.compare import load_readings_as_pandas, collect_sorted_rows


@pytest.fixture(params=["sample", "awkward with hot keys cut"])
def tables_dir(request):
    if request.param == "sample":
        return f"{request.getfixturevalue('data_root')}/sf0.01"
    request.getfixturevalue("set_option")(GROUP_ROWS_OPTION, 100)
    return request.getfixturevalue("awkward_dir")


def approx_rows(rows):
    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-9)
            if isinstance(value, float)
            else value
        )

    return [tuple(map(approx_if_float, row)) for row in sorted(rows)]


def test_sigma_clipping(spark, tables_dir):
    readings = load_readings_as_pandas(tables_dir, "device_id", "value")
    expected = []
    for device_id, values in readings.groupby("device_id")["value"]:
        inliers, passes = values, 0
        for _ in range(10):
            is_outlier = (inliers - inliers.mean()).abs() > 3 * inliers.std(ddof=0)
            inliers = inliers[~is_outlier]
            passes = passes + int(is_outlier.any())
        expected.append(
            (
                device_id,
                len(values),
                len(inliers),
                passes,
                inliers.mean(),
                inliers.std(ddof=0),
            )
        )
    assert collect_sorted_rows(
        queries.sigma_clipped_baseline(spark, tables_dir)
    ) == approx_rows(expected)


def test_clipping_stops_at_max_passes_or_zero_variance(spark, either_way):
    multi_outlier = [
        sample(0, device_id="ladder", value=v) for v in [0.1] * 30 + [1e2, 1e4, 1e6]
    ]
    single_outlier = [sample(0, device_id="flat", value=v) for v in [0.1] * 30 + [50.0]]
    bands_df = compute_clipped_bands(
        make_readings_df(spark, *multi_outlier, *single_outlier), max_passes=2
    )
    assert collect_sorted_rows(bands_df, "device_id", "kept_count", "round_count") == [
        ("flat", 30, 1),
        ("ladder", 31, 2),
    ]
    assert collect_sorted_rows(bands_df, "clipped_std")[0] == (0.0,)


def test_clipping_keeps_value_at_exactly_three_sigma(spark, either_way):
    samples = [
        sample(
            0, device_id=f"d{device_num}", value=200.1 + 0.007 * device_num * (i == 0)
        )
        for device_num in range(1, 21)
        for i in range(10)
    ]
    assert (
        collect_sorted_rows(
            compute_clipped_bands(make_readings_df(spark, *samples)), "kept_count"
        )
        == [(10,)] * 20
    )


def test_probe_offsets(spark, tables_dir):
    probe_keys = ["site_id", "device_id"]
    readings = load_readings_as_pandas(tables_dir, *probe_keys, "ts", "temperature")
    hourly = readings.groupby([*probe_keys, "hour"], as_index=False)[
        "temperature"
    ].mean()
    hourly["offset"] = 0.0
    for _ in range(10):
        hourly["rest"] = hourly["temperature"] - hourly["offset"]
        site_mean = hourly.groupby(["site_id", "hour"])["rest"].transform("mean")
        hourly["rest"] = hourly["temperature"] - site_mean
        hourly["offset"] = hourly.groupby(probe_keys)["rest"].transform("mean")
    expected = hourly.groupby(probe_keys, as_index=False)["offset"].agg(
        ["size", "first"]
    )
    actual = collect_sorted_rows(
        queries.temperature_offset_calibration(spark, tables_dir)
    )
    assert actual == approx_rows(expected.itertuples(index=False, name=None))


def test_ewma_smoothing(spark, tables_dir):
    readings = load_readings_as_pandas(tables_dir, "device_id", "ts").query(
        "0 <= value <= 1000"
    )
    last_ewma, expected = {}, []
    for row in readings.sort_values(["ts", "batch_id", "reading_id"]).itertuples():
        last_ewma[row.device_id] = 0.1 * row.value + 0.9 * last_ewma.get(
            row.device_id, row.value
        )
        expected.append((row.reading_id, last_ewma[row.device_id]))
    actual = collect_sorted_rows(
        queries.value_ewma(spark, tables_dir), "reading_id", "smoothed"
    )
    np.testing.assert_allclose(actual, sorted(expected), rtol=1e-12)


def test_level_shifts(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    readings = load_readings_as_pandas(tables_dir, "device_id", "ts").query(
        "0 <= value <= 1000"
    )
    expected = []
    for device_id, rows in readings.groupby("device_id"):
        baseline, cusum_up, cusum_down = [], 0, 0
        for hour, level in rows.groupby("hour")["value"].mean().items():
            if len(baseline) < 24:
                baseline.append(level)
                continue
            z = (level - np.mean(baseline)) / max(np.std(baseline), 0.01)
            cusum_up = max(0, cusum_up + z - 1)
            cusum_down = max(0, cusum_down - z - 1)
            if max(cusum_up, cusum_down) > 8:
                means = map(pytest.approx, (level, np.mean(baseline)))
                expected.append(
                    (device_id, hour, "up" if cusum_up > 8 else "down", *means)
                )
                baseline, cusum_up, cusum_down = [], 0, 0
    assert (
        collect_sorted_rows(queries.cusum_level_shifts(spark, tables_dir))
        == expected
        != []
    )


def test_alarm_resets_baseline_and_constant_baseline_uses_min_sigma(spark):
    levels = [10.0] * 24 + [10.04] * 3 + [20.0] * 24 + [5.0]
    samples = [sample(2 * HOUR * n, value=level) for n, level in enumerate(levels)]
    invalid_samples = [
        sample(None),
        sample(HOUR, value=None),
        sample(3 * HOUR, value=1001.0),
    ]
    alarms_df = detect_level_shifts(make_readings_df(spark, *samples, *invalid_samples))
    assert collect_sorted_rows(alarms_df, "hour_utc", "direction", "baseline_mean") == [
        (at(2 * HOUR * 26), "up", 10.0),
        (at(2 * HOUR * 51), "down", 20.0),
    ]
