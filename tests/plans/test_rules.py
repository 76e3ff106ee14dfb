import math
from fractions import Fraction
from random import Random
from statistics import mean, pvariance

from meterloom import Settings, schemas
from meterloom.plans.ingest.curation import curate
from meterloom.plans.quality.anomalies import detect_anomalies, detect_reading_anomalies
from meterloom.plans.quality.spikes import sweep_thresholds
from tests.builders import (
    HOUR,
    at,
    batches,
    device,
    make_readings_df,
    reading,
    registry,
    sample,
    make_batch,
)
from tests.compare import collect_sorted_rows

BASELINE_VALUES = [9.0, 11.0] * 15


def make_series(device_id, values):
    return [
        sample(second, device_id=device_id, value=value)
        for second, value in enumerate(values)
    ]


def test_range_check_is_inclusive_and_ignores_missing_values(spark):
    readings = make_readings_df(
        spark, *make_series("d1", [0.0, 1000.0, None, math.nan, -1.0, 1001.0])
    )
    assert collect_sorted_rows(
        detect_reading_anomalies(readings), "rule_id", "severity", "details"
    ) == [
        ("R1", "error", "-1.0"),
        ("R1", "error", "1001.0"),
    ]


def test_spike_requires_full_non_constant_history_and_over_five_population_sigmas(
    spark, either_way
):
    cases = {
        "above": [*BASELINE_VALUES, 16.0],
        "below": [*BASELINE_VALUES, 4.0],
        "barely": [*BASELINE_VALUES, 15.05],
        "not quite": [*BASELINE_VALUES, 14.9],
        "short history": [*BASELINE_VALUES[1:], 500.0],
        "flat history": [*[0.1] * 30, 500.0],
        "holed history": [*BASELINE_VALUES, None, *BASELINE_VALUES[1:], 500.0],
    }
    readings = make_readings_df(
        spark,
        *(row for name, values in cases.items() for row in make_series(name, values)),
    )
    assert collect_sorted_rows(
        detect_reading_anomalies(readings), "device_id", "rule_id", "details"
    ) == [
        ("above", "R3", "6.00"),
        ("barely", "R3", "5.05"),
        ("below", "R3", "-6.00"),
    ]


def test_redelivered_readings_exactly_at_threshold_are_not_spikes(spark):
    rng = Random(0)
    base_values = [rng.randrange(200_000, 200_900) / 1000 for _ in range(20)]
    values = [value for value in base_values for _ in range(70)]

    def count_expected_hits(window_size, threshold):
        exact_values = [Fraction(value) for value in values]
        windows = (
            (exact_values[end - window_size : end], exact_values[end])
            for end in range(window_size, len(exact_values))
        )
        return sum(
            0 < threshold**2 * pvariance(history) < (x - mean(history)) ** 2
            for history, x in windows
        )

    sweep = sweep_thresholds(
        make_readings_df(spark, *make_series("d1", values)), (30, 60), (2, 3)
    )
    assert collect_sorted_rows(sweep, "history_rows", "threshold", "hits") == [
        (window_size, threshold, count_expected_hits(window_size, threshold))
        for window_size in (30, 60)
        for threshold in (2, 3)
    ]


def test_silence_is_checked_from_first_full_commissioned_hour_to_last_reading(spark):
    devices = registry(
        spark,
        device(
            "watched",
            expected_interval_s=300,
            commissioned_at=at(1800),
            site_id="registered",
        ),
        device("slow", expected_interval_s=301),
        device("brief", commissioned_at=at(1800)),
        device("mute"),
    )
    samples = [
        sample(h * HOUR + 5, device_id=device_id)
        for device_id in ("watched", "slow")
        for h in (2, 4)
    ]
    anomalies = detect_anomalies(
        make_readings_df(spark, *samples, sample(2700, device_id="brief")), devices
    )
    assert collect_sorted_rows(anomalies) == [
        (
            "R4",
            "watched",
            "registered",
            at(h * HOUR),
            "error",
            None,
            f"2025-09-30T0{h}:00:00.000Z",
        )
        for h in (1, 3)
    ]


def test_same_timestamp_anomalies_are_deduplicated_per_rule_in_batch_and_array_order(
    spark,
):
    def make_fault_reading(value):
        return reading(0, value=value, state="FAULT")

    raw_batches = batches(
        spark,
        make_batch(None, [make_fault_reading(1001.0)]),
        make_batch("b2", [make_fault_reading(1002.0)]),
        make_batch("b1", [make_fault_reading(1004.0), make_fault_reading(1003.0)]),
    )
    anomalies = detect_reading_anomalies(curate(raw_batches, registry(spark)))
    assert collect_sorted_rows(anomalies, "rule_id", "batch_id", "details") == [
        ("R1", "b1", "1004.0"),
        ("R2", "b1", "FAULT"),
    ]


def test_empty_anomaly_result_keeps_all_columns(spark):
    anomalies = detect_anomalies(make_readings_df(spark, sample(0)), registry(spark))
    assert (anomalies.columns, anomalies.count()) == (schemas.ANOMALIES.names, 0)


def test_settings_override_rule_defaults(spark):
    settings = Settings(
        max_value=12, fault_state="TRIP", spike_history=2, spike_sigmas=2
    )
    readings = make_readings_df(
        spark, *make_series("d1", [9.0, 11.0]), sample(9, value=13.0, state="TRIP")
    )
    assert collect_sorted_rows(
        detect_reading_anomalies(readings, settings), "rule_id", "details"
    ) == [
        ("R1", "13.0"),
        ("R2", "TRIP"),
        ("R3", "3.00"),
    ]
