"""Builds the anomaly table from four rules. Anomalous readings are flagged, not dropped.

====  ========  ===========================================================
R1    error     The value is out of range.
R2    warning   The state is the fault state.
R3    warning   The value spikes against the device's previous readings.
R4    error     A frequently reporting device sent nothing for a whole hour.
====  ========  ===========================================================
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from meterloom import schemas
from meterloom.functions.instants import format_utc_hour
from meterloom.functions.number_text import shortest_text, two_decimals
from meterloom.operators.keys import first_per_key
from meterloom.plans.quality.silence import (
    get_reported_hours,
    silent_hours,
    get_monitored_devices,
)
from meterloom.plans.quality.spikes import filter_spikes, with_baseline
from meterloom.plans.readings import reading_order
from meterloom.settings import DEFAULT_SETTINGS, Settings

OUT_OF_RANGE = "R1"
FAULT = "R2"
SPIKE = "R3"
SILENCE = "R4"
ERROR, WARNING = "error", "warning"
SEVERITIES = {OUT_OF_RANGE: ERROR, FAULT: WARNING, SPIKE: WARNING, SILENCE: ERROR}


def detect_anomalies(
    readings: DataFrame, devices: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one anomaly per rule, device and timestamp. Scans ``readings`` several times."""
    silence_anomalies = detect_silence_anomalies(
        get_reported_hours(readings), devices, settings
    )
    return detect_reading_anomalies(readings, settings).unionByName(silence_anomalies)


def detect_reading_anomalies(
    readings: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    baseline_df: DataFrame | None = None,
) -> DataFrame:
    """Detect R1 to R3 anomalies, keeping the first by batch and position for each anomaly key.

    Pass ``baseline_df`` to reuse a precomputed result of ``with_baseline`` for these readings.
    It only needs to contain the spikes.
    """
    if baseline_df is None:
        baseline_df = with_baseline(readings, settings)
    range_details = when(col("rule_id") == OUT_OF_RANGE, shortest_text(col("value")))
    range_and_fault_violations = detect_range_and_fault_violations(
        readings, settings
    ).withColumn("details", range_details.otherwise(col("state")))
    spike_violations = filter_spikes(baseline_df, settings).select(
        "*", *_rule_columns(SPIKE), two_decimals(col("z_score")).alias("details")
    )
    order_columns = reading_order(readings)
    columns = dict.fromkeys([*schemas.ANOMALIES.names, *order_columns])
    violations = range_and_fault_violations.select(*columns).union(
        spike_violations.select(*columns)
    )
    return first_per_key(violations, schemas.ANOMALY_KEY, order_columns).select(
        *schemas.ANOMALIES.names
    )


def detect_range_and_fault_violations(
    readings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per reading and violated rule (R1, R2), with ``rule_id`` and ``severity``."""
    is_out_of_range = settings.out_of_range()
    is_fault = settings.is_fault()
    rule_results = array(
        when(is_out_of_range, struct(*_rule_columns(OUT_OF_RANGE))),
        when(is_fault, struct(*_rule_columns(FAULT))),
    )
    violations = readings.filter(is_out_of_range | is_fault).select(
        "*", inline(rule_results)
    )
    return violations.filter(col("rule_id").isNotNull())


def detect_silence_anomalies(
    reported_hours: DataFrame, devices: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect R4 anomalies from distinct reported device-hours, using the registry's ``site_id``."""
    return (
        silent_hours(reported_hours, get_monitored_devices(devices, settings))
        .select(
            *_rule_columns(SILENCE),
            "device_id",
            "site_id",
            col("hour_utc").alias("ts"),
            lit(None).cast("string").alias("batch_id"),
            format_utc_hour("hour_utc").alias("details"),
        )
        .select(*schemas.ANOMALIES.names)
    )


def count_column_name(rule_or_severity: str) -> str:
    """Return the count column name for a rule or severity, e.g. ``anomalies_r1``."""
    return f"anomalies_{rule_or_severity.lower()}"


def counts_by_rule() -> list[Column]:
    """Return aggregate expressions that count the anomalies for each rule."""
    return [
        count_if(col("rule_id") == rule).alias(count_column_name(rule))
        for rule in SEVERITIES
    ]


def _rule_columns(rule: str) -> list[Column]:
    return [lit(rule).alias("rule_id"), lit(SEVERITIES[rule]).alias("severity")]
