"""Continuous, directional and cumulative usage computed from the rate curve."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from meterloom.functions.instants import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    to_utc_date,
    truncate_to_hour,
    micros_between,
    add_seconds,
    whole_seconds_between,
)
from meterloom.functions.measures import finite_or_null, total
from meterloom.operators.series import SUM, RunningAggregate
from meterloom.plans.metering.hourly import trapezoid_area
from meterloom.plans.readings import (
    device_series,
    filter_not_null,
    hour_series,
    filter_has_device_and_ts,
)
from meterloom.schemas import DEVICE_HOUR_KEY
from meterloom.settings import DEFAULT_SETTINGS, Settings


def compute_continuous_hourly_usage(
    readings: DataFrame,
    max_gap_seconds: int = SECONDS_PER_HOUR,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute hourly usage from exact timestamps, interpolating across hour boundaries.

    Consecutive readings with finite rates, at most ``max_gap_seconds`` apart, form a segment over
    which the rate is linearly interpolated. Segments are split at hour boundaries.
    """
    cleaned = filter_has_device_and_ts(readings).withColumn(
        "rate", finite_or_null("rate")
    )
    lagged = (
        device_series(cleaned).with_neighbours(previous=["ts", "rate", "state"]).rows
    )
    segment_micros = micros_between("previous_ts", "ts")
    segments = filter_not_null(lagged, "previous_rate", "rate").filter(
        segment_micros.between(1, max_gap_seconds * MICROS_PER_SECOND)
    )

    def interpolate_rate(ts: Column) -> Column:
        fraction = micros_between("previous_ts", ts) / segment_micros
        return col("previous_rate") + (col("rate") - col("previous_rate")) * fraction

    first_hour, last_hour = (
        unix_seconds(truncate_to_hour(ts_col)) for ts_col in ("previous_ts", "ts")
    )
    start = greatest("previous_ts", "hour_utc")
    end = least("ts", add_seconds("hour_utc", SECONDS_PER_HOUR))
    overlap_micros = micros_between(start, end)
    active_micros = when(settings.is_active("previous_state"), overlap_micros)
    units = trapezoid_area(
        interpolate_rate(start),
        interpolate_rate(end),
        overlap_micros / MICROS_PER_SECOND,
    )
    return (
        segments.withColumn(
            "hour", explode(sequence(first_hour, last_hour, lit(SECONDS_PER_HOUR)))
        )
        .withColumn("hour_utc", timestamp_seconds("hour"))
        .filter(overlap_micros > 0)
        .groupBy(*DEVICE_HOUR_KEY)
        .agg(
            (F.sum(overlap_micros) / MICROS_PER_SECOND).alias("covered_seconds"),
            F.sum(units).alias("delivered_units"),
            (total(active_micros) / MICROS_PER_SECOND).alias("active_seconds"),
        )
    )


def compute_directional_flow(readings: DataFrame) -> DataFrame:
    """Split each device's daily units into forward (rate > 0) and reverse (rate < 0) flow."""
    cleaned = readings.withColumn("rate", finite_or_null("rate"))
    lagged = hour_series(cleaned).with_neighbours(previous=["ts", "rate"]).rows
    seconds = whole_seconds_between("previous_ts", "ts")

    def area_above_zero(start_rate: Column, end_rate: Column) -> Column:
        peak = greatest(start_rate, end_rate)
        # At a zero crossing, the positive area is a triangle whose base is the fraction
        # peak / |end_rate - start_rate| of the segment's duration.
        triangle_area = when(
            peak > 0,
            peak / 2 * seconds * try_divide(peak, F.abs(end_rate - start_rate)),
        )
        return when(
            (start_rate >= 0) & (end_rate >= 0),
            trapezoid_area(start_rate, end_rate, seconds),
        ).otherwise(triangle_area)

    start_rate = col("previous_rate")
    end_rate = col("rate")
    return lagged.groupBy("device_id", to_utc_date("hour_utc").alias("day_utc")).agg(
        total(area_above_zero(start_rate, end_rate)).alias("forward_units"),
        total(area_above_zero(-start_rate, -end_rate)).alias("reverse_units"),
    )


def with_cumulative_usage(readings: DataFrame) -> DataFrame:
    """Add the seconds and units since the previous reading in the same hour, and a running total.

    The per-device total never resets. A segment with a missing rate contributes 0 units.
    """
    series = device_series(
        filter_has_device_and_ts(readings).withColumn("rate", finite_or_null("rate"))
    )
    same_hour = truncate_to_hour("previous_ts") == truncate_to_hour("ts")
    seconds = when(same_hour, whole_seconds_between("previous_ts", "ts"))
    units = coalesce(trapezoid_area("previous_rate", "rate", seconds), lit(0.0))
    cumulative = series.with_neighbours(previous=["ts", "rate"]).with_running(
        meter_units=RunningAggregate(SUM, units)
    )
    return cumulative.rows.select(
        *readings.columns,
        coalesce(seconds, lit(0)).alias("segment_seconds"),
        units.alias("segment_units"),
        "meter_units",
    )
