"""Detect sustained shifts in device values, which the spike rule's rolling baseline soon masks."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    concat,
    count_if,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from meterloom.functions.instants import truncate_to_hour
from meterloom.operators.series import SUM, WindowFrame, RunningAggregate, Series
from meterloom.plans.readings import filter_has_device_and_ts
from meterloom.settings import DEFAULT_SETTINGS, Settings

_MIN_SIGMA = 0.01
_ALARMS_SCHEMA = "array<struct<hour_utc:timestamp,direction:string,hour_mean:double,baseline_mean:double>>"


def compute_distribution_drift(
    readings: DataFrame,
    cutoff: datetime,
    min_rows: int = 30,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance per device, splitting values at ``cutoff``."""
    is_before = col("ts") < lit(cutoff)
    histogram = (
        filter_has_device_and_ts(readings)
        .filter(settings.in_range())
        .groupBy("device_id", "value")
        .agg(count_if(is_before).alias("before"), count_if(~is_before).alias("after"))
    )
    before = col("before")
    after = col("after")
    value = col("value")
    cumulative = Series.of(
        histogram, ["device_id"], ["value"], sized_by=readings
    ).with_running(
        up_to_before=RunningAggregate(SUM, before),
        up_to_after=RunningAggregate(SUM, after),
        count_before=RunningAggregate(SUM, before, WindowFrame.ALL),
        count_after=RunningAggregate(SUM, after, WindowFrame.ALL),
    )
    cdf_diff = try_divide("up_to_before", "count_before") - try_divide(
        "up_to_after", "count_after"
    )
    return (
        cumulative.rows.filter(least("count_before", "count_after") >= min_rows)
        .groupBy("device_id", "count_before", "count_after")
        .agg(
            try_divide(F.sum(value * before), "count_before").alias("mean_before"),
            try_divide(F.sum(value * after), "count_after").alias("mean_after"),
            F.max(F.abs(cdf_diff)).alias("ks_distance"),
        )
    )


def detect_level_shifts(
    readings: DataFrame,
    baseline_hours: int = 24,
    slack: float = 1.0,
    threshold: float = 8.0,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the alarms from a two-sided CUSUM chart over each device's hourly means.

    The chart estimates a baseline, accumulates standardized deviations beyond ``slack``, and
    resets once either sum exceeds ``threshold``. Each alarm determines where the next baseline
    starts, so this is a sequential fold. It processes one value per device-hour, regardless of
    how many readings the device sends.
    """

    def init_state(alarms: Column) -> Column:
        zero_fields = (
            lit(0.0).alias(name) for name in ("hours", "mean", "squares", "up", "down")
        )
        return struct(*zero_fields, alarms.alias("alarms"))

    def update_baseline(state: Column, hour_mean: Column) -> Column:
        hours = state["hours"] + 1
        delta = hour_mean - state["mean"]
        return (
            state.withField("hours", hours)
            .withField("mean", state["mean"] + delta / hours)
            .withField(
                "squares", state["squares"] + delta * delta * state["hours"] / hours
            )
        )

    def update_state(state: Column, hour: Column) -> Column:
        sigma = greatest(sqrt(state["squares"] / baseline_hours), lit(_MIN_SIGMA))
        z = (hour["level"] - state["mean"]) / sigma
        upper_sum = greatest(lit(0.0), state["up"] + z - slack)
        lower_sum = greatest(lit(0.0), state["down"] - z - slack)
        alarm = struct(
            hour["hour_utc"].alias("hour_utc"),
            when(upper_sum > threshold, "up").otherwise("down").alias("direction"),
            hour["level"].alias("hour_mean"),
            state["mean"].alias("baseline_mean"),
        )
        return (
            when(state["hours"] < baseline_hours, update_baseline(state, hour["level"]))
            .when(
                greatest(upper_sum, lower_sum) > threshold,
                init_state(concat(state["alarms"], array(alarm))),
            )
            .otherwise(state.withField("up", upper_sum).withField("down", lower_sum))
        )

    hourly_series = (
        filter_has_device_and_ts(readings)
        .filter(settings.in_range())
        .groupBy("device_id", truncate_to_hour("ts").alias("hour_utc"))
        .agg(avg("value").alias("level"))
        .groupBy("device_id")
        .agg(sort_array(collect_list(struct("hour_utc", "level"))).alias("hours"))
    )
    final_state = aggregate(
        "hours", init_state(array().cast(_ALARMS_SCHEMA)), update_state
    )
    return hourly_series.select("device_id", inline(final_state["alarms"]))
