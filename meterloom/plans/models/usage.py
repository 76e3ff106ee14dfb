"""Forecast delivered units and impute missing hours from each device's daily usage profile."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    map_from_entries,
    median,
    struct,
    try_divide,
    try_element_at,
    when,
)

from meterloom.functions.instants import hour_of_day
from meterloom.functions.measures import is_finite
from meterloom.operators.keys import attach
from meterloom.plans.quality.silence import silent_hours, get_monitored_devices
from meterloom.plans.readings import filter_not_null
from meterloom.schemas import DEVICE_HOUR_KEY
from meterloom.settings import DEFAULT_SETTINGS, Settings

# Pseudo-count of devices with typical usage, used to shrink the site factor towards 1.
_TYPICAL_PEERS = 4
_MAX_SITE_FACTOR = 2.0


def build_daily_profiles(hourly: DataFrame) -> DataFrame:
    """Compute each device's median units per hour of day and its mean over all hours.

    The median is robust to partial hours caused by data gaps. Its input is one value per day.
    """
    units = col("delivered_units")
    return (
        hourly.filter(is_finite(units))
        .groupBy("device_id", hour_of_day("hour_utc").alias("clock"))
        .agg(
            median(units).alias("median"),
            F.sum(units).alias("sum"),
            count("*").alias("days"),
        )
        .groupBy("device_id")
        .agg(
            map_from_entries(collect_list(struct("clock", "median"))).alias("rhythm"),
            (F.sum("sum") / F.sum("days")).alias("mean_units"),
            F.sum("days").alias("history_hours"),
        )
    )


def with_typical_units(hours: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``typical_units`` for the hour of day, using the device's mean for unseen hours."""
    typical = try_element_at("rhythm", hour_of_day("hour_utc"))
    return (
        hours.join(profiles, "device_id", "left")
        .withColumn("typical_units", coalesce(typical, "mean_units"))
        .drop("rhythm")
    )


def backtest_usage_forecast(
    hourly: DataFrame, cutoff: datetime, min_hours: int = 24
) -> DataFrame:
    """Forecast device-hours at or after an hour-aligned ``cutoff``, using only earlier data.

    ``naive_units`` is the baseline forecast: the device's mean before the cutoff.
    """
    is_train = col("hour_utc") < lit(cutoff)
    metered = filter_not_null(hourly, "delivered_units")
    return (
        with_typical_units(
            metered.filter(~is_train), build_daily_profiles(metered.filter(is_train))
        )
        .filter(col("history_hours") >= min_hours)
        .select(
            *DEVICE_HOUR_KEY,
            col("delivered_units").alias("actual_units"),
            col("mean_units").alias("naive_units"),
            col("typical_units").alias("forecast_units"),
        )
    )


def impute_silent_hours(
    hourly: DataFrame, devices: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate delivered units for every hour flagged by the silence rule.

    ``estimated_units`` is the device's ``typical_units`` times a ``site_factor``: the regression
    slope of actual on typical units across the ``peer_count`` devices metered at its site in that
    hour. A device with no metered history gets the peer mean, or 0 if there are no peers.
    Hours marked ``before_first_reading`` also get 0: there is no evidence that the device was in
    service, and an incorrect commissioning date is more likely than an outage.
    """
    profiles = build_daily_profiles(hourly.filter(col("samples_count") > 1))
    actual = col("delivered_units")
    typical = col("typical_units")
    prior = _TYPICAL_PEERS * avg(typical * typical)
    slope = try_divide(
        F.sum(actual * typical) + prior, F.sum(typical * typical) + prior
    )
    site_stats = (
        with_typical_units(filter_not_null(hourly, "site_id"), profiles)
        .filter(is_finite(actual) & (col("samples_count") > 1))
        .groupBy("site_id", "hour_utc")
        .agg(
            count("*").alias("peer_count"),
            avg(actual).alias("peer_units"),
            slope.alias("site_factor"),
        )
    )

    monitored = get_monitored_devices(devices, settings)
    first_hours = (
        hourly.join(monitored.drop("site_id"), "device_id")
        .filter(col("hour_utc") >= col("expected_from"))
        .groupBy("device_id")
        .agg(F.min("hour_utc").alias("first_hour"))
    )
    silent = with_typical_units(silent_hours(hourly, monitored), profiles).join(
        first_hours, "device_id"
    )
    factor = greatest(lit(0.0), least("site_factor", lit(_MAX_SITE_FACTOR)))
    before_first_reading = col("hour_utc") < col("first_hour")
    estimate = when(before_first_reading, 0.0).when(
        col("history_hours") == 0, col("peer_units")
    )
    return (
        attach(silent, site_stats, ["site_id", "hour_utc"], "left")
        .fillna(0, ["typical_units", "peer_units", "peer_count", "history_hours"])
        .fillna(1, ["site_factor"])
        .select(
            *DEVICE_HOUR_KEY,
            "site_id",
            estimate.otherwise(typical * factor).alias("estimated_units"),
            "typical_units",
            factor.alias("site_factor"),
            "history_hours",
            "peer_count",
            before_first_reading.alias("before_first_reading"),
        )
    )
