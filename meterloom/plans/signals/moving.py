"""Rolling statistics over each device's readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from meterloom.functions.instants import SECONDS_PER_HOUR
from meterloom.functions.measures import finite_or_null
from meterloom.operators.runs import first_in_run, with_run_numbers
from meterloom.operators.series import MAX, MIN, SUM
from meterloom.operators.smoothing import with_ewma
from meterloom.operators.trailing import with_trailing_aggregates
from meterloom.plans.readings import (
    device_series,
    filter_not_null,
    filter_has_device_and_ts,
    reading_order,
)
from meterloom.settings import DEFAULT_SETTINGS, Settings


def compute_trailing_stats(
    feed: DataFrame,
    window_seconds: int = SECONDS_PER_HOUR,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Per valid reading, aggregate its device's valid values in ``(ts - window_seconds, ts]``."""
    valid_readings = filter_has_device_and_ts(feed).filter(settings.in_range())
    value = col("value")
    aggregates = {
        "reading_count": (SUM, lit(1)),
        "value_sum": (SUM, value),
        "value_min": (MIN, value),
        "value_max": (MAX, value),
    }
    window_ends = valid_readings.select("reading_id", "device_id", "ts")
    return with_trailing_aggregates(
        window_ends,
        valid_readings,
        ["device_id"],
        window_seconds,
        aggregates,
        row_id="reading_id",
        include_end=True,
    ).select(
        "reading_id",
        "device_id",
        "reading_count",
        (col("value_sum") / col("reading_count")).alias("value_avg"),
        "value_min",
        "value_max",
    )


def with_smoothed_value(
    readings: DataFrame, alpha: float = 0.1, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the valid readings with a per-device EWMA of ``value`` in the ``smoothed`` column."""
    valid_readings = filter_has_device_and_ts(readings).filter(settings.in_range())
    return with_ewma(
        valid_readings,
        ["device_id"],
        reading_order(valid_readings),
        "value",
        alpha,
        "smoothed",
    )


def detect_stuck_runs(feed: DataFrame, min_timestamps: int = 10) -> DataFrame:
    """Find runs of a constant finite value over at least ``min_timestamps`` distinct timestamps.

    Counting distinct timestamps prevents duplicate readings from causing false positives.
    """
    series = device_series(
        filter_has_device_and_ts(feed).withColumn("value", finite_or_null("value"))
    )
    is_new_timestamp = col("opens_run") | (col("ts") != col("previous_ts"))
    return (
        filter_not_null(with_run_numbers(series, "value", "run"), "value")
        .groupBy("device_id", "run")
        .agg(
            first_in_run("reading_id").alias("first_reading_id"),
            first_in_run("value").alias("value"),
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            count("*").alias("reading_count"),
            count_if(is_new_timestamp).alias("instants"),
        )
        .filter(col("instants") >= min_timestamps)
        .select(
            "first_reading_id",
            "device_id",
            "value",
            "started_at",
            "ended_at",
            "reading_count",
        )
    )
