"""Resamples irregular readings to a regular grid, or downsamples them for charts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from meterloom.functions.instants import MICROS_PER_SECOND, micros_between
from meterloom.functions.measures import floor_div, is_finite
from meterloom.operators.series import (
    MAX,
    MIN,
    SUM,
    WindowFrame,
    RunningAggregate,
    Series,
)
from meterloom.plans.readings import hour_series, filter_has_device_and_ts
from meterloom.settings import DEFAULT_SETTINGS, Settings


def resample_to_grid(
    readings: DataFrame,
    step_seconds: int = 300,
    max_gap_seconds: int = 1800,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Resample each device's valid values to multiples of ``step_seconds``.

    Only gaps of up to ``max_gap_seconds`` are linearly interpolated. Readings with the same
    timestamp are averaged into one point.
    """
    valid_readings = filter_has_device_and_ts(readings).filter(settings.in_range())
    points = valid_readings.groupBy("device_id", "ts").agg(avg("value").alias("value"))
    series = Series.of(points, ["device_id"], ["ts"], sized_by=readings)
    points_with_lag = series.with_neighbours(previous=["ts", "value"]).rows

    # Each point covers the grid timestamps in (previous_ts, ts]. A device's first point, or one
    # after a long gap, covers only its own timestamp.
    step_micros = step_seconds * MICROS_PER_SECOND
    ts_micros = unix_micros("ts")
    gap_micros = micros_between("previous_ts", "ts")
    start_micros = when(
        gap_micros <= max_gap_seconds * MICROS_PER_SECOND, unix_micros("previous_ts")
    ).otherwise(ts_micros - 1)
    first_tick = floor_div(start_micros, step_micros) + 1
    last_tick = floor_div(ts_micros, step_micros)

    is_interpolated = col("grid_ts") < col("ts")
    weighted_delta = (col("value") - col("previous_value")) * micros_between(
        "previous_ts", "grid_ts"
    )
    value = when(
        is_interpolated, col("previous_value") + weighted_delta / gap_micros
    ).otherwise(col("value"))
    return (
        points_with_lag.filter(first_tick <= last_tick)
        .withColumn("tick", explode(sequence(first_tick, last_tick)))
        .withColumn("grid_ts", timestamp_micros(col("tick") * step_micros))
        .select(
            "device_id",
            "grid_ts",
            value.alias("value"),
            is_interpolated.alias("interpolated"),
        )
    )


def select_hourly_extremes(readings: DataFrame) -> DataFrame:
    """Select and flag the first, last, min and max finite reading of each device-hour.

    This is M4 downsampling: at one hour per pixel, a line chart of these readings looks like one
    of the full data. Ties for min or max resolve to the earliest reading.
    """
    value, one = col("value"), lit(1)
    series_with_stats = hour_series(readings.filter(is_finite("value"))).with_running(
        place=RunningAggregate(SUM, one),
        places=RunningAggregate(SUM, one, WindowFrame.ALL),
        lowest=RunningAggregate(MIN, value, WindowFrame.ALL),
        highest=RunningAggregate(MAX, value, WindowFrame.ALL),
        lowest_before=RunningAggregate(MIN, value, WindowFrame.EARLIER),
        highest_before=RunningAggregate(MAX, value, WindowFrame.EARLIER),
    )
    flags = {
        "is_first": col("place") == 1,
        "is_last": col("place") == col("places"),
        "is_min": (value == col("lowest")) & ~value.eqNullSafe(col("lowest_before")),
        "is_max": (value == col("highest")) & ~value.eqNullSafe(col("highest_before")),
    }
    downsampled = series_with_stats.rows.withColumns(flags).filter(" OR ".join(flags))
    return downsampled.select(*readings.columns, *flags)
