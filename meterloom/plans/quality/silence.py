"""The silence rule: detects hours with no readings from a device expected to report every hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lag, timestamp_seconds

from meterloom.functions.instants import (
    SECONDS_PER_HOUR,
    to_epoch_hours,
    truncate_to_hour,
    ceil_timestamp,
)
from meterloom.operators.spans import explode_range
from meterloom.plans.readings import filter_not_null, filter_has_device_and_ts
from meterloom.settings import DEFAULT_SETTINGS, Settings


def get_reported_hours(readings: DataFrame) -> DataFrame:
    """Return the distinct (device, UTC hour) pairs that have a reading."""
    return (
        filter_has_device_and_ts(readings)
        .select("device_id", truncate_to_hour("ts").alias("hour_utc"))
        .distinct()
    )


def get_monitored_devices(
    devices: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the devices the rule applies to, with their site and first expected reporting hour."""
    return (
        filter_not_null(devices, "commissioned_at")
        .filter(settings.must_fill_every_hour())
        .select(
            "device_id",
            "site_id",
            ceil_timestamp("commissioned_at", SECONDS_PER_HOUR).alias("expected_from"),
        )
    )


def silent_hours(reported_hours: DataFrame, monitored_devices: DataFrame) -> DataFrame:
    """Return expected hours with no readings, up to each monitored device's last reported hour.

    Explodes only the gaps between reported hours, which avoids a full device-hour grid. Each
    window partition holds one row per reported hour, regardless of the device's reading volume.
    """
    epoch_hour = to_epoch_hours("hour_utc")
    hour_after_previous = (
        lag(epoch_hour).over(Window.partitionBy("device_id").orderBy("hour_utc")) + 1
    )
    monitored_hours = (
        reported_hours.select("device_id", "hour_utc")
        .join(monitored_devices, "device_id")
        .filter(col("hour_utc") >= col("expected_from"))
    )
    gap_start = coalesce(hour_after_previous, to_epoch_hours("expected_from"))
    return explode_range(monitored_hours, gap_start, epoch_hour - 1, "silent").select(
        "device_id",
        timestamp_seconds(col("silent") * SECONDS_PER_HOUR).alias("hour_utc"),
        "site_id",
    )
