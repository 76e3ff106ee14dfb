"""Shared ordering, filtering and series helpers for curated and flat-feed readings."""

from pyspark.sql import DataFrame

from meterloom.functions.instants import truncate_to_hour
from meterloom.operators.series import Series
from meterloom.schemas import READING_POS

_ORDER_COLUMNS = ("ts", "batch_id", READING_POS, "reading_id")


def reading_order(readings: DataFrame) -> list[str]:
    """Return the sort columns present in the table: event time, batch ID, then tie-breakers."""
    return [name for name in _ORDER_COLUMNS if name in readings.columns]


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def filter_has_device_and_ts(readings: DataFrame) -> DataFrame:
    """Return the readings with a non-null ``device_id`` and ``ts``."""
    return filter_not_null(readings, "device_id", "ts")


def device_series(readings: DataFrame, lookback_rows: int = 1) -> Series:
    """Build an ordered series of readings partitioned by device."""
    device_readings = filter_not_null(readings, "device_id")
    return Series.of(
        device_readings, ["device_id"], reading_order(readings), reach=lookback_rows
    )


def hour_series(readings: DataFrame, sized_by: DataFrame | None = None) -> Series:
    """Build an ordered series of readings partitioned by device and UTC hour (``hour_utc``).

    An existing ``hour_utc`` column is reused, which preserves any partitioning on it.
    """
    hourly_readings = filter_has_device_and_ts(readings)
    if "hour_utc" not in readings.columns:
        hourly_readings = hourly_readings.withColumn("hour_utc", truncate_to_hour("ts"))
    # Hour goes first: Spark sorts by a short prefix of the first key, which device IDs often share.
    return Series.of(
        hourly_readings,
        ["hour_utc", "device_id"],
        reading_order(readings),
        sized_by=sized_by,
    )
