"""Signal queries on the flat feed in a folder of telemetry tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterloom.plans.signals import (
    clipping,
    moving,
    outliers,
    peers,
    resampling,
    shifts,
    temperature,
)
from meterloom.settings import DEFAULT_CUTOFF
from meterloom.sources.tables import read_feed


def resample_interpolate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resample values to a five-minute grid, interpolating across gaps of up to 30 minutes."""
    return resampling.resample_to_grid(read_feed(spark, tables_dir))


def chart_downsample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downsample to each device-hour's first, last, min and max reading, for charts and storage."""
    return resampling.select_hourly_extremes(read_feed(spark, tables_dir)).select(
        "reading_id",
        "device_id",
        "ts",
        "value",
        "is_first",
        "is_last",
        "is_min",
        "is_max",
    )


def trailing_hour_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute trailing-hour device statistics per reading, regardless of reporting interval."""
    return moving.compute_trailing_stats(read_feed(spark, tables_dir))


def value_ewma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the EWMA of each device's values, as a baseline that needs no warm-up period."""
    smoothed = moving.with_smoothed_value(read_feed(spark, tables_dir))
    return smoothed.select("reading_id", "device_id", "ts", "smoothed")


def stuck_sensor_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect sensors stuck at a constant value, which the spike rule never flags."""
    return moving.detect_stuck_runs(read_feed(spark, tables_dir))


def robust_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect outliers against the device-day median, including those masked by earlier outliers."""
    return outliers.detect_mad_outliers(read_feed(spark, tables_dir))


def multivariate_outliers(
    spark: SparkSession, tables_dir: str, *, cut: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Detect outliers against the historical joint distribution of value, rate and temperature."""
    return outliers.detect_mahalanobis_outliers(read_feed(spark, tables_dir), cut)


def sigma_clipped_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate a normal value range per device, as an alternative to one fixed global range."""
    return clipping.compute_clipped_bands(read_feed(spark, tables_dir))


def value_distribution_drift(
    spark: SparkSession, tables_dir: str, *, cut: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Measure the drift in each device's value distribution between two periods."""
    return shifts.compute_distribution_drift(read_feed(spark, tables_dir), cut)


def cusum_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the hours at which CUSUM detects a sustained shift in a device's level."""
    return shifts.detect_level_shifts(read_feed(spark, tables_dir))


def site_temperature_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward-fill missing temperatures from the latest measurement at the same site."""
    return temperature.fill_from_site(read_feed(spark, tables_dir))


def temperature_offset_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each temperature probe's bias relative to its site's baseline."""
    return temperature.estimate_probe_offsets(read_feed(spark, tables_dir))


def temperature_response_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit each device's value as a function of temperature, for temperature compensation."""
    return temperature.fit_temperature_response(read_feed(spark, tables_dir))


def site_rate_coherence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlate each device's hourly rate with the mean of the other devices at its site."""
    return peers.compute_peer_correlation(read_feed(spark, tables_dir))
