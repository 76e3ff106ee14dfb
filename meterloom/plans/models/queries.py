"""Model queries on the flat feed in a directory of telemetry tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterloom.plans.metering.hourly import device_hours
from meterloom.plans.models import device_types, faults, load_shapes, usage
from meterloom.schemas import DEVICE_HOUR_KEY
from meterloom.settings import DEFAULT_CUTOFF
from meterloom.sinks.scratch import materialize
from meterloom.sources.tables import read_feed, read_table, read_tables


def device_usage_forecast(
    spark: SparkSession, tables_dir: str, *, cut: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return actual and forecast units per device-hour from the cutoff on, fit on earlier data."""
    return usage.backtest_usage_forecast(_materialize_hourly(spark, tables_dir), cut)


def silent_hour_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute units for silent hours from device history and site peers, for billing."""
    hourly = _materialize_hourly(spark, tables_dir, "site_id", "samples_count")
    return usage.impute_silent_hours(hourly, read_table(spark, tables_dir, "devices"))


def fault_prediction(
    spark: SparkSession, tables_dir: str, *, cut: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict next-hour fault risk for each healthy device-hour from the cutoff on."""
    return faults.backtest_fault_model(read_feed(spark, tables_dir), cut)


def device_type_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer device types from signals, to price unregistered devices and validate the registry."""
    return device_types.infer_types(
        *read_tables(spark, tables_dir, "flat_readings", "devices")
    )


def load_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group devices into four clusters by the shape of their daily rate curve."""
    return load_shapes.cluster_devices(read_feed(spark, tables_dir))


def similar_device_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each device-day's five most similar load curves, as peers to validate its metering."""
    return load_shapes.find_similar_days(read_feed(spark, tables_dir))


def _materialize_hourly(
    spark: SparkSession, tables_dir: str, *columns: str
) -> DataFrame:
    hourly = device_hours(read_feed(spark, tables_dir))
    return materialize(
        hourly.select(*DEVICE_HOUR_KEY, "delivered_units", *columns), "hourly"
    )
