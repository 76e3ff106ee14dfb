"""Profiling queries on the flat feed in a directory of telemetry tables."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.plans.profiles import columns, sketches
from meterloom.sinks.scratch import scratch_path
from meterloom.sinks.tables import write_table
from meterloom.sources.tables import read_feed


def reading_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute missing counts, range, mean and stddev of the three measures per device type."""
    return columns.profile_measures(read_feed(spark, tables_dir))


def stratified_reading_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a deterministic audit sample of every device type and state, including rare ones."""
    return columns.stratified_sample(read_feed(spark, tables_dir)).select(
        "reading_id", "device_type", "state", "device_id", "ts", "stratum_rows"
    )


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate daily percentiles of ``value`` per device type, for setting range limits."""
    return sketches.estimate_daily_quantiles(read_feed(spark, tables_dir))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write daily sketches and estimate distinct devices and batches per day and week from them."""
    daily_sketches = sketches.build_daily_id_sketches(read_feed(spark, tables_dir))
    return sketches.estimate_distinct_counts(
        write_table(daily_sketches, scratch_path(spark, "daily-sketches"))
    )


def approx_chatty_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each day's heavy-hitter devices by reading count."""
    return sketches.find_heavy_hitter_devices(read_feed(spark, tables_dir))
