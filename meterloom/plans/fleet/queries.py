"""Fleet queries over a directory of telemetry tables. Any output is written to a new scratch path."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from meterloom.plans.fleet import presence, registry, states
from meterloom.sinks.scratch import scratch_path
from meterloom.sinks.tables import write_table
from meterloom.sources.tables import read_feed, read_tables

REPORT_TIME = datetime(2025, 10, 3, tzinfo=UTC)


def registry_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the device registry history as an SCD Type 2 table."""
    history = registry.build_registry_history(
        *read_tables(spark, tables_dir, "devices", "device_changes")
    )
    return write_table(history, scratch_path(spark, "registry-history"))


def readings_registry_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each reading to the registry entry in effect at its event time."""
    reading_times = read_feed(spark, tables_dir).select("reading_id", "device_id", "ts")
    devices, changes = read_tables(spark, tables_dir, "devices", "device_changes")
    return registry.with_registry_entry_as_of(reading_times, devices, changes).drop(
        "device_id", "ts"
    )


def registry_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find mismatches between device-reported attributes and the registry."""
    return registry.find_mismatches(
        *read_tables(spark, tables_dir, "flat_readings", "devices")
    )


def registry_schedule_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check registered reporting intervals and commissioning dates against the readings."""
    return registry.audit_reporting_schedules(
        *read_tables(spark, tables_dir, "flat_readings", "devices")
    )


def device_last_seen(
    spark: SparkSession, tables_dir: str, *, report_time: datetime = REPORT_TIME
) -> DataFrame:
    """Identify registered devices that stopped or never reported, which the silence rule misses."""
    feed, devices = read_tables(spark, tables_dir, "flat_readings", "devices")
    return presence.last_seen(feed, devices, report_time)


def daily_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare received and expected reading counts per device and day."""
    return presence.completeness(
        *read_tables(spark, tables_dir, "flat_readings", "devices")
    )


def arrival_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute arrival latency per site and day, to decide when an hour can be billed."""
    return presence.compute_arrival_latency(read_feed(spark, tables_dir))


def device_clock_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find devices whose clocks run ahead or were reset."""
    return presence.detect_clock_faults(read_feed(spark, tables_dir))


def site_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find periods in which an entire site, rather than a single device, stopped reporting."""
    return presence.detect_outages(
        *read_tables(spark, tables_dir, "flat_readings", "devices")
    )


def state_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group each device's consecutive readings with the same state into episodes."""
    return states.build_state_episodes(read_feed(spark, tables_dir))


def fault_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each device's fault count, mean time between faults and mean time to recovery."""
    return states.compute_reliability(read_feed(spark, tables_dir))


def fault_lead_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize a device's readings in the two hours before each fault, for root-cause analysis."""
    return states.summarize_pre_fault_windows(read_feed(spark, tables_dir))


def site_peak_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the peak number of concurrently active devices per site and day."""
    return states.compute_peak_concurrency(read_feed(spark, tables_dir))


def cofault_device_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find groups of devices that repeatedly fault together, suggesting a common cause."""
    return states.find_cofault_groups(read_feed(spark, tables_dir))
