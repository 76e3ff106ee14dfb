"""Metering queries on a directory of telemetry tables. Writes go to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.plans.ingest.curation import materialize_curated
from meterloom.plans.metering import billing, flow, usage
from meterloom.plans.metering.hourly import device_hours, aggregate_hourly_from_batches
from meterloom.plans.quality.anomalies import detect_anomalies
from meterloom.settings import DEFAULT_SETTINGS, Settings
from meterloom.sinks.outputs import BILLING, HOURLY, OutputFolder
from meterloom.sinks.scratch import cached, scratch_path
from meterloom.sinks.tables import write_table
from meterloom.sources.tables import read_feed, read_table, read_tables


def hourly_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each device's hourly statistics, delivered units and active time, from raw batches."""
    with cached(_load_hourly(spark, tables_dir)) as hourly:
        return OutputFolder.in_scratch(spark).write(HOURLY, hourly)


def hourly_aggregates_exact_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the hourly table using sub-second timestamp precision."""
    return _load_hourly(spark, tables_dir, Settings(whole_seconds=False))


def hourly_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write billing amounts per site, hour and device type, from raw batches and the rate card."""
    return OutputFolder.in_scratch(spark).write(
        BILLING, _load_billing(spark, tables_dir)
    )


def monthly_site_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write monthly invoice lines and totals per site."""
    invoices = billing.build_monthly_invoices(_load_billing(spark, tables_dir))
    return write_table(invoices, scratch_path(spark, "invoices"))


def unbilled_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the device-hours excluded from billing, with the reason."""
    return billing.find_unbilled_hours(
        _load_hourly(spark, tables_dir), read_table(spark, tables_dir, "rate_card")
    )


def billing_with_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bill each site-hour at the price effective at the start of that hour."""
    prices = read_tables(spark, tables_dir, "rate_card", "rate_changes")
    return billing.compute_billing_as_of(_load_hourly(spark, tables_dir), *prices)


def billing_anomaly_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute how much of each site's daily bill comes from device-hours with anomalies."""
    devices, rate_card = read_tables(spark, tables_dir, "devices", "rate_card")
    readings = materialize_curated(
        read_table(spark, tables_dir, "raw_batches"), devices
    )
    anomalies = detect_anomalies(readings, devices)
    return billing.compute_anomaly_exposure(
        device_hours(readings), anomalies, rate_card
    )


def usage_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up delivered units by site, device type and day, with subtotals and a fleet total."""
    return usage.rollup(device_hours(read_feed(spark, tables_dir)))


def site_peak_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the hour with the most delivered units per site and day."""
    return usage.compute_peak_demand(device_hours(read_feed(spark, tables_dir)))


def top_devices_by_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten devices by delivered units for each day."""
    return usage.get_top_devices(device_hours(read_feed(spark, tables_dir)))


def continuous_metering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute hourly units, including the cross-hour intervals that standard metering excludes."""
    return flow.compute_continuous_hourly_usage(read_feed(spark, tables_dir))


def forward_reverse_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each device's daily forward and reverse flow; billing only shows the net."""
    return flow.compute_directional_flow(read_feed(spark, tables_dir))


def cumulative_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return cumulative units at each reading; subtract two totals for the usage between them."""
    return flow.with_cumulative_usage(read_feed(spark, tables_dir)).select(
        "reading_id",
        "device_id",
        "ts",
        "segment_seconds",
        "segment_units",
        "meter_units",
    )


def _load_hourly(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    return aggregate_hourly_from_batches(
        *read_tables(spark, tables_dir, "raw_batches", "devices"), settings
    )


def _load_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.compute_billing(
        _load_hourly(spark, tables_dir), read_table(spark, tables_dir, "rate_card")
    )
