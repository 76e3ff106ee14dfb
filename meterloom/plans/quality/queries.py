"""Data quality queries on a folder of telemetry tables. Writes go to a new scratch folder."""

import time

from pyspark.sql import DataFrame, SparkSession

from meterloom.functions.measures import nan_to_null
from meterloom.plans.ingest import curation
from meterloom.plans.quality import anomalies, reports, silence, spikes, summary
from meterloom.session import run_concurrently
from meterloom.sinks.outputs import ANOMALIES, SUMMARY, OutputFolder
from meterloom.sources.tables import read_feed, read_tables

_READING_CONTEXT_COLUMNS = ("device_id", "site_id", "ts", "batch_id")


def dq_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the four rules to the curated readings and write the sorted anomaly table."""
    batches, devices = read_tables(spark, tables_dir, "raw_batches", "devices")
    anomalies_df = anomalies.detect_anomalies(
        curation.materialize_curated(batches, devices), devices
    )
    return OutputFolder.in_scratch(spark).write(ANOMALIES, anomalies_df)


def dq_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the run summary as JSON, and return its counters as one row."""
    start_time = time.monotonic()
    batches, devices = read_tables(spark, tables_dir, "raw_batches", "devices")
    with curation.cached_screen(
        curation.deduplicate_batches(batches), devices
    ) as screened:
        readings = curation.kept_readings(screened)
        counts = run_concurrently(
            spark,
            batches.select("source_file").distinct().count,
            lambda: summary.count_ingest(screened),
            lambda: summary.count_anomalies(
                anomalies.detect_anomalies(readings, devices)
            ),
        )
    output_folder = OutputFolder.in_scratch(spark)
    output_folder.write_report(
        SUMMARY, summary.RunSummary(*counts, time.monotonic() - start_time).as_report()
    )
    return summary.read_summary_counters(output_folder)


def range_and_fault_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the out-of-range and fault-state violations in the flat feed."""
    return anomalies.detect_range_and_fault_violations(
        read_feed(spark, tables_dir)
    ).select(
        "reading_id",
        "rule_id",
        "severity",
        *_READING_CONTEXT_COLUMNS,
        nan_to_null("value").alias("value")
    )


def trailing_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the rolling mean and standard deviation over each device's previous 30 readings."""
    baseline_df = spikes.with_baseline(read_feed(spark, tables_dir))
    return baseline_df.select(
        "reading_id", "device_id", "history_values", "mu", "sigma"
    )


def rule_value_spike(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return readings more than five standard deviations from their device's rolling mean."""
    spikes_df = spikes.detect_spikes(read_feed(spark, tables_dir))
    return spikes_df.select("reading_id", *_READING_CONTEXT_COLUMNS, "value", "z_score")


def rule_device_silence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the hours in which a frequently reporting device has no readings."""
    feed, devices = read_tables(spark, tables_dir, "flat_readings", "devices")
    return anomalies.detect_silence_anomalies(
        silence.get_reported_hours(feed), devices
    ).drop("batch_id")


def spike_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count spikes for several window sizes and thresholds, to help tune the spike rule."""
    return spikes.sweep_thresholds(read_feed(spark, tables_dir))


def anomaly_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group each device's anomalies into incidents, so operators can triage them together."""
    batches, devices = read_tables(spark, tables_dir, "raw_batches", "devices")
    readings = curation.materialize_curated(batches, devices)
    return reports.group_into_incidents(anomalies.detect_anomalies(readings, devices))


def device_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize retries, curated readings and anomalies in one row per device."""
    batches, devices = read_tables(spark, tables_dir, "raw_batches", "devices")
    readings = curation.materialize_curated(batches, devices)
    anomalies_df = anomalies.detect_anomalies(readings, devices)
    return reports.build_scorecards(batches, readings, anomalies_df, devices)
