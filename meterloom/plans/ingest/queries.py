"""Ingest queries over a directory of telemetry tables."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.plans.ingest import audits, curation, drift
from meterloom.schemas import LINEAGE_COLUMNS
from meterloom.sources.tables import ensure_min_partitions, read_table, read_tables


def batch_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which copy of each batch is retained and how many copies were received."""
    headers = audits.get_batch_headers(read_table(spark, tables_dir, "raw_batches"))
    return headers.select(
        "batch_id",
        *LINEAGE_COLUMNS,
        "device_id",
        "ingested_at",
        "reading_count",
        "copies"
    )


def empty_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find uploads with an empty readings array."""
    return audits.find_empty_uploads(read_table(spark, tables_dir, "raw_batches"))


def precommissioning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count dropped pre-commissioning readings per device."""
    batches, devices = read_tables(spark, tables_dir, "raw_batches", "devices")
    return audits.count_premature_readings_by_device(batches, devices)


def site_ingest_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute ingest counts per reported site, to locate retries and dropped readings."""
    return curation.compute_funnel_by_envelope(
        *read_tables(spark, tables_dir, "raw_batches", "devices"), "site_id"
    )


def retry_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether discarded retries have the same payload as the retained batch."""
    return audits.compare_retries(read_table(spark, tables_dir, "raw_batches"))


def resent_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report readings resent under a new batch ID, and thus double-counted, per device and day."""
    batches, devices = read_tables(spark, tables_dir, "raw_batches", "devices")
    return audits.count_resent_readings_by_day(curation.curate(batches, devices))


def out_of_order_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find batches that arrive out of order or overlap earlier batches from the same device."""
    return audits.find_out_of_order_batches(
        read_table(spark, tables_dir, "raw_batches")
    )


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the JSON fields and types that devices send, and the file where each first appeared."""
    return drift.build_drift_report(
        ensure_min_partitions(read_table(spark, tables_dir, "raw_lines"))
    )
