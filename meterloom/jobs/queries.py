"""Entry points that run jobs on a folder of telemetry tables, each writing to a new scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.incremental.corrections import CorrectableTables
from meterloom.incremental.registry import IncrementalRegistryJob
from meterloom.jobs import archive, ingest
from meterloom.plans.ingest.drift import compute_field_coverage
from meterloom.sinks.outputs import CURATED, OutputFolder
from meterloom.sinks.scratch import scratch_path
from meterloom.sinks.store import Store
from meterloom.sources.tables import (
    ensure_min_partitions,
    read_feed,
    read_table,
    read_tables,
)


def readings_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the wide readings table, excluding retries and pre-commissioning readings."""
    out = OutputFolder.in_scratch(spark)
    ingest.write_curated(*read_tables(spark, tables_dir, "raw_batches", "devices"), out)
    return out.read(CURATED)


def line_validation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route raw lines to typed batches or quarantine, and return each line's verdict."""
    lines = ensure_min_partitions(read_table(spark, tables_dir, "raw_lines"))
    return ingest.validate_and_route_lines(
        lines, OutputFolder.in_scratch(spark)
    ).verdicts()


def validated_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write curated readings from the raw lines that pass validation."""
    lines, devices = read_tables(spark, tables_dir, "raw_lines", "devices")
    out = OutputFolder.in_scratch(spark)
    ingest.write_validated(ensure_min_partitions(lines), devices, out)
    return out.read(CURATED)


def evolving_schema_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write curated readings with undeclared fields as columns, and return each field's coverage."""
    lines, devices = read_tables(spark, tables_dir, "raw_lines", "devices")
    out = OutputFolder.in_scratch(spark)
    return compute_field_coverage(
        ingest.write_with_schema_evolution(ensure_min_partitions(lines), devices, out)
    )


def reading_archive_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the flat feed, archive it by event day and return the counts per day."""
    return archive.compact(read_feed(spark, tables_dir), OutputFolder.in_scratch(spark))


def registry_correction_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the four tables, apply registry corrections and return the impact per site and day."""
    devices, changes = read_tables(spark, tables_dir, "devices", "device_changes")
    registry = IncrementalRegistryJob(Store(spark, scratch_path(spark, "registry")))
    registry.seed(devices)
    registry.update(changes)
    store = Store(spark, scratch_path(spark, "store"))
    tables = CorrectableTables(
        store, *read_tables(spark, tables_dir, "raw_batches", "rate_card")
    )
    tables.restate(devices)
    tables.restate(registry.read())
    return tables.effect_since(1)
