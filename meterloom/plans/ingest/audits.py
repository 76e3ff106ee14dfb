"""Audits of records dropped during curation and of duplicate or out-of-order deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    min_by,
    struct,
    transform,
)

from meterloom import schemas
from meterloom.functions.instants import to_utc_date, parse_timestamp
from meterloom.operators.keys import attach, sort_key
from meterloom.operators.overlaps import earliest_overlap
from meterloom.operators.series import MAX, SUM, WindowFrame, RunningAggregate, Series
from meterloom.plans.ingest.curation import (
    deduplicate_batches,
    is_premature,
    flatten_batches,
)
from meterloom.plans.readings import filter_not_null, filter_has_device_and_ts
from meterloom.schemas import LINEAGE_COLUMNS
from meterloom.sinks.scratch import materialize

_PAYLOAD_COLUMNS = ("device_id", "site_id", "device_type", "readings")


def get_batch_headers(batches: DataFrame) -> DataFrame:
    """Deduplicate batches, replacing readings with ``reading_count`` to avoid shuffling payloads."""
    batches_with_counts = batches.withColumn(
        "reading_count", array_size("readings").cast("long")
    )
    return deduplicate_batches(batches_with_counts.drop("readings"))


def find_empty_uploads(batches: DataFrame) -> DataFrame:
    """Return deduplicated batches with an empty readings array. Null arrays are excluded."""
    empty_batches = get_batch_headers(batches).filter(col("reading_count") == 0)
    return empty_batches.select(*schemas.ENVELOPE.names, *LINEAGE_COLUMNS)


def count_premature_readings_by_device(
    batches: DataFrame, devices: DataFrame
) -> DataFrame:
    """Count the pre-commissioning readings that curation drops for each device."""
    return (
        flatten_batches(deduplicate_batches(_prune_readings_to_ts(batches)), devices)
        .filter(is_premature())
        .groupBy("device_id", "commissioned_at")
        .agg(
            count("*").alias("dropped_readings"),
            count_distinct(*LINEAGE_COLUMNS).alias("batch_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def compare_retries(batches: DataFrame) -> DataFrame:
    """For each retried batch, count the copies whose payload differs from the retained copy.

    Payloads are compared in full rather than by hash. Identical payloads are aggregated before
    the shuffle, so duplicates are passed on only as counts.
    """
    batches_with_id = filter_not_null(batches, "batch_id")
    variants = batches_with_id.groupBy("batch_id", *_PAYLOAD_COLUMNS).agg(
        count("*").alias("alike"), F.min(sort_key(*LINEAGE_COLUMNS)).alias("first_seen")
    )
    reading_count = coalesce(array_size("readings"), lit(0)).cast("long")
    retry_stats = variants.groupBy("batch_id").agg(
        F.sum("alike").alias("copies"),
        (F.sum("alike") - min_by("alike", "first_seen")).alias("differing_copies"),
        min_by(reading_count, "first_seen").alias("kept_readings"),
        F.max(reading_count).alias("most_readings"),
    )
    file_counts = batches_with_id.groupBy("batch_id").agg(
        count_distinct("source_file").alias("file_count")
    )
    return (
        retry_stats.filter(col("copies") > 1)
        .join(file_counts, "batch_id")
        .select("batch_id", "copies", "file_count", *retry_stats.columns[2:])
    )


def count_resent_readings_by_day(readings: DataFrame) -> DataFrame:
    """Count curated readings resent under a different ``batch_id``, per device and day.

    Batch deduplication can't catch these, and they inflate sample counts and spike histories.
    Readings are duplicates if their timestamp, measures and state match. Those in the first
    batch by file position are treated as the originals.
    """
    dedup_keys = ["device_id", "ts", *schemas.MEASUREMENT.names]
    return (
        filter_has_device_and_ts(readings)
        .groupBy(*dedup_keys, *LINEAGE_COLUMNS)
        .agg(count("*").alias("rows"))
        .groupBy(*dedup_keys)
        .agg(
            F.sum("rows").alias("rows"),
            min_by("rows", struct(*LINEAGE_COLUMNS)).alias("original"),
        )
        .groupBy("device_id", to_utc_date("ts").alias("day_utc"))
        .agg(
            F.sum("rows").alias("reading_count"),
            F.sum(col("rows") - col("original")).alias("resent_count"),
        )
        .filter(col("resent_count") > 0)
    )


def find_out_of_order_batches(batches: DataFrame) -> DataFrame:
    """Find batches that start at or before the latest event time their device already delivered.

    ``overlaps_earlier`` distinguishes batches that overlap an earlier batch from gap backfills.
    """
    timestamps = transform(
        "readings", lambda reading: parse_timestamp(reading["ts"], "ts")
    )
    batch_ranges = deduplicate_batches(_prune_readings_to_ts(batches)).select(
        *LINEAGE_COLUMNS,
        "batch_id",
        "device_id",
        array_min(timestamps).alias("first_ts"),
        array_max(timestamps).alias("last_ts"),
    )
    delivery_series = Series.of(
        filter_not_null(batch_ranges, "device_id", "first_ts"),
        ["device_id"],
        LINEAGE_COLUMNS,
        sized_by=batches,
    ).with_running(
        prior_max_ts=RunningAggregate(MAX, col("last_ts"), WindowFrame.EARLIER),
        arrival=RunningAggregate(SUM, lit(1)),
    )
    deliveries = materialize(delivery_series.rows, "deliveries")
    overlaps = earliest_overlap(
        deliveries, ["device_id"], "first_ts", "last_ts", "arrival"
    )
    out_of_order = deliveries.filter(col("first_ts") <= col("prior_max_ts"))
    return attach(out_of_order, overlaps, ["device_id", "arrival"]).select(
        *batch_ranges.columns,
        "prior_max_ts",
        (col("earliest_overlap") < col("arrival")).alias("overlaps_earlier"),
    )


def _prune_readings_to_ts(batches: DataFrame) -> DataFrame:
    """Project each reading down to ``ts`` so the scan can prune the other nested fields."""
    pruned_readings = transform(col("readings.ts"), lambda ts: struct(ts.alias("ts")))
    return batches.select(
        "batch_id", "device_id", *LINEAGE_COLUMNS, pruned_readings.alias("readings")
    )
