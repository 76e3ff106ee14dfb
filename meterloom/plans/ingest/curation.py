"""Deduplicate and flatten nested batches into the wide readings table."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode_outer,
    transform,
    when,
)
from pyspark.sql.types import StructField

from meterloom.functions.instants import parse_timestamp
from meterloom.functions.measures import nan_to_null, total
from meterloom.operators.keys import attach, first_per_key
from meterloom.plans.readings import filter_not_null
from meterloom.schemas import TIMESTAMP, MEASURE_COLUMNS, LINEAGE_COLUMNS, READING_POS
from meterloom.sinks.scratch import cached, materialize


def curate(batches: DataFrame, devices: DataFrame) -> DataFrame:
    """Deduplicate and flatten batches to one row per reading, dropping pre-commissioning readings.

    Each row includes its batch's envelope and lineage. Duplicate and anomalous readings are kept.
    """
    return kept_readings(flatten_batches(deduplicate_batches(batches), devices))


def materialize_curated(batches: DataFrame, devices: DataFrame) -> DataFrame:
    """Materialize the curated columns that rules and metering need, for reuse across passes."""
    readings = curate(batches.drop("ingested_at"), devices)
    return materialize(readings.drop(*LINEAGE_COLUMNS, "temperature"), "readings")


def deduplicate_batches(batches: DataFrame) -> DataFrame:
    """Keep the first copy of each batch by file and line, with the total count in ``copies``.

    Ordering by file position rather than arrival time or payload makes the result deterministic.
    Batches with a null ``batch_id`` are treated as duplicates of each other.
    """
    return first_per_key(
        batches, ["batch_id"], LINEAGE_COLUMNS, count("*").alias("copies")
    )


def get_commissioning_times(devices: DataFrame) -> DataFrame:
    """Return the commissioning timestamp of each registered device."""
    return filter_not_null(devices, "device_id").select("device_id", "commissioned_at")


def is_premature() -> Column:
    """Return whether ``ts`` is strictly before ``commissioned_at``; false if either is null."""
    return coalesce(col("ts") < col("commissioned_at"), lit(False))


def flatten_batches(batches: DataFrame, devices: DataFrame) -> DataFrame:
    """Explode and cast the readings of deduplicated batches without filtering any rows.

    A batch without readings produces one row with a null ``reading_pos``, so the result can
    feed both ``kept_readings`` and ``compute_ingest_funnel``.
    """
    return _explode_readings(_with_commissioning(batches, devices))


@contextmanager
def cached_screen(batches: DataFrame, devices: DataFrame) -> Iterator[DataFrame]:
    """Yield the same rows as ``flatten_batches``, backed by a cache until the context exits.

    The cache holds nested batches with parsed timestamps, because exploding them again is much
    cheaper than storing the envelope with every reading. Each partition is sorted by device and
    time, so downstream sorts only need to merge long sorted runs.
    """
    parsed_readings = transform(
        "readings",
        lambda reading: reading.withField("ts", parse_timestamp(reading.ts, "ts")),
    )
    sorted_batches = (
        _with_commissioning(batches, devices)
        .withColumn("readings", parsed_readings)
        .sortWithinPartitions("device_id", get("readings", 0).ts)
    )
    with cached(sorted_batches, nested=True):
        yield _explode_readings(sorted_batches)


def kept_readings(flattened: DataFrame) -> DataFrame:
    """Filter flattened batches to the curated readings."""
    return flattened.filter(_is_curated_reading()).drop(
        "copies", "reading_count", "commissioned_at"
    )


def compute_ingest_funnel(flattened: DataFrame, *group_cols: str) -> DataFrame:
    """Count the batches and readings at each ingest stage, overall or by group.

    Discarded duplicates are attributed to the retained copy's group. Use
    ``compute_funnel_by_envelope`` to attribute them to their own group.
    """
    is_batch_start = coalesce(col(READING_POS), lit(0)) == 0
    copies = when(is_batch_start, col("copies"))
    return flattened.groupBy(*group_cols).agg(
        total(copies).alias("batches_total"),
        count_if(is_batch_start).alias("batches_unique"),
        total(copies - 1).alias("batches_duplicate_discarded"),
        count_if(col("reading_count") == 0).alias("empty_batches"),
        count(READING_POS).alias("readings_total"),
        count_if(is_premature()).alias("pre_commissioning_dropped"),
        count_if(_is_curated_reading()).alias("readings_kept"),
    )


def compute_funnel_by_envelope(
    batches: DataFrame, devices: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute ingest counts by envelope columns, attributing duplicates by their own envelope."""
    funnel = compute_ingest_funnel(
        flatten_batches(deduplicate_batches(batches), devices), *group_cols
    )
    received_counts = batches.groupBy(*group_cols).agg(
        count("*").alias("batches_total")
    )
    duplicate_count = col("batches_total") - col("batches_unique")
    return (
        attach(received_counts, funnel.drop("batches_total"), group_cols, "left")
        .fillna(0, funnel.columns[len(group_cols) :])
        .withColumn("batches_duplicate_discarded", duplicate_count)
        .select(*funnel.columns)
    )


def _is_curated_reading() -> Column:
    return col(READING_POS).isNotNull() & ~is_premature()


def _with_commissioning(batches: DataFrame, devices: DataFrame) -> DataFrame:
    return attach(batches, get_commissioning_times(devices), ["device_id"], "left")


def _explode_readings(batches: DataFrame) -> DataFrame:
    envelope_cols = [
        name for name in batches.columns if name not in ("readings", "commissioned_at")
    ]
    reading_schema = batches.schema["readings"].dataType.elementType
    return batches.select(
        *envelope_cols,
        "commissioned_at",
        array_size("readings").alias("reading_count"),
        posexplode_outer("readings").alias(READING_POS, "reading"),
    ).select(
        *envelope_cols,
        *(_cast_reading_field(field).alias(field.name) for field in reading_schema),
        READING_POS,
        "reading_count",
        "commissioned_at",
    )


def _cast_reading_field(member: StructField) -> Column:
    value = col("reading")[member.name]
    if member.name == "ts" and member.dataType != TIMESTAMP:
        return parse_timestamp(value, "ts")
    return nan_to_null(value) if member.name in MEASURE_COLUMNS else value
