"""Compact the arrival-ordered feed into a deduplicated archive partitioned by event day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    min_by,
    xxhash64,
)

from meterloom.functions.instants import to_utc_date
from meterloom.operators.hot_keys import find_hot_keys, estimate_task_count
from meterloom.operators.keys import attach
from meterloom.schemas import MEASURE_COLUMNS
from meterloom.sinks.outputs import OutputFolder
from meterloom.sinks.tables import EVENT_DAY, write_day_partitions

ARCHIVE = "reading_archive"

_DELIVERY_COLUMNS = ("reading_id", "ingested_at")
_FILE_ORDER = ("device_id", "ts", "batch_id")


def deduplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Deduplicate on all columns but ``reading_id`` and ``ingested_at``, keeping the lowest ID."""
    # groupBy normalizes -0.0 to 0.0, so take measures from the retained row, not the grouping keys.
    keys = [
        col(name).alias(f"_{name}") if name in MEASURE_COLUMNS else name
        for name in _get_content_columns(feed)
    ]
    agg_exprs = (
        min_by(name, "reading_id").alias(name)
        for name in (*_DELIVERY_COLUMNS, *MEASURE_COLUMNS)
    )
    return feed.groupBy(*keys).agg(*agg_exprs).select(*feed.columns)


def build_archive_rows(feed: DataFrame) -> DataFrame:
    """Add the event day, then range-partition, deduplicate and sort the feed in one shuffle.

    Duplicates land in the same range partition, so the write task can also drop them. Only hot
    keys are deduplicated beforehand, because range partitioning can't split them.
    """
    content_columns = _get_content_columns(feed)
    num_partitions = estimate_task_count(feed)
    hot_keys = find_hot_keys(feed, content_columns)
    if hot_keys is not None:
        feed = feed.filter(~hot_keys.holds_row).union(
            deduplicate_deliveries(feed.filter(hot_keys.holds_row))
        )
    # Salt with a content hash so distinct readings with the same sort key can span partitions.
    salted = feed.withColumns(
        {EVENT_DAY: to_utc_date("ts"), "_scatter": xxhash64(*content_columns)}
    )
    sort_keys = [EVENT_DAY, *map(asc_nulls_last, _FILE_ORDER)]
    deduplicated = deduplicate_deliveries(
        salted.repartitionByRange(num_partitions, *sort_keys, "_scatter")
    )
    return deduplicated.drop("_scatter").sortWithinPartitions(*sort_keys, "reading_id")


def compact(feed: DataFrame, out: OutputFolder) -> DataFrame:
    """Overwrite the folder's archive and return the input and archived row counts per day."""
    archive = write_day_partitions(build_archive_rows(feed), out.table_path(ARCHIVE))
    input_counts = feed.groupBy(to_utc_date("ts").alias("day_utc")).agg(
        count("*").alias("rows_in")
    )
    archive_stats = archive.groupBy(col(EVENT_DAY).alias("day_utc")).agg(
        count("*").alias("rows_kept"),
        count_distinct("device_id").alias("device_count"),
        F.min("reading_id").alias("first_reading_id"),
        F.max("reading_id").alias("last_reading_id"),
    )
    return attach(input_counts, archive_stats, ["day_utc"])


def _get_content_columns(feed: DataFrame) -> list[str]:
    return [name for name in feed.columns if name not in _DELIVERY_COLUMNS]
