"""Build an hourly table partitioned by event day, and backfill individual partitions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, lit, when
from pyspark.sql.types import DateType

from meterloom import schemas
from meterloom.functions.instants import to_utc_date, try_parse_timestamp
from meterloom.plans.ingest.curation import curate
from meterloom.plans.metering.hourly import device_hours
from meterloom.schemas import DEVICE_HOUR_KEY
from meterloom.settings import DEFAULT_SETTINGS, Settings
from meterloom.sinks.outputs import OutputFolder
from meterloom.sinks.scratch import cached
from meterloom.sinks.tables import (
    EVENT_DAY,
    rebalance_by_event_day,
    write_by_event_day,
    write_table,
)

HOURLY_BY_DAY = "hourly_by_day"


def write_all_days(
    batches: DataFrame,
    devices: DataFrame,
    out: OutputFolder,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Build the full table, overwriting any existing data."""
    with cached(curate(batches, devices)) as readings:
        hourly = device_hours(readings, settings)
        write_by_event_day(
            hourly, out.table_path(HOURLY_BY_DAY), "hour_utc", DEVICE_HOUR_KEY
        )


def rebuild_day(
    batches: DataFrame,
    devices: DataFrame,
    out: OutputFolder,
    day: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Overwrite only the partition for the given UTC day, even if the result is empty.

    Pass all batches: files are named by arrival time, so any file may contain readings for the day
    or an earlier copy of a batch that does. Batches with no readings for the day still take part
    in retry deduplication, with their payload set to null.
    """
    has_readings_for_day = exists(
        "readings",
        lambda reading: to_utc_date(try_parse_timestamp(reading["ts"])) == lit(day),
    )
    pruned_batches = batches.withColumn(
        "readings", when(has_readings_for_day, col("readings"))
    )
    with cached(
        curate(pruned_batches, devices).filter(to_utc_date("ts") == lit(day))
    ) as readings:
        hourly = rebalance_by_event_day(
            device_hours(readings, settings), "hour_utc", DEVICE_HOUR_KEY
        )
        write_table(
            hourly.drop(EVENT_DAY), f"{out.table_path(HOURLY_BY_DAY)}/{EVENT_DAY}={day}"
        )


def read_days(out: OutputFolder) -> DataFrame:
    """Read the hourly table, including the ``event_day`` column for partition pruning."""
    schema = schemas.build_schema(schemas.HOURLY, **{EVENT_DAY: DateType()})
    return out.spark.read.schema(schema).parquet(out.table_path(HOURLY_BY_DAY))
