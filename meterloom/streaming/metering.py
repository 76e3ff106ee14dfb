"""Hourly metrics from a stream of individual readings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from meterloom import schemas
from meterloom.functions.instants import truncate_to_hour
from meterloom.incremental.job import IncrementalJob
from meterloom.incremental.metering import HOURLY, recompute_hourly, get_affected_hours
from meterloom.plans.readings import filter_has_device_and_ts
from meterloom.schemas import TIMESTAMP, DOUBLE, STRING, LONG, build_schema
from meterloom.settings import DEFAULT_SETTINGS, Settings
from meterloom.sinks.store import Load, Store, Table

METERED_READINGS = Table(
    "metered_readings",
    build_schema(
        build_schema(
            reading_id=LONG,
            batch_id=STRING,
            device_id=STRING,
            site_id=STRING,
            device_type=STRING,
        ),
        build_schema(
            ts=TIMESTAMP, hour_utc=TIMESTAMP, value=DOUBLE, rate=DOUBLE, state=STRING
        ),
    ),
    time="ts",
    lookup="device_id",
)


@dataclass
class HourlyFeedAggregator(IncrementalJob):
    """Maintain hourly aggregates of the flat feed, recomputing past hours for any late reading."""

    input_schema = schemas.FLAT_READINGS
    output = HOURLY

    store: Store
    settings: Settings = DEFAULT_SETTINGS

    def prepare(self, df: DataFrame) -> DataFrame:
        return (
            filter_has_device_and_ts(df)
            .withColumn("hour_utc", truncate_to_hour("ts"))
            .select(*METERED_READINGS.schema.names)
        )

    def apply(self, load: Load, df: DataFrame) -> None:
        affected_hours = get_affected_hours(load, load.append(METERED_READINGS, df))
        readings = load.after.read(METERED_READINGS, affected_hours)
        recompute_hourly(
            load,
            affected_hours,
            readings,
            self.settings,
            load.after.around(METERED_READINGS, affected_hours),
        )
