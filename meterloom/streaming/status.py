"""Live device status and site health, computed as streaming aggregations without a watermark."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, when

from meterloom import schemas
from meterloom.functions.measures import finite_or_null, nan_to_null
from meterloom.plans.readings import filter_not_null, filter_has_device_and_ts
from meterloom.schemas import TIMESTAMP, DOUBLE, STRING, LONG, build_schema
from meterloom.settings import DEFAULT_SETTINGS, Settings
from meterloom.sinks.store import Store, Table
from meterloom.streaming.runner import StatefulJob

DEVICE_STATUS = Table(
    "device_status",
    build_schema(
        device_id=STRING,
        last_ts=TIMESTAMP,
        site_id=STRING,
        state=STRING,
        value=DOUBLE,
        last_fault_ts=TIMESTAMP,
        reading_count=LONG,
    ),
    key=("device_id",),
)
SITE_HEALTH = Table(
    "site_health",
    build_schema(
        site_id=STRING,
        window_start=TIMESTAMP,
        reading_count=LONG,
        fault_count=LONG,
        out_of_range_count=LONG,
        rate_avg=DOUBLE,
    ),
    key=("site_id", "window_start"),
)


@dataclass
class DeviceStatus(StatefulJob):
    """Track each device's latest reading by event time, last fault time and reading count."""

    input_schema = schemas.FLAT_READINGS
    output = DEVICE_STATUS

    store: Store
    settings: Settings = DEFAULT_SETTINGS

    def prepare(self, df: DataFrame) -> DataFrame:
        value = nan_to_null("value").alias("value")
        latest_reading = F.max(struct("ts", "reading_id", "site_id", "state", value))
        return (
            filter_has_device_and_ts(df)
            .groupBy("device_id")
            .agg(
                latest_reading.alias("latest"),
                F.max(when(self.settings.is_fault(), col("ts"))).alias("last_fault_ts"),
                count("*").alias("reading_count"),
            )
            .select("*", "latest.*")
            .withColumnRenamed("ts", "last_ts")
        )


@dataclass
class SiteHealth(StatefulJob):
    """Compute reading, fault and out-of-range counts and mean rate per site and sliding window."""

    input_schema = schemas.FLAT_READINGS
    output = SITE_HEALTH

    store: Store
    settings: Settings = DEFAULT_SETTINGS
    window: str = "1 hour"
    slide: str = "15 minutes"

    def prepare(self, df: DataFrame) -> DataFrame:
        return (
            filter_not_null(df, "site_id", "ts")
            .groupBy("site_id", F.window("ts", self.window, self.slide))
            .agg(
                count("*").alias("reading_count"),
                count_if(self.settings.is_fault()).alias("fault_count"),
                count_if(self.settings.out_of_range()).alias("out_of_range_count"),
                avg(finite_or_null("rate")).alias("rate_avg"),
            )
            .withColumn("window_start", col("window.start"))
        )
