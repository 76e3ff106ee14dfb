"""Streaming data quality alerts that accept arbitrarily late readings."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    current_timestamp,
    desc,
    greatest,
    inline,
    lit,
    row_number,
    struct,
)
from pyspark.sql.types import ArrayType

from meterloom import schemas
from meterloom.functions.instants import SECONDS_PER_HOUR, truncate_to_hour, add_seconds
from meterloom.incremental.job import IncrementalJob
from meterloom.operators.keys import attach
from meterloom.operators.series import Series
from meterloom.plans.quality.anomalies import detect_range_and_fault_violations
from meterloom.plans.quality.silence import silent_hours, get_monitored_devices
from meterloom.plans.quality.spikes import detect_spikes_in_series
from meterloom.plans.readings import filter_not_null, filter_has_device_and_ts
from meterloom.schemas import (
    ANOMALY_KEY,
    DEVICE_HOUR_KEY,
    TIMESTAMP,
    DOUBLE,
    STRING,
    LONG,
    build_schema,
)
from meterloom.session import run_concurrently
from meterloom.settings import DEFAULT_SETTINGS, Settings
from meterloom.sinks.store import Load, Store, Table
from meterloom.streaming.runner import StatefulJob

RULE_ALERTS = Table(
    "rule_alerts",
    build_schema(
        rule_id=STRING,
        device_id=STRING,
        ts=TIMESTAMP,
        severity=STRING,
        registry_site_id=STRING,
    ),
)
SPIKE_ALERTS = Table(
    "spike_alerts",
    build_schema(
        reading_id=LONG, device_id=STRING, ts=TIMESTAMP, value=DOUBLE, z_score=DOUBLE
    ),
)
RECENT_VALUES = Table(
    "recent_values",
    build_schema(
        device_id=STRING, recent=ArrayType(build_schema(reading_id=LONG, value=DOUBLE))
    ),
    key=("device_id",),
    lookup="device_id",
)
SILENT_HOURS = Table(
    "silent_hours",
    build_schema(device_id=STRING, hour_utc=TIMESTAMP, site_id=STRING),
    key=DEVICE_HOUR_KEY,
    time="hour_utc",
    lookup="device_id",
)
LATEST_HOURS = Table(
    "latest_hours",
    build_schema(device_id=STRING, hour_utc=TIMESTAMP),
    key=("device_id",),
    lookup="device_id",
)


@dataclass
class RuleAlerts(StatefulJob):
    """Append deduplicated range and fault alerts, enriched with the device's registered site."""

    input_schema = schemas.FLAT_READINGS
    output = RULE_ALERTS

    store: Store
    devices: DataFrame
    settings: Settings = DEFAULT_SETTINGS

    def prepare(self, df: DataFrame) -> DataFrame:
        """Deduplicate alerts, flagging each as new in the micro-batch that first raises it.

        ``dropDuplicates`` would shuffle every duplicate of an alert to one task, whereas partial
        aggregation combines them first. The current timestamp is constant within a micro-batch and
        on replay, so an alert is new exactly when its first and last seen timestamps are equal.
        """
        return (
            detect_range_and_fault_violations(df, self.settings)
            .withColumn("seen", current_timestamp())
            .groupBy(*ANOMALY_KEY, "severity")
            .agg((F.min("seen") == F.max("seen")).alias("is_new"))
        )

    def apply(self, load: Load, df: DataFrame) -> None:
        device_sites = filter_not_null(self.devices, "device_id").select(
            "device_id", col("site_id").alias("registry_site_id")
        )
        alerts = attach(df.filter("is_new"), device_sites, ["device_id"], "left")
        load.append(RULE_ALERTS, alerts.hint("rebalance"))


@dataclass
class SpikeAlerts(IncrementalJob):
    """Detect spikes by comparing each reading with its device's immediately preceding readings.

    History is ordered by ``reading_id`` rather than event time, so results are never revised.
    Each device's readings must arrive in that order across micro-batches.
    """

    input_schema = schemas.FLAT_READINGS
    output = SPIKE_ALERTS

    store: Store
    settings: Settings = DEFAULT_SETTINGS

    def prepare(self, df: DataFrame) -> DataFrame:
        return filter_not_null(df, "device_id").select(
            "reading_id", "device_id", "ts", "value"
        )

    def apply(self, load: Load, df: DataFrame) -> None:
        history_size = self.settings.spike_history
        device_scope = load.scope(df.select("device_id"), lookup="device_id")
        stored_history = load.before.read(RECENT_VALUES, device_scope)
        readings = df.withColumn("is_new", lit(True)).unionByName(
            stored_history.select("device_id", inline("recent")),
            allowMissingColumns=True,
        )

        def append_alerts() -> None:
            series = Series.of(
                readings, ["device_id"], ["reading_id"], reach=history_size, sized_by=df
            )
            load.append(
                SPIKE_ALERTS,
                detect_spikes_in_series(series, self.settings).filter("is_new"),
            )

        # Spark also applies the rank limit before the shuffle, so few rows per device are shuffled.
        recency_rank = row_number().over(
            Window.partitionBy("device_id").orderBy(desc("reading_id"))
        )
        updated_history = (
            readings.withColumn("age", recency_rank)
            .filter(col("age") <= history_size)
            .groupBy("device_id")
            .agg(collect_list(struct("reading_id", "value")).alias("recent"))
        )
        run_concurrently(
            self.store.spark,
            append_alerts,
            lambda: load.merge(RECENT_VALUES, updated_history),
        )


@dataclass
class SilenceAlerts(IncrementalJob):
    """Maintain open alerts for hours without readings, retracting them when late data arrives.

    Every hour up to a device's latest reported hour already has a reading or an alert. New alerts
    can only occur after that high-water mark, so it is the only state needed.
    """

    input_schema = schemas.FLAT_READINGS
    output = SILENT_HOURS

    store: Store
    devices: DataFrame
    settings: Settings = DEFAULT_SETTINGS

    def prepare(self, df: DataFrame) -> DataFrame:
        return filter_has_device_and_ts(df).select(
            "device_id", truncate_to_hour("ts").alias("hour_utc")
        )

    def apply(self, load: Load, df: DataFrame) -> None:
        hour_scope = load.scope(df, "hour_utc", "device_id")
        device_scope = replace(
            hour_scope, keys=hour_scope.keys.select("device_id").distinct()
        )
        stored_latest_hours = load.before.read(LATEST_HOURS, device_scope)
        first_unchecked_hour = greatest(
            "expected_from", add_seconds("hour_utc", SECONDS_PER_HOUR)
        )
        monitored_devices = (
            get_monitored_devices(self.devices, self.settings)
            .join(stored_latest_hours, "device_id", "left")
            .select("device_id", "site_id", first_unchecked_hour.alias("expected_from"))
        )
        new_alerts = silent_hours(hour_scope.keys, monitored_devices)
        retracted_alerts = load.before.read(SILENT_HOURS, hour_scope)
        latest_hours = (
            stored_latest_hours.unionByName(hour_scope.keys)
            .groupBy("device_id")
            .agg(F.max("hour_utc").alias("hour_utc"))
        )
        run_concurrently(
            self.store.spark,
            lambda: load.merge(SILENT_HOURS, new_alerts, deletes=retracted_alerts),
            lambda: load.merge(LATEST_HOURS, latest_hours),
        )
