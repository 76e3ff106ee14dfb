"""Incremental anomaly detection that re-evaluates only the hours new readings can affect.

A late reading can fill a silent hour and shifts the baseline for subsequent readings. Reading
counts per device-hour determine which later hours are affected and how much lookback they need,
without scanning the readings. For a device whose data continues from its latest hour, only the
counts covering one baseline window are read.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    collect_list,
    desc_nulls_first,
    greatest,
    inline,
    lit,
    nvl2,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from meterloom import schemas
from meterloom.functions.instants import truncate_to_hour
from meterloom.incremental.intake import get_active_readings, ingest_batches
from meterloom.incremental.job import IncrementalJob
from meterloom.operators.keys import semi_join, attach, anti_join
from meterloom.plans.quality.anomalies import (
    SILENCE,
    detect_reading_anomalies,
    detect_silence_anomalies,
)
from meterloom.schemas import (
    ANOMALY_KEY,
    DEVICE_HOUR_KEY,
    TIMESTAMP,
    STRING,
    LONG,
    build_schema,
)
from meterloom.session import run_concurrently
from meterloom.settings import DEFAULT_SETTINGS, Settings
from meterloom.sinks.store import Load, Store, Table

ANOMALIES = Table(
    "dq_anomalies", schemas.ANOMALIES, key=ANOMALY_KEY, time="ts", lookup="device_id"
)
HOUR_COUNTS = Table(
    "hour_counts",
    build_schema(device_id=STRING, hour_utc=TIMESTAMP, readings=LONG),
    lookup="device_id",
)
RECENT_HOURS = Table(
    "recent_hours",
    build_schema(
        device_id=STRING, latest_hour=TIMESTAMP, counts=ArrayType(HOUR_COUNTS.schema)
    ),
    key=("device_id",),
    lookup="device_id",
)

# Columns required by the anomaly rules.
_DETECTION_COLUMNS = (
    "batch_id",
    "device_id",
    "site_id",
    schemas.READING_POS,
    "ts",
    "value",
    "state",
)


@dataclass
class IncrementalAnomalyJob(IncrementalJob):
    """Maintain anomalies for all ingested batches by inserting, updating and retracting rows.

    Registry entries must not change between loads for devices that have already reported.
    """

    input_schema = schemas.RAW_BATCHES
    output = ANOMALIES

    store: Store
    devices: DataFrame
    settings: Settings = DEFAULT_SETTINGS

    def apply(self, load: Load, rows: DataFrame) -> None:
        changes = ingest_batches(load, rows, self.devices).reading_changes()
        deltas = load.append(
            HOUR_COUNTS,
            changes.groupBy(*DEVICE_HOUR_KEY).agg(F.sum("sign").alias("readings")),
        )
        affected_scope = load.scope(deltas.select("device_id"), lookup="device_id")
        recent_hours = load.before.read(RECENT_HOURS, affected_scope)
        baseline_size = self.settings.spike_history
        affects_history = (col("hour_utc") < col("latest_hour")) | (
            col("readings") <= 0
        )
        late_deltas = attach(deltas, recent_hours, ["device_id"]).filter(
            affects_history
        )
        late_scope = load.scope(late_deltas.select("device_id"), lookup="device_id")
        on_time_devices = load.keep(
            anti_join(recent_hours, late_scope.keys, ["device_id"])
        )
        previous_counts = load.before.read(HOUR_COUNTS, late_scope).union(
            on_time_devices.select(inline("counts"))
        )
        hours = load.keep(_plan_hours(previous_counts, deltas, baseline_size))
        read_scope = load.scope(
            hours.filter("needed").select(*DEVICE_HOUR_KEY), "hour_utc", "device_id"
        )
        devices = _advance_expected_start(self.devices, on_time_devices)

        def get_affected_anomalies(
            reading_anomalies: DataFrame, count_col: str
        ) -> DataFrame:
            reported_hours = hours.filter(col(count_col) > 0)
            silence_anomalies = detect_silence_anomalies(
                reported_hours, devices, self.settings
            )
            return _filter_to_hours(
                reading_anomalies, hours.filter("stale")
            ).unionByName(silence_anomalies)

        stored_anomalies = load.before.read(
            ANOMALIES, replace(read_scope, keys=affected_scope.keys)
        )
        old_anomalies = get_affected_anomalies(
            stored_anomalies.filter(col("rule_id") != SILENCE), "earlier_readings"
        )
        # Materialize the readings so each pass of the rules doesn't repeat the filtering joins.
        readings = load.keep(
            get_active_readings(load.after, read_scope).select(*_DETECTION_COLUMNS)
        )
        detected_anomalies = detect_reading_anomalies(readings, self.settings)
        run_concurrently(
            self.store.spark,
            lambda: load.restate(
                ANOMALIES,
                old_anomalies,
                get_affected_anomalies(detected_anomalies, "readings"),
            ),
            lambda: load.merge(
                RECENT_HOURS, _summarize_recent_hours(hours, baseline_size)
            ),
        )

    def compared_with(self, load_number: int) -> DataFrame:
        """Diff the current anomalies against those as of the given load.

        Each anomaly's ``outcome`` is ``added``, ``retracted``, ``revised`` or ``unchanged``.
        """

        def to_key_value(anomalies: DataFrame, value_col: str) -> DataFrame:
            payload = struct("site_id", "batch_id", "details")
            return anomalies.select(
                struct(*ANOMALY_KEY).alias("key"), payload.alias(value_col)
            )

        before, after = col("before"), col("after")
        outcome = (
            when(before.isNull(), "added")
            .when(after.isNull(), "retracted")
            .when(before == after, "unchanged")
            .otherwise("revised")
        )
        old_anomalies = to_key_value(
            self.store.version(load_number).read(ANOMALIES), "before"
        )
        return old_anomalies.join(
            to_key_value(self.read(), "after"), "key", "full"
        ).select(
            "key.*",
            outcome.alias("outcome"),
            before["details"].alias("details_before"),
            after["details"].alias("details_after"),
        )


def _plan_hours(
    previous_counts: DataFrame, deltas: DataFrame, baseline_size: int
) -> DataFrame:
    """Count ``readings`` per hour of each affected device and flag the hours to process.

    ``stale`` hours must be re-evaluated, and ``needed`` hours must be read to do so.
    ``earlier_readings`` is the count before this load. Readings with a null timestamp are grouped
    into a null hour that sorts last.
    """
    counts = (
        previous_counts.withColumn("changed", lit(False))
        .unionByName(deltas.withColumn("changed", lit(True)))
        .groupBy(*DEVICE_HOUR_KEY)
        .agg(
            F.sum("readings").alias("readings"),
            F.sum(when(~col("changed"), col("readings"))).alias("earlier_readings"),
            bool_or("changed").alias("changed"),
        )
    )
    device_window = Window.partitionBy("device_id")
    asc_window = device_window.orderBy(asc_nulls_last("hour_utc"))
    desc_window = device_window.orderBy(desc_nulls_first("hour_utc"))
    end_offset = col("end")
    start_offset = col("end") - col("readings")
    readings_since_change = start_offset - F.max(when(col("changed"), end_offset)).over(
        asc_window
    )
    readings_until_stale = (
        F.min(when(col("stale"), start_offset)).over(desc_window) - end_offset
    )
    return (
        counts.withColumn("end", F.sum("readings").over(asc_window))
        .withColumn("stale", readings_since_change < baseline_size)
        .withColumn("needed", readings_until_stale < baseline_size)
    )


def _summarize_recent_hours(hours: DataFrame, baseline_size: int) -> DataFrame:
    """Return each device's latest hour, with counts for it, its lookback and the null hour."""
    has_readings = col("readings") > 0
    has_timestamp = col("hour_utc").isNotNull()
    start_offset = when(has_readings & has_timestamp, col("end") - col("readings"))
    readings_until_latest = F.max(start_offset).over(
        Window.partitionBy("device_id")
    ) - col("end")
    is_recent = has_readings & (
        ~has_timestamp | (readings_until_latest < baseline_size)
    )
    # A device whose readings were all retracted still gets a row, with empty counts.
    return (
        hours.withColumn("count", when(is_recent, struct(*HOUR_COUNTS.schema.names)))
        .groupBy("device_id")
        .agg(
            F.max("count.hour_utc").alias("latest_hour"),
            collect_list("count").alias("counts"),
        )
    )


def _advance_expected_start(
    devices: DataFrame, on_time_devices: DataFrame
) -> DataFrame:
    """Advance each on-time device's start to its latest hour, as earlier hours are unaffected."""
    expected_start = nvl2(
        "commissioned_at", greatest("commissioned_at", "latest_hour"), lit(None)
    )
    return devices.join(on_time_devices, "device_id", "left").withColumn(
        "commissioned_at", expected_start
    )


def _filter_to_hours(anomalies: DataFrame, hours: DataFrame) -> DataFrame:
    anomalies_with_hour = anomalies.withColumn("hour_utc", truncate_to_hour("ts"))
    return semi_join(anomalies_with_hour, hours, DEVICE_HOUR_KEY).drop("hour_utc")
