"""Incremental sessionization and fault recovery matching that handle late-arriving readings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from meterloom import schemas
from meterloom.functions.instants import (
    SECONDS_PER_HOUR,
    floor_timestamp,
    seconds_between,
    add_seconds,
)
from meterloom.incremental.job import IncrementalJob
from meterloom.operators.asof import with_next
from meterloom.operators.spans import events_to_spans, merge_spans
from meterloom.plans.readings import filter_has_device_and_ts
from meterloom.schemas import TIMESTAMP, DOUBLE, STRING, LONG, build_schema
from meterloom.settings import DEFAULT_SETTINGS, Settings
from meterloom.sinks.clustering import Scope
from meterloom.sinks.store import Load, Store, Table

SESSIONS = Table(
    "sessions",
    build_schema(
        device_id=STRING, started_at=TIMESTAMP, ended_at=TIMESTAMP, reading_count=LONG
    ),
    key=("device_id", "started_at"),
    lookup="device_id",
)
ACTIVE_TIMES = Table(
    "active_times",
    build_schema(device_id=STRING, period=TIMESTAMP, ts=TIMESTAMP),
    time="period",
    lookup="device_id",
)
RECOVERIES = Table(
    "recoveries",
    build_schema(
        device_id=STRING,
        period=TIMESTAMP,
        ts=TIMESTAMP,
        recovered_at=TIMESTAMP,
        recovery_seconds=DOUBLE,
    ),
    key=("device_id", "period", "ts"),
    time="period",
    lookup="device_id",
)

_DEVICE_PERIOD_KEY = ("period", "device_id")


@dataclass
class ReportingSessions(IncrementalJob):
    """Sessionize each device's readings, starting a new session after a gap longer than ``gap_s``.

    New readings are merged directly into stored sessions, so individual readings are not stored.
    Spark's session windows would need a watermark, beyond which late data could not close a gap.
    """

    input_schema = schemas.FLAT_READINGS
    output = SESSIONS

    store: Store
    gap_s: int = 1800

    def prepare(self, df: DataFrame) -> DataFrame:
        return filter_has_device_and_ts(df).select("device_id", "ts")

    def apply(self, load: Load, df: DataFrame) -> None:
        device_scope = load.scope(df.select("device_id"), lookup="device_id")
        stored_sessions = load.before.read(SESSIONS, device_scope)
        spans = stored_sessions.unionByName(
            events_to_spans(df).withColumn("reading_count", lit(1))
        )
        merged_sessions = merge_spans(
            spans, ["device_id"], self.gap_s, reading_count=F.sum
        )
        load.restate(SESSIONS, stored_sessions, merged_sessions)


@dataclass
class FaultRecoveries(IncrementalJob):
    """Match each fault timestamp to its device's next active reading within ``limit_s``.

    Either may arrive first. Timestamps are bucketed into periods of ``limit_s``, so a fault and
    its recovery fall in the same or consecutive periods, and only those periods are read.
    """

    input_schema = schemas.FLAT_READINGS
    output = RECOVERIES

    store: Store
    settings: Settings = DEFAULT_SETTINGS
    limit_s: int = SECONDS_PER_HOUR

    def prepare(self, df: DataFrame) -> DataFrame:
        period = floor_timestamp("ts", self.limit_s).alias("period")
        is_fault = self.settings.is_fault()
        fault_or_active = filter_has_device_and_ts(df).filter(
            is_fault | self.settings.is_active()
        )
        return fault_or_active.select(
            "device_id", period, "ts", is_fault.alias("is_fault")
        )

    def apply(self, load: Load, df: DataFrame) -> None:
        new_active = load.append(ACTIVE_TIMES, df.filter(~col("is_fault")))
        affected_faults = load.before.read(
            RECOVERIES, self._periods_of(load, new_active, and_step=-1)
        )
        faults = df.filter("is_fault").select(*RECOVERIES.key)
        faults = load.keep(
            faults.union(affected_faults.select(*RECOVERIES.key)).distinct()
        )

        lookahead_scope = self._periods_of(load, faults, and_step=1)
        active = load.keep(load.after.read(ACTIVE_TIMES, lookahead_scope))
        # Only a period's first active reading can match a fault from the previous period.
        first_active = active.groupBy(*_DEVICE_PERIOD_KEY).agg(F.min("ts").alias("ts"))
        next_period_active = first_active.withColumn(
            "period", add_seconds("period", -self.limit_s)
        )
        is_within_limit = col("recovery.ts") <= add_seconds("ts", self.limit_s)
        recoveries = (
            with_next(
                faults,
                active.unionByName(next_period_active),
                _DEVICE_PERIOD_KEY,
                "recovery",
            )
            .withColumn("recovered_at", when(is_within_limit, col("recovery.ts")))
            .withColumn("recovery_seconds", seconds_between("ts", "recovered_at"))
        )
        load.merge(RECOVERIES, recoveries)

    def read(self) -> DataFrame:
        return super().read().drop("period").withColumnRenamed("ts", "fault_ts")

    def _periods_of(self, load: Load, df: DataFrame, and_step: int) -> Scope:
        """Return a scope of each device's input periods and those offset by ``and_step`` periods."""
        periods = explode(
            array("period", add_seconds("period", and_step * self.limit_s))
        )
        device_periods = df.select(*_DEVICE_PERIOD_KEY).distinct()
        return load.scope(
            device_periods.select("device_id", periods.alias("period")),
            "period",
            "device_id",
        )
