"""Page operators when a device is overdue, without waiting for it to report again."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lag,
    lead,
    lit,
    size,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType

from meterloom import schemas
from meterloom.functions.instants import MICROS_PER_SECOND, micros_between, add_seconds
from meterloom.incremental.job import IncrementalJob
from meterloom.operators.keys import semi_join, attach, anti_join
from meterloom.operators.spans import events_to_spans, merge_spans
from meterloom.plans.readings import filter_not_null
from meterloom.schemas import TIMESTAMP, STRING, build_schema
from meterloom.session import run_concurrently
from meterloom.sinks.store import Load, Store, Table

_DEVICE_KEY = ["device_id"]
_SPAN_SCHEMA = build_schema(started_at=TIMESTAMP, ended_at=TIMESTAMP)
_TIMER_SCHEMA = build_schema(
    device_id=STRING, site_id=STRING, last_heard_at=TIMESTAMP, due_at=TIMESTAMP
)

UPLOADS = Table(
    "uploads",
    build_schema(build_schema(device_id=STRING), _SPAN_SCHEMA),
    lookup="device_id",
)
# Each device's current timer and the recent uploads used to estimate its cadence.
TIMERS = Table(
    "timers",
    build_schema(_TIMER_SCHEMA, recent=ArrayType(_SPAN_SCHEMA)),
    key=("device_id",),
    lookup="device_id",
)
CLOSED_PAGES = Table(
    "closed_pages",
    build_schema(_TIMER_SCHEMA, resumed_at=TIMESTAMP),
    key=("device_id", "last_heard_at"),
    lookup="device_id",
)

# Arrivals within this many seconds form one upload, so shorter gaps never trigger a page.
_UPLOAD_GAP_S = 60
# Minimum number of gaps between uploads needed to estimate a cadence.
_CADENCE_GAP_COUNT = 4


@dataclass
class OverduePages(IncrementalJob):
    """Raise one page for each period in which a registered device is overdue.

    Devices upload in batches, so a device is due after its cadence plus ``missed_intervals``
    expected intervals. Cadence is the upper quartile of its last ``cadence_gaps`` gaps between
    uploads, defaulting to ``first_cadence`` intervals until four gaps are known. Ingestion time is
    used throughout, so device clock skew has no effect.

    A page opens once the feed's latest ingestion time is ``grace_s`` past the due time, so a
    stalled feed triggers no pages. ``resumed_at`` is null until the device reports again. Input
    may arrive out of order: late data from a lagging collector retracts any pages it invalidates.
    Devices that have never reported have no timer.
    """

    input_schema = schemas.FLAT_READINGS
    output = CLOSED_PAGES

    store: Store
    devices: DataFrame
    missed_intervals: int = 5
    cadence_gaps: int = 16
    first_cadence: int = 25
    grace_s: int = 300

    def prepare(self, df: DataFrame) -> DataFrame:
        arrivals = filter_not_null(df, "device_id", "ingested_at")
        return events_to_spans(
            arrivals.select("device_id", col("ingested_at").alias("ts"))
        )

    def apply(self, load: Load, df: DataFrame) -> None:
        monitored_devices = self.devices.filter(col("expected_interval_s") > 0)
        uploads = semi_join(
            merge_spans(df, _DEVICE_KEY, _UPLOAD_GAP_S), monitored_devices, _DEVICE_KEY
        )
        new_uploads = load.append(UPLOADS, uploads)
        timers = load.before.read(
            TIMERS, load.scope(new_uploads.select(*_DEVICE_KEY), lookup="device_id")
        )

        # Only devices with out-of-order arrivals need their full upload history.
        late_uploads = attach(new_uploads, timers, _DEVICE_KEY).filter(
            col("started_at") < col("last_heard_at")
        )
        late_scope = load.scope(late_uploads.select(*_DEVICE_KEY), lookup="device_id")
        recent_uploads = anti_join(timers, late_scope.keys, _DEVICE_KEY).select(
            "device_id", inline("recent"), col("last_heard_at").alias("settled_until")
        )
        uploads_to_process = new_uploads.union(load.before.read(UPLOADS, late_scope))
        spans = uploads_to_process.unionByName(recent_uploads, allowMissingColumns=True)
        merged_uploads = merge_spans(
            spans, _DEVICE_KEY, _UPLOAD_GAP_S, settled_until=F.max
        )
        idle_periods = load.keep(
            self._waits(merged_uploads.join(monitored_devices, "device_id"))
        )

        is_processed = coalesce(col("last_heard_at") < col("settled_until"), lit(False))
        closed_pages = idle_periods.filter(
            (col("resumed_at") > col("due_at")) & ~is_processed
        )
        run_concurrently(
            self.store.spark,
            lambda: load.restate(
                CLOSED_PAGES, load.before.read(CLOSED_PAGES, late_scope), closed_pages
            ),
            lambda: load.merge(TIMERS, idle_periods.filter(col("resumed_at").isNull())),
        )

    def open_pages(self) -> DataFrame:
        """Return currently open pages from the per-device timers, without scanning history."""
        timers = self.store.current().read(TIMERS)
        latest_arrival = timers.agg(F.max("last_heard_at")).scalar()
        return timers.filter(add_seconds("due_at", self.grace_s) < latest_arrival).drop(
            "recent"
        )

    def read(self) -> DataFrame:
        return super().read().unionByName(self.open_pages(), allowMissingColumns=True)

    def _waits(self, uploads: DataFrame) -> DataFrame:
        """Return the idle period after each upload, with its due time.

        The window holds at most one row per device per minute.
        """
        device_window = Window.partitionBy("device_id").orderBy("started_at")

        def collect_last_n(value: Column, n: int) -> Column:
            return collect_list(value).over(device_window.rowsBetween(1 - n, 0))

        interval_micros = col("expected_interval_s") * MICROS_PER_SECOND
        gap_count = size("gaps")
        observed_cadence = when(
            gap_count >= _CADENCE_GAP_COUNT, get("gaps", (gap_count * 0.75).cast("int"))
        )
        cadence = coalesce(observed_cadence, self.first_cadence * interval_micros)
        due_micros = (
            unix_micros("ended_at") + cadence + self.missed_intervals * interval_micros
        )
        gap = micros_between(lag("ended_at").over(device_window), "started_at")
        return (
            uploads.withColumn("gap", gap)
            .withColumn(
                "gaps", sort_array(collect_last_n(col("gap"), self.cadence_gaps))
            )
            .select(
                *("device_id", "site_id", "settled_until"),
                col("ended_at").alias("last_heard_at"),
                timestamp_micros(due_micros).alias("due_at"),
                lead("started_at").over(device_window).alias("resumed_at"),
                collect_last_n(
                    struct(*_SPAN_SCHEMA.names), self.cadence_gaps + 1
                ).alias("recent"),
            )
        )
