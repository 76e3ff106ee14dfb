"""Device registry history, as-of lookups and reconciliation against reported data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    timestamp_micros,
    when,
)

from meterloom import schemas
from meterloom.functions.instants import SECONDS_PER_DAY, seconds_between
from meterloom.functions.measures import nan_to_null
from meterloom.operators.asof import with_latest
from meterloom.operators.hot_keys import attach_salted
from meterloom.operators.keys import attach, last_per_key
from meterloom.operators.quantiles import median, ranked
from meterloom.operators.runs import next_run_start
from meterloom.operators.series import SUM, RunningAggregate, Series
from meterloom.plans.ingest.curation import get_commissioning_times, is_premature
from meterloom.plans.readings import filter_not_null, filter_has_device_and_ts
from meterloom.settings import DEFAULT_SETTINGS, Settings
from meterloom.sinks.scratch import materialize

UPSERT, DELETE = "upsert", "delete"
ENTRY_COLUMNS = tuple(schemas.REGISTRY_ENTRY.names)

# Sentinel in epoch microseconds, earlier than any possible reading timestamp.
_UNBOUNDED_START = -(2**62)


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Keep upserts and deletes with a non-null ``device_id`` and ``changed_at``."""
    is_known_kind = col("change_kind").isin(UPSERT, DELETE)
    return filter_not_null(changes, "device_id", "changed_at").filter(is_known_kind)


def with_prices(
    devices: DataFrame, rate_card: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add each device's list price and whether the silence rule applies to its reporting interval."""
    return attach(
        devices, filter_not_null(rate_card, "device_type"), ["device_type"], "left"
    ).select(
        *schemas.DEVICES.names,
        nan_to_null("unit_price").alias("unit_price"),
        "currency",
        settings.must_fill_every_hour().alias("silence_candidate"),
    )


def build_registry_history(devices: DataFrame, changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, with one version per period in which a device's entry is unchanged.

    ``valid_from`` is inclusive and null for an unbounded start; ``valid_to`` is exclusive and null
    for the current version. For changes with the same timestamp, the highest ``change_id`` wins.
    """
    initial_entries = devices.select("device_id", struct(*ENTRY_COLUMNS).alias("entry"))
    events = filter_valid_changes(changes).select(
        "device_id", "changed_at", "change_id", _entry_after_change()
    )
    deduplicated = last_per_key(
        events, ["device_id", "changed_at"], ["change_id"]
    ).drop("change_id")
    states = deduplicated.unionByName(
        initial_entries, allowMissingColumns=True
    ).withColumn("is_change", col("changed_at").isNotNull())
    is_new_version = col("entry").isNotNull() & ~col("entry").eqNullSafe(
        col("previous_entry")
    )
    versioned = (
        Series.of(states, ["device_id"], ["is_change", "changed_at"], sized_by=changes)
        .with_neighbours(previous=["entry"], following=["changed_at"])
        .with_running(version_no=RunningAggregate(SUM, is_new_version.cast("long")))
    )
    return (
        filter_not_null(versioned.rows, "entry")
        .groupBy("device_id", "version_no", "entry")
        .agg(
            F.min(when(is_new_version, col("changed_at"))).alias("valid_from"),
            next_run_start("next_changed_at").alias("valid_to"),
        )
        .select("device_id", "version_no", "entry.*", "valid_from", "valid_to")
    )


def with_registry_entry_as_of(
    readings: DataFrame, devices: DataFrame, changes: DataFrame
) -> DataFrame:
    """As-of join readings that have a device and timestamp to their registry entry and change ID."""
    events = filter_valid_changes(changes).select(
        "device_id", col("changed_at").alias("ts"), "change_id", _entry_after_change()
    )
    initial_entries = devices.select(
        "device_id",
        timestamp_micros(lit(_UNBOUNDED_START)).alias("ts"),
        struct(*ENTRY_COLUMNS).alias("entry"),
    )
    events = events.unionByName(initial_entries, allowMissingColumns=True)
    entry = col("change.entry")
    return with_latest(
        filter_has_device_and_ts(readings), events, ["device_id"], "change"
    ).select(
        *readings.columns,
        "change.change_id",
        entry.isNotNull().alias("registered"),
        entry["site_id"].alias("registry_site_id"),
        entry["device_type"].alias("registry_device_type"),
        entry["expected_interval_s"].alias("expected_interval_s"),
    )


def find_mismatches(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Find unregistered devices and reported sites or device types that differ from the registry."""
    reported_attributes = (
        filter_not_null(readings, "device_id")
        .groupBy("device_id", "site_id", "device_type")
        .agg(
            count("*").alias("rows"),
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
        )
    )
    entries = devices.select(
        "device_id", struct("site_id", "device_type").alias("entry")
    )
    entry = col("entry")
    null_string = lit(None).cast("string")

    def build_mismatch(problem: str, reported: Column, registered: Column) -> Column:
        return struct(
            lit(problem).alias("problem"),
            reported.alias("reported"),
            registered.alias("registered"),
        )

    def compare_column(problem: str, col_name: str) -> Column:
        is_mismatch = entry.isNotNull() & ~col(col_name).eqNullSafe(entry[col_name])
        return when(
            is_mismatch, build_mismatch(problem, col(col_name), entry[col_name])
        )

    mismatches = array(
        when(entry.isNull(), build_mismatch("unregistered", null_string, null_string)),
        compare_column("site", "site_id"),
        compare_column("type", "device_type"),
    )
    return (
        reported_attributes.join(entries, "device_id", "left")
        .select("*", inline(array_compact(mismatches)))
        .groupBy("device_id", "problem", "reported", "registered")
        .agg(
            F.sum("rows").alias("reading_count"),
            F.min("first").alias("first_ts"),
            F.max("last").alias("last_ts"),
        )
    )


def audit_reporting_schedules(
    feed: DataFrame,
    devices: DataFrame,
    tolerance: float = 0.25,
    grace_s: int = SECONDS_PER_DAY,
    stale_after_s: int = 30 * SECONDS_PER_DAY,
) -> DataFrame:
    """Compare each reporting device's registered interval and commissioning date with its readings.

    Both determine which hours the silence rule flags, so incorrect values cause missed or false
    outages. A commissioning date that is too late also drops billable usage.

    Readings ingested more than ``stale_after_s`` after their event time are attributed to a clock
    reset and ignored. For the rest, ``observed_interval_s`` is the exact median gap between
    distinct timestamps, and ``premature_readings`` counts readings before commissioning. The
    interval is suspect if it is null or its relative error exceeds ``tolerance``. The date is
    suspect if it is null, more than ``grace_s`` from the first reading, or after the last reading.
    """
    arrival_latency = seconds_between("ts", "ingested_at")
    valid_ts = when(coalesce(arrival_latency <= stale_after_s, lit(True)), col("ts"))
    reading_times = filter_has_device_and_ts(feed).select(
        "device_id", valid_ts.alias("ts")
    )
    device_stats = (
        attach_salted(reading_times, get_commissioning_times(devices), ["device_id"])
        .groupBy("device_id")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count_if(is_premature()).alias("premature_readings"),
        )
    )
    series = Series.of(
        filter_not_null(reading_times, "ts").distinct(),
        ["device_id"],
        ["ts"],
        sized_by=reading_times,
    )
    gaps = series.with_neighbours(previous=["ts"]).rows.select(
        "device_id", "previous_ts", seconds_between("previous_ts", "ts").alias("gap")
    )
    intervals = (
        ranked(
            materialize(filter_not_null(gaps, "gap"), "gaps"),
            ["device_id"],
            "gap",
            "previous_ts",
        )
        .groupBy("device_id")
        .agg(median("gap").alias("observed_interval_s"))
    )

    def is_suspect(registry_col: str, is_mismatch: Column) -> Column:
        return coalesce(is_mismatch, col(registry_col).isNull())

    interval_error = F.abs(col("expected_interval_s") / col("observed_interval_s") - 1)
    is_outside_grace = F.abs(seconds_between("commissioned_at", "first_ts")) > grace_s
    is_after_last_ts = col("commissioned_at") > col("last_ts")
    return (
        devices.join(device_stats, "device_id")
        .join(intervals, "device_id", "left")
        .select(
            *("device_id", "expected_interval_s", "observed_interval_s"),
            is_suspect("expected_interval_s", interval_error > tolerance).alias(
                "interval_suspect"
            ),
            *("commissioned_at", "first_ts", "premature_readings"),
            is_suspect("commissioned_at", is_outside_grace | is_after_last_ts).alias(
                "commissioning_suspect"
            ),
        )
    )


def _entry_after_change() -> Column:
    """Return the registry entry after applying a change, or null for a delete."""
    return when(col("change_kind") == UPSERT, struct(*ENTRY_COLUMNS)).alias("entry")
