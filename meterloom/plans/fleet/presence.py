"""Reporting status, completeness and latency metrics for devices and sites."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    unix_date,
    when,
)

from meterloom.functions.instants import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    to_utc_date,
    day_start,
    micros_between,
    floor_timestamp,
    seconds_between,
    add_seconds,
)
from meterloom.functions.measures import floor_div
from meterloom.operators.hot_keys import attach_salted
from meterloom.operators.keys import attach
from meterloom.operators.quantiles import percentile, ranked
from meterloom.operators.spans import explode_range
from meterloom.plans.ingest.curation import get_commissioning_times, is_premature
from meterloom.plans.readings import filter_not_null, filter_has_device_and_ts


def last_seen(
    readings_df: DataFrame,
    devices_df: DataFrame,
    report_time: datetime,
    stopped_after_s: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Return each registered device's latest event time and its status as of ``report_time``.

    ``report_time`` must be timezone-aware.
    """
    latest_df = readings_df.groupBy("device_id").agg(F.max("ts").alias("last_seen"))
    age_micros = micros_between("last_seen", lit(report_time))
    status = (
        when(age_micros.isNull(), "unseen")
        .when(age_micros > stopped_after_s * MICROS_PER_SECOND, "stopped")
        .when(age_micros < 0, "clock_ahead")
        .otherwise("reporting")
    )
    return devices_df.join(latest_df, "device_id", "left").select(
        "device_id", "site_id", "last_seen", status.alias("status")
    )


def completeness(readings_df: DataFrame, devices_df: DataFrame) -> DataFrame:
    """Compute the fraction of reporting slots that contain a reading, per device and day.

    Slots are one expected interval long and run from commissioning through the latest reading.
    Expected slots are counted arithmetically, without generating a row for each.
    """
    interval = col("expected_interval_s")
    schedule_cols = ["device_id", "commissioned_at", "expected_interval_s"]
    schedules_df = (
        filter_not_null(devices_df, "commissioned_at")
        .filter(interval > 0)
        .select(*schedule_cols)
    )

    def get_slot_index(elapsed_micros: Column) -> Column:
        return floor_div(floor_div(elapsed_micros, MICROS_PER_SECOND), interval)

    def get_slot_date(slot_col: str) -> Column:
        return to_utc_date(add_seconds("commissioned_at", col(slot_col) * interval))

    def count_slots_before(ts: Column) -> Column:
        last_started_slot = get_slot_index(micros_between("commissioned_at", ts) - 1)
        return greatest(least(last_started_slot, "last_slot") + 1, lit(0))

    daily_counts_df = (
        attach_salted(
            filter_has_device_and_ts(readings_df).select("device_id", "ts"),
            schedules_df,
            ["device_id"],
        )
        .select(
            *schedule_cols,
            get_slot_index(micros_between("commissioned_at", "ts")).alias("slot")
        )
        .filter(col("slot") >= 0)
        .distinct()
        .groupBy(*schedule_cols, unix_date(get_slot_date("slot")).alias("filled_day"))
        .agg(count("*").alias("filled"), F.max("slot").alias("last_slot"))
    )
    device_window = Window.partitionBy("device_id")
    day_after_previous = lag("filled_day").over(device_window.orderBy("filled_day")) + 1
    first_day = coalesce(day_after_previous, unix_date(to_utc_date("commissioned_at")))
    with_last_slot_df = daily_counts_df.withColumn(
        "last_slot", F.max("last_slot").over(device_window)
    )

    day = date_from_unix_date("day")
    expected_slots = count_slots_before(
        add_seconds(day_start(day), SECONDS_PER_DAY)
    ) - count_slots_before(day_start(day))
    filled_slots = when(col("day") == col("filled_day"), col("filled")).otherwise(0)
    return (
        explode_range(with_last_slot_df, first_day, col("filled_day"), "day")
        .select(
            "device_id",
            day.alias("day_utc"),
            expected_slots.alias("expected_slots"),
            filled_slots.alias("filled_slots"),
        )
        .filter(col("expected_slots") > 0)
        .withColumn("completeness", col("filled_slots") / col("expected_slots"))
    )


def compute_arrival_latency(
    feed_df: DataFrame, late_after_s: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Compute exact percentiles of ingestion latency per site and arrival day."""
    group_keys = ["arrival_day", "site_id"]
    delays_df = filter_not_null(feed_df, "site_id", "ts", "ingested_at").select(
        "site_id",
        to_utc_date("ingested_at").alias("arrival_day"),
        seconds_between("ts", "ingested_at").alias("delay"),
        "reading_id",
    )
    return (
        ranked(delays_df, group_keys, "delay", "reading_id")
        .groupBy("site_id", "arrival_day")
        .agg(
            count("*").alias("reading_count"),
            count_if(col("delay") < 0).alias("early_count"),
            count_if(col("delay") > late_after_s).alias("late_count"),
            percentile("delay", 50).alias("delay_p50"),
            percentile("delay", 95).alias("delay_p95"),
            F.max("delay").alias("delay_max"),
        )
    )


def detect_outages(
    readings_df: DataFrame, devices_df: DataFrame, max_gap_s: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Find gaps longer than ``max_gap_s`` in which no device at a site reported.

    ``devices_before`` counts the devices that reported within ``max_gap_s`` before the gap. No
    outage fits inside a bucket of that length, so only each bucket's first and last ``ts`` matter.
    """
    site_readings_df = filter_not_null(
        filter_has_device_and_ts(readings_df), "site_id"
    ).select("site_id", "device_id", "ts")
    activity_df = (
        attach_salted(
            site_readings_df, get_commissioning_times(devices_df), ["device_id"], "left"
        )
        .filter(~is_premature())
        .groupBy(
            "site_id", floor_timestamp("ts", max_gap_s).alias("period"), "device_id"
        )
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    )
    resumed_at = lead("first").over(Window.partitionBy("site_id").orderBy("period"))
    gaps_df = (
        activity_df.groupBy("site_id", "period")
        .agg(F.min("first").alias("first"), F.max("last").alias("started_at"))
        .withColumn("ended_at", resumed_at)
        .filter(
            micros_between("started_at", "ended_at") > max_gap_s * MICROS_PER_SECOND
        )
        .withColumn(
            "period", explode(array("period", add_seconds("period", -max_gap_s)))
        )
        .drop("first")
    )
    # Reference both "first" and "last" so the two uses of activity_df have identical plans
    # and Spark computes the aggregate only once.
    is_in_lookback = (col("last") >= add_seconds("started_at", -max_gap_s)) & (
        col("first") <= col("started_at")
    )
    return (
        attach(activity_df, gaps_df, ["site_id", "period"])
        .groupBy("site_id", "started_at", "ended_at")
        .agg(
            seconds_between("started_at", "ended_at").alias("outage_seconds"),
            count_distinct(when(is_in_lookback, col("device_id"))).alias(
                "devices_before"
            ),
        )
    )


def detect_clock_faults(
    feed_df: DataFrame, tolerance_s: int = 60, stale_after_s: int = 30 * SECONDS_PER_DAY
) -> DataFrame:
    """Find devices with faulty clocks by comparing event time with ingestion time.

    An event time after ingestion means the clock is ahead, and one older than any plausible
    backlog means the clock was reset. Both attribute usage to the wrong billing hour.
    """
    clock_offset_s = seconds_between("ingested_at", "ts")
    is_ahead = clock_offset_s > tolerance_s
    is_reset = clock_offset_s < -stale_after_s
    return (
        filter_not_null(filter_has_device_and_ts(feed_df), "ingested_at")
        .groupBy("device_id")
        .agg(
            count("*").alias("reading_count"),
            count_if(is_ahead).alias("ahead_count"),
            count_if(is_reset).alias("reset_count"),
            F.max(when(is_ahead, clock_offset_s)).alias("max_ahead_seconds"),
            F.min(when(is_ahead | is_reset, col("ingested_at"))).alias(
                "first_noticed_at"
            ),
            F.max(when(is_ahead | is_reset, col("ingested_at"))).alias(
                "last_noticed_at"
            ),
        )
        .filter(col("first_noticed_at").isNotNull())
    )
