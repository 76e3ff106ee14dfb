"""Device state durations, concurrency and fault analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from meterloom.functions.instants import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    to_utc_date,
    truncate_to_hour,
    micros_between,
    floor_timestamp,
    add_seconds,
)
from meterloom.functions.measures import finite_or_null, total
from meterloom.operators.graph import connected_components, link_by_two_shared_sets
from meterloom.operators.hot_keys import attach_salted
from meterloom.operators.keys import attach
from meterloom.operators.runs import first_in_run, next_run_start, with_run_numbers
from meterloom.operators.series import MAX, MIN, SUM, RunningAggregate, Series
from meterloom.operators.trailing import with_trailing_aggregates
from meterloom.plans.readings import (
    device_series,
    filter_not_null,
    hour_series,
    filter_has_device_and_ts,
)
from meterloom.settings import DEFAULT_SETTINGS, Settings
from meterloom.sinks.scratch import materialize


def build_state_episodes(readings: DataFrame) -> DataFrame:
    """Group a device's consecutive same-state readings into episodes that end when the next starts."""
    return (
        with_run_numbers(
            device_series(filter_has_device_and_ts(readings)), "state", "episode_no"
        )
        .groupBy("device_id", "episode_no", "state")
        .agg(
            first_in_run("previous_state").alias("previous_state"),
            F.min("ts").alias("started_at"),
            next_run_start("next_ts").alias("ended_at"),
            count("*").alias("reading_count"),
        )
    )


def compute_reliability(
    readings: DataFrame,
    max_gap_s: int = SECONDS_PER_HOUR,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each device's fault count, mean time between faults and mean time to recovery.

    A reading's state lasts until the next reading. The state during a gap longer than
    ``max_gap_s`` is unknown, so the gap counts as neither uptime nor downtime.
    """
    series = device_series(filter_has_device_and_ts(readings)).with_neighbours(
        previous=["ts", "state"]
    )
    gap = micros_between("previous_ts", "ts")
    within_max_gap = gap <= max_gap_s * MICROS_PER_SECOND
    was_down = settings.is_fault("previous_state")
    return (
        series.rows.groupBy("device_id")
        .agg(
            count_if(_is_fault_onset(settings)).alias("fault_count"),
            (total(when(within_max_gap & was_down, gap)) / MICROS_PER_SECOND).alias(
                "fault_seconds"
            ),
            (total(when(within_max_gap & ~was_down, gap)) / MICROS_PER_SECOND).alias(
                "up_seconds"
            ),
        )
        .withColumn("mtbf_seconds", try_divide("up_seconds", "fault_count"))
        .withColumn("mttr_seconds", try_divide("fault_seconds", "fault_count"))
    )


def summarize_pre_fault_windows(
    feed: DataFrame,
    lookback_s: int = 2 * SECONDS_PER_HOUR,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Aggregate a device's readings over the lookback window before each fault onset."""
    readings = filter_has_device_and_ts(feed)
    series = device_series(readings).with_neighbours(previous=["state"])
    onsets = series.rows.filter(_is_fault_onset(settings)).select(
        "reading_id", "device_id", "ts"
    )
    onsets = materialize(onsets, "onsets")

    period = floor_timestamp("ts", lookback_s)
    periods = explode(array(period, add_seconds(period, -lookback_s))).alias("period")
    lookback_keys = onsets.select("device_id", periods).distinct()
    readings_by_period = readings.withColumn("period", period)
    candidates = attach_salted(
        readings_by_period, lookback_keys, lookback_keys.columns, "left_semi"
    )
    value = finite_or_null("value")
    temperature = finite_or_null("temperature")
    aggregates = {
        "readings": (SUM, lit(1)),
        "values": (SUM, value.isNotNull().cast("int")),
        "value_sum": (SUM, value),
        "temperature_min": (MIN, temperature),
        "temperature_max": (MAX, temperature),
    }
    return with_trailing_aggregates(
        onsets,
        candidates,
        ["device_id"],
        lookback_s,
        aggregates,
        row_id="reading_id",
        include_end=False,
    ).select(
        *onsets.columns,
        coalesce("readings", lit(0)).alias("reading_count"),
        try_divide("value_sum", "values").alias("value_avg"),
        "temperature_min",
        "temperature_max",
    )


def compute_peak_concurrency(
    readings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the peak count of active devices per site and day, and when it was first reached.

    An active reading lasts until the device's next reading in the same hour. Intervals never
    cross an hour boundary, so the running count starts at zero for each site and hour.
    """
    intervals = hour_series(readings).with_neighbours(following=["ts"]).rows
    has_duration = col("ts") < col("next_ts")
    active_intervals = filter_not_null(intervals, "site_id").filter(
        settings.is_active() & has_duration
    )
    boundary_events = array(
        struct(col("ts").alias("at"), lit(1).alias("step")),
        struct(col("next_ts").alias("at"), lit(-1).alias("step")),
    )
    deltas = (
        active_intervals.select("hour_utc", "site_id", inline(boundary_events))
        .groupBy("hour_utc", "site_id", "at")
        .agg(F.sum("step").alias("step"))
        .filter(col("step") != 0)
    )
    site_hours = readings.select(truncate_to_hour("ts").alias("hour_utc"), "site_id")
    running_counts = Series.of(
        deltas, site_hours.columns, ["at"], sized_by=site_hours
    ).with_running(devices=RunningAggregate(SUM, col("step")))
    first_peak = min_by("at", struct(-col("devices"), "at"))
    return running_counts.rows.groupBy(
        "site_id", to_utc_date("hour_utc").alias("day_utc")
    ).agg(F.max("devices").alias("peak_devices"), first_peak.alias("peak_at"))


def find_cofault_groups(
    readings: DataFrame, period_s: int = 600, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group devices that reported faults at the same site in the same period at least twice.

    Groups are connected components, identified by their smallest ``device_id``. A device appears
    at most once per (site, period) bucket, regardless of how many readings it sends.
    """
    bucket_key = concat_ws(
        " ", unix_seconds(floor_timestamp("ts", period_s)), "site_id"
    )
    faults = filter_not_null(filter_has_device_and_ts(readings), "site_id").filter(
        settings.is_fault()
    )
    memberships = faults.select(
        col("device_id").alias("member"), bucket_key.alias("set")
    ).distinct()
    memberships = materialize(memberships, "fault-cells")
    components = connected_components(link_by_two_shared_sets(memberships))
    device_groups = (
        memberships.select(col("member").alias("node"))
        .distinct()
        .join(components, "node", "left")
        .select(
            col("node").alias("device_id"),
            coalesce("component", "node").alias("group_id"),
        )
    )
    non_root_counts = components.groupBy(col("component").alias("group_id")).count()
    return attach(device_groups, non_root_counts, ["group_id"], "left").select(
        "device_id", "group_id", (coalesce("count", lit(0)) + 1).alias("group_size")
    )


def _is_fault_onset(settings: Settings) -> Column:
    return settings.is_fault() & ~settings.is_fault("previous_state")
