"""Statistics, delivered units and active time per device and UTC hour."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    col,
    explode,
    explode_outer,
    lit,
    try_divide,
    when,
)

from meterloom import schemas
from meterloom.functions.instants import (
    MICROS_PER_SECOND,
    truncate_to_hour,
    micros_between,
    whole_seconds_between,
)
from meterloom.functions.measures import nan_to_null, total
from meterloom.operators.hot_keys import find_hot_keys
from meterloom.plans.ingest.curation import curate, materialize_curated
from meterloom.plans.readings import hour_series
from meterloom.settings import DEFAULT_SETTINGS, Settings
from meterloom.sources.tables import empty_dataframe

# Columns that metering needs from the previous reading.
LAG_COLUMNS = ("ts", "rate", "state")

_HOUR_KEY = ("hour_utc", "device_id")
_LABEL_COLUMNS = ("site_id", "device_type")
_SIDE_OUTPUT_COL = "_aside"
# Maps each partial aggregate column to the function used both to compute and to merge it.
_PARTIAL_AGGREGATES = {
    "samples_count": total,
    "value_count": F.sum,
    "value_sum": F.sum,
    "value_min": F.min,
    "value_max": F.max,
    "rate_count": F.sum,
    "integral": F.sum,
    "active_micros": total,
    "opens_hour": F.max,
}


def device_hours(
    readings: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Aggregate readings to one row per device and event-time hour that has readings.

    ``delivered_units`` integrates the rate by the trapezoid rule between consecutive readings in
    the hour. It is 0 for a single reading, and otherwise null if any rate is missing, since a
    partial integral would be billed as if it were complete. Intervals that cross an hour boundary
    are excluded. ``active_seconds`` sums the intervals that start in the active state. Site and
    type come from the hour's first reading. See ``Series.of`` for ``sized_by``.
    """
    cleaned = readings.withColumns(
        {name: nan_to_null(name) for name in ("value", "rate")}
    )
    lagged = hour_series(cleaned, sized_by).with_neighbours(previous=LAG_COLUMNS).rows
    return _finalize_hourly_aggregates(_with_partial_aggregates(lagged, settings))


def aggregate_hourly_from_batches(
    batches: DataFrame, devices: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute ``device_hours`` from raw batches, which should be cheap to scan twice.

    The array lengths give an upper bound on each device's reading count. Readings are materialized
    only if a device may be a hot key, since splitting a hot key takes several passes.
    """
    exploded = batches.select("device_id", explode("readings.state"))
    if find_hot_keys(exploded, ["device_id"]) is not None:
        return device_hours(materialize_curated(batches, devices), settings)
    no_hot_keys = empty_dataframe(batches.sparkSession, schemas.HOURLY)
    return device_hours(
        curate(batches.drop("ingested_at"), devices), settings, no_hot_keys
    )


def aggregate_hourly_from_pairs(
    lagged: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    aside: Column | None = None,
) -> DataFrame:
    """Compute ``device_hours`` from curated readings with ``LAG_COLUMNS`` lagged per device.

    ``aside`` is an optional side output: a struct that is null for most readings. The same pass
    emits an extra row for each of its distinct values per device-hour. Use ``split_side_output``
    to separate those rows from the hourly aggregates.
    """
    hour = truncate_to_hour("ts")
    previous_ts_in_hour = when(col("previous_ts") >= hour, col("previous_ts"))
    with_hour = lagged.withColumns(
        {"hour_utc": hour, "previous_ts": previous_ts_in_hour}
    )
    group_cols = _HOUR_KEY
    row_filter = col("hour_utc").isNotNull() & col("device_id").isNotNull()
    if aside is not None:
        # Emit a reading with side output twice: for its hour, if any, and for its side output group.
        groups = when(aside.isNotNull(), array(lit(None), aside))
        with_hour = with_hour.withColumn(_SIDE_OUTPUT_COL, explode_outer(groups))
        group_cols = (*group_cols, _SIDE_OUTPUT_COL)
        row_filter = row_filter | col(_SIDE_OUTPUT_COL).isNotNull()
    # Group by the string columns: aggregating them would make Spark sort all readings again.
    partials = (
        _with_partial_aggregates(with_hour.filter(row_filter), settings)
        .groupBy(*group_cols, *_LABEL_COLUMNS)
        .agg(*_merge_partial_aggregates())
    )
    return _finalize_hourly_aggregates(partials, group_cols)


def split_side_output(aggregated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``aggregate_hourly_from_pairs`` results into hourly rows and flattened side output."""
    is_hourly = col(_SIDE_OUTPUT_COL).isNull()
    return aggregated.filter(is_hourly).drop(_SIDE_OUTPUT_COL), aggregated.filter(
        ~is_hourly
    ).select(f"{_SIDE_OUTPUT_COL}.*")


def trapezoid_area(
    start_rate: Column | str, end_rate: Column | str, seconds: Column
) -> Column:
    """Compute the units delivered over ``seconds``, assuming the rate changes linearly."""
    start, end = (
        col(rate) if isinstance(rate, str) else rate for rate in (start_rate, end_rate)
    )
    return (start + end) / 2 * seconds


def _with_partial_aggregates(lagged: DataFrame, settings: Settings) -> DataFrame:
    """Add each reading's contribution to the hourly aggregates."""
    if settings.whole_seconds:
        micros = whole_seconds_between("previous_ts", "ts") * MICROS_PER_SECOND
    else:
        micros = micros_between("previous_ts", "ts")
    return lagged.withColumns(
        {
            "samples_count": lit(1),
            "value_count": col("value").isNotNull().cast("int"),
            **dict.fromkeys(("value_sum", "value_min", "value_max"), col("value")),
            "rate_count": col("rate").isNotNull().cast("int"),
            "integral": trapezoid_area(
                "previous_rate", "rate", micros / MICROS_PER_SECOND
            ),
            "active_micros": when(settings.is_active("previous_state"), micros),
            "opens_hour": col("previous_ts").isNull(),
        }
    )


def _merge_partial_aggregates() -> list[Column]:
    return [
        agg_func(name).alias(name) for name, agg_func in _PARTIAL_AGGREGATES.items()
    ]


def _finalize_hourly_aggregates(
    partials: DataFrame, group_cols: Sequence[str] = _HOUR_KEY
) -> DataFrame:
    labels = (
        F.max(when(col("opens_hour"), col(name))).alias(name) for name in _LABEL_COLUMNS
    )
    samples_count = col("samples_count")
    units = when(samples_count == 1, 0.0).when(
        col("rate_count") == samples_count, nan_to_null("integral")
    )
    return (
        partials.groupBy(*group_cols)
        .agg(*labels, *_merge_partial_aggregates())
        .withColumns(
            {
                "value_avg": try_divide("value_sum", "value_count"),
                "delivered_units": units,
                "active_seconds": bround(col("active_micros") / MICROS_PER_SECOND).cast(
                    "long"
                ),
            }
        )
        .select(*dict.fromkeys([*schemas.HOURLY.names, *group_cols]))
    )
