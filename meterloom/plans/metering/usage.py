"""Usage reports built from the hourly table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    grouping,
    row_number,
    struct,
    when,
)

from meterloom.functions.instants import to_utc_date
from meterloom.functions.measures import total
from meterloom.plans.readings import filter_not_null

# Floating-point sums depend on summation order, so round them to keep rankings stable.
_RANKING_DECIMALS = 6


def rollup(hourly: DataFrame) -> DataFrame:
    """Roll up units by site, type and day. ``grain`` distinguishes subtotals from null keys."""
    keys = ("site_id", "device_type", "day_utc")
    device_days = (
        hourly.withColumn("day_utc", to_utc_date("hour_utc"))
        .groupBy(*keys, "device_id")
        .agg(count("*").alias("hours"), F.sum("delivered_units").alias("units"))
    )
    grain = (
        when(grouping("site_id") == 1, "fleet")
        .when(grouping("device_type") == 1, "site")
        .when(grouping("day_utc") == 1, "type")
        .otherwise("day")
    )
    return (
        device_days.rollup(*keys)
        .agg(
            grain.alias("grain"),
            count_distinct("device_id").alias("device_count"),
            F.sum("hours").alias("device_hours"),
            total("units").alias("units"),
        )
        .select("grain", *keys, "device_count", "device_hours", "units")
    )


def compute_peak_demand(hourly: DataFrame) -> DataFrame:
    """Find the hour of highest signed demand per site and day, breaking ties by earliest hour."""
    site_hours = (
        filter_not_null(hourly, "site_id", "delivered_units")
        .groupBy("site_id", "hour_utc")
        .agg(F.sum("delivered_units").alias("demand"))
    )
    sort_key = -F.round("demand", _RANKING_DECIMALS)
    peak = F.min(struct(sort_key.alias("standing"), "hour_utc", "demand"))
    return site_hours.groupBy("site_id", to_utc_date("hour_utc").alias("day_utc")).agg(
        count("*").alias("hour_count"),
        avg("demand").alias("mean_units"),
        peak["hour_utc"].alias("peak_hour"),
        peak["demand"].alias("peak_units"),
    )


def get_top_devices(hourly: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` devices by delivered units for each day.

    Spark applies the rank limit before the shuffle too, so no task receives all of a day's devices.
    """
    rank_window = Window.partitionBy("day_utc").orderBy(
        F.round("units", _RANKING_DECIMALS).desc(), "device_id"
    )
    return (
        filter_not_null(hourly, "delivered_units")
        .groupBy(to_utc_date("hour_utc").alias("day_utc"), "device_id")
        .agg(F.sum("delivered_units").alias("units"), count("*").alias("metered_hours"))
        .withColumn("usage_rank", row_number().over(rank_window))
        .filter(col("usage_rank") <= top_n)
        .select("day_utc", "usage_rank", "device_id", "units", "metered_hours")
    )
