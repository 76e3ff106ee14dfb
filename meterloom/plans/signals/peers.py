"""Correlation between each device and its peers at the same site."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    least,
    stddev_pop,
    try_divide,
    when,
)

from meterloom.functions.instants import truncate_to_hour
from meterloom.functions.measures import is_finite
from meterloom.operators.keys import attach
from meterloom.plans.readings import filter_not_null, filter_has_device_and_ts

_FLAT_TOLERANCE = 1e-9


def compute_peer_correlation(readings: DataFrame, min_hours: int = 12) -> DataFrame:
    """Correlate each device's hourly mean rate with the mean of the other devices at its site.

    The peer mean is derived by subtracting the device's rate from the site's hourly total, so the
    cost is linear in devices per site, whereas a pairwise comparison would be quadratic. The
    correlation is null if either series is constant.
    """
    hourly_rates = (
        filter_not_null(filter_has_device_and_ts(readings), "site_id")
        .filter(is_finite("rate"))
        .groupBy("site_id", "device_id", truncate_to_hour("ts").alias("hour_utc"))
        .agg(avg("rate").alias("own"))
    )
    site_totals = (
        hourly_rates.groupBy("site_id", "hour_utc")
        .agg(F.sum("own").alias("site_sum"), (count("*") - 1).alias("peers"))
        .filter(col("peers") > 0)
    )
    both_have_variance = (
        least(*(F.max(name) - F.min(name) for name in ("own", "others")))
        >= _FLAT_TOLERANCE
    )
    stddev_product = stddev_pop("own") * stddev_pop("others")
    correlation = when(
        both_have_variance, try_divide(covar_pop("own", "others"), stddev_product)
    )
    return (
        attach(hourly_rates, site_totals, ["site_id", "hour_utc"])
        .withColumn("others", (col("site_sum") - col("own")) / col("peers"))
        .groupBy("site_id", "device_id")
        .agg(
            count("*").alias("common_hours"),
            avg("peers").alias("mean_peers"),
            correlation.alias("correlation"),
        )
        .filter(col("common_hours") >= min_hours)
    )
