"""Infer a device's type from its signals using Gaussian naive Bayes.

The model stores sufficient statistics per type, so a device's own contribution can be subtracted
exactly. This gives a leave-one-out prediction for every registered device from a single fit.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asinh,
    avg,
    col,
    collect_list,
    count,
    explode,
    lit,
    log,
    nvl,
    pmod,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from meterloom.functions.measures import finite_or_null
from meterloom.operators.keys import attach
from meterloom.plans.readings import filter_not_null, filter_has_device_and_ts
from meterloom.settings import DEFAULT_SETTINGS, Settings
from meterloom.sinks.scratch import materialize

# Prior within-type standard deviation of each feature, which dominates for types with few devices.
_PRIOR_SPREADS = {
    "log_level": 0.1,
    "log_flow": 0.5,
    "reverse_share": 0.15,
    "active_share": 0.2,
}
_PRIOR_DEVICES = 4


def signatures(
    readings: DataFrame, min_rows: int = 30, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute features for each device with at least ``min_rows`` valid readings.

    IDs and self-reported metadata are not used as features.
    """
    rate = finite_or_null("rate")
    return (
        filter_has_device_and_ts(readings)
        .filter(settings.in_range())
        .groupBy("device_id")
        .agg(
            count("*").alias("rows"),
            asinh(avg("value")).alias("log_level"),
            log(avg(F.abs(rate)) + 0.001).alias("log_flow"),
            avg((rate < 0).cast("double")).alias("reverse_share"),
            avg(settings.is_active().cast("double")).alias("active_share"),
        )
        .filter(col("rows") >= min_rows)
        .select(
            "device_id",
            *(nvl(finite_or_null(n), lit(0.0)).alias(n) for n in _PRIOR_SPREADS)
        )
    )


def infer_types(
    readings: DataFrame,
    devices: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    block_types: int = 1024,
) -> DataFrame:
    """Return each device's registered type and its leave-one-out predicted type.

    The model stays in a DataFrame with about ``block_types`` types per row, so it scales to any
    number of types.
    """
    labels = devices.select("device_id", col("device_type").alias("registered_type"))
    features = signatures(readings, settings=settings).join(labels, "device_id", "left")
    features = materialize(features, "signatures")
    type_stats = (
        filter_not_null(features, "registered_type")
        .groupBy(col("registered_type").alias("name"))
        .agg(count("*").alias("size"), *map(_feature_moments, _PRIOR_SPREADS))
    )
    num_blocks = max(1, math.ceil(type_stats.count() / block_types))
    model = type_stats.groupBy(
        pmod(F.hash("name"), lit(num_blocks)).alias("block")
    ).agg(collect_list(struct("*")).alias("types"))
    device_blocks = features.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    best_match = F.min(array_min(transform("types", _score_device_type)))
    return (
        attach(device_blocks, materialize(model, "types"), ["block"], "left")
        .groupBy("device_id", "registered_type")
        .agg(best_match["name"].alias("predicted_type"))
    )


def _feature_moments(feature: str) -> Column:
    sums = F.sum(feature).alias("sum"), F.sum(col(feature) ** 2).alias("squares")
    return struct(*sums).alias(feature)


def _score_device_type(kind: Column) -> Column:
    """Return a (negative log-posterior, name) struct, or null if the type has no other device."""
    is_own_type = col("registered_type").eqNullSafe(kind["name"]).cast("int")
    other_count = kind["size"] - is_own_type
    neg_log_posterior = -log(other_count)
    for name, prior_std in _PRIOR_SPREADS.items():
        feature = col(name)
        mean = try_divide(kind[name]["sum"] - is_own_type * feature, other_count)
        sum_sq_dev = (
            kind[name]["squares"] - is_own_type * feature**2 - other_count * mean**2
        )
        variance = (sum_sq_dev + _PRIOR_DEVICES * prior_std**2) / (
            other_count + _PRIOR_DEVICES
        )
        neg_log_posterior += ((feature - mean) ** 2 / variance + log(variance)) / 2
    return when(
        other_count > 0,
        struct(neg_log_posterior.alias("misfit"), kind["name"].alias("name")),
    )
