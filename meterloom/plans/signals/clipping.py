"""Each device's normal band of values, found by removing outliers again and again."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_pop, when

from meterloom.functions.measures import FLOAT_TOLERANCE, exceeds_deviation, is_finite
from meterloom.operators.groups import solve_per_group
from meterloom.operators.hot_keys import attach_salted
from meterloom.plans.readings import filter_not_null
from meterloom.sinks.scratch import materialize

_BANDS_SCHEMA = (
    "device_id string, value_count long, kept_count long, round_count int, "
    "clipped_mean double, clipped_std double"
)


def compute_clipped_bands(
    readings: DataFrame, sigmas: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Per device, the mean and population deviation of the values that survive sigma clipping.

    A pass removes for good the values more than ``sigmas`` deviations from the mean of those
    that remain. ``round_count`` counts the passes that removed something.
    """
    if sigmas <= 1:
        raise ValueError("sigmas must exceed 1, or a pass could remove every value")
    values = (
        filter_not_null(readings, "device_id")
        .where(is_finite("value"))
        .select("device_id", "value")
    )
    return solve_per_group(
        values,
        ["device_id"],
        _BANDS_SCHEMA,
        lambda device: _clip_local(device, sigmas, max_passes),
        lambda devices: _clip_distributed(devices, sigmas, max_passes),
    )


def _clip_local(device: pd.DataFrame, sigmas: float, max_passes: int) -> pd.DataFrame:
    kept = np.sort(device["value"].to_numpy())
    passes = 0
    while passes < max_passes and kept[0] < kept[-1]:
        mean, allowed = kept.mean(), sigmas * kept.std()
        inside = kept[
            np.abs(kept - mean) <= allowed + FLOAT_TOLERANCE * (abs(mean) + allowed)
        ]
        if len(inside) == len(kept):
            break
        kept, passes = inside, passes + 1
    spread = kept.std() if kept[0] < kept[-1] else 0.0
    return pd.DataFrame(
        [
            (
                device["device_id"].iloc[0],
                len(device),
                len(kept),
                passes,
                kept.mean(),
                spread,
            )
        ]
    )


def _clip_distributed(values: DataFrame, sigmas: float, max_passes: int) -> DataFrame:
    """What remains of a device is always a range of values, so its two ends stand for the set."""
    value = col("value")
    mean = col("clipped_mean")
    low, high = col("low"), col("high")
    allowed = sigmas * col("clipped_std")
    has_outlier = (low < high) & (
        exceeds_deviation(low, mean, allowed) | exceeds_deviation(high, mean, allowed)
    )

    def measured(groups: GroupedData, passes: int) -> DataFrame:
        spread = when(F.min(value) < F.max(value), stddev_pop(value)).otherwise(0.0)
        bands = groups.agg(
            count("*").alias("kept_count"),
            lit(passes).alias("round_count"),
            avg(value).alias("clipped_mean"),
            spread.alias("clipped_std"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        return materialize(bands, "bands")

    bands = measured(values.groupBy("device_id"), 0).withColumn(
        "value_count", col("kept_count")
    )
    settled = []
    for passes in range(1, max_passes + 1):
        unsettled = bands.where(has_outlier)
        if unsettled.isEmpty():
            break
        settled.append(bands.where(~has_outlier))
        inside = attach_salted(values, unsettled, ["device_id"]).where(
            value.between(low, high) & ~exceeds_deviation(value, mean, allowed)
        )
        bands = measured(inside.groupBy("device_id", "value_count"), passes)
    return reduce(DataFrame.unionByName, settled, bands).drop("low", "high")
