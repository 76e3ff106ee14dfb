"""Outlier detection using dispersion estimates that the outliers themselves don't distort."""

from datetime import datetime
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from meterloom.functions.instants import to_utc_date
from meterloom.functions.measures import is_finite
from meterloom.operators.hot_keys import attach_salted
from meterloom.operators.quantiles import median, ranked
from meterloom.plans.readings import filter_has_device_and_ts
from meterloom.schemas import MEASURE_COLUMNS
from meterloom.settings import DEFAULT_SETTINGS, Settings
from meterloom.sinks.scratch import materialize

# Scales a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
_MAD_TO_SIGMA = 1.4826
_MIN_DETERMINANT = 1e-6


def detect_mad_outliers(
    feed: DataFrame, threshold: float = 5.0, min_rows: int = 30
) -> DataFrame:
    """Detect outliers by robust z-score, using the exact median and MAD of each device-day."""
    keys = ["day_utc", "device_id"]
    values = (
        filter_has_device_and_ts(feed)
        .filter(is_finite("value"))
        .select(
            "reading_id", "device_id", "ts", "value", to_utc_date("ts").alias("day_utc")
        )
    )
    medians = (
        ranked(values, keys, "value", "reading_id")
        .groupBy(*keys)
        .agg(median("value").alias("median_value"), count("*").alias("rows"))
        .filter(col("rows") >= min_rows)
    )
    deviation = col("value") - col("median_value")
    abs_deviations = attach_salted(
        values, materialize(medians, "medians"), keys
    ).withColumn("distance", F.abs(deviation))
    mad_stats = (
        ranked(abs_deviations, keys, "distance", "reading_id", sized_by=values)
        .groupBy(*keys, "median_value")
        .agg(median("distance").alias("mad"))
        .filter(col("mad") > 0)
    )
    return (
        attach_salted(values, materialize(mad_stats, "spreads"), keys)
        .withColumn("robust_z", try_divide(deviation, _MAD_TO_SIGMA * col("mad")))
        .filter(F.abs("robust_z") > threshold)
        .drop("day_utc")
    )


def detect_mahalanobis_outliers(
    feed: DataFrame,
    cutoff: datetime,
    threshold: float = 25.0,
    min_rows: int = 100,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Detect multivariate outliers from ``cutoff`` onward, against each device's earlier readings.

    ``score`` is the squared Mahalanobis distance over value, rate and temperature. The 3x3
    correlation matrix is inverted in closed form, so fitting takes a single aggregation.
    """
    valid_readings = filter_has_device_and_ts(feed).filter(settings.in_range())
    complete_readings = valid_readings.filter(
        is_finite("rate") & is_finite("temperature")
    )
    pairs = list(combinations(MEASURE_COLUMNS, 2))
    stddevs = {
        name: when(F.min(name) < F.max(name), stddev_pop(name))
        for name in MEASURE_COLUMNS
    }
    r_ab, r_ac, r_bc = (col(f"{left}_{right}") for left, right in pairs)
    determinant = 1 + 2 * r_ab * r_ac * r_bc - r_ab * r_ab - r_ac * r_ac - r_bc * r_bc
    models = (
        complete_readings.filter(col("ts") < lit(cutoff))
        .groupBy("device_id")
        .agg(
            count("*").alias("rows"),
            *(avg(name).alias(f"{name}_mean") for name in MEASURE_COLUMNS),
            *(stddevs[name].alias(f"{name}_spread") for name in MEASURE_COLUMNS),
            *(
                try_divide(covar_pop(x, y), stddevs[x] * stddevs[y]).alias(f"{x}_{y}")
                for x, y in pairs
            ),
        )
        .filter((col("rows") >= min_rows) & (determinant >= _MIN_DETERMINANT))
    )

    z_a, z_b, z_c = (
        (col(name) - col(f"{name}_mean")) / col(f"{name}_spread")
        for name in MEASURE_COLUMNS
    )
    squared_terms = (
        (1 - r_bc * r_bc) * z_a * z_a
        + (1 - r_ac * r_ac) * z_b * z_b
        + (1 - r_ab * r_ab) * z_c * z_c
    )
    cross_terms = (
        (r_ac * r_bc - r_ab) * z_a * z_b
        + (r_ab * r_bc - r_ac) * z_a * z_c
        + (r_ab * r_ac - r_bc) * z_b * z_c
    )
    return (
        attach_salted(
            complete_readings.filter(col("ts") >= lit(cutoff)), models, ["device_id"]
        )
        .withColumn("score", (squared_terms + 2 * cross_terms) / determinant)
        .filter(col("score") > threshold)
        .select("reading_id", "device_id", "ts", "score")
    )
