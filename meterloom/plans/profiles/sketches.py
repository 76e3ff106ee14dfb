"""Approximate statistics from mergeable, bounded-size sketches, each in one pass over the feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from meterloom.functions.instants import to_utc_date
from meterloom.functions.measures import is_finite
from meterloom.plans.readings import filter_not_null

QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}

_DISTINCT_ID_COLUMNS = {"devices": "device_id", "batches": "batch_id"}
# 2 ** 14 registers give a relative standard error of 0.8%.
_HLL_BITS = 14
_DAYS_PER_WEEK = 7


def estimate_daily_quantiles(
    readings: DataFrame, rank_error: float = 0.0004
) -> DataFrame:
    """Estimate quantiles per device type and day, with relative rank error up to ``rank_error``."""
    estimates = percentile_approx(
        "value", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        filter_not_null(readings, "device_type", "ts")
        .filter(is_finite("value"))
        .groupBy("device_type", to_utc_date("ts").alias("day_utc"))
        .agg(
            count("*").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def build_daily_id_sketches(readings: DataFrame) -> DataFrame:
    """Return each day's reading count and HyperLogLog sketches of its device and batch IDs."""

    def build_sketch(name: str) -> Column:
        # Hash the IDs first, because the sketch ignores empty strings.
        return hll_sketch_agg(when(col(name).isNotNull(), xxhash64(name)), _HLL_BITS)

    return (
        filter_not_null(readings, "ts")
        .groupBy(to_utc_date("ts").alias("day_utc"))
        .agg(
            count("*").alias("reading_count"),
            *(
                build_sketch(column).alias(name)
                for name, column in _DISTINCT_ID_COLUMNS.items()
            ),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices and batches per day and trailing week from the daily sketches."""
    is_current_day = col("age") == 0
    day_offsets = explode(sequence(lit(0), lit(_DAYS_PER_WEEK - 1)))
    counts = (
        sketches.withColumn("age", day_offsets)
        .groupBy(date_add("day_utc", "age").alias("day_utc"))
        .agg(
            F.max(when(is_current_day, col("reading_count"))).alias("reading_count"),
            *(
                F.max(when(is_current_day, _estimate_cardinality(col(name)))).alias(
                    f"{name}_day"
                )
                for name in _DISTINCT_ID_COLUMNS
            ),
            *(
                _estimate_cardinality(hll_union_agg(name)).alias(f"{name}_week")
                for name in _DISTINCT_ID_COLUMNS
            ),
        )
    )
    return filter_not_null(counts, "reading_count")


def find_heavy_hitter_devices(feed: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return devices whose estimated share of a day's ingested rows is at least ``min_share``.

    The frequent-items sketch tracks enough devices to keep the error below a tenth of that share.
    """
    top_k = int(1 / min_share) + 1
    top_devices = call_function(
        "approx_top_k", col("device_id"), lit(top_k), lit(40 * top_k)
    )
    return (
        filter_not_null(feed, "device_id", "ingested_at")
        .groupBy(to_utc_date("ingested_at").alias("arrival_day"))
        .agg(count("*").alias("day_rows"), top_devices.alias("frequent"))
        .select("*", inline("frequent").alias("device_id", "estimated_rows"))
        .filter(col("estimated_rows") >= min_share * col("day_rows"))
        .select("arrival_day", "device_id", "day_rows", "estimated_rows")
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate cardinality from the registers only. The self-union drops order-dependent state."""
    return hll_sketch_estimate(hll_union(sketch, sketch))
