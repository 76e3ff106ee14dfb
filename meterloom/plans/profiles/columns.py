"""Exact column statistics and stratified sampling for the feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    row_number,
    stddev_pop,
    xxhash64,
)

from meterloom.functions.measures import finite_or_null
from meterloom.operators.keys import attach
from meterloom.schemas import MEASURE_COLUMNS


def profile_measures(readings: DataFrame) -> DataFrame:
    """Compute missing and distinct counts, range, mean and stddev per device type and measure."""
    unpivoted = readings.unpivot(
        "device_type", list(MEASURE_COLUMNS), "measure", "number"
    )
    finite_value = finite_or_null("number") + 0.0
    return unpivoted.groupBy("device_type", "measure").agg(
        count("*").alias("row_count"),
        count_if(col("number").isNull()).alias("null_count"),
        (count("number") - count(finite_value)).alias("non_finite_count"),
        count_distinct(finite_value).alias("distinct_count"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        avg(finite_value).alias("mean_value"),
        stddev_pop(finite_value).alias("std_value"),
    )


def stratified_sample(
    feed: DataFrame,
    strata: Sequence[str] = ("device_type", "state"),
    size: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ``size`` rows per stratum, or all if it has fewer, and add ``stratum_rows``.

    Rows with the lowest ``reading_id`` hashes are selected, so the sample doesn't depend on row
    order. Spark also applies the rank limit before the shuffle, so few rows are shuffled.
    """
    stratum_counts = feed.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    id_hash = xxhash64("reading_id", lit(seed))
    rank = row_number().over(Window.partitionBy(*strata).orderBy(id_hash, "reading_id"))
    sampled = feed.withColumn("_rank", rank).filter(col("_rank") <= size).drop("_rank")
    return attach(sampled, stratum_counts, strata)
