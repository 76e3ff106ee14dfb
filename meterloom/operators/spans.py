"""Sessionization and gap filling for keyed time series."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, least, lit, sequence

from meterloom.functions.instants import (
    MICROS_PER_SECOND,
    micros_between,
    floor_timestamp,
)

_RANGE_BLOCK = 1024


def events_to_spans(events_df: DataFrame) -> DataFrame:
    """Convert events to zero-length spans for ``merge_spans``."""
    return events_df.withColumns({"started_at": col("ts"), "ended_at": col("ts")}).drop(
        "ts"
    )


def merge_spans(
    spans_df: DataFrame,
    by: Sequence[str],
    gap_seconds: int,
    **agg_funcs: Callable[[str], Column]
) -> DataFrame:
    """Merge each key's spans (``started_at``, ``ended_at``) that are at most ``gap_seconds`` apart.

    ``agg_funcs`` maps additional columns to the associative aggregates used to merge them.

    Spans that start in the same ``gap_seconds`` bucket always merge, so they are pre-aggregated
    before the shuffle. The window then processes one row per bucket, even for hot keys.
    """
    agg_exprs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()),
    ]
    by_bucket = spans_df.groupBy(
        *by, floor_timestamp("started_at", gap_seconds).alias("_period")
    )
    window = Window.partitionBy(*by).orderBy("_period")
    previous_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        by_bucket.agg(*agg_exprs)
        .withColumn(
            "_breaks",
            micros_between(previous_max_end, "started_at")
            > gap_seconds * MICROS_PER_SECOND,
        )
        .withColumn("_session", count_if("_breaks").over(window))
        .groupBy(*by, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Repeat each row for every integer in [``first``, ``last``], dropping rows with empty ranges.

    Explodes in blocks to avoid a huge array when a bad timestamp creates a gap of centuries.
    """
    block_start = col("_block")
    return (
        df.withColumns({"_first": first, "_last": last})
        .filter(col("_first") <= col("_last"))
        .withColumn("_block", explode(sequence("_first", "_last", lit(_RANGE_BLOCK))))
        .withColumn(
            output_col,
            explode(
                sequence(block_start, least(block_start + _RANGE_BLOCK - 1, "_last"))
            ),
        )
        .drop("_first", "_last", "_block")
    )
