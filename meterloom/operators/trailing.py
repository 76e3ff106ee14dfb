"""Trailing time-window aggregates whose cost does not grow with the window length.

A range frame or range join reads each event once for every row whose window contains it, which
is quadratic for hot keys. This module divides time into buckets of the window length. Each
window is then the head of one bucket plus the tail of the previous one, and both are computed
as running aggregates.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from meterloom.functions.instants import floor_timestamp, add_seconds
from meterloom.operators.series import (
    MergeableAggregate,
    WindowFrame,
    RunningAggregate,
    Series,
)


def with_trailing_aggregates(
    df: DataFrame,
    events_df: DataFrame,
    by: Sequence[str],
    window_seconds: int,
    aggregates: Mapping[str, tuple[MergeableAggregate, Column]],
    *,
    row_id: str,
    include_end: bool,
) -> DataFrame:
    """For each row, aggregate events with the same key in the trailing window ending at ``ts``.

    Args:
        df, events_df: Both must have the key columns, a non-null ``ts`` and ``row_id``.
        aggregates: Maps each output column to an aggregate and its input expression over the
            events. The output is null if the window contains no values.
        row_id: Tiebreaker column for rows with the same ``ts``.
        include_end: If true, the window is ``(start, end]``; otherwise it is ``[start, end)``.
    """
    # Each event enters the window at its timestamp and exits one window length later. On a
    # timestamp tie, _role sorts it before or after the input row, whose _role is 0.
    event_priority = lit(-1 if include_end else 1)
    value_cols = [
        value.alias(f"_value_{name}") for name, (_, value) in aggregates.items()
    ]
    transitions_df = (
        events_df.select(*by, "ts", row_id, *value_cols, event_priority.alias("_role"))
        .withColumn("_leaves", explode(array(lit(False), lit(True))))
        .withColumn(
            "ts",
            when(col("_leaves"), add_seconds("ts", window_seconds)).otherwise(
                col("ts")
            ),
        )
    )
    time_bucket = floor_timestamp("ts", window_seconds)
    timeline_df = (
        df.withColumn("_role", lit(0))
        .unionByName(transitions_df, allowMissingColumns=True)
        .withColumn("_period", time_bucket)
    )

    partial_aggs, merged_cols = {}, []
    for name, (agg, _) in aggregates.items():
        value, head_col, tail_col = (
            col(f"_value_{name}"),
            f"_head_{name}",
            f"_tail_{name}",
        )
        partial_aggs[head_col] = RunningAggregate(
            agg, when(~col("_leaves"), value), WindowFrame.EARLIER
        )
        partial_aggs[tail_col] = RunningAggregate(
            agg, when(col("_leaves"), value), WindowFrame.LATER
        )
        merged_cols.append(agg.combine(col(head_col), col(tail_col)).alias(name))

    series = Series.of(
        timeline_df,
        ["_period", *by],
        ["ts", "_role", row_id],
        sized_by=transitions_df.withColumn("_period", time_bucket),
    )
    result_df = series.with_running(**partial_aggs).rows.filter(col("_role") == 0)
    return result_df.select(*df.columns, *merged_cols)
