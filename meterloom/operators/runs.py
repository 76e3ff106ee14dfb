"""Runs of consecutive rows with the same column value (gaps and islands)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from meterloom.operators.series import SUM, RunningAggregate, Series


def with_run_numbers(series: Series, value_col: str, output_col: str) -> DataFrame:
    """Number the runs of equal ``value_col`` from 1 within each key, using null-safe equality.

    Requires a non-null ``ts``. Also adds ``opens_run``, ``previous_<value_col>`` and
    ``next_ts``.
    """
    has_changed = ~col(value_col).eqNullSafe(col(f"previous_{value_col}"))
    is_run_start = col("previous_ts").isNull() | has_changed
    lagged = series.in_bounded_tasks().with_neighbours(
        previous=["ts", value_col], following=["ts"]
    )
    numbered = lagged.with_running(
        **{output_col: RunningAggregate(SUM, is_run_start.cast("long"))}
    )
    return numbered.rows.withColumn("opens_run", is_run_start)


def first_in_run(value_col: str) -> Column:
    """Aggregate a run to the value of ``value_col`` in its first row."""
    return F.max(when(col("opens_run"), col(value_col)))


def next_run_start(next_ts_col: str) -> Column:
    """Aggregate a run to the start time of the next run, or null for the key's last run."""
    return when(count(next_ts_col) == count("*"), F.max(next_ts_col))
