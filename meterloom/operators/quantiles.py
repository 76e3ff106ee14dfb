"""Exact quantiles by rank. Spark's ``percentile`` would hold a whole group in one task's memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from meterloom.operators.series import SUM, WindowFrame, RunningAggregate, Series


def ranked(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    row_id: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add the per-key rank and row count that ``median`` and ``percentile`` require.

    ``value_col`` must not contain nulls.
    """
    series = Series.of(df, by, [value_col, row_id], sized_by=sized_by)
    one = lit(1)
    return series.with_running(
        _rank=RunningAggregate(SUM, one),
        _size=RunningAggregate(SUM, one, WindowFrame.ALL),
    ).rows


def median(value_col: str) -> Column:
    """Aggregate ``ranked`` rows to the middle value, or the mean of the two middle values."""
    return avg(when((2 * col("_rank") - col("_size")).between(0, 2), col(value_col)))


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate ``ranked`` rows to the nearest-rank percentile, without interpolation."""
    return F.min(when(100 * col("_rank") >= percent * col("_size"), col(value_col)))
