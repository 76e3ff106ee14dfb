"""Rolling mean and standard deviation over a fixed number of preceding rows.

Spark recomputes a sliding frame for every row. This module limits that frame to a small block
and pools the statistics of several blocks for longer windows. This takes far fewer operations
and, unlike subtracting running sums, loses no precision after an outlier.
"""

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, var_pop

from meterloom.functions.evaluation import with_optimizer_barrier
from meterloom.operators.series import Series

# Pooling more blocks than this generates a method too large for the JVM to compile.
_MAX_BLOCKS = 6
_MOMENT_NAMES = ("count", "mean", "variance")


def with_preceding_moments(
    series: Series,
    value: Column,
    window_sizes: Collection[int],
    lag_cols: Collection[str] = (),
) -> DataFrame:
    """For each window size ``n``, add statistics over the ``n`` rows before the current row.

    ``count_<n>`` is the number of non-null values. ``mean_<n>`` and ``deviation_<n>`` (population
    standard deviation) are null unless all ``n`` values are present. Identical values have a
    deviation of exactly 0. The same pass adds ``previous_<name>`` for each of ``lag_cols``.
    """
    window = series.window()
    block_size = _choose_block_size(window_sizes)
    frame = window.rowsBetween(-block_size, -1)
    block_stats = {
        "_count_0": F.count("_value").over(frame),
        "_mean_0": avg("_value").over(frame),
        "_variance_0": var_pop("_value").over(frame),
    }
    lagged_stats = {
        f"_{moment}_{lag}": F.lag(f"_{moment}_0", lag * block_size).over(window)
        for lag in range(1, max(window_sizes) // block_size)
        for moment in _MOMENT_NAMES
    }
    lagged_values = {f"previous_{name}": F.lag(name).over(window) for name in lag_cols}

    def add_moments(df: DataFrame) -> DataFrame:
        df = df.withColumns(block_stats).withColumns(lagged_stats | lagged_values)
        for window_size in window_sizes:
            df = df.select(
                "*",
                with_optimizer_barrier(
                    **_pooled(window_size // block_size, window_size)
                ),
            )
        return df.drop("_value", *block_stats, *lagged_stats)

    return (
        series.with_column("_value", value)
        .with_context(add_moments, before=max(window_sizes))
        .rows
    )


def _pooled(num_blocks: int, window_size: int) -> dict[str, Column]:
    """Pool the moments of the latest blocks, using their offsets from the first block's mean."""
    counts, means, variances = (
        [f"coalesce(_{moment}_{lag}, 0)" for lag in range(num_blocks)]
        for moment in _MOMENT_NAMES
    )
    offsets = [f"({mean} - {means[0]})" for mean in means]
    count = " + ".join(counts)
    mean_offset = f"({' + '.join(offsets)}) / {num_blocks}"
    sum_of_squares = " + ".join(
        [*variances, *(f"pow({offset}, 2)" for offset in offsets)]
    )
    variance = f"({sum_of_squares}) / {num_blocks} - pow({mean_offset}, 2)"
    return {
        f"count_{window_size}": expr(count),
        f"mean_{window_size}": expr(
            f"if({count} = {window_size}, {means[0]} + {mean_offset}, NULL)"
        ),
        f"deviation_{window_size}": expr(
            f"if({count} = {window_size}, sqrt({variance}), NULL)"
        ),
    }


def _choose_block_size(window_sizes: Collection[int]) -> int:
    """Return the smallest common divisor giving at most ``_MAX_BLOCKS`` blocks, or else the GCD."""
    gcd = math.gcd(*window_sizes)
    candidates = range(math.ceil(max(window_sizes) / _MAX_BLOCKS), gcd)
    return next((size for size in candidates if gcd % size == 0), gcd)
