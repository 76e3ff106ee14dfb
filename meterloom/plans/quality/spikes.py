"""The spike rule: detects values far from the rolling mean of the device's previous readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, try_divide

from meterloom.functions.measures import (
    finite_or_null,
    exceeds_deviation,
    nan_to_null,
    total,
)
from meterloom.operators.rolling import with_preceding_moments
from meterloom.operators.series import Series
from meterloom.plans.readings import device_series
from meterloom.settings import DEFAULT_SETTINGS, Settings


def with_baseline(
    readings: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    lag_columns: Sequence[str] = (),
    bounded_tasks: bool = False,
) -> DataFrame:
    """Add ``history_values``, ``mu`` and ``sigma`` to the readings with a non-null device ID.

    The window is a fixed number of preceding readings, including old and anomalous ones. ``mu``
    and the population standard deviation ``sigma`` are null unless it is full of finite values.
    The same pass adds ``previous_<name>`` for each column in ``lag_columns``.
    ``bounded_tasks`` enables ``Series.in_bounded_tasks``, which counts the readings first.
    """
    series = device_series(readings, settings.spike_history)
    return _with_series_baseline(
        series.in_bounded_tasks() if bounded_tasks else series, settings, lag_columns
    )


def detect_spikes(
    readings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect spikes using event-time order and return them with a signed ``z_score``."""
    return detect_spikes_in_series(
        device_series(readings, settings.spike_history), settings
    )


def detect_spikes_in_series(
    series: Series, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect spikes using the sort order of ``series``."""
    return filter_spikes(_with_series_baseline(series, settings), settings)


def filter_spikes(
    baseline_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter to spikes and add ``z_score``. Rows with a zero-variance baseline are never spikes."""
    spikes_df = baseline_df.filter(is_spike(settings))
    return spikes_df.withColumn(
        "z_score", try_divide(col("value") - col("mu"), "sigma")
    )


def is_spike(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return whether a reading is a spike relative to its ``mu`` and ``sigma`` columns."""
    return _is_spike("mu", "sigma", settings.spike_sigmas)


def sweep_thresholds(
    readings: DataFrame,
    window_sizes: Sequence[int] = (15, 30, 60),
    thresholds: Sequence[int] = (3, 4, 5, 6),
) -> DataFrame:
    """Count the readings and devices the rule would flag for each window size and threshold.

    All combinations share one shuffle and one sort of the readings.
    """
    series = device_series(readings, max(window_sizes))
    baseline_df = with_preceding_moments(series, finite_or_null("value"), window_sizes)

    device_aggregates, result_structs = [], []
    for window_size in window_sizes:
        mean_column = f"mean_{window_size}"
        stddev_column = f"deviation_{window_size}"
        device_aggregates.append(
            count_if(_is_scorable(stddev_column)).alias(f"judged_{window_size}")
        )
        for index, threshold in enumerate(thresholds):
            count_column = f"hits_{window_size}_{index}"
            device_aggregates.append(
                count_if(_is_spike(mean_column, stddev_column, threshold)).alias(
                    count_column
                )
            )
            result_structs.append(
                struct(
                    lit(window_size).alias("history_rows"),
                    lit(threshold).alias("threshold"),
                    total(f"judged_{window_size}").alias("judged"),
                    total(count_column).alias("hits"),
                    count_if(col(count_column) > 0).alias("devices_hit"),
                )
            )
    totals = (
        baseline_df.groupBy("device_id")
        .agg(*device_aggregates)
        .agg(array(*result_structs).alias("outcomes"))
    )
    return totals.select(inline("outcomes"))


def _is_scorable(stddev_column: str) -> Column:
    return (col(stddev_column) > 0) & nan_to_null("value").isNotNull()


def _is_spike(mean_column: str, stddev_column: str, threshold: float) -> Column:
    return _is_scorable(stddev_column) & exceeds_deviation(
        col("value"), col(mean_column), threshold * col(stddev_column)
    )


def _with_series_baseline(
    series: Series, settings: Settings, lag_columns: Sequence[str] = ()
) -> DataFrame:
    window_size = settings.spike_history
    return with_preceding_moments(
        series, finite_or_null("value"), [window_size], lag_columns
    ).withColumnsRenamed(
        {
            f"count_{window_size}": "history_values",
            f"mean_{window_size}": "mu",
            f"deviation_{window_size}": "sigma",
        }
    )
