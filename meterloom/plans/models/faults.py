"""Predict whether a healthy device will report a fault in the next hour.

Faults tend to follow a rise in temperature. The features measure that rise against the last few
hours and the previous 24 hours. Time-of-day features let the model adjust for daily seasonality.
"""

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    cos,
    count,
    count_if,
    greatest,
    least,
    lit,
    pmod,
    sin,
    try_divide,
    unix_seconds,
    when,
)

from meterloom.functions.instants import (
    SECONDS_PER_HOUR,
    to_epoch_hours,
    truncate_to_hour,
    hour_of_day,
    add_seconds,
)
from meterloom.functions.measures import finite_or_null, is_finite
from meterloom.plans.readings import filter_has_device_and_ts
from meterloom.schemas import DEVICE_HOUR_KEY
from meterloom.settings import DEFAULT_SETTINGS, Settings
from meterloom.sinks.scratch import materialize

_MAX_RISE = 15.0


def examples(readings: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Build the label and ``features`` for fault-free device-hours whose next hour has readings.

    Features use no data from after the end of the hour. Missing temperatures give a rise of zero.
    """
    temperature = finite_or_null("temperature")
    # Weight later readings more heavily to estimate the end-of-hour temperature.
    recency = F.pow(pmod(unix_seconds("ts"), lit(SECONDS_PER_HOUR)) + 1, 3)
    weight = when(temperature.isNotNull(), recency)
    hourly = (
        filter_has_device_and_ts(readings)
        .groupBy("device_id", truncate_to_hour("ts").alias("hour_utc"))
        .agg(
            bool_or(settings.is_fault()).alias("faulty"),
            avg(temperature).alias("mean"),
            try_divide(F.sum(temperature * weight), F.sum(weight)).alias("closing"),
        )
    )
    device_window = Window.partitionBy("device_id").orderBy(to_epoch_hours("hour_utc"))

    def build_rise_features(baseline: Column) -> list[Column]:
        rise = col("closing") - baseline
        imputed = when(is_finite(rise), rise).otherwise(0.0)
        clipped = greatest(lit(-_MAX_RISE), least(imputed, lit(_MAX_RISE)))
        return [clipped, greatest(clipped, lit(0.0))]

    angle = hour_of_day("hour_utc") * (2 * math.pi / 24)
    recent_fault_rate = avg(col("faulty").cast("double")).over(
        device_window.rangeBetween(-24, 0)
    )
    features = array(
        *build_rise_features(col("mean")),
        *build_rise_features(avg("mean").over(device_window.rangeBetween(-4, -2))),
        *build_rise_features(avg("mean").over(device_window.rangeBetween(-24, -1))),
        sin(angle),
        cos(angle),
        recent_fault_rate,
        col("mean").isNull().cast("double"),
    )
    fault_next_hour = bool_or("faulty").over(device_window.rangeBetween(1, 1))
    return (
        hourly.withColumns({"fault_next_hour": fault_next_hour, "features": features})
        .filter(~col("faulty") & col("fault_next_hour").isNotNull())
        .select(*DEVICE_HOUR_KEY, "fault_next_hour", "features")
    )


def backtest_fault_model(
    readings: DataFrame, cutoff: datetime, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a logistic regression on data known at ``cutoff`` and predict ``risk`` for later rows.

    If the training set does not contain both classes, fall back to its smoothed fault rate.
    """
    dataset = materialize(examples(readings, settings), "fault-examples").withColumns(
        {
            "features": array_to_vector(col("features")),
            "label": col("fault_next_hour").cast("double"),
        }
    )
    # Avoid leakage: an example's label is only known once the following hour has ended.
    train_df = dataset.filter(
        add_seconds("hour_utc", 2 * SECONDS_PER_HOUR) <= lit(cutoff)
    )
    test_df = dataset.filter(col("hour_utc") >= lit(cutoff))
    train_count, fault_count = train_df.agg(
        count("*"), count_if("fault_next_hour")
    ).first()
    if 0 < fault_count < train_count:
        model = LogisticRegression(maxIter=25, regParam=0.001, tol=1e-4).fit(train_df)
        test_df = model.transform(test_df)
        risk = vector_to_array(col("probability"))[1]
    else:
        risk = lit((fault_count + 1) / (train_count + 2))
    return test_df.select(*DEVICE_HOUR_KEY, "fault_next_hour", risk.alias("risk"))
