"""Imputation, probe calibration and regression for the optional temperature column."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    unix_seconds,
    when,
)

from meterloom.functions.instants import truncate_to_hour, add_seconds
from meterloom.functions.measures import finite_or_null, is_finite
from meterloom.operators.asof import with_latest
from meterloom.operators.groups import solve_per_group
from meterloom.operators.keys import attach
from meterloom.plans.readings import filter_not_null, filter_has_device_and_ts
from meterloom.settings import DEFAULT_SETTINGS, Settings
from meterloom.sinks.scratch import materialize

_PROBE_KEY = ("site_id", "device_id")
_OFFSETS_SCHEMA = (
    "site_id string, device_id string, hour_count long, temperature_offset double"
)
_OFFSET_TOLERANCE = 1e-9


def fill_from_site(readings: DataFrame, max_age_s: int = 1800) -> DataFrame:
    """Impute missing temperatures from the site's latest one, if at most ``max_age_s`` old."""
    site_readings = filter_not_null(readings, "site_id", "ts")
    donors = site_readings.where(is_finite("temperature")).select(
        "site_id", "ts", "reading_id", "temperature"
    )
    missing = site_readings.where(finite_or_null("temperature").isNull()).select(
        "reading_id", "site_id", "ts"
    )
    donor = when(col("donor.ts") >= add_seconds("ts", -max_age_s), col("donor"))
    return with_latest(missing, donors, ["site_id"], "donor").select(
        *missing.columns,
        donor["reading_id"].alias("donor_reading_id"),
        donor["temperature"].alias("temperature"),
    )


def estimate_probe_offsets(readings: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each probe's bias relative to its site, even if probes cover different hours.

    Hourly means are modelled as a level per site-hour plus an offset per probe. Starting from
    offsets of zero, each iteration fits the levels and then the offsets.
    """
    observations = (
        filter_not_null(filter_has_device_and_ts(readings), "site_id")
        .where(is_finite("temperature"))
        .groupBy(*_PROBE_KEY, unix_seconds(truncate_to_hour("ts")).alias("hour"))
        .agg(avg("temperature").alias("observed"))
    )
    offsets = solve_per_group(
        materialize(observations, "observations"),
        ["site_id"],
        _OFFSETS_SCHEMA,
        lambda site_pdf: _fit_offsets_local(site_pdf, iterations),
        lambda sites_df: _fit_offsets_distributed(sites_df, iterations),
    )
    offset = col("temperature_offset")
    return offsets.withColumn(
        "temperature_offset",
        when(F.abs(offset) < _OFFSET_TOLERANCE, 0.0).otherwise(offset),
    )


def fit_temperature_response(
    readings: DataFrame, min_rows: int = 30, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a least-squares regression of valid values on temperature for each device."""
    has_variance = F.min("value") < F.max("value")
    return (
        filter_not_null(readings, "device_id")
        .where(settings.in_range() & is_finite("temperature"))
        .groupBy("device_id")
        .agg(
            count("*").alias("sample_count"),
            when(has_variance, regr_slope("value", "temperature"))
            .otherwise(0.0)
            .alias("slope"),
            regr_intercept("value", "temperature").alias("intercept"),
            when(has_variance, regr_r2("value", "temperature")).alias("r_squared"),
            (F.min("temperature") < F.max("temperature")).alias("determined"),
        )
        .where((col("sample_count") >= min_rows) & col("determined"))
        .drop("determined")
    )


def _fit_offsets_local(site_pdf: pd.DataFrame, iterations: int) -> pd.DataFrame:
    probe_idx, device_ids = pd.factorize(site_pdf["device_id"])
    hour_idx = pd.factorize(site_pdf["hour"])[0]
    observed = site_pdf["observed"].to_numpy()
    hour_count = np.bincount(probe_idx)
    probe_count = np.bincount(hour_idx)
    offsets = np.zeros(len(device_ids))
    for _ in range(iterations):
        levels = np.bincount(hour_idx, observed - offsets[probe_idx]) / probe_count
        offsets = np.bincount(probe_idx, observed - levels[hour_idx]) / hour_count
    return pd.DataFrame(
        {
            "site_id": site_pdf["site_id"].iloc[0],
            "device_id": device_ids,
            "hour_count": hour_count,
            "temperature_offset": offsets,
        }
    )


def _fit_offsets_distributed(observations: DataFrame, iterations: int) -> DataFrame:
    observed = col("observed")
    hour_count = count("*").alias("hour_count")
    offsets = observations.groupBy(*_PROBE_KEY).agg(
        hour_count, lit(0.0).alias("temperature_offset")
    )
    for _ in range(iterations):
        levels = (
            attach(observations, offsets, _PROBE_KEY)
            .groupBy("site_id", "hour")
            .agg(avg(observed - col("temperature_offset")).alias("level"))
        )
        updated_offsets = (
            attach(observations, levels, ["site_id", "hour"])
            .groupBy(*_PROBE_KEY)
            .agg(hour_count, avg(observed - col("level")).alias("temperature_offset"))
        )
        offsets = materialize(updated_offsets, "offsets")
    return offsets
