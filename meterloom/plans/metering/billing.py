"""Compute billing from device-hours and report unbilled usage and anomaly exposure."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    lead,
    lit,
    trunc,
    when,
)

from meterloom import schemas
from meterloom.functions.instants import to_utc_date, truncate_to_hour
from meterloom.functions.measures import nan_to_null, total
from meterloom.operators.keys import attach
from meterloom.plans.readings import filter_not_null
from meterloom.schemas import BILLING_KEY, DEVICE_HOUR_KEY


def compute_billing(hourly: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Compute the amount per site, hour and device type, unrounded and possibly negative.

    Device-hours without a site or a valid price are excluded; see ``find_unbilled_hours``.
    """
    priced = attach(
        _aggregate_site_hours(hourly), _filter_valid_prices(rate_card), ["device_type"]
    )
    return priced.withColumn("amount", _amount()).select(*schemas.BILLING.names)


def compute_billing_as_of(
    hourly: DataFrame, rate_card: DataFrame, rate_changes: DataFrame
) -> DataFrame:
    """Like ``compute_billing``, but use the price revision effective at the start of each hour.

    Falls back to the list price if no revision applies.
    """
    list_prices = _filter_valid_prices(rate_card)
    revisions = filter_not_null(_filter_valid_prices(rate_changes), "valid_from")
    # Window partitions stay small: each type has only a few prices, regardless of fleet size.
    revision_window = Window.partitionBy("device_type").orderBy(
        asc_nulls_first("valid_from"), "revision_id"
    )
    price_periods = revisions.unionByName(
        list_prices, allowMissingColumns=True
    ).withColumn("valid_to", lead("valid_from").over(revision_window))
    hour = col("hour_utc")
    has_started = coalesce(col("valid_from") <= hour, lit(True))
    has_ended = coalesce(col("valid_to") <= hour, lit(False))
    return (
        attach(_aggregate_site_hours(hourly), price_periods, ["device_type"])
        .filter(has_started & ~has_ended)
        .select(
            *BILLING_KEY,
            "total_delivered_units",
            "revision_id",
            "unit_price",
            _amount().alias("amount"),
            "currency",
        )
    )


def build_monthly_invoices(billing: DataFrame) -> DataFrame:
    """Build invoice lines per site, month and device type, with the invoice total per currency."""
    invoice_window = Window.partitionBy("site_id", "month_start", "currency")
    month_start = trunc(to_utc_date("hour_utc"), "month").alias("month_start")
    return (
        billing.groupBy("site_id", month_start, "device_type", "currency")
        .agg(
            count("*").alias("billed_hours"),
            F.sum("total_delivered_units").alias("units"),
            F.sum("amount").alias("amount"),
        )
        .withColumn("invoice_total", F.sum("amount").over(invoice_window))
    )


def compare_billing(before: DataFrame, after: DataFrame) -> DataFrame:
    """Full outer join two billing tables; a side's values are null where it has no matching row."""

    def select_with_suffix(billing: DataFrame, suffix: str) -> DataFrame:
        return billing.select(
            *BILLING_KEY,
            col("total_delivered_units").alias(f"units_{suffix}"),
            col("amount").alias(f"amount_{suffix}"),
            col("currency").alias(f"currency_{suffix}"),
        )

    return (
        select_with_suffix(before, "before")
        .join(select_with_suffix(after, "after"), list(BILLING_KEY), "full")
        .withColumn("currency", coalesce("currency_after", "currency_before"))
        .drop("currency_before", "currency_after")
    )


def find_unbilled_hours(hourly: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Return the device-hours that cannot be billed, each with the first matching reason."""
    price_status = filter_not_null(rate_card, "device_type").select(
        "device_type", _has_price().alias("priced")
    )
    reason = (
        when(col("site_id").isNull(), "no_site")
        .when(col("priced").isNull(), "unknown_type")
        .when(~col("priced"), "no_price")
        .when(col("delivered_units").isNull(), "no_rate")
    )
    with_reason = attach(hourly, price_status, ["device_type"], "left").withColumn(
        "reason", reason
    )
    return filter_not_null(with_reason, "reason").select(
        *DEVICE_HOUR_KEY,
        "site_id",
        "device_type",
        "reason",
        "samples_count",
        "delivered_units",
    )


def compute_anomaly_exposure(
    hourly: DataFrame, anomalies: DataFrame, rate_card: DataFrame
) -> DataFrame:
    """Compute the amount billed for device-hours with an anomaly, per site, day and currency."""
    flagged_hours = anomalies.select(
        "device_id",
        truncate_to_hour("ts").alias("hour_utc"),
        lit(True).alias("flagged"),
    ).distinct()
    billed = attach(
        filter_not_null(hourly, "site_id"),
        _filter_valid_prices(rate_card),
        ["device_type"],
    )
    amount = col("delivered_units") * col("unit_price")
    return (
        billed.join(flagged_hours, list(DEVICE_HOUR_KEY), "left")
        .groupBy("site_id", to_utc_date("hour_utc").alias("day_utc"), "currency")
        .agg(
            count("*").alias("device_hours"),
            count("flagged").alias("flagged_hours"),
            total(amount).alias("amount"),
            total(when(col("flagged"), amount)).alias("flagged_amount"),
        )
    )


def _aggregate_site_hours(hourly: DataFrame) -> DataFrame:
    grouped = filter_not_null(hourly, "site_id", "device_type").groupBy(*BILLING_KEY)
    return grouped.agg(total("delivered_units").alias("total_delivered_units"))


def _has_price() -> Column:
    return nan_to_null("unit_price").isNotNull() & col("currency").isNotNull()


def _filter_valid_prices(prices: DataFrame) -> DataFrame:
    return filter_not_null(prices, "device_type").filter(_has_price())


def _amount() -> Column:
    return col("total_delivered_units") * col("unit_price")
