"""Incrementally update the hourly and billing tables by recomputing only the affected hours.

An hour's integral can't be updated additively, because a late reading falls between existing ones.
Readings are therefore stored by hour, and each affected device-hour is recomputed in full.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from meterloom import schemas
from meterloom.incremental.intake import READINGS, get_active_readings, ingest_batches
from meterloom.incremental.job import IncrementalJob
from meterloom.operators.keys import semi_join
from meterloom.plans.metering.billing import compute_billing
from meterloom.plans.metering.hourly import device_hours
from meterloom.plans.readings import filter_has_device_and_ts
from meterloom.schemas import BILLING_KEY, DEVICE_HOUR_KEY
from meterloom.settings import DEFAULT_SETTINGS, Settings
from meterloom.sinks.clustering import Scope
from meterloom.sinks.store import Load, Store, Table

HOURLY = Table(
    "hourly_aggregates",
    schemas.HOURLY,
    key=DEVICE_HOUR_KEY,
    time="hour_utc",
    lookup="device_id",
)
BILLING = Table("hourly_billing", schemas.BILLING, key=BILLING_KEY, time="hour_utc")


def get_affected_hours(load: Load, readings: DataFrame) -> Scope:
    """Return a scope covering the device-hours of readings that have an ``hour_utc``."""
    return load.scope(
        filter_has_device_and_ts(readings).select(*DEVICE_HOUR_KEY),
        "hour_utc",
        "device_id",
    )


def recompute_hourly(
    load: Load,
    scope: Scope,
    readings: DataFrame,
    settings: Settings,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Recompute the hourly aggregates in ``scope`` from all their readings and return the changes.

    Hours with no remaining readings are deleted. See ``Series.of`` for ``sized_by``.
    """
    hourly = device_hours(readings, settings, sized_by)
    return load.restate(HOURLY, load.before.read(HOURLY, scope), hourly)


def recompute_billing(
    load: Load, affected_hours: DataFrame, rate_card: DataFrame
) -> None:
    """Recompute the billing lines that include, or previously included, the affected device-hours."""
    billing_scope = load.scope(affected_hours.select(*BILLING_KEY), "hour_utc")
    hour_scope = replace(
        billing_scope, keys=billing_scope.keys.select("hour_utc").distinct()
    )
    hourly = semi_join(
        load.after.read(HOURLY, hour_scope), billing_scope.keys, BILLING_KEY
    )
    load.restate(
        BILLING,
        load.before.read(BILLING, billing_scope),
        compute_billing(hourly, rate_card),
    )


@dataclass
class IncrementalHourlyJob(IncrementalJob):
    """Maintain hourly aggregates for all ingested batches, regardless of arrival order."""

    input_schema = schemas.RAW_BATCHES
    output = HOURLY

    store: Store
    devices: DataFrame
    settings: Settings = DEFAULT_SETTINGS

    def apply(self, load: Load, rows: DataFrame) -> None:
        scope = get_affected_hours(
            load, ingest_batches(load, rows, self.devices).reading_changes()
        )
        _recompute_hourly_from_store(load, scope, self.settings)


@dataclass
class IncrementalBillingJob(IncrementalJob):
    """Maintain the billing table, deduplicating retries and recomputing hours with late data."""

    input_schema = schemas.RAW_BATCHES
    output = BILLING

    store: Store
    devices: DataFrame
    rate_card: DataFrame
    settings: Settings = DEFAULT_SETTINGS

    def apply(self, load: Load, rows: DataFrame) -> None:
        scope = get_affected_hours(
            load, ingest_batches(load, rows, self.devices).reading_changes()
        )
        hourly_changes = _recompute_hourly_from_store(load, scope, self.settings)

        # A new first reading can change an hour's site or type, so recompute its old and new lines.
        recompute_billing(
            load,
            load.before.read(HOURLY, scope).unionByName(hourly_changes),
            self.rate_card,
        )


def _recompute_hourly_from_store(
    load: Load, scope: Scope, settings: Settings
) -> DataFrame:
    """Run ``recompute_hourly`` on the store's active readings, selecting them only once."""
    readings = get_active_readings(load.after, scope)
    return recompute_hourly(
        load, scope, readings, settings, load.after.around(READINGS, scope)
    )
