"""Propagate device registry corrections to readings, anomalies, hourly aggregates and billing.

A device's registry entry determines its valid readings and expected reporting hours across its
entire history. Devices whose commissioning date changed are therefore re-curated from their batches
and re-evaluated for anomalies. Other registry fields affect only silence anomalies, which are
derived from the stored hourly aggregates. Only changed rows are written.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType

from meterloom import schemas
from meterloom.functions.instants import to_utc_date
from meterloom.functions.measures import total
from meterloom.incremental.anomalies import ANOMALIES
from meterloom.incremental.metering import (
    BILLING,
    HOURLY,
    recompute_billing,
    recompute_hourly,
)
from meterloom.operators.keys import semi_join, anti_join
from meterloom.plans.ingest.curation import (
    get_commissioning_times,
    curate,
    deduplicate_batches,
)
from meterloom.plans.quality.anomalies import (
    SILENCE,
    detect_anomalies,
    detect_silence_anomalies,
)
from meterloom.plans.readings import filter_not_null
from meterloom.schemas import LINEAGE_COLUMNS, READING_POS, build_schema
from meterloom.session import run_concurrently
from meterloom.settings import DEFAULT_SETTINGS, Settings
from meterloom.sinks.clustering import Scope
from meterloom.sinks.store import Load, Store, Table, Version

# Snapshot of the registry used to compute the other tables, committed together with them.
APPLIED_REGISTRY = Table("applied_registry", schemas.DEVICES, key=("device_id",))
CURATED = Table(
    "readings_curated",
    build_schema(schemas.CURATED, **{READING_POS: IntegerType()}),
    key=("device_id", "ts", *LINEAGE_COLUMNS, READING_POS),
    time="ts",
    lookup="device_id",
)


@dataclass
class CorrectableTables:
    """Curated, anomaly, hourly and billing tables for fixed batches and rates.

    The device registry may change between loads.
    """

    store: Store
    batches: DataFrame
    rate_card: DataFrame
    settings: Settings = DEFAULT_SETTINGS

    def restate(self, devices: DataFrame) -> None:
        """Atomically update the tables to match a full run with the given registry.

        The first call builds the tables. The operation is idempotent.
        """
        with self.store.load() as load:
            applied_registry = load.before.read(APPLIED_REGISTRY)
            corrections = load.restate(APPLIED_REGISTRY, applied_registry, devices)
            if load.number == 1:
                corrected_scope = reprocess_scope = _get_device_scope(
                    load, self.batches
                )
                readings = load.keep(curate(self.batches, devices))
                readings_to_diff = (load.before.read(CURATED), readings)
            else:
                changed_dates = load.keep(
                    _get_changed_commissioning_dates(applied_registry, devices)
                )
                corrected_scope, reprocess_scope = _get_device_scope(
                    load, corrections
                ), _get_device_scope(load, changed_dates)
                readings = load.keep(self._readings_of(reprocess_scope.keys, devices))
                stored_readings = load.before.read(CURATED, reprocess_scope)
                readings_to_diff = (
                    _filter_readings_before_dates(stored_readings, changed_dates),
                    _filter_readings_before_dates(readings, changed_dates),
                )

            def update_anomalies() -> None:
                is_silence = col("rule_id") == SILENCE
                old_anomalies = load.before.read(ANOMALIES, reprocess_scope).filter(
                    ~is_silence
                )
                old_anomalies = old_anomalies.union(
                    load.before.read(ANOMALIES, corrected_scope).filter(is_silence)
                )
                new_anomalies = detect_anomalies(readings, devices, self.settings)
                hours = anti_join(
                    load.before.read(HOURLY, corrected_scope),
                    reprocess_scope.keys,
                    ["device_id"],
                )
                new_anomalies = new_anomalies.unionByName(
                    detect_silence_anomalies(hours, devices, self.settings)
                )
                load.restate(ANOMALIES, old_anomalies, new_anomalies)

            def update_hourly_and_billing() -> None:
                hourly_changes = recompute_hourly(
                    load, reprocess_scope, readings, self.settings
                )
                previous_hourly = semi_join(
                    load.before.read(HOURLY, reprocess_scope),
                    hourly_changes,
                    HOURLY.key,
                )
                recompute_billing(
                    load, previous_hourly.unionByName(hourly_changes), self.rate_card
                )

            run_concurrently(
                self.store.spark,
                update_hourly_and_billing,
                lambda: load.restate(CURATED, *readings_to_diff),
                update_anomalies,
            )

    def effect_since(self, load_number: int) -> DataFrame:
        """Compare totals per site and UTC day between the given load and the current version.

        The totals cover readings, anomalies, delivered units and billed amount.
        """
        before = _get_metrics(self.store.version(load_number))
        after = _get_metrics(self.store.current())
        metric_dfs = {
            f"{name}_{suffix}": metrics[name]
            for name in before
            for suffix, metrics in (("before", before), ("after", after))
        }
        renamed_dfs = (
            df.withColumnRenamed("figure", name) for name, df in metric_dfs.items()
        )
        combined = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), renamed_dfs
        )
        return combined.groupBy("site_id", "day_utc").agg(
            *(total(name).alias(name) for name in metric_dfs)
        )

    def _readings_of(self, device_ids: DataFrame, devices: DataFrame) -> DataFrame:
        """Curate readings for the given device IDs.

        Deduplicate across all devices, since a batch ID's first copy may belong to another device.
        """
        first_copies = deduplicate_batches(
            self.batches.select("batch_id", *LINEAGE_COLUMNS)
        )
        device_batches = semi_join(self.batches, device_ids, ["device_id"])
        return curate(
            semi_join(device_batches, first_copies, ["batch_id", *LINEAGE_COLUMNS]),
            devices,
        )


def _get_device_scope(load: Load, df: DataFrame) -> Scope:
    return load.scope(df.select("device_id"), lookup="device_id")


def _get_changed_commissioning_dates(*registries: DataFrame) -> DataFrame:
    """Return the symmetric difference of the commissioning dates in two registries."""
    old, new = (
        filter_not_null(get_commissioning_times(devices), "commissioned_at")
        for devices in registries
    )
    return old.exceptAll(new).union(new.exceptAll(old))


def _filter_readings_before_dates(readings: DataFrame, dates: DataFrame) -> DataFrame:
    """Keep readings before any of their device's dates. The rest are valid in both registries."""
    is_before = (col("device_id") == col("dated")) & (
        col("ts") < col("commissioned_at")
    )
    return readings.join(
        dates.withColumnRenamed("device_id", "dated"), is_before, "left_semi"
    )


def _get_metrics(version: Version) -> dict[str, DataFrame]:
    def select_metric(table: Table, value: Column) -> DataFrame:
        day = to_utc_date(table.time).alias("day_utc")
        return version.read(table).select("site_id", day, value.alias("figure"))

    return {
        "readings": select_metric(CURATED, lit(1)),
        "anomalies": select_metric(ANOMALIES, lit(1)),
        "units": select_metric(HOURLY, col("delivered_units")),
        "amount": select_metric(BILLING, col("amount")),
    }
