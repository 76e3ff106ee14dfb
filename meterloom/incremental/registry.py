"""Merge a CDC feed of device upserts and deletes into a stored registry."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from meterloom import schemas
from meterloom.incremental.job import IncrementalJob
from meterloom.operators.keys import last_per_key, anti_join
from meterloom.plans.fleet.registry import UPSERT, filter_valid_changes
from meterloom.sinks.store import Load, Store, Table

# Latest change per device. Deletes are kept as tombstones so a stale upsert can't restore a device.
LATEST_CHANGES = Table(
    "deciding_changes", schemas.DEVICE_CHANGES, key=("device_id",), lookup="device_id"
)

_PRECEDENCE = ("changed_at", "change_id")


@dataclass
class IncrementalRegistryJob(IncrementalJob):
    """Maintain the current device registry, tolerating out-of-order and duplicate changes."""

    input_schema = schemas.DEVICE_CHANGES
    output = LATEST_CHANGES

    store: Store

    def seed(self, devices: DataFrame) -> None:
        """Insert initial records for devices missing from the store. Any change supersedes them."""
        seed_columns = {
            "change_kind": lit(UPSERT),
            "changed_at": lit(None).cast("timestamp"),
            "change_id": lit(None).cast("long"),
        }
        with self.store.load() as load:
            new_devices = anti_join(
                devices, load.before.read(LATEST_CHANGES), ["device_id"]
            )
            load.merge(LATEST_CHANGES, new_devices.withColumns(seed_columns))

    def apply(self, load: Load, rows: DataFrame) -> None:
        latest = last_per_key(filter_valid_changes(rows), ["device_id"], _PRECEDENCE)
        affected_scope = load.scope(latest.select("device_id"), lookup="device_id")
        stored = load.before.read(LATEST_CHANGES, affected_scope)
        stored_versions = stored.select(
            "device_id", struct(*_PRECEDENCE).alias("standing")
        )
        is_newer = coalesce(struct(*_PRECEDENCE) > col("standing"), lit(True))
        load.merge(
            LATEST_CHANGES,
            latest.join(stored_versions, "device_id", "left").filter(is_newer),
        )

    def read(self) -> DataFrame:
        """Return the non-deleted devices, each with the ``last_change_id`` applied to it."""
        active_devices = super().read().filter(col("change_kind") == UPSERT)
        return active_devices.select(
            *schemas.DEVICES.names, col("change_id").alias("last_change_id")
        )
