"""Incremental batch curation that produces the same result as a full run.

Deduplication keeps each batch's first copy by file and line, regardless of arrival order. Retries
of a stored batch are discarded. A late-arriving copy that sorts earlier supersedes the stored one,
whose readings are retracted.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, isnotnull, isnull, lit, struct
from pyspark.sql.types import IntegerType

from meterloom import schemas
from meterloom.functions.instants import truncate_to_hour
from meterloom.incremental.job import IncrementalJob
from meterloom.operators.keys import semi_join, attach, first_per_key, anti_join
from meterloom.plans.ingest.curation import (
    deduplicate_batches,
    kept_readings,
    flatten_batches,
)
from meterloom.schemas import (
    TIMESTAMP,
    LINEAGE_COLUMNS,
    READING_POS,
    STRING,
    LONG,
    build_schema,
)
from meterloom.session import run_concurrently
from meterloom.sinks.clustering import Scope
from meterloom.sinks.scratch import cached
from meterloom.sinks.store import Load, Store, Table, Version

_BATCH_COPY_SCHEMA = build_schema(schemas.LINEAGE, reading_count=LONG, admitted_in=LONG)

# ``holder`` is the previous copy that the accepted batch superseded, if any.
ADMITTED_BATCHES = Table(
    "admitted_batches",
    build_schema(_BATCH_COPY_SCHEMA, batch_id=STRING, holder=_BATCH_COPY_SCHEMA),
    lookup="batch_id",
)
READINGS = Table(
    "readings",
    build_schema(schemas.CURATED, **{READING_POS: IntegerType()}, hour_utc=TIMESTAMP),
    time="ts",
    lookup="device_id",
)
# Tombstones for superseded copies, stored per device-hour so one scope filters this and READINGS.
WITHDRAWN_HOURS = Table(
    "withdrawn_hours",
    build_schema(schemas.LINEAGE, device_id=STRING, hour_utc=TIMESTAMP),
    time="hour_utc",
    lookup="device_id",
)


@dataclass(frozen=True)
class IngestChanges:
    """A load's change set: accepted and superseded batch copies, and their curated readings."""

    admitted: DataFrame
    displaced: DataFrame
    added: DataFrame
    withdrawn: DataFrame

    def batch_changes(self) -> DataFrame:
        """Return batch copies with a ``sign`` of 1 if accepted and -1 if superseded."""
        return _build_signed_deltas(
            self.admitted.select(*_BATCH_COPY_SCHEMA.names), self.displaced
        )

    def reading_changes(self) -> DataFrame:
        """Return readings with a ``sign`` of 1 if added and -1 if retracted."""
        return _build_signed_deltas(self.added, self.withdrawn)


def ingest_batches(load: Load, batches: DataFrame, devices: DataFrame) -> IngestChanges:
    """Deduplicate batches against the stored index and append the accepted batches' readings."""
    stored_index = load.before.read(
        ADMITTED_BATCHES, load.scope(batches.select("batch_id"), lookup="batch_id")
    )
    current_copies = first_per_key(stored_index, ["batch_id"], LINEAGE_COLUMNS).select(
        "batch_id", struct(*_BATCH_COPY_SCHEMA.names).alias("holder")
    )
    current_lineage = struct(*(f"holder.{name}" for name in LINEAGE_COLUMNS))
    candidates = attach(
        deduplicate_batches(batches), current_copies, ["batch_id"], "left"
    )

    with cached(
        candidates.filter(
            isnull("holder") | (struct(*LINEAGE_COLUMNS) < current_lineage)
        )
    ) as new_batches:
        index_entries = new_batches.withColumns(
            {
                "reading_count": coalesce(array_size("readings"), lit(0)).cast("long"),
                "admitted_in": lit(load.number).cast("long"),
            }
        )
        readings = kept_readings(flatten_batches(new_batches, devices)).withColumn(
            "hour_utc", truncate_to_hour("ts")
        )
        added, (accepted, superseded, retracted) = run_concurrently(
            load.store.spark,
            lambda: load.append(READINGS, readings),
            lambda: _update_batch_index(load, index_entries),
        )
    return IngestChanges(accepted, superseded, added, retracted)


def get_active_readings(version: Version, scope: Scope | None = None) -> DataFrame:
    """Return readings whose batch copy is not superseded, optionally limited to ``scope``."""
    return anti_join(
        version.read(READINGS, scope),
        version.read(WITHDRAWN_HOURS, scope),
        LINEAGE_COLUMNS,
    )


@dataclass
class IncrementalCurationJob(IncrementalJob):
    """Maintain curated readings for all ingested batches. Updates are idempotent."""

    input_schema = schemas.RAW_BATCHES
    output = READINGS

    store: Store
    devices: DataFrame

    def apply(self, load: Load, rows: DataFrame) -> None:
        ingest_batches(load, rows, self.devices)

    def read(self) -> DataFrame:
        return get_active_readings(self.store.current()).select(*schemas.CURATED.names)


def _update_batch_index(
    load: Load, index_entries: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Append the index entries and return them with the superseded copies and their readings."""
    accepted = load.append(ADMITTED_BATCHES, index_entries)
    superseded = accepted.filter(isnotnull("holder")).select("holder.*")
    load_numbers = [
        row[0] for row in superseded.select("admitted_in").distinct().collect()
    ]
    retracted = semi_join(
        load.before.appended_in(READINGS, load_numbers), superseded, LINEAGE_COLUMNS
    )
    load.append(
        WITHDRAWN_HOURS, retracted.select(*WITHDRAWN_HOURS.schema.names).distinct()
    )
    return accepted, superseded, retracted


def _build_signed_deltas(added: DataFrame, removed: DataFrame) -> DataFrame:
    return added.withColumn("sign", lit(1)).unionByName(
        removed.withColumn("sign", lit(-1))
    )
