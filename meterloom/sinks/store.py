"""Parquet tables that an incremental job updates in one atomic commit, exactly once.

A *load* writes only new or changed rows, to ``<table>/load=<n>``, and then publishes the commit
marker ``_commits/<n>``. Readers ignore uncommitted loads and a retry overwrites them, so a failure
at any point neither loses nor duplicates data. A store supports one writer at a time.

Compaction is tiered: loads are periodically compacted into snapshots, and snapshots into larger
ones. Both the number of directories read and the write amplification therefore grow
logarithmically with the number of loads. Each marker lists the directories in its version.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, isnull, lead, lit, struct
from pyspark.sql.types import BooleanType, StructType

from meterloom.operators.hot_keys import attach_salted
from meterloom.operators.keys import attach
from meterloom.schemas import TIMESTAMP, LONG, build_schema
from meterloom.sinks import clustering, files
from meterloom.sinks.clustering import Scope
from meterloom.sinks.scratch import cached
from meterloom.sources.tables import empty_dataframe

_LOAD_COL = "load"
_DELETED_COL = "deleted"
_METADATA_SCHEMA = build_schema(
    build_schema(**{_DELETED_COL: BooleanType(), _LOAD_COL: LONG}),
    clustering.CLUSTERING_SCHEMA,
)

# The first and last load numbers stored in a directory, inclusive.
LoadRange = tuple[int, int]


@dataclass(frozen=True)
class Table:
    """The definition of a table in a store.

    Attributes:
        key: The primary key by which later loads upsert or delete rows. A table without a key
            is an append-only log.
        time: If set, rows are clustered by this column's UTC hour, so that a load reads only the
            hours that it touches. In a keyed table the key must determine it.
        lookup: If set, rows are then clustered by a hash of this column, also for data skipping.
            In a keyed table it must be part of the key.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    time: str | None = None
    lookup: str | None = None


class Store:
    """A directory of versioned tables and their commit log.

    ``snapshot_every`` is the number of loads, or same-tier snapshots, compacted into one snapshot.
    Files are never deleted, so every version stays readable.
    """

    def __init__(self, spark: SparkSession, path: str, snapshot_every: int = 8):
        if snapshot_every < 2:
            raise ValueError("a snapshot folds at least two loads")
        self.spark = spark
        self.path = path
        self.snapshot_every = snapshot_every
        self._known_loads = 0

    def last_load(self) -> int:
        """Return the number of committed loads."""
        step = 1
        while step:
            if files.exists(self.spark, self._marker(self._known_loads + step)):
                self._known_loads, step = self._known_loads + step, 2 * step
            else:
                step //= 2
        return self._known_loads

    def last_stream_batch(self) -> int:
        """Return the id of the last committed micro-batch, or -1 if there is none."""
        return self._commit(self.last_load())["stream_batch"]

    def version(self, load_number: int) -> "Version":
        """Return the version of the tables as of the given load."""
        return Version(self, tuple(map(tuple, self._commit(load_number)["runs"])))

    def current(self) -> "Version":
        """Return the latest committed version."""
        return self.version(self.last_load())

    @contextmanager
    def load(self, stream_batch: int | None = None) -> Iterator["Load"]:
        """Begin the next load, and commit it if the block exits without an error.

        The block must write every table in the store, even with no rows, because the write
        triggers compaction and overwrites any output left by a failed attempt.
        """
        before = self.current()
        load_number = self.last_load() + 1
        after = Version(self, (*before.runs, (load_number, load_number)))
        load_ranges = _compact_load_ranges(after.runs, self.snapshot_every)
        if stream_batch is None:
            stream_batch = self.last_stream_batch()
        with ExitStack() as caches:
            yield Load(
                self,
                load_number,
                before,
                after,
                after.runs[len(load_ranges) - 1 :],
                caches,
            )
        commit_json = json.dumps({"stream_batch": stream_batch, "runs": load_ranges})
        files.publish_text(self.spark, self._marker(load_number), commit_json)

    def _commit(self, load_number: int) -> dict:
        if load_number == 0:
            return {"stream_batch": -1, "runs": []}
        return json.loads(files.read_text(self.spark, self._marker(load_number)))

    def _marker(self, load_number: int) -> str:
        return f"{self.path}/_commits/{load_number}"


@dataclass(frozen=True)
class Version:
    """A read-only view of a store's tables, made up of the load ranges in ``runs``."""

    store: Store
    runs: tuple[LoadRange, ...]

    def read(self, table: Table, scope: Scope | None = None) -> DataFrame:
        """Read the table. A scope on a keyed table must contain only key columns."""
        df = self.around(table, scope)
        if scope is not None:
            join_keys = _order_time_column_first(table, scope.keys.columns)
            # Only append-only logs need salting: a full key has at most one row per load range.
            join_fn = attach if table.key else attach_salted
            null_safe = scope.has_nulls or len(join_keys) < len(table.key)
            df = join_fn(df, scope.keys, join_keys, "left_semi", null_safe)
        if table.key:
            df = _get_latest_records(df, table).filter(~col(_DELETED_COL))
        return df.select(*table.schema.names)

    def around(self, table: Table, scope: Scope | None) -> DataFrame:
        """Scan a superset of the scope's rows without a join, to cheaply estimate rows per key."""
        df = _scan_load_ranges(self.store, table, self.runs)
        return (
            df
            if scope is None
            else df.filter(scope.as_filter(table.time, table.lookup))
        )

    def appended_in(self, table: Table, load_numbers: Sequence[int]) -> DataFrame:
        """Read the rows that the given loads added to an append-only log."""
        return Version(
            self.store, tuple((number, number) for number in load_numbers)
        ).read(table)


@dataclass(frozen=True)
class Load:
    """A transaction on a store. Each table is written once, and the write returns what it stored.

    Attributes:
        before: The version before this load.
        after: The version including this load; only valid for tables it has already written.
    """

    store: Store
    number: int
    before: Version
    after: Version
    _to_fold: tuple[LoadRange, ...]
    _caches: ExitStack

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until the load ends. Unlike a scratch table, this leaves no files behind."""
        return self._caches.enter_context(cached(df))

    def scope(
        self, keys: DataFrame, time: str | None = None, lookup: str | None = None
    ) -> Scope:
        """Build a scope from the distinct ``keys`` and the named columns' hours and buckets."""
        return Scope.of(self.keep(keys.distinct()), time, lookup)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Add rows to an append-only log."""
        return self._write(table, df.select(*table.schema.names))

    def merge(
        self, table: Table, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> DataFrame:
        """Apply upserts and deletes to a keyed table. Each key may appear at most once."""
        changes = upserts.select(*table.schema.names, lit(False).alias(_DELETED_COL))
        if deletes is not None:
            changes = changes.union(deletes.select(*table.schema.names, lit(True)))
        return self._write(table, changes)

    def restate(self, table: Table, old: DataFrame, new: DataFrame) -> DataFrame:
        """Diff the stored rows ``old`` against ``new`` and write only the upserts and deletes."""

        def to_keyed_struct(df: DataFrame, alias: str) -> DataFrame:
            return df.select(
                struct(*table.key).alias("key"),
                struct(*table.schema.names).alias(alias),
            )

        changes = (
            to_keyed_struct(old, "old")
            .join(to_keyed_struct(new, "new"), "key", "full")
            .filter(~col("old").eqNullSafe(col("new")))
            .select(
                coalesce("new", "old").alias("row"),
                col("new").isNull().alias(_DELETED_COL),
            )
        )
        return self._write(table, changes.select("row.*", _DELETED_COL))

    def _write(self, table: Table, df: DataFrame) -> DataFrame:
        def write_partition(output_df: DataFrame, is_snapshot: bool) -> DataFrame:
            path = f"{_table_path(self.store, table, is_snapshot)}/{_LOAD_COL}={self.number}"
            return clustering.write(
                output_df, path, table.time, table.lookup, in_ranges=is_snapshot
            )

        written = write_partition(df, is_snapshot=False)
        if len(self._to_fold) > 1:
            compacted = _scan_load_ranges(self.store, table, self._to_fold)
            if table.key:
                # Retain tombstones while an older load range may still contain the deleted rows.
                has_older_loads = lit(self._to_fold[0][0] > 1)
                compacted = _get_latest_records(compacted, table).filter(
                    has_older_loads | ~col(_DELETED_COL)
                )
            write_partition(compacted.select(*df.columns), is_snapshot=True)
        return written.select(*table.schema.names)


def _get_latest_records(df: DataFrame, table: Table) -> DataFrame:
    """Return each key's row from its latest load. A window shuffles only the required columns."""
    key_window = Window.partitionBy(
        *_order_time_column_first(table, table.key)
    ).orderBy(_LOAD_COL)
    with_next_load = df.withColumn("_next_load", lead(_LOAD_COL).over(key_window))
    return with_next_load.filter(isnull("_next_load")).drop("_next_load")


def _order_time_column_first(table: Table, columns: Sequence[str]) -> list[str]:
    """Put timestamps first: Spark sorts on the first key's prefix, which ids often share."""
    return sorted(columns, key=lambda name: table.schema[name].dataType != TIMESTAMP)


def _compact_load_ranges(
    load_ranges: tuple[LoadRange, ...], fan_in: int
) -> tuple[LoadRange, ...]:
    """Repeatedly merge the last ``fan_in`` load ranges while they are in the same size tier."""

    def count_loads(load_range: LoadRange) -> int:
        return load_range[1] - load_range[0] + 1

    while len(load_ranges) >= fan_in and count_loads(
        load_ranges[-fan_in]
    ) < fan_in * count_loads(load_ranges[-1]):
        load_ranges = (
            *load_ranges[:-fan_in],
            (load_ranges[-fan_in][0], load_ranges[-1][1]),
        )
    return load_ranges


def _scan_load_ranges(
    store: Store, table: Table, load_ranges: Sequence[LoadRange]
) -> DataFrame:
    schema = build_schema(table.schema, _METADATA_SCHEMA)
    df = empty_dataframe(store.spark, schema)
    for is_snapshot in (True, False):
        base_path = _table_path(store, table, is_snapshot)
        load_numbers = [
            last for first, last in load_ranges if (first < last) == is_snapshot
        ]
        if load_numbers:
            reader = store.spark.read.schema(schema).option("basePath", base_path)
            df = df.unionByName(
                reader.parquet(
                    *(f"{base_path}/{_LOAD_COL}={number}" for number in load_numbers)
                )
            )
    return df


def _table_path(store: Store, table: Table, is_snapshot: bool) -> str:
    return (
        f"{store.path}/snapshots/{table.name}"
        if is_snapshot
        else f"{store.path}/{table.name}"
    )
