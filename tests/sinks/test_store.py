import re

import pytest

from meterloom.schemas import TIMESTAMP, STRING, LONG, build_schema
from meterloom.sinks import clustering
from meterloom.sinks.clustering import Scope
from meterloom.sinks.scratch import materialize
from meterloom.sinks.store import Store, Table
from tests.builders import at
from tests.compare import get_physical_plan, collect_sorted_rows

COUNTS = Table("counts", build_schema(name=STRING, count=LONG), key=("name",))
EVENTS = Table(
    "events", build_schema(name=STRING, ts=TIMESTAMP), time="ts", lookup="name"
)
DAY = 86_400


def restate(store, counts):
    with store.load() as load:
        new_counts = store.spark.createDataFrame(list(counts.items()), COUNTS.schema)
        return collect_sorted_rows(
            load.restate(COUNTS, load.before.read(COUNTS), new_counts)
        )


def test_every_version_stays_readable_across_snapshots(store):
    states = [{"a": 1, None: 2}, {"a": 1, "b": None}, {}, {None: 5}, {"a": 3, None: 5}]
    for state in states:
        restate(store, state)
    for version, state in enumerate(states, 1):
        assert dict(collect_sorted_rows(store.version(version).read(COUNTS))) == state
    reopened = Store(store.spark, store.path, snapshot_every=3)
    assert dict(collect_sorted_rows(reopened.current().read(COUNTS))) == states[-1]


def append(store, *events):
    with store.load() as load:
        load.append(
            EVENTS, store.spark.createDataFrame(events, EVENTS.schema).coalesce(1)
        )


def test_compaction_keeps_scanned_directories_logarithmic_in_load_count(store):
    for load_number in range(1, 17):
        append(store, (str(load_number), at(0)))
        files = store.current().read(EVENTS).inputFiles()
        assert (
            len({re.match(r".*load=\d+", file)[0] for file in files})
            == load_number.bit_count()
        )
    assert sorted(
        int(name) for name, _ in collect_sorted_rows(store.current().read(EVENTS))
    ) == [*range(1, 17)]


def test_interrupted_compaction_preserves_committed_data(store, monkeypatch):
    original_write = clustering.write

    def fail_after_snapshot(*args, in_ranges):
        write_result = original_write(*args, in_ranges=in_ranges)
        if in_ranges:
            raise InterruptedError
        return write_result

    append(store, ("first", at(0)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(clustering, "write", fail_after_snapshot)
        append(store, ("lost", at(DAY)))
    assert collect_sorted_rows(store.current().read(EVENTS), "name") == [("first",)]
    append(store, ("second", None))
    assert collect_sorted_rows(store.current().read(EVENTS), "name") == [
        ("first",),
        ("second",),
    ]


def test_partial_compaction_preserves_tombstones(store):
    for state in [{"a": 1}] * 4 + [{}] * 2:
        restate(store, state)
    assert store.current().runs == ((1, 4), (5, 6))
    assert store.current().read(COUNTS).isEmpty()


def test_scope_returns_all_matches_when_hours_and_ids_exceed_range_limit(spark, store):
    events = [(str(hour), at(hour * 3600)) for hour in range(-150, 150)]
    append(store, *events)
    scope = Scope.of(spark.createDataFrame(events[::3], EVENTS.schema), "ts", "name")
    assert collect_sorted_rows(store.current().read(EVENTS, scope)) == sorted(
        events[::3]
    )


def test_restate_writes_only_changed_rows(store):
    restate(store, {"same": 1, "changed": 1})
    assert restate(store, {"same": 1, "changed": 2}) == [("changed", 2)]


def test_interrupted_load_is_not_visible_and_is_overwritten_by_next_load(spark, store):
    def run_load(name, interrupt=False):
        with store.load() as load:
            load.append(
                EVENTS,
                spark.createDataFrame([(name, at(interrupt * DAY))], EVENTS.schema),
            )
            if interrupt:
                raise InterruptedError

    run_load("first")
    with pytest.raises(InterruptedError):
        run_load("lost", interrupt=True)
    assert collect_sorted_rows(store.current().read(EVENTS), "name") == [("first",)]
    run_load("second")
    assert collect_sorted_rows(store.current().read(EVENTS), "name") == [
        ("first",),
        ("second",),
    ]


def test_scope_prunes_day_partitions_and_can_select_null_partition(spark, store):
    events = [("x", at(0)), ("x", at(DAY)), ("x", None)]
    with store.load() as load:
        load.append(EVENTS, spark.createDataFrame(events, EVENTS.schema))
    scope = Scope.of(spark.createDataFrame(events[1:], EVENTS.schema), "ts")
    scoped_events = store.current().read(EVENTS, scope)
    assert collect_sorted_rows(scoped_events) == events[1:]
    plan = get_physical_plan(scoped_events, "formatted")
    partition_filters = [
        line for line in plan.splitlines() if "PartitionFilters" in line
    ]
    assert "2025-10-01" in partition_filters[0]


def test_materialize_writes_to_session_checkpoint_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    (file,) = materialize(spark.range(1, numPartitions=1), "probe").inputFiles()
    assert (checkpoint_dir or spark.sparkContext.getCheckpointDir()).removeprefix(
        "file:"
    ) in file


def test_scope_filter_uses_many_ranges_only_when_highly_selective():
    def count_ranges(buckets):
        return (
            Scope(None, lookup="name", buckets=buckets)
            .as_filter(None, "name")
            .count("BETWEEN")
        )

    assert count_ranges(range(0, 60_000, 20)) == 4
    assert count_ranges(range(0, 60_000, 2000)) == 30
