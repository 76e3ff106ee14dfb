"""Incremental loads must match a full run, regardless of how the input is split or ordered."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from meterloom import cli, schemas
from meterloom.incremental.anomalies import (
    ANOMALIES,
    HOUR_COUNTS,
    IncrementalAnomalyJob,
)
from meterloom.incremental.corrections import CURATED, CorrectableTables
from meterloom.incremental.intake import ADMITTED_BATCHES, READINGS
from meterloom.incremental.ledger import LEDGER, FileIngestJob
from meterloom.incremental.metering import (
    HOURLY,
    IncrementalBillingJob,
    IncrementalHourlyJob,
)
from meterloom.incremental.registry import IncrementalRegistryJob
from meterloom.operators import slicing
from meterloom.plans.definitions import load_sql_definition
from meterloom.plans.fleet.registry import build_registry_history
from meterloom.plans.ingest.curation import (
    deduplicate_batches,
    compute_ingest_funnel,
    flatten_batches,
)
from meterloom.sinks import files
from meterloom.sinks.scratch import scratch_path
from meterloom.sinks.store import Load, Version
from meterloom.sources.tables import read_table, read_tables
from tests.awkward import FILES
from tests.builders import (
    HOUR,
    at,
    batches,
    device,
    make_rate_card_df,
    reading,
    registry,
    make_batch,
    write_data_folder,
)
from tests.compare import (
    assert_frames_equal,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def devices(spark, awkward_dir):
    return read_table(spark, awkward_dir, "devices")


@pytest.fixture
def feed_out_of_order(spark, awkward_dir):
    """Return a helper that loads all files into a job, later files first and some twice."""
    raw_df = read_table(spark, awkward_dir, "raw_batches")

    def load_files(job):
        for file_names in (FILES[3:], FILES[:1], FILES[1:4]):
            job.update(raw_df.filter(col("source_file").isin(file_names)))
        return job

    return load_files


@pytest.fixture
def sizing_plans(monkeypatch):
    """Capture input plans for hot key detection in ordered windows, up to the first cache scan."""
    plans, original_find = [], slicing.find_hot_keys

    def capture_plan(df, by):
        plans.append(get_physical_plan(df).partition("InMemoryTableScan")[0])
        return original_find(df, by)

    monkeypatch.setattr(slicing, "find_hot_keys", capture_plan)
    return plans


def test_anomaly_hot_key_detection_avoids_join(spark, store, sizing_plans):
    job = IncrementalAnomalyJob(store, registry(spark))
    job.update(batches(spark, make_batch("b1", [reading(0, state="FAULT")])))
    assert ["Join" in plan for plan in sizing_plans] == [False]
    assert collect_sorted_rows(job.read(), "rule_id", "site_id", "batch_id") == [
        ("R2", "s1", "b1")
    ]


def test_billing_and_hourly_aggregates_match_sql(
    spark, awkward_dir, store, devices, feed_out_of_order
):
    rate_card = read_table(spark, awkward_dir, "rate_card")
    job = feed_out_of_order(IncrementalBillingJob(store, devices, rate_card))
    assert_frames_equal(
        store.current().read(HOURLY),
        run_sql(load_sql_definition("hourly_aggregates"), awkward_dir),
    )
    assert_frames_equal(
        job.read(), run_sql(load_sql_definition("hourly_billing"), awkward_dir)
    )


def test_anomalies_match_sql(
    awkward_dir, store, devices, feed_out_of_order, tiny_groups
):
    job = feed_out_of_order(IncrementalAnomalyJob(store, devices))
    assert_frames_equal(
        job.read(), run_sql(load_sql_definition("dq_anomalies"), awkward_dir)
    )


def test_curated_readings_and_ledger_match_full_run(
    spark, awkward_dir, store, devices, feed_out_of_order
):
    job = feed_out_of_order(FileIngestJob(store, devices))
    assert_frames_equal(
        job.read(), run_sql(load_sql_definition("readings_curated"), awkward_dir)
    )

    raw_df = read_table(spark, awkward_dir, "raw_batches")
    funnel_df = compute_ingest_funnel(
        flatten_batches(deduplicate_batches(raw_df), devices), "source_file"
    )
    batch_counts = dict(collect_sorted_rows(raw_df.groupBy("source_file").count()))
    funnel_cols = (
        "source_file",
        "batches_unique",
        "pre_commissioning_dropped",
        "readings_kept",
    )
    assert collect_sorted_rows(job.ledger()) == [
        (
            name,
            batch_counts[name],
            n_unique,
            batch_counts[name] - n_unique,
            n_dropped,
            n_kept,
        )
        for name, n_unique, n_dropped, n_kept in collect_sorted_rows(
            funnel_df, *funnel_cols
        )
    ]
    job.update(raw_df)
    assert store.last_load() == 3


def test_late_original_batch_replaces_duplicate_and_deletes_stale_hour(spark, store):
    job = IncrementalHourlyJob(store, registry(spark))
    unrelated_batch = make_batch("b2", [reading(5 * HOUR)])
    job.update(
        batches(
            spark, make_batch("b1", [reading(0)]), unrelated_batch, source_file="late"
        )
    )
    job.update(batches(spark, make_batch("b1", [reading(HOUR)]), source_file="early"))
    assert collect_sorted_rows(job.read(), "hour_utc") == [(at(HOUR),), (at(5 * HOUR),)]
    changes_df = spark.read.parquet(f"{store.path}/{HOURLY.name}/load=2")
    assert collect_sorted_rows(changes_df, "hour_utc", "deleted") == [
        (at(0), True),
        (at(HOUR), False),
    ]


def test_load_prunes_by_hour_and_bucket_and_cleans_up_scratch(
    spark, store, set_option, monkeypatch
):
    set_option("spark.sql.maxMetadataStringLength", 2000)
    job = IncrementalHourlyJob(store, registry(spark))
    probe_path = scratch_path(spark, "probe")
    scratch_tables = set(Path(probe_path.removeprefix("file:")).parent.glob("*"))
    for hour in range(4):
        batch = make_batch(f"b{hour}", [reading(hour * HOUR)])
        job.update(batches(spark, batch, source_file=str(hour)))

    plans, original_read = {}, Version.read

    def capture_plan(version, table, scope=None):
        df = original_read(version, table, scope)
        plans[table.name] = get_physical_plan(df)
        return df

    monkeypatch.setattr(Version, "read", capture_plan)
    retry_batch = make_batch("b0", [reading(5)])
    late_batch = make_batch("b4", [reading(2 * HOUR + 1)])
    job.update(batches(spark, retry_batch, late_batch, source_file="4"))
    hour = int(at(2 * HOUR).timestamp()) // HOUR
    for table in (READINGS, HOURLY):
        for comparison in ("GreaterThanOrEqual", "LessThanOrEqual"):
            assert f"{comparison}(event_hour,{hour})" in plans[table.name]
    assert "LessThanOrEqual(lookup_bucket," in plans[ADMITTED_BATCHES.name]
    assert [
        count
        for _, count in collect_sorted_rows(job.read(), "hour_utc", "samples_count")
    ] == [1, 1, 2, 1]
    assert (
        set(Path(probe_path.removeprefix("file:")).parent.glob("*")) == scratch_tables
    )


def test_new_earliest_reading_updates_billed_site(spark, store):
    job = IncrementalBillingJob(store, registry(spark), make_rate_card_df(spark))
    job.update(batches(spark, make_batch("b1", [reading(10), reading(20)])))
    job.update(
        batches(spark, make_batch("b2", [reading(0)], site_id="s2"), source_file="b")
    )
    assert collect_sorted_rows(job.read(), "site_id", "amount") == [("s2", 10.0)]


def test_late_reading_updates_anomalies_for_next_thirty_readings(spark, store):
    def make_hourly_batch(device_id, values):
        readings = [
            reading(hour * HOUR, value=value) for hour, value in enumerate(values)
        ]
        return make_batch(device_id, readings, device_id=device_id)

    def make_late_batch(device_id, hour, value):
        return make_batch(
            f"late {device_id}",
            [reading(hour * HOUR + 1, value=value)],
            device_id=device_id,
        )

    values_with_spike = [*[9.0, 11.0] * 20, 16.0]
    job = IncrementalAnomalyJob(store, registry(spark))
    job.update(
        batches(
            spark,
            *(make_hourly_batch(device_id, values_with_spike) for device_id in "abcd"),
        )
    )
    late_batches = [
        make_late_batch("a", 10, 900.0),
        make_late_batch("b", 9, 10.0),
        make_late_batch("c", 39, 10.0),
    ]
    job.update(
        batches(spark, *late_batches, make_late_batch("e", 0, -1.0), source_file="b")
    )
    changes_df = job.compared_with(1)
    assert collect_sorted_rows(
        changes_df, "device_id", "outcome", "details_before", "details_after"
    ) == [
        ("a", "retracted", "6.00", None),
        ("b", "unchanged", "6.00", "6.00"),
        ("c", "revised", "6.00", "6.07"),
        ("d", "unchanged", "6.00", "6.00"),
        ("e", "added", None, "-1.0"),
    ]


def test_in_order_readings_avoid_full_history_scan(spark, store, monkeypatch):
    def load_batch(batch_id, *readings):
        job.update(
            batches(spark, make_batch(batch_id, list(readings)), source_file=batch_id)
        )

    def capture_row_count(version, table, scope=None):
        df = original_read(version, table, scope)
        if table in (HOUR_COUNTS, READINGS):
            rows_read[table.name] = df.count()
        return df

    job = IncrementalAnomalyJob(store, registry(spark))
    original_read = Version.read
    rows_read = {}
    load_batch(
        "a", *(reading(hour * HOUR, value=9.0 + hour % 2 * 2) for hour in range(1, 100))
    )
    monkeypatch.setattr(Version, "read", capture_row_count)
    load_batch("b", reading(99 * HOUR + 1, value=16.0), reading(101 * HOUR, value=10.0))
    assert rows_read == {HOUR_COUNTS.name: 0, READINGS.name: 33}
    assert collect_sorted_rows(job.read(), "rule_id", "ts") == [
        ("R3", at(99 * HOUR + 1)),
        ("R4", at(0)),
        ("R4", at(100 * HOUR)),
    ]


def test_device_state_resets_when_all_readings_are_retracted(spark, store):
    job = IncrementalAnomalyJob(store, registry(spark))
    job.update(batches(spark, make_batch("b1", [reading(HOUR)]), source_file="b"))
    job.update(batches(spark, make_batch("b1", []), source_file="a"))
    job.update(batches(spark, make_batch("b2", [reading(2 * HOUR)]), source_file="c"))
    assert collect_sorted_rows(job.read(), "rule_id", "ts") == [
        ("R4", at(0)),
        ("R4", at(HOUR)),
    ]


def test_retry_after_ledger_write_failure_ingests_exactly_once(
    spark, store, monkeypatch
):
    job = FileIngestJob(store, registry(spark))
    raw_df = batches(spark, make_batch("b1", [reading(0)]))
    original_append = Load.append

    def fail_on_ledger_append(load, table, df):
        if table is LEDGER:
            raise InterruptedError
        return original_append(load, table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Load, "append", fail_on_ledger_append)
        job.update(raw_df)
    assert job.read().count() == 0
    job.update(raw_df)
    assert (job.read().count(), collect_sorted_rows(job.ledger())) == (
        1,
        [("a", 1, 1, 0, 0, 1)],
    )


def test_ingest_reads_only_new_files(spark, store, tmp_path):
    first_batch = make_batch("b1", [reading(0)])
    second_batch = make_batch("b2", [reading(-1), reading(5)])
    data_dir = write_data_folder(tmp_path, {"1.ndjson": [first_batch], "2.ndjson": []})
    cli.main(["ingest", data_dir, store.path])
    # Corrupt the already processed file so that reading it again would fail.
    write_data_folder(
        tmp_path, {"1.ndjson": ["broken"], "3 +.ndjson": [first_batch, second_batch]}
    )
    job = FileIngestJob(store, registry(spark))
    assert job.update_from_folder(data_dir) == ("raw/readings/3 +.ndjson",)
    assert job.update_from_folder(data_dir) == ()
    assert collect_sorted_rows(job.ledger()) == [
        ("raw/readings/1.ndjson", 1, 1, 0, 0, 1),
        ("raw/readings/2.ndjson", 0, 0, 0, 0, 0),
        ("raw/readings/3 +.ndjson", 2, 1, 1, 1, 1),
    ]


def test_incremental_registry_matches_current_history_records(
    spark, awkward_dir, store
):
    devices, changes_df = read_tables(spark, awkward_dir, "devices", "device_changes")
    is_recent = col("changed_at") >= lit(at(24 * HOUR))
    job = IncrementalRegistryJob(store)
    job.seed(devices)
    for predicate in (is_recent, ~is_recent, ~is_recent):
        job.update(changes_df.filter(predicate))
    job.seed(devices)
    current_df = build_registry_history(devices, changes_df).filter(
        col("valid_to").isNull()
    )
    assert_frames_equal(
        job.read().drop("last_change_id"), current_df.select(*schemas.DEVICES.names)
    )


def test_commissioning_correction_restates_only_affected_device_on_retry(
    spark, store, monkeypatch
):
    def fail_publish(*_):
        raise InterruptedError

    readings = [reading(0), reading(10), reading(2 * HOUR), reading(2 * HOUR + 4)]
    raw_df = batches(
        spark,
        make_batch("b1", readings),
        make_batch("b2", readings[:2], device_id="d2"),
    )
    tables = CorrectableTables(store, raw_df, make_rate_card_df(spark))
    corrected_devices = registry(
        spark, device(commissioned_at=at(2 * HOUR)), device("d2")
    )
    tables.restate(registry(spark, device(), device("d2")))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish_text", fail_publish)
        tables.restate(corrected_devices)
    tables.restate(corrected_devices)
    assert collect_sorted_rows(tables.effect_since(1)) == [
        ("s1", at(0).date(), 6, 4, 1, 0, 24, 14, 12, 7)
    ]
    changes_df = spark.read.parquet(f"{store.path}/{CURATED.name}/load=2")
    assert collect_sorted_rows(changes_df, "device_id", "deleted") == [("d1", True)] * 2

    tables.restate(corrected_devices)
    assert collect_sorted_rows(tables.effect_since(2)) == [
        ("s1", at(0).date(), 4, 4, 0, 0, 14, 14, 7, 7)
    ]
    tables.restate(registry(spark, device("d2")))
    assert collect_sorted_rows(tables.effect_since(2)) == [
        ("s1", at(0).date(), 4, 6, 0, 0, 14, 24, 7, 12)
    ]


def test_correction_with_same_commissioning_date_restates_gaps_and_skips_curation(
    spark, store, monkeypatch
):
    def capture_device_ids(tables, device_ids_df, devices):
        reprocessed_ids.extend(collect_sorted_rows(device_ids_df))
        return original_readings_of(tables, device_ids_df, devices)

    reprocessed_ids = []
    original_readings_of = CorrectableTables._readings_of
    readings = [reading(0, state="FAULT"), reading(2 * HOUR)]
    raw_df = batches(
        spark,
        *(make_batch(device_id, readings, device_id=device_id) for device_id in "abc"),
    )
    tables = CorrectableTables(store, raw_df, make_rate_card_df(spark))
    tables.restate(registry(spark, *map(device, "abc")))
    monkeypatch.setattr(CorrectableTables, "_readings_of", capture_device_ids)
    site_update = device("a", site_id="s2")
    interval_update = device("b", expected_interval_s=900)
    tables.restate(
        registry(
            spark, site_update, interval_update, device("c", commissioned_at=at(1))
        )
    )
    assert reprocessed_ids == [("c",)]
    assert collect_sorted_rows(
        store.current().read(ANOMALIES), "device_id", "rule_id", "site_id"
    ) == [
        ("a", "R2", "s1"),
        ("a", "R4", "s2"),
        ("b", "R2", "s1"),
        ("c", "R4", "s1"),
    ]


def test_billing_hot_key_detection_avoids_join(spark, store, sizing_plans):
    job = IncrementalBillingJob(store, registry(spark), make_rate_card_df(spark))
    job.update(batches(spark, make_batch("b1", [reading(0), reading(10)])))
    assert ["Join" in plan for plan in sizing_plans] == [False]
    assert collect_sorted_rows(job.read(), "amount") == [(5.0,)]


def test_hourly_hot_key_detection_avoids_join(spark, store, sizing_plans):
    job = IncrementalHourlyJob(store, registry(spark))
    job.update(batches(spark, make_batch("b1", [reading(0), reading(10)])))
    assert ["Join" in plan for plan in sizing_plans] == [False]
    assert collect_sorted_rows(job.read(), "delivered_units") == [(10.0,)]
