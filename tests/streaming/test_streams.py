"""Test that streaming jobs restarted between micro-batches match the batch results."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from meterloom.incremental.intake import IncrementalCurationJob
from meterloom.incremental.metering import get_affected_hours
from meterloom.operators.series import Series
from meterloom.operators.slicing import SlicePlan
from meterloom.plans.definitions import load_sql_definition
from meterloom.plans.metering.hourly import device_hours
from meterloom.plans.quality.spikes import detect_spikes_in_series
from meterloom.sinks import files
from meterloom.sinks.store import Store
from meterloom.sources.tables import read_feed, read_table, read_tables
from meterloom.streaming.alerts import RuleAlerts, SilenceAlerts, SpikeAlerts
from meterloom.streaming.episodes import FaultRecoveries, ReportingSessions
from meterloom.streaming.lines import LineQuarantine
from meterloom.streaming.metering import METERED_READINGS, HourlyFeedAggregator
from meterloom.streaming.paging import OverduePages
from meterloom.streaming.runner import process_available_files
from meterloom.streaming.status import DeviceStatus, SiteHealth
from tests.builders import HOUR, at, device, make_readings_df, registry, sample
from tests.compare import (
    assert_frames_equal,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

YEAR = 365 * 24 * HOUR


@pytest.fixture
def deliver(tmp_path):
    input_dir = str(tmp_path / "inbox")

    def process_batches(job, *batches):
        for batch_df in batches:
            batch_df.coalesce(1).write.mode("append").parquet(input_dir)
            process_available_files(job, input_dir)
        return job.read()

    return process_batches


def split_by_hash(df, column):
    return [df.filter(pmod(F.hash(column), lit(3)) == bucket) for bucket in range(3)]


def test_curated_readings_match_sql(spark, awkward_dir, store, deliver):
    raw_df, devices_df = read_tables(spark, awkward_dir, "raw_batches", "devices")
    result_df = deliver(
        IncrementalCurationJob(store, devices_df), *split_by_hash(raw_df, "source_file")
    )
    assert_frames_equal(
        result_df, run_sql(load_sql_definition("readings_curated"), awkward_dir)
    )


def test_line_quarantine_matches_sql(spark, awkward_dir, store, deliver):
    job = LineQuarantine(store)
    deliver(
        job, *split_by_hash(read_table(spark, awkward_dir, "raw_lines"), "line_number")
    )
    expected = run_sql(load_sql_definition("line_validation_quarantine"), awkward_dir)
    assert_frames_equal(job.sorted_lines().verdicts(), expected)


def test_hourly_aggregates_match_sql(spark, awkward_dir, store, deliver):
    result_df = deliver(
        HourlyFeedAggregator(store),
        *split_by_hash(read_feed(spark, awkward_dir), "reading_id"),
    )
    assert_frames_equal(
        result_df, run_sql(load_sql_definition("feed_hours"), awkward_dir)
    )


def test_hourly_aggregation_reuses_join_partitioning(spark, store, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    prepared_df = HourlyFeedAggregator(store).prepare(
        make_readings_df(spark, sample(0), sample(9), sample(HOUR))
    )
    with store.load() as load:
        affected_hours = get_affected_hours(
            load, load.append(METERED_READINGS, prepared_df)
        )
        hourly_df = device_hours(load.after.read(METERED_READINGS, affected_hours))
        assert (
            "Exchange" not in get_physical_plan(hourly_df).partition("SortMergeJoin")[0]
        )
        assert collect_sorted_rows(hourly_df, "samples_count", "delivered_units") == [
            (1, 0.0),
            (2, 9.0),
        ]


def test_silence_alerts_match_sql(spark, awkward_dir, store, deliver):
    readings_df, devices_df = read_tables(
        spark, awkward_dir, "flat_readings", "devices"
    )
    result_df = deliver(
        SilenceAlerts(store, devices_df), *split_by_hash(readings_df, "ts")
    )
    expected_sql = f"SELECT device_id, ts AS hour_utc, site_id FROM ({load_sql_definition('rule_device_silence')})"
    assert_frames_equal(result_df, run_sql(expected_sql, awkward_dir))


def test_spike_alerts_match_batch_detection(
    spark, awkward_dir, store, deliver, tiny_groups
):
    readings_df = read_feed(spark, awkward_dir)
    reading_id = col("reading_id")
    batch_filters = [
        reading_id < 500_000,
        reading_id.between(500_000, 520_000),
        reading_id > 520_000,
    ]
    result_df = deliver(SpikeAlerts(store), *map(readings_df.where, batch_filters))
    with_device_df = readings_df.dropna(subset="device_id")
    arrival_ordered_series = Series.of(
        with_device_df, ["device_id"], ["reading_id"], reach=30
    )
    assert result_df.count() > 0
    assert_frames_equal(
        result_df,
        detect_spikes_in_series(arrival_ordered_series).select(*result_df.columns),
    )


@pytest.mark.parametrize("committed", [False, True])
def test_alerts_are_written_exactly_once_on_failure_before_or_after_commit(
    spark, store, deliver, monkeypatch, committed
):
    job = RuleAlerts(store, registry(spark, device(site_id="home")))
    original_publish = files.publish_text
    fault_reading = sample(0, state="FAULT")
    null_key_reading = sample(None, device_id=None, value=-1.0)

    def interrupt_publish(*args):
        if committed:
            original_publish(*args)
        raise InterruptedError

    deliver(job, make_readings_df(spark, fault_reading, fault_reading))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "publish_text", interrupt_publish)
        deliver(
            job, make_readings_df(spark, fault_reading, null_key_reading, sample(YEAR))
        )
    assert collect_sorted_rows(
        deliver(job, make_readings_df(spark, null_key_reading, fault_reading))
    ) == [
        ("R1", None, None, "error", None),
        ("R2", "d1", at(0), "warning", "home"),
    ]


def test_late_reading_is_counted_without_overwriting_latest_status(
    spark, store, deliver
):
    latest_df = make_readings_df(
        spark, sample(9, site_id=None, value=float("nan")), first_id=5
    )
    late_arrivals_df = make_readings_df(
        spark, sample(9, site_id="s2"), sample(-YEAR, state="FAULT"), sample(None)
    )
    assert collect_sorted_rows(
        deliver(DeviceStatus(store), latest_df, late_arrivals_df)
    ) == [("d1", at(9), None, "ACTIVE", None, at(-YEAR), 3)]
    with pytest.raises(TypeError, match="streaming state"):
        DeviceStatus(store).update(late_arrivals_df)


def test_very_late_reading_updates_all_four_sliding_windows(spark, store, deliver):
    initial_df = make_readings_df(
        spark, sample(899, rate=3.0), sample(YEAR, site_id="s2")
    )
    result_df = deliver(
        SiteHealth(store),
        initial_df,
        make_readings_df(spark, sample(900, state="FAULT", value=-1.0)),
    )
    assert collect_sorted_rows(result_df.filter("site_id = 's1'").drop("site_id")) == [
        (at(-2700), 1, 0, 0, 3.0),
        *((at(start), 2, 1, 1, 2.0) for start in (-1800, -900, 0)),
        (at(900), 1, 1, 1, 1.0),
    ]


def test_late_reading_merges_two_sessions(spark, store, deliver):
    job = ReportingSessions(store)
    assert (
        deliver(
            job, make_readings_df(spark, sample(0), sample(3600), sample(5400.001))
        ).count()
        == 3
    )
    assert collect_sorted_rows(
        deliver(job, make_readings_df(spark, sample(1800), sample(-5), sample(None)))
    ) == [
        ("d1", at(-5), at(3600), 4),
        ("d1", at(5400.001), at(5400.001), 1),
    ]


def test_faults_match_recoveries_regardless_of_arrival_order(spark, store, deliver):
    def make_fault_reading(seconds):
        return sample(seconds, state="FAULT")

    batches = [
        make_readings_df(
            spark,
            make_fault_reading(10),
            make_fault_reading(20),
            sample(HOUR + 20),
            sample(10 * HOUR),
        ),
        make_readings_df(
            spark,
            make_fault_reading(9 * HOUR),
            make_fault_reading(10 * HOUR),
            make_fault_reading(20),
            make_fault_reading(5 * HOUR - 1),
        ),
        make_readings_df(spark, sample(HOUR + 15), sample(5 * HOUR + 1)),
    ]
    result_df = deliver(FaultRecoveries(store), *batches)
    assert collect_sorted_rows(result_df, "fault_ts", "recovery_seconds") == [
        (at(10), None),
        (at(20), 3595.0),
        (at(5 * HOUR - 1), 2.0),
        (at(9 * HOUR), 3600.0),
        (at(10 * HOUR), None),
    ]


def test_long_series_matches_recoveries_by_period_without_slicing(
    spark, store, tiny_groups, monkeypatch
):
    monkeypatch.setattr(
        SlicePlan, "assign", lambda *_: pytest.fail("the timeline was cut")
    )
    faults = [sample(hour * HOUR - 1, state="FAULT") for hour in range(40)]
    job = FaultRecoveries(store)
    job.update(
        make_readings_df(
            spark, *faults, *(sample(n * HOUR // 2 + 1) for n in range(80))
        )
    )
    assert collect_sorted_rows(job.read(), "recovery_seconds") == [(2.0,)] * 40


def test_page_opens_when_device_is_overdue_and_closes_when_reporting_resumes(
    spark, store, deliver
):
    def make_d2_readings(*minutes):
        return [sample(minute * 60, device_id="d2") for minute in minutes]

    job = OverduePages(store, registry(spark, device("d1"), device("d2")))
    unregistered_reading = sample(0, device_id="x")
    assert deliver(
        job,
        make_readings_df(
            spark, sample(0), unregistered_reading, *make_d2_readings(0, 20, 34)
        ),
    ).isEmpty()
    assert collect_sorted_rows(
        deliver(job, make_readings_df(spark, *make_d2_readings(36)))
    ) == [("d1", "s1", at(0), at(1800), None)]
    clock_skewed_reading = sample(-YEAR, ingested_at=at(2400))
    assert collect_sorted_rows(
        deliver(
            job,
            make_readings_df(
                spark, clock_skewed_reading, sample(4260), *make_d2_readings(60)
            ),
        )
    ) == [
        ("d1", "s1", at(0), at(1800), at(2400)),
        ("d1", "s1", at(2400), at(4200), at(4260)),
    ]


def test_late_readings_retract_page_while_silent_device_page_stays_open(spark, store):
    def make_device_readings(device_id, *minutes):
        return [sample(minute * 60, device_id=device_id) for minute in minutes]

    job = OverduePages(
        store, registry(spark, *map(device, ("lagging", "silent", "steady")))
    )
    initial_readings = [
        *make_device_readings("lagging", 0),
        *make_device_readings("silent", 0),
        *make_device_readings("steady", 0, 20, 40),
    ]
    job.update(make_readings_df(spark, *initial_readings))
    assert collect_sorted_rows(job.open_pages(), "device_id") == [
        ("lagging",),
        ("silent",),
    ]
    job.update(
        make_readings_df(
            spark,
            *make_device_readings("lagging", 20, 30),
            *make_device_readings("steady", 80),
        )
    )
    assert collect_sorted_rows(
        job.read(), "device_id", "last_heard_at", "resumed_at"
    ) == [
        ("lagging", at(1800), None),
        ("silent", at(0), None),
        ("steady", at(2400), at(4800)),
    ]
    job.update(
        make_readings_df(
            spark,
            *make_device_readings("lagging", 55),
            *make_device_readings("steady", 60),
        )
    )
    assert collect_sorted_rows(job.read(), "device_id", "resumed_at") == [
        ("silent", None)
    ]


def test_due_time_uses_observed_reporting_interval(spark, store):
    job = OverduePages(store, registry(spark, device(expected_interval_s=900)))
    for hours in (range(3), range(3, 30), [32]):
        job.update(make_readings_df(spark, *(sample(hour * HOUR) for hour in hours)))
    assert collect_sorted_rows(job.read()) == [
        ("d1", "s1", at(29 * HOUR), at(31.25 * HOUR), at(32 * HOUR))
    ]


def test_pages_are_independent_of_arrival_order(spark, data_root, store, tmp_path):
    readings_df, devices_df = read_tables(
        spark, f"{data_root}/sf0.01", "flat_readings", "devices"
    )
    single_batch_job = OverduePages(Store(spark, str(tmp_path / "other")), devices_df)
    single_batch_job.update(readings_df)
    incremental_job = OverduePages(store, devices_df)
    for batch_df in split_by_hash(readings_df, "batch_id"):
        incremental_job.update(batch_df)
    assert incremental_job.read().count() > 0
    assert_frames_equal(incremental_job.read(), single_batch_job.read())
