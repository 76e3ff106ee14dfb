import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from meterloom import cli, schemas
from meterloom.jobs import full_run
from meterloom.jobs.controls import compute_control_counts
from meterloom.plans.ingest.curation import curate
from meterloom.plans.metering.hourly import device_hours
from meterloom.plans.quality.anomalies import detect_anomalies
from meterloom.plans.quality.summary import read_summary_counters
from meterloom.schemas import STRING, build_schema
from meterloom.session import session_option
from meterloom.sinks import outputs
from meterloom.sinks.outputs import OutputFolder
from tests.builders import (
    HOUR,
    at,
    batches,
    reading,
    registry,
    make_batch,
    write_data_folder,
)
from tests.compare import get_physical_plan, collect_sorted_rows

FIRST_BATCH = make_batch("b1", [reading(-1), reading(0), reading(10, value=1001.0)])
EARLY_FILES = {
    "00.ndjson": [FIRST_BATCH, make_batch("b2", []), FIRST_BATCH],
    "01.ndjson": [],
    "02.ndjson": [make_batch("b3", [reading(2 * HOUR, state="FAULT")])],
}
LATE_FILES = {
    "09.ndjson": [FIRST_BATCH, make_batch("b4", [reading(30), reading(HOUR)])]
}


@pytest.fixture
def out(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "out"))


def read_output_tables(out):
    return [collect_sorted_rows(out.read(table)) for table in outputs.TABLES]


def test_run_command_writes_four_tables_and_summary(spark, tmp_path, out, capsys):
    cli.main(["run", write_data_folder(tmp_path, EARLY_FILES), out.path])
    summary = json.loads((tmp_path / "out" / "dq_summary.json").read_text())
    assert json.loads(capsys.readouterr().out) == summary
    assert summary.pop("duration_seconds") > 0
    assert summary == {
        "files_read": 3,
        "batches_total": 4,
        "batches_unique": 3,
        "batches_duplicate_discarded": 1,
        "empty_batches": 1,
        "readings_total": 4,
        "pre_commissioning_dropped": 1,
        "readings_kept": 3,
        "anomalies_by_rule": {"R1": 1, "R2": 1, "R3": 0, "R4": 1},
        "anomalies_by_severity": {"error": 2, "warning": 1},
    }
    for table in outputs.TABLES:
        assert spark.read.parquet(out.table_path(table.name)).schema == table.schema
    billing_df = out.read(outputs.BILLING)
    assert collect_sorted_rows(billing_df, "hour_utc", "amount") == [
        (at(0), 5),
        (at(2 * HOUR), 0),
    ]


def test_late_files_restate_billing_and_clear_gap_anomaly(spark, tmp_path, out):
    full_run.run(spark, write_data_folder(tmp_path, EARLY_FILES), out.path)
    restated_df = full_run.rerun(
        spark, write_data_folder(tmp_path, LATE_FILES), out.path
    )
    assert collect_sorted_rows(
        restated_df, "hour_utc", "units_before", "units_after"
    ) == [
        (at(0), 10, 30),
        (at(HOUR), None, 0),
        (at(2 * HOUR), 0, 0),
    ]
    assert collect_sorted_rows(out.read(outputs.ANOMALIES), "rule_id") == [
        ("R1",),
        ("R2",),
    ]


def test_interrupted_run_is_unfinished_and_recovers_on_restart(spark, tmp_path, out):
    full_run.run(spark, write_data_folder(tmp_path, EARLY_FILES), out.path)
    previous_summary = out.read_report(outputs.SUMMARY)
    data_dir = write_data_folder(tmp_path, LATE_FILES)

    def fail_after_write(table):
        raise InterruptedError(table)

    with pytest.raises(InterruptedError):
        full_run.run(spark, data_dir, out.path, on_written=fail_after_write)
    assert out.read_report(outputs.SUMMARY) == previous_summary
    assert (out.read(outputs.HOURLY).count(), out.read(outputs.BILLING).count()) == (
        3,
        2,
    )
    assert not full_run.is_finished(spark, out.path)

    full_run.run(spark, data_dir, out.path)
    baseline_out = OutputFolder(spark, str(tmp_path / "undisturbed"))
    full_run.run(spark, data_dir, baseline_out.path)
    assert full_run.is_finished(spark, out.path)
    assert read_output_tables(out) == read_output_tables(baseline_out)


# Synthetic input, intentionally malformed.
@pytest.mark.parametrize("line", ["", make_batch("b9", [reading(0, ts="yesterday")])])
def test_malformed_input_fails_before_writing_output(spark, tmp_path, out, line):
    with pytest.raises(PySparkException, match="malformed batch|unreadable ts"):
        full_run.run(
            spark,
            write_data_folder(tmp_path, {"00.ndjson": [FIRST_BATCH, line]}),
            out.path,
        )
    assert not (tmp_path / "out").exists()


def test_empty_input_writes_typed_empty_tables_and_zero_counts(spark, tmp_path, out):
    full_run.run(spark, write_data_folder(tmp_path, {}), out.path)
    assert collect_sorted_rows(read_summary_counters(out)) == [(0,) * 14]
    for table in outputs.TABLES:
        output_df = spark.read.parquet(out.table_path(table.name))
        assert (output_df.schema, output_df.count()) == (table.schema, 0)


def test_tables_are_globally_sorted_and_include_declared_extra_columns(
    spark, tmp_path, out, set_option
):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    readings = [
        reading(second, state="FAULT") for second in (2 * HOUR, None, 5, HOUR, 0)
    ]
    input_batches = [
        make_batch(
            f"b{9 - n}",
            readings,
            device_id=device_id,
            site_id=device_id,
            firmware="2.1",
        )
        for n, device_id in enumerate(["d3", None, "d1", "d2", "d1"])
    ]
    data_dir = write_data_folder(tmp_path, {"00.ndjson": input_batches})
    full_run.run(
        spark,
        data_dir,
        out.path,
        schema=schemas.batch_schema(build_schema(firmware=STRING)),
    )
    for table in outputs.TABLES:
        part_files = sorted((tmp_path / "out" / f"{table.name}.parquet").glob("part-*"))
        sort_keys = pq.read_table(part_files, columns=list(table.sort_key))
        assert len(part_files) > 1
        assert sort_keys.equals(
            sort_keys.sort_by([(name, "ascending") for name in table.sort_key])
        )
    assert (
        spark.read.parquet(out.table_path(outputs.CURATED.name)).first().firmware
        == "2.1"
    )


def test_lossless_run_preserves_hidden_files_malformed_lines_and_new_fields(
    tmp_path, out
):
    # The truncated JSON line is intentional.
    files = {
        "_00.ndjson": [
            make_batch("b1", [reading(0, charge=80), reading(10)], firmware="2"),
            '{"cut',
        ],
        ".01.ndjson": [make_batch("b2", [reading(HOUR, state="FAULT")])],
        "later.ndjson": [make_batch("b1", [reading(5)], discarded=True)],
    }
    cli.main(["run", "--lossless", write_data_folder(tmp_path, files), out.path])
    assert out.read_report(outputs.SUMMARY)["files_read"] == 3
    assert collect_sorted_rows(compute_control_counts(out)) == [
        ("anomalies", "R2", 1, None),
        ("batch", "firmware", 2, None),
        ("billing", "EUR", 2, 5.0),
        ("curated", "raw/readings/.01.ndjson", 1, None),
        ("curated", "raw/readings/_00.ndjson", 2, None),
        ("hourly", "d1", 2, None),
        ("quarantine", "raw/readings/_00.ndjson", 1, None),
        ("reading", "charge", 1, None),
    ]


def test_spike_detection_and_metering_share_one_shuffle(
    spark, tmp_path, out, monkeypatch
):
    exchange_ids = {}
    original_write = OutputFolder.write

    def capture_exchange_ids(folder, table, df):
        exchange_pattern = (
            r"Sort \[[^\n]*reading_pos[^\n]*\n[^\n]*Exchange [^\n]*plan_id=(\d+)"
        )
        exchange_ids[table.name] = set(
            re.findall(exchange_pattern, get_physical_plan(df))
        )
        return original_write(folder, table, df)

    monkeypatch.setattr(OutputFolder, "write", capture_exchange_ids)
    with session_option(spark, "spark.sql.adaptive.enabled", False):
        full_run.run(spark, write_data_folder(tmp_path, EARLY_FILES), out.path)
    assert exchange_ids["dq_anomalies"] == exchange_ids["hourly_billing"]
    assert len(exchange_ids["dq_anomalies"]) == 1


def steady(seconds):
    return [reading(second, value=50.0 + second % 2) for second in seconds]


@pytest.mark.parametrize("run", [full_run.run, full_run.run_lossless])
def test_run_does_not_cache_flattened_readings(spark, tmp_path, out, monkeypatch, run):
    df_class = type(spark.range(0))
    cached_row_counts = []
    original_unpersist = df_class.unpersist

    def capture_row_count(df):
        cached_row_counts.append(df.count())
        return original_unpersist(df)

    monkeypatch.setattr(df_class, "unpersist", capture_row_count)
    input_batches = [
        make_batch("b1", steady(range(100))),
        make_batch("b2", [reading(100, value=900.0)]),
    ]
    summary = run(
        spark, write_data_folder(tmp_path, {"00.ndjson": input_batches}), out.path
    )
    assert (summary.ingest["readings_kept"], summary.anomalies_by_rule["R3"]) == (
        101,
        1,
    )
    # Each cache holds two rows: either the two batches, or one hourly aggregate and one spike.
    assert set(cached_row_counts) == {2}


def test_spikes_are_metered_once_and_flagged_even_with_null_timestamp(
    spark, tmp_path, out, either_way
):
    new_site_readings = [reading(40, value=900.0), *steady(range(41, 80))]
    input_batches = [
        make_batch("b3", [*steady(range(HOUR, HOUR + 40)), reading(None, value=900.0)]),
        make_batch("b2", new_site_readings, site_id="s2"),
        make_batch("b1", steady(range(40))),
    ]
    full_run.run(
        spark, write_data_folder(tmp_path, {"00.ndjson": input_batches}), out.path
    )
    anomalies_df = out.read(outputs.ANOMALIES)
    hourly_df = out.read(outputs.HOURLY)
    assert collect_sorted_rows(anomalies_df, "ts", "rule_id", "site_id") == [
        (at(40), "R3", "s2"),
        (None, "R3", "s1"),
    ]
    assert collect_sorted_rows(
        hourly_df, "hour_utc", "site_id", "samples_count", "delivered_units"
    ) == [
        (at(0), "s1", 80, 79),
        (at(HOUR), "s1", 40, 39),
    ]
    readings_df = curate(batches(spark, *input_batches), registry(spark))
    assert collect_sorted_rows(anomalies_df) == collect_sorted_rows(
        detect_anomalies(readings_df, registry(spark))
    )
    assert collect_sorted_rows(hourly_df) == collect_sorted_rows(
        device_hours(readings_df)
    )
