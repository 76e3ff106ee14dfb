import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from meterloom import cli
from meterloom.jobs import archive, backfill, ingest
from meterloom.operators.hot_keys import TASK_ROWS_OPTION
from meterloom.plans.ingest.drift import compute_field_coverage
from meterloom.sinks.outputs import CURATED, OutputFolder
from tests.builders import (
    HOUR,
    at,
    batches,
    make_readings_df,
    lines,
    reading,
    registry,
    sample,
    make_batch,
    write_data_folder,
)
from tests.compare import get_physical_plan, collect_sorted_rows

DAY = 24 * HOUR


def test_valid_retry_is_ingested_when_original_is_quarantined(spark, tmp_path, capsys):
    valid_line = json.dumps(make_batch("b1", [reading(0)]))
    # Truncate the first line to simulate a corrupt record.
    data_dir = write_data_folder(
        tmp_path, {"00.ndjson": [valid_line[:-5], valid_line, valid_line]}
    )
    out = OutputFolder(spark, str(tmp_path / "out"))
    cli.main(["validate", data_dir, out.path])
    assert json.loads(capsys.readouterr().out) == {
        "lines_read": 3,
        "lines_rejected": 1,
        "lines_discarded_as_retries": 1,
        "lines_kept": 1,
    }
    assert collect_sorted_rows(out.read(CURATED), "line_number") == [(1,)]
    quarantine_df = spark.read.parquet(out.table_path(ingest.QUARANTINE))
    assert collect_sorted_rows(quarantine_df) == [
        ("raw/readings/00.ndjson", 0, "not_json", valid_line[:-5])
    ]


@pytest.fixture
def newer_firmware(spark):
    extra_fields = {
        "id": "x",
        "ID": True,
        "a b.`c`": {"hop": 1},
        "mixed": 1,
        "never": None,
    }
    return lines(
        spark,
        make_batch(
            "b1",
            [reading(0, charge=80, drift=1), reading(1, drift=0.5)],
            **extra_fields,
        ),
        make_batch("b2", [reading(2, charge=None)], mixed="one", device_id="d2"),
    )


def test_undeclared_fields_become_typed_columns(spark, tmp_path, newer_firmware):
    out = OutputFolder(spark, str(tmp_path))
    ingest.write_with_schema_evolution(newer_firmware, registry(spark), out)
    evolved_df = spark.read.parquet(out.table_path(CURATED.name))
    rows = evolved_df.orderBy("ts").collect()
    assert {
        field.metadata["member"]: [row[field.name] for row in rows]
        for field in evolved_df.schema
        if "member" in field.metadata
    } == {
        "id": ["x", "x", None],
        "ID": [True, True, None],
        "a b.`c`": ['{"hop":1}', '{"hop":1}', None],
        "mixed": ["1", "1", '"one"'],
        "never": [None, None, None],
        "charge": [80, None, None],
        "drift": [1.0, 0.5, None],
    }


def test_schema_evolution_handles_many_new_fields(spark, tmp_path):
    extra_fields = {f"m{i:03}": i or None for i in range(599)}
    lines_df = lines(
        spark,
        make_batch("b1", [reading(0, **extra_fields)]),
        make_batch("b2", [], only_here=1),
    )
    evolved_df = ingest.write_with_schema_evolution(
        lines_df, registry(spark), OutputFolder(spark, str(tmp_path))
    )
    added_cols = evolved_df.columns[len(CURATED.schema) :]
    assert added_cols == [
        "batch__only_here",
        *(f"reading__{name}" for name in extra_fields),
    ]
    assert collect_sorted_rows(evolved_df, *added_cols) == [
        (None, *extra_fields.values())
    ]


def test_field_coverage_counts_only_non_null_values(spark, tmp_path, newer_firmware):
    out = OutputFolder(spark, str(tmp_path))
    evolved_df = ingest.write_with_schema_evolution(
        newer_firmware, registry(spark), out
    )
    assert collect_sorted_rows(compute_field_coverage(evolved_df)) == [
        ("batch", "ID", 2, 1),
        ("batch", "a b.`c`", 2, 1),
        ("batch", "id", 2, 1),
        ("batch", "mixed", 3, 2),
        ("reading", "charge", 1, 1),
        ("reading", "drift", 2, 1),
    ]


def test_backfill_overwrites_only_target_day_partition(spark, tmp_path):
    out = OutputFolder(spark, str(tmp_path))
    table_path = tmp_path / "hourly_by_day.parquet"
    existing_batch = make_batch("b1", [reading(0), reading(DAY)])
    backfill.write_all_days(batches(spark, existing_batch), registry(spark), out)
    other_day_files = sorted((table_path / "event_day=2025-10-01").iterdir())

    def run_backfill(files):
        cli.main(
            ["backfill", write_data_folder(tmp_path, files), out.path, "2025-09-30"]
        )
        assert (
            sorted((table_path / "event_day=2025-10-01").iterdir()) == other_day_files
        )
        return collect_sorted_rows(backfill.read_days(out), "hour_utc", "samples_count")

    late_batch = make_batch(
        "b1", [reading(0), reading(9), reading(DAY), reading(DAY + 9)]
    )
    assert run_backfill({"5.ndjson": [late_batch, existing_batch]}) == [
        (at(0), 2),
        (at(DAY), 1),
    ]
    original_without_target_day = make_batch("b1", [reading(DAY)])
    assert run_backfill({"1.ndjson": [original_without_target_day]}) == [(at(DAY), 1)]


def test_archive_keeps_first_occurrences_in_sorted_day_partitions(spark, tmp_path):
    readings_df = make_readings_df(
        spark,
        sample(9, value=math.nan, ingested_at=at(99)),
        sample(9, value=math.nan, ingested_at=at(50)),
        sample(9, value=None),
        sample(1, value=-0.0),
        sample(1, value=0.0),
        sample(None),
        sample(None),
    )
    table_path = tmp_path / "reading_archive.parquet"
    counts_df = archive.compact(readings_df, OutputFolder(spark, str(tmp_path)))
    assert collect_sorted_rows(counts_df, "rows_in", "rows_kept") == [(2, 1), (5, 3)]
    (part_file,) = (table_path / "event_day=2025-09-30").glob("part-*")
    archived_rows = pq.read_table(part_file).to_pylist()
    assert [row["reading_id"] for row in archived_rows] == [3, 0, 2]
    assert (str(archived_rows[0]["value"]), archived_rows[1]["ingested_at"]) == (
        "-0.0",
        at(99),
    )

    rerun_counts_df = archive.compact(
        spark.read.parquet(str(table_path)), OutputFolder.in_scratch(spark)
    )
    assert collect_sorted_rows(rerun_counts_df, "rows_in", "rows_kept") == [
        (1, 1),
        (3, 3),
    ]


def test_archive_uses_one_shuffle_with_bounded_partition_size(spark, set_option):
    set_option(TASK_ROWS_OPTION, 50)
    archive_df = archive.build_archive_rows(
        make_readings_df(spark, *(sample(n % 200) for n in range(400)))
    )
    assert get_physical_plan(archive_df).count("Exchange") == 1
    assert collect_sorted_rows(archive_df, "reading_id") == [(n,) for n in range(200)]
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                archive_df.groupBy(spark_partition_id()).count()
            )
        )
        <= 50
    )


def test_archive_deduplicates_hot_key(spark, tmp_path, tiny_groups):
    readings_df = make_readings_df(
        spark, sample(1), *[sample(0, value=-0.0), sample(0, value=0.0)] * 50
    )
    counts_df = archive.compact(readings_df, OutputFolder(spark, str(tmp_path)))
    assert collect_sorted_rows(
        counts_df, "rows_in", "rows_kept", "last_reading_id"
    ) == [(101, 2, 1)]


def test_query_command_writes_named_query_result(spark, awkward_dir, tmp_path, capsys):
    cli.main(["query", awkward_dir, str(tmp_path), "device_last_seen"])
    report = json.loads(capsys.readouterr().out)
    assert report["rows"] == spark.read.parquet(report["table"]).count() == 9
