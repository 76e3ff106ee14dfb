import json
import math

import pytest
from pyspark.errors import PySparkException

from meterloom.plans.ingest.audits import compare_retries
from meterloom.plans.ingest.curation import curate, deduplicate_batches, flatten_batches
from meterloom.plans.ingest.drift import build_drift_report
from meterloom.plans.ingest.validation import validate_lines
from meterloom.plans.quality.summary import count_ingest
from tests.builders import (
    at,
    batches,
    iso_timestamp,
    lines,
    reading,
    registry,
    make_batch,
)
from tests.compare import collect_sorted_rows


def test_deduplication_orders_by_file_position_not_ingestion_time(spark):
    duplicates_df = batches(
        spark,
        make_batch("b1", [], line_number=10, ingested_at=iso_timestamp(0)),
        make_batch("b1", [], line_number=2, ingested_at=iso_timestamp(60)),
        make_batch("b1", [], source_file="b", line_number=0),
        make_batch(None, [], line_number=4),
        make_batch(None, [], line_number=3),
    )
    assert collect_sorted_rows(
        deduplicate_batches(duplicates_df),
        "batch_id",
        "source_file",
        "line_number",
        "copies",
    ) == [
        ("b1", "a", 2, 3),
        (None, "a", 3, 2),
    ]


def test_only_readings_known_to_predate_commissioning_are_dropped(spark):
    batches_df = batches(
        spark,
        make_batch("known", [reading(-0.001), reading(0, value=math.nan), None]),
        make_batch("unknown", [reading(-5)], device_id="stranger"),
        make_batch("empty", []),
        make_batch("missing", None),
        make_batch("empty", [reading(9)]),
    )
    assert collect_sorted_rows(
        curate(batches_df, registry(spark)), "batch_id", "ts", "value"
    ) == [
        ("known", at(0), None),
        ("known", None, None),
        ("unknown", at(-5), 50.0),
    ]
    assert count_ingest(
        flatten_batches(deduplicate_batches(batches_df), registry(spark))
    ) == {
        "batches_total": 5,
        "batches_unique": 4,
        "batches_duplicate_discarded": 1,
        "empty_batches": 1,
        "readings_total": 4,
        "pre_commissioning_dropped": 1,
        "readings_kept": 3,
    }


def test_unparseable_timestamp_raises_unless_batch_is_dropped_as_duplicate(spark):
    valid = make_batch("b1", [reading(0)])
    invalid = make_batch("b1", [reading(0, ts="noon")])
    assert curate(batches(spark, valid, invalid), registry(spark)).count() == 1
    with pytest.raises(PySparkException, match="unreadable ts: noon"):
        curate(batches(spark, invalid, valid), registry(spark)).collect()


def test_retries_are_compared_element_by_element(spark):
    first = reading(0, value=math.nan)
    second = reading(1)
    payloads = [
        [first, second],
        [first, second],
        [second, first],
        [first, second, None],
        [],
        None,
    ]
    comparison_df = compare_retries(
        batches(spark, *(make_batch("b1", payload) for payload in payloads))
    )
    assert collect_sorted_rows(comparison_df) == [("b1", 6, 1, 4, 2, 3)]


def test_validation_reports_first_failing_check_per_line(spark):
    # Synthetic lines, deliberately corrupted for this test.
    valid_line = json.dumps(make_batch("b1", [reading(0)]))
    cases = [
        (valid_line, "ok"),
        (make_batch("b1", []), "ok"),
        (
            make_batch(
                "b1", [{"ts": iso_timestamp(0), "value": -1e300, "state": 5}], site_id=7
            ),
            "ok",
        ),
        ('{"batch_id": 1, ' + valid_line[1:], "ok"),
        (valid_line[:-1] + ', "batch_id": 1}', "bad_envelope"),
        (valid_line + valid_line, "not_json"),
        (valid_line + "]", "not_json"),
        (valid_line + ",1]", "not_json"),
        (valid_line[:-1] + ",}", "not_json"),
        (valid_line.replace("50.0", "NaN"), "not_json"),
        (valid_line.replace("50.0", "050"), "not_json"),
        (" ", "not_json"),
        (make_batch("", [None]), "bad_envelope"),
        (make_batch("b1", None), "bad_readings"),
        (make_batch("b1", [reading(None), [1]]), "bad_readings"),
        (make_batch("b1", [reading(None, value="1")]), "bad_ts"),
        (make_batch("b1", [reading(0, ts=iso_timestamp(0) + "\n")]), "bad_ts"),
        (make_batch("b1", [reading(0, ts="2025-02-29T00:00:00.000Z")]), "bad_ts"),
        (make_batch("b1", [reading(0, ts="2025-09-30T24:00:00.000Z")]), "bad_ts"),
        (make_batch("b1", [reading(0, ts="2025-09-30T00:00:00Z")]), "bad_ts"),
        (make_batch("b1", [reading(0), reading(0, value="1")]), "bad_measure"),
        (make_batch("b1", [reading(0, temperature=True)]), "bad_measure"),
    ]
    validated_df = validate_lines(lines(spark, *(text for text, _ in cases)))
    assert collect_sorted_rows(validated_df, "line_number", "verdict") == list(
        enumerate(v for _, v in cases)
    )


def test_schema_drift_uses_last_duplicate_key_and_ignores_deeper_fields(spark):
    text = '{"a/b": 1, "a/b": {"deep": 1}, "readings": [{"ts": null}, {"ts": null}, [{"x": 1}]]}'
    report_df = build_drift_report(lines(spark, text, "{}", "[]"))
    assert collect_sorted_rows(report_df.drop("first_file", "last_file")) == [
        ("batch", "a/b", "object", 1, 1, False),
        ("batch", "readings", "array", 1, 1, True),
        ("reading", "ts", "null", 2, 1, True),
    ]
