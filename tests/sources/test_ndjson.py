import json
import math

import pytest
from pyspark.errors import PySparkException

from meterloom import schemas
from meterloom.schemas import STRING, LONG, build_schema
from meterloom.sources.ndjson import UploadFiles, decode_batches, parse_batches
from tests.builders import lines, reading, make_batch, write_data_folder
from tests.compare import collect_sorted_rows

VALID_LINE = json.dumps(make_batch("b1", [reading(0)]))


@pytest.mark.parametrize("whole_file_bytes", [0, 1000, 10**6])
def test_line_numbers_are_independent_of_file_splitting(
    spark, tmp_path, set_option, whole_file_bytes
):
    set_option("spark.sql.files.maxPartitionBytes", 1009)
    set_option("spark.sql.files.openCostInBytes", 10)
    raw_lines = ["" if n % 7 == 0 else f"{n}\rü" + "x" * (n % 50) for n in range(900)]
    raw_lines[40] = "longer than two splits " * 130
    files = {
        "a b+1.ndjson": raw_lines,
        "b%20[1].ndjson": raw_lines[:8],
        "c.ndjson": [""],
        "d.ndjson": [],
    }
    data_dir = write_data_folder(tmp_path, files)
    (tmp_path / "raw" / "readings" / "e.ndjson").write_text("no line feed")
    uploads = UploadFiles.in_folder(spark, data_dir)
    write_data_folder(tmp_path, {"landed after the listing.ndjson": raw_lines})
    assert collect_sorted_rows(uploads.lines(whole_file_bytes)) == [
        (f"raw/readings/{name}", line_number, text)
        for name, content in (files | {"e.ndjson": ["no line feed"]}).items()
        for line_number, text in enumerate(content)
    ]


@pytest.mark.parametrize("whole_file_bytes", [0, 10**6])
def test_byte_order_mark_is_preserved_at_any_file_size(
    spark, tmp_path, whole_file_bytes
):
    files = {
        "a.ndjson": [f"\ufeff{VALID_LINE}", VALID_LINE],
        "b.ndjson": [VALID_LINE, "\ufeff"],
    }
    data_dir = write_data_folder(tmp_path, files)
    for name, text in {
        "c.ndjson": "\ufeff\ufeffno line feed",
        "d.ndjson": "\ufeff",
    }.items():
        (tmp_path / "raw" / "readings" / name).write_text(text, encoding="utf-8")
        files[name] = [text]
    actual = collect_sorted_rows(
        UploadFiles.in_folder(spark, data_dir).lines(whole_file_bytes)
    )
    assert [row[2] for row in actual] == [
        text for raw_lines in files.values() for text in raw_lines
    ]


@pytest.mark.parametrize("whole_file_bytes", [0, 10**6])
@pytest.mark.parametrize("visible", [[], ["c.ndjson"]])
def test_reads_files_with_dot_or_underscore_prefix(
    spark, tmp_path, whole_file_bytes, visible
):
    names = [".a ü+%20[1].ndjson", ".ndjson", "_b.ndjson", *visible]
    files = {name: [name, ""] for name in names} | {
        "_empty.ndjson": [],
        "_notes.txt": ["no"],
    }
    uploads = UploadFiles.in_folder(spark, write_data_folder(tmp_path, files))
    assert len(uploads.names) == len(names) + 1
    assert collect_sorted_rows(uploads.lines(whole_file_bytes)) == [
        (f"raw/readings/{name}", *line)
        for name in names
        for line in enumerate(files[name])
    ]
    assert {path.name for path in (tmp_path / "raw" / "readings").iterdir()} == set(
        files
    )


def test_lists_only_top_level_ndjson_files_including_empty_ones(spark, tmp_path):
    files = {"a {1}.ndjson": [VALID_LINE], "b.ndjson": [], "c.txt": ["no"]}
    data_dir = write_data_folder(tmp_path, files)
    for subdir_name in ("old", "day=1", "d.ndjson"):
        subdir = tmp_path / "raw" / "readings" / subdir_name
        subdir.mkdir()
        (subdir / "e.ndjson").write_text("no\n")
    uploads = UploadFiles.in_folder(spark, data_dir)
    assert uploads.names == ("raw/readings/a {1}.ndjson", "raw/readings/b.ndjson")
    assert collect_sorted_rows(uploads.batches(), "batch_id", "source_file") == [
        ("b1", uploads.names[0])
    ]


def test_empty_directory_returns_empty_dataframe_with_batch_columns(spark, tmp_path):
    batches = UploadFiles.in_folder(spark, write_data_folder(tmp_path, {})).batches()
    assert batches.columns == schemas.RAW_BATCHES.names
    assert batches.count() == 0


# Synthetic lines, intentionally malformed for this test.
@pytest.mark.parametrize(
    "text",
    [
        "",
        "null",
        "plain text",
        VALID_LINE[:-3],
        f"[{VALID_LINE}]",
        f"{VALID_LINE} tail",
        f"{VALID_LINE},{VALID_LINE}",
        f"{VALID_LINE}]}}",
        VALID_LINE.replace("50.0", '"high"'),
        VALID_LINE.replace('"', "'"),
    ],
)
def test_strict_parsing_reports_location_of_malformed_line(spark, text):
    with pytest.raises(PySparkException, match="malformed batch in a at line 1"):
        parse_batches(lines(spark, VALID_LINE, text)).collect()


def test_strict_parsing_accepts_nan_null_elements_and_crlf(spark):
    text = json.dumps(make_batch(None, [reading(0, value=math.nan), None])) + "\r"
    readings = parse_batches(lines(spark, text)).first().readings
    assert math.isnan(readings[0].value) and readings[1] is None


def test_permissive_decoding_keeps_only_fields_matching_schema(spark):
    # Synthetic lines, intentionally irregular for this test.
    raw_lines = [
        ' { "batch_id": "x", "batch_id": "y\\u00fc", "readings": [1, null] } ',
        '{"batch_id": 7, "Batch_id": "z", "readings": {"0": {}}}',
        '{"batch_id": "x", "readings": "[]"} {}',
        "",
    ]
    decoded = decode_batches(lines(spark, *raw_lines))
    assert collect_sorted_rows(
        decoded, "line_number", "parsed", "batch_id", "readings"
    ) == [
        (0, True, "yü", [None, None]),
        (1, True, None, None),
        (2, False, None, None),
        (3, False, None, None),
    ]


@pytest.mark.parametrize("read", [parse_batches, decode_batches])
def test_custom_schema_reads_additional_fields(spark, read):
    schema = schemas.batch_schema(
        build_schema(firmware=STRING), build_schema(battery=LONG)
    )
    payload = make_batch("b1", [reading(0, battery=80, other=1)], firmware="2.1")
    batch = read(lines(spark, payload), schema).first()
    assert (batch.firmware, batch.readings[0].battery) == ("2.1", 80)
