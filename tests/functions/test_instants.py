from datetime import UTC, date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from meterloom.functions import instants
from tests.builders import HOUR, at
from tests.compare import collect_sorted_rows


def evaluate(spark, *columns):
    aliased_cols = (column.alias(f"c{index}") for index, column in enumerate(columns))
    return collect_sorted_rows(spark.range(1).select(*aliased_cols))[0]


def test_pre_epoch_timestamp_floors_to_utc_hour_and_date(spark):
    ts = lit(datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC))
    assert evaluate(
        spark,
        instants.truncate_to_hour(ts),
        instants.to_utc_date(ts),
        instants.format_utc_hour(ts),
    ) == (
        datetime(1969, 12, 31, 23, tzinfo=UTC),
        date(1969, 12, 31),
        "1969-12-31T23:00:00.000Z",
    )


def test_ceil_timestamp_rounds_up_unless_on_boundary(spark):
    rounded_cols = (
        instants.ceil_timestamp(lit(at(s)), HOUR) for s in (HOUR, HOUR + 0.000001)
    )
    assert evaluate(spark, *rounded_cols) == (at(HOUR), at(2 * HOUR))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("2025-09-30T01:00:02.481Z", at(HOUR + 2.481)),
        ("2025-09-30T03:00:00+02:00", at(HOUR)),
        ("2025-09-30T01:00:00", at(HOUR)),
        ("2025-09-30 01:00:00.000001", at(HOUR + 0.000001)),
        ("2025-09-30", at(0)),
        (None, None),
    ],
)
def test_parse_timestamp_defaults_to_utc_without_offset(spark, text, expected):
    assert evaluate(
        spark, instants.parse_timestamp(lit(text).cast("string"), "ts")
    ) == (expected,)


@pytest.mark.parametrize(
    "text", ["", "now", "2025", "07:15:00Z", "2025-09-31T00:00:00.000Z"]
)
def test_parse_timestamp_raises_on_invalid_input(spark, text):
    with pytest.raises(PySparkException, match="unreadable ts"):
        spark.range(1).select(instants.parse_timestamp(lit(text), "ts")).collect()
