"""Validate raw NDJSON lines against the batch schema so invalid lines can be quarantined."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    isnull,
    lit,
    transform,
    when,
)
from pyspark.sql.types import StructType

from meterloom import schemas
from meterloom.functions.json_values import (
    JSON_OBJECT_TYPE,
    decode,
    decode_json_fields,
    json_type,
)
from meterloom.schemas import MEASURE_COLUMNS, LINEAGE_COLUMNS, STRING
from meterloom.sources.ndjson import with_json_members

OK = "ok"
QUARANTINE_SCHEMA = schemas.build_schema(
    schemas.LINEAGE, verdict=STRING, line_text=STRING
)

_TS_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add each line's parsed ``members`` and a ``verdict`` set by the first matching rule.

    - ``not_json``: the line isn't exactly one standard JSON object.
    - ``bad_envelope``: batch_id or device_id isn't a non-empty string.
    - ``bad_readings``: readings isn't an array containing only objects.
    - ``bad_ts``: a ts isn't a valid timestamp in the format ``2025-09-30T07:15:02.481Z``.
    - ``bad_measure``: a value, rate or temperature is neither a number nor null.
    - ``ok``: none of the above. Out-of-range values are left to the quality rules.
    """
    fields = col("members")
    readings = col("_readings")
    verdict = (
        when(fields.isNull(), "not_json")
        .when(
            ~(_is_valid_id(fields["batch_id"]) & _is_valid_id(fields["device_id"])),
            "bad_envelope",
        )
        .when(readings.isNull() | exists(readings, isnull), "bad_readings")
        .when(exists(readings, _has_invalid_ts), "bad_ts")
        .when(exists(readings, _has_invalid_measure), "bad_measure")
        .otherwise(OK)
    )
    return (
        with_json_members(lines)
        .withColumn("_readings", parse_reading_fields(fields))
        .withColumn("verdict", verdict)
        .drop("_readings")
    )


def parse_reading_fields(batch_fields: Column) -> Column:
    """Parse each of a batch's readings into a field map, or null if it isn't a JSON object."""
    elements = batch_fields["readings"].try_cast("array<variant>")
    return transform(elements, lambda element: element.try_cast(JSON_OBJECT_TYPE))


def accepted_batches(
    validated_lines: DataFrame, schema: StructType = schemas.BATCH
) -> DataFrame:
    """Parse valid lines into typed batches with lineage columns."""
    accepted_lines = validated_lines.filter(col("verdict") == OK)
    return accepted_lines.select(
        *decode_json_fields(col("members"), schema), *LINEAGE_COLUMNS
    )


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return lines that failed validation, with their verdict and original text."""
    return validated_lines.filter(col("verdict") != OK).select(*QUARANTINE_SCHEMA.names)


def _is_valid_id(value: Column) -> Column:
    return coalesce(decode(value, STRING) != "", lit(False))


def _has_invalid_ts(reading: Column) -> Column:
    # Only a JSON string can match the pattern, so no separate type check is needed.
    text = reading["ts"].try_cast("string")
    return when(text.rlike(_TS_PATTERN), text.try_cast("timestamp")).isNull()


def _has_invalid_measure(reading: Column) -> Column:
    measures = array(*(reading[name] for name in MEASURE_COLUMNS))
    return exists(measures, lambda measure: ~json_type(measure).isin("number", "null"))
