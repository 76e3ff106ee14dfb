"""Detect schema drift in device JSON payloads and expand undeclared fields into columns."""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    flatten,
    inline,
    is_variant_null,
    lit,
    map_entries,
    map_filter,
    nvl,
    parse_json,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)

from meterloom import schemas
from meterloom.functions.json_values import decode_json_fields, json_type
from meterloom.plans.ingest.validation import OK, parse_reading_fields
from meterloom.schemas import LINEAGE_COLUMNS
from meterloom.sources.ndjson import with_json_members

DECLARED_FIELDS = {"batch": schemas.BATCH.names, "reading": schemas.READING.names}

# Per scope, the map column that holds undeclared fields as JSON text until they are expanded.
EXTRAS_COLUMNS = {"batch": "batch_extras", "reading": "reading_extras"}

_ENTRY_SCHEMA = "struct<scope: string, member_name: string, text: string>"
_INTEGER_PATTERN = r"\A-?\d{1,18}\z"
_SAFE_NAME_PATTERN = re.compile(r"[a-z0-9_]{1,64}")


def build_drift_report(lines: DataFrame) -> DataFrame:
    """Count batch and reading fields by name and JSON type, with the first and last source file."""

    def describe_fields(scope: str, fields: Column) -> Column:
        return transform(
            map_entries(fields),
            lambda entry: struct(
                lit(scope).alias("scope"),
                entry["key"].alias("member_name"),
                json_type(entry["value"]).alias("json_type"),
            ),
        )

    fields = col("members")
    observed_fields = col("seen")
    readings = array_compact(parse_reading_fields(fields))
    reading_fields = flatten(
        transform(readings, lambda reading: describe_fields("reading", reading))
    )
    # Emit each field one extra time per line to count lines without a distinct aggregate.
    field_lists = array(
        struct(observed_fields.alias("listed"), lit(False).alias("once_per_line")),
        struct(
            array_distinct(observed_fields).alias("listed"),
            lit(True).alias("once_per_line"),
        ),
    )
    is_declared = when(
        col("scope") == "batch", col("member_name").isin(DECLARED_FIELDS["batch"])
    )
    return (
        with_json_members(lines)
        .withColumn(
            "seen",
            concat(describe_fields("batch", fields), nvl(reading_fields, array())),
        )
        .select("source_file", inline(field_lists))
        .select("source_file", "once_per_line", inline("listed"))
        .groupBy("scope", "member_name", "json_type")
        .agg(
            count_if(~col("once_per_line")).alias("occurrences"),
            count_if("once_per_line").alias("line_count"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
        )
        .withColumn(
            "declared",
            is_declared.otherwise(col("member_name").isin(DECLARED_FIELDS["reading"])),
        )
    )


def parse_batches_with_extras(validated_lines: DataFrame) -> DataFrame:
    """Parse valid lines into typed batches, preserving undeclared fields in map columns."""

    def extract_extras(scope: str, fields: Column) -> Column:
        undeclared = map_filter(
            fields, lambda name, _: ~name.isin(DECLARED_FIELDS[scope])
        )
        serialized = transform_values(
            undeclared, lambda _, value: when(~is_variant_null(value), to_json(value))
        )
        return serialized.alias(EXTRAS_COLUMNS[scope])

    def parse_reading(fields: Column) -> Column:
        return struct(
            *decode_json_fields(fields, schemas.READING),
            extract_extras("reading", fields),
        )

    fields = col("members")
    return validated_lines.filter(col("verdict") == OK).select(
        *decode_json_fields(fields, schemas.ENVELOPE),
        extract_extras("batch", fields),
        transform(parse_reading_fields(fields), parse_reading).alias("readings"),
        *LINEAGE_COLUMNS,
    )


@dataclass(frozen=True)
class UndeclaredField:
    """An undeclared field and its inferred SQL type, or ``json`` if no type fits all its values."""

    scope: str
    name: str
    kind: str

    @property
    def column_name(self) -> str:
        """A Parquet-safe column name that stays unique when JSON keys differ only by case."""
        if _SAFE_NAME_PATTERN.fullmatch(self.name):
            return f"{self.scope}__{self.name}"
        digest = hashlib.sha256(self.name.encode()).hexdigest()[:12]
        sanitized_name = re.sub(r"[^a-z0-9]+", "_", self.name.lower())[:48]
        return f"{self.scope}_{digest}__{sanitized_name}"

    def column(self) -> Column:
        """Return the field's value, with its scope and original name as column metadata."""
        text = col(EXTRAS_COLUMNS[self.scope])[self.name]
        value = text if self.kind == "json" else parse_json(text).cast(self.kind)
        return value.alias(
            self.column_name, metadata={"scope": self.scope, "member": self.name}
        )


def infer_undeclared_fields(readings: DataFrame) -> list[UndeclaredField]:
    """Infer the type of each undeclared field in flattened batches, including all-null fields."""
    text = col("text")
    inferred_type = (
        when(text.startswith('"'), "string")
        .when(text.isin("true", "false"), "boolean")
        .when(text.startswith("{") | text.startswith("["), "json")
        .when(text.rlike(_INTEGER_PATTERN), "bigint")
        .when(text.isNotNull(), "double")
    )
    field_rows = (
        readings.select(inline(_extra_entries()))
        .groupBy("scope", "member_name")
        .agg(collect_set(inferred_type).alias("kinds"))
        .collect()
    )
    fields = (
        UndeclaredField(row.scope, row.member_name, _resolve_common_type(row.kinds))
        for row in field_rows
    )
    return sorted(fields, key=lambda field: (field.scope, field.name))


def expand_undeclared_fields(
    readings: DataFrame, fields: Sequence[UndeclaredField]
) -> DataFrame:
    """Replace the extras maps, if present, with one column per undeclared field."""
    return readings.select("*", *(field.column() for field in fields)).drop(
        *EXTRAS_COLUMNS.values()
    )


def compute_field_coverage(wide_readings: DataFrame) -> DataFrame:
    """Count the rows and devices with a non-null value for each expanded undeclared field."""
    field_entries = [
        when(
            col(field.name).isNotNull(),
            _build_entry(
                field.metadata["scope"], lit(field.metadata["member"]), lit("")
            ),
        )
        for field in wide_readings.schema
        if "member" in field.metadata
    ]
    non_null_entries = array_compact(
        array(*field_entries).cast(f"array<{_ENTRY_SCHEMA}>")
    )
    return (
        wide_readings.select("device_id", inline(non_null_entries))
        .groupBy("scope", "member_name")
        .agg(
            count("*").alias("filled_rows"),
            count_distinct("device_id").alias("device_count"),
        )
    )


def _build_entry(scope: str, name: Column, text: Column) -> Column:
    return struct(
        lit(scope).alias("scope"), name.alias("member_name"), text.alias("text")
    )


def _extra_entries() -> Column:
    def build_scope_entries(scope: str) -> Column:
        pairs = map_entries(coalesce(EXTRAS_COLUMNS[scope], create_map()))
        return transform(
            pairs, lambda pair: _build_entry(scope, pair["key"], pair["value"])
        )

    return concat(*map(build_scope_entries, EXTRAS_COLUMNS))


def _resolve_common_type(type_names: Sequence[str]) -> str:
    if len(type_names) == 1:
        return type_names[0]
    return "double" if set(type_names) == {"bigint", "double"} else "json"
