"""Typed access to JSON with an unreliable schema, using Spark's VARIANT type."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    schema_of_variant,
    size,
    struct,
    transform,
    try_parse_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StructType,
    VariantType,
)

from meterloom.functions.evaluation import bound

JSON_OBJECT_TYPE = "map<string,variant>"


def parse_json_object(line: Column) -> Column:
    """Parse a line into a map of fields. Return null unless it is exactly one valid JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the line is
    wrapped in a two-element array with its own hash as a sentinel, which the line cannot contain.
    Trailing content then causes either a syntax error or a sentinel mismatch.
    """
    sentinel = xxhash64(line)
    wrapped = concat(lit("["), line, lit(","), sentinel.cast("string"), lit("]"))

    def extract_object(pair: Column) -> Column:
        is_valid = (size(pair) == 2) & (get(pair, 1).try_cast("long") == sentinel)
        return when(is_valid, get(pair, 0).try_cast(JSON_OBJECT_TYPE))

    return bound(try_parse_json(wrapped).try_cast("array<variant>"), extract_object)


def json_type(value: Column) -> Column:
    """Return the JSON type name: string, number, boolean, array, object or null (also if absent)."""

    def to_type_name(variant_schema: Column) -> Column:
        return (
            when(variant_schema.isNull() | (variant_schema == "VOID"), "null")
            .when(variant_schema == "STRING", "string")
            .when(variant_schema == "BOOLEAN", "boolean")
            .when(variant_schema.startswith("ARRAY"), "array")
            .when(variant_schema.startswith("OBJECT"), "object")
            .otherwise("number")
        )

    return bound(schema_of_variant(value), to_type_name)


def decode(value: Column, data_type: DataType) -> Column:
    """Cast to ``data_type``, returning null on a JSON type mismatch (``"5"`` is not a number)."""
    if isinstance(data_type, StructType):
        return bound(
            value.try_cast(JSON_OBJECT_TYPE),
            lambda obj: when(
                obj.isNotNull(), struct(*decode_json_fields(obj, data_type))
            ),
        )
    if isinstance(data_type, ArrayType):
        elements = value.try_cast("array<variant>")
        return transform(
            elements, lambda element: decode(element, data_type.elementType)
        )
    if isinstance(data_type, MapType | VariantType):
        return value.try_cast(data_type)
    return when(
        json_type(value) == _scalar_json_type(data_type), value.try_cast(data_type)
    )


def decode_json_fields(obj: Column, schema: StructType) -> list[Column]:
    """Decode one column per schema field, matching JSON keys by exact name."""
    return [
        decode(obj[field.name], field.dataType).alias(field.name) for field in schema
    ]


def _scalar_json_type(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "number"
    return "boolean" if isinstance(data_type, BooleanType) else "string"
