"""Read the device registry and the rate card from CSV files with headers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    raise_error,
    regexp_count,
    regexp_replace,
    when,
)
from pyspark.sql.types import StructField, StructType

from meterloom import schemas
from meterloom.functions.instants import parse_timestamp

DEVICES_FILE = "devices.csv"
RATE_CARD_FILE = "rate_card.csv"

# As in RFC 4180, a quote within a field is escaped by doubling it.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "mode": "FAILFAST",
    "enforceSchema": False,
}


def read_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``devices.csv``, either a single file or a directory of part files."""
    return read_csv(spark, f"{data_dir}/{DEVICES_FILE}", schemas.DEVICES)


def read_rate_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``rate_card.csv``, a file or a folder of part files."""
    return read_csv(spark, f"{data_dir}/{RATE_CARD_FILE}", schemas.RATE_CARD)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the schema's columns by header name, ignoring extra columns.

    Empty fields become null. A missing column raises ``ValueError`` immediately, and a value that
    can't be cast to its declared type fails the job that evaluates it.

    Large files are split across tasks unless a first pass finds a multiline quoted field. In that
    case each file is read by one task, so store large multiline tables as multiple part files.
    """
    has_unclosed_quote = regexp_count("value", lit('"')) % 2 == 1
    is_multiline = not spark.read.text(path).filter(has_unclosed_quote).isEmpty()
    raw_df = spark.read.options(**_CSV_OPTIONS, multiLine=is_multiline).csv(path)
    missing_cols = [name for name in schema.names if name not in raw_df.columns]
    if missing_cols:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_cols)}")
    return raw_df.select(*(_cast_or_raise(field).alias(field.name) for field in schema))


def _cast_or_raise(field: StructField) -> Column:
    text = nullif(col(field.name), lit(""))
    if field.dataType == schemas.STRING:
        return text
    if field.dataType == schemas.TIMESTAMP:
        return parse_timestamp(text, field.name)
    # Spreadsheets and data frames export integers as floats (60.0) when a column contains nulls.
    normalized = (
        regexp_replace(text, r"\.0*$", "") if field.dataType == schemas.LONG else text
    )
    cast_error = raise_error(concat(lit(f"unreadable {field.name}: "), text))
    return coalesce(
        normalized.try_cast(field.dataType), when(text.isNotNull(), cast_error)
    )
