"""Input and output schemas, and the key columns shared across jobs."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()

LINEAGE_COLUMNS = ("source_file", "line_number")
MEASURE_COLUMNS = ("value", "rate", "temperature")
DEVICE_HOUR_KEY = ("device_id", "hour_utc")
ANOMALY_KEY = ("rule_id", "device_id", "ts")
BILLING_KEY = ("site_id", "hour_utc", "device_type")

# A curated reading's index in its batch's array. Breaks timestamp ties and isn't published.
READING_POS = "reading_pos"


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Concatenate ``base_schemas`` and append the keyword arguments as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


LINEAGE = build_schema(source_file=STRING, line_number=LONG)
ENVELOPE = build_schema(
    batch_id=STRING,
    device_id=STRING,
    site_id=STRING,
    device_type=STRING,
    ingested_at=STRING,
)
MEASUREMENT = build_schema(value=DOUBLE, rate=DOUBLE, state=STRING, temperature=DOUBLE)
READING = build_schema(build_schema(ts=STRING), MEASUREMENT)


def batch_schema(
    extra_envelope: StructType | None = None, extra_reading: StructType | None = None
) -> StructType:
    """Build the schema of an uploaded batch. Extra fields declared here become curated columns."""
    reading_schema = build_schema(READING, extra_reading or build_schema())
    return build_schema(
        ENVELOPE, extra_envelope or build_schema(), readings=ArrayType(reading_schema)
    )


BATCH = batch_schema()
RAW_BATCHES = build_schema(BATCH, LINEAGE)
RAW_LINES = build_schema(LINEAGE, line_text=STRING)
FLAT_READINGS = build_schema(
    build_schema(
        reading_id=LONG,
        batch_id=STRING,
        device_id=STRING,
        site_id=STRING,
        device_type=STRING,
    ),
    build_schema(ingested_at=TIMESTAMP, ts=TIMESTAMP),
    MEASUREMENT,
)

REGISTRY_ENTRY = build_schema(
    site_id=STRING,
    device_type=STRING,
    expected_interval_s=LONG,
    commissioned_at=TIMESTAMP,
)
DEVICES = build_schema(build_schema(device_id=STRING), REGISTRY_ENTRY)
DEVICE_CHANGES = build_schema(
    DEVICES, change_id=LONG, change_kind=STRING, changed_at=TIMESTAMP
)
RATE_CARD = build_schema(device_type=STRING, unit_price=DOUBLE, currency=STRING)
RATE_CHANGES = build_schema(RATE_CARD, revision_id=LONG, valid_from=TIMESTAMP)

CURATED = build_schema(ENVELOPE, LINEAGE, build_schema(ts=TIMESTAMP), MEASUREMENT)
ANOMALIES = build_schema(
    rule_id=STRING,
    device_id=STRING,
    site_id=STRING,
    ts=TIMESTAMP,
    severity=STRING,
    batch_id=STRING,
    details=STRING,
)
HOURLY = build_schema(
    device_id=STRING,
    site_id=STRING,
    device_type=STRING,
    hour_utc=TIMESTAMP,
    samples_count=LONG,
    value_avg=DOUBLE,
    value_min=DOUBLE,
    value_max=DOUBLE,
    delivered_units=DOUBLE,
    active_seconds=LONG,
)
BILLING = build_schema(
    site_id=STRING,
    hour_utc=TIMESTAMP,
    device_type=STRING,
    total_delivered_units=DOUBLE,
    amount=DOUBLE,
    currency=STRING,
)
