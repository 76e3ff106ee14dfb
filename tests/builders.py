"""Test data builders with defaults, so each test specifies only the relevant fields."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterloom import schemas
from meterloom.sources.tables import TABLE_SCHEMAS

START = datetime(2025, 9, 30, tzinfo=UTC)
HOUR = 3600


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after 2025-09-30 00:00 UTC."""
    return START + timedelta(seconds=seconds)


def iso_timestamp(seconds: float) -> str:
    return at(seconds).isoformat(timespec="milliseconds").replace("+00:00", "Z")


def reading(seconds: float | None, **fields) -> dict:
    """Build one element of a batch's ``readings`` array."""
    ts = None if seconds is None else iso_timestamp(seconds)
    return {"ts": ts, "value": 50.0, "rate": 1.0, "state": "ACTIVE", **fields}


def make_batch(batch_id: str | None, readings: list | None, **fields) -> dict:
    """Build a raw batch payload as sent by a device."""
    envelope = {
        "device_id": "d1",
        "site_id": "s1",
        "device_type": "pump",
        "ingested_at": iso_timestamp(0),
    }
    return {"batch_id": batch_id, **envelope, "readings": readings, **fields}


def batches(spark: SparkSession, *payloads: dict, source_file: str = "a") -> DataFrame:
    """Build a raw batches DataFrame, defaulting to consecutive lines of one source file."""
    rows = [
        {"source_file": source_file, "line_number": n, **payload}
        for n, payload in enumerate(payloads)
    ]
    return make_df(spark, schemas.RAW_BATCHES, rows)


def lines(
    spark: SparkSession, *records: str | dict, source_file: str = "a"
) -> DataFrame:
    rows = [
        {
            "source_file": source_file,
            "line_number": line_number,
            "line_text": _to_json_line(record),
        }
        for line_number, record in enumerate(records)
    ]
    return make_df(spark, schemas.RAW_LINES, rows)


def sample(seconds: float | None, **fields) -> dict:
    """Build one ``flat_readings`` row."""
    ts = None if seconds is None else at(seconds)
    return {
        **make_batch("b", None),
        **reading(None),
        "ts": ts,
        "ingested_at": ts,
        **fields,
    }


def make_readings_df(
    spark: SparkSession, *samples: dict, first_id: int = 0
) -> DataFrame:
    rows = [{"reading_id": n, **row} for n, row in enumerate(samples, first_id)]
    return make_df(spark, schemas.FLAT_READINGS, rows)


def device(device_id: str = "d1", **fields) -> dict:
    defaults = {"site_id": "s1", "device_type": "pump", "expected_interval_s": 60}
    return {"device_id": device_id, **defaults, "commissioned_at": at(0), **fields}


def registry(spark: SparkSession, *devices: dict) -> DataFrame:
    return make_df(spark, schemas.DEVICES, list(devices) or [device()])


def make_rate_card_df(spark: SparkSession, **unit_prices: float | None) -> DataFrame:
    rows = [
        {"device_type": device_type, "unit_price": price, "currency": "EUR"}
        for device_type, price in (unit_prices or {"pump": 0.5}).items()
    ]
    return make_df(spark, schemas.RATE_CARD, rows)


def make_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_tables(tables_dir: Path, **rows: list[dict]) -> str:
    """Write all telemetry tables as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, rows.get(name, [])), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


def write_data_folder(data_dir: Path, files: dict[str, list[str | dict]]) -> str:
    """Add NDJSON files to a data directory, with a single-row device registry and rate card."""
    readings_dir = data_dir / "raw" / "readings"
    readings_dir.mkdir(parents=True, exist_ok=True)
    for name, records in files.items():
        (readings_dir / name).write_bytes(
            "".join(f"{_to_json_line(record)}\n" for record in records).encode()
        )
    header = ",".join(schemas.DEVICES.names)
    (data_dir / "devices.csv").write_text(
        f"{header}\nd1,s1,pump,60,{iso_timestamp(0)}\n"
    )
    (data_dir / "rate_card.csv").write_text(
        "device_type,unit_price,currency\npump,0.5,EUR\n"
    )
    return str(data_dir)


def _to_json_line(record: str | dict) -> str:
    return record if isinstance(record, str) else json.dumps(record)


def _to_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))
