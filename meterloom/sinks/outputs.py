"""The output directory of a run: four sorted Parquet tables and JSON reports."""

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterloom import schemas
from meterloom.schemas import READING_POS
from meterloom.sinks import files
from meterloom.sinks.scratch import scratch_path
from meterloom.sinks.tables import sort_by_key, write_table


@dataclass(frozen=True)
class OutputTable:
    """A published table and the natural key that it is sorted by."""

    name: str
    schema: StructType
    sort_key: tuple[str, ...]


CURATED = OutputTable(
    "readings_curated", schemas.CURATED, ("device_id", "ts", "batch_id")
)
ANOMALIES = OutputTable("dq_anomalies", schemas.ANOMALIES, schemas.ANOMALY_KEY)
HOURLY = OutputTable("hourly_aggregates", schemas.HOURLY, schemas.DEVICE_HOUR_KEY)
BILLING = OutputTable("hourly_billing", schemas.BILLING, schemas.BILLING_KEY)
TABLES = (CURATED, ANOMALIES, HOURLY, BILLING)

SUMMARY = "dq_summary"


@dataclass(frozen=True)
class OutputFolder:
    """Stores tables as ``<name>.parquet`` and reports as ``<name>.json``."""

    spark: SparkSession
    path: str

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "OutputFolder":
        """Return a new output directory in the session's shared scratch space."""
        return cls(spark, scratch_path(spark, "output"))

    def table_path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.path}/{name}.parquet"

    def write(self, table: OutputTable, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` sorted by key, and read it back.

        Sorting evaluates its input twice, to sample and to shuffle, so cache expensive inputs.
        """
        tiebreak_cols = [READING_POS] if READING_POS in df.columns else []
        sorted_df = sort_by_key(df, [*table.sort_key, *tiebreak_cols]).drop(READING_POS)
        return write_table(sorted_df, self.table_path(table.name))

    def read(self, table: OutputTable) -> DataFrame:
        """Read the table using its declared schema."""
        return self.spark.read.schema(table.schema).parquet(self.table_path(table.name))

    def write_report(self, name: str, report: dict[str, Any]) -> None:
        """Write the named JSON report, overwriting any existing one."""
        files.write_text(
            self.spark, self.report_path(name), json.dumps(report, indent=2) + "\n"
        )

    def read_report(self, name: str) -> dict[str, Any]:
        """Read the named JSON report."""
        return json.loads(files.read_text(self.spark, self.report_path(name)))

    def report_path(self, name: str) -> str:
        """Return the path of the named report."""
        return f"{self.path}/{name}.json"
