"""Validate NDJSON lines as they arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from meterloom import schemas
from meterloom.incremental.job import IncrementalJob
from meterloom.jobs.ingest import ValidatedLines
from meterloom.plans.ingest import validation
from meterloom.session import run_concurrently
from meterloom.sinks.scratch import cached
from meterloom.sinks.store import Load, Store, Table

ACCEPTED_BATCHES = Table("accepted_batches", schemas.RAW_BATCHES)
QUARANTINE = Table("quarantine", validation.QUARANTINE_SCHEMA)


@dataclass
class LineQuarantine(IncrementalJob):
    """Append valid lines as typed batches and quarantine invalid lines in a single commit."""

    input_schema = schemas.RAW_LINES
    output = ACCEPTED_BATCHES

    store: Store

    def apply(self, load: Load, df: DataFrame) -> None:
        with cached(validation.validate_lines(df)) as validated_df:
            run_concurrently(
                self.store.spark,
                lambda: load.append(
                    ACCEPTED_BATCHES, validation.accepted_batches(validated_df)
                ),
                lambda: load.append(
                    QUARANTINE, validation.get_rejected_lines(validated_df)
                ),
            )

    def sorted_lines(self) -> ValidatedLines:
        """Return the stored accepted batches and quarantined lines."""
        snapshot = self.store.current()
        return ValidatedLines(
            snapshot.read(ACCEPTED_BATCHES), snapshot.read(QUARANTINE)
        )

    def verdicts_by_file(self) -> DataFrame:
        """Return the line count and first line number for each file and validation result."""
        return (
            self.sorted_lines()
            .verdicts()
            .groupBy("source_file", "verdict")
            .agg(
                count("*").alias("line_count"), F.min("line_number").alias("first_line")
            )
        )
