"""Ingestion jobs that produce curated readings, with varying levels of input validation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from meterloom.plans.ingest import drift, validation
from meterloom.plans.ingest.curation import (
    cached_screen,
    deduplicate_batches,
    kept_readings,
)
from meterloom.plans.quality.summary import count_ingest
from meterloom.schemas import LINEAGE_COLUMNS
from meterloom.session import run_concurrently
from meterloom.sinks.outputs import CURATED, OutputFolder
from meterloom.sinks.scratch import cached
from meterloom.sinks.tables import write_table

ACCEPTED = "accepted_batches"
QUARANTINE = "quarantine"
CURATION_REPORT = "curation_report"
VALIDATION_REPORT = "validation_report"


@dataclass(frozen=True)
class ValidatedLines:
    """The accepted and quarantine tables. Every input line is routed to exactly one."""

    accepted: DataFrame
    quarantine: DataFrame

    def verdicts(self) -> DataFrame:
        """Return the source file, line number and validation verdict of each line."""
        accepted_verdicts = self.accepted.select(
            *LINEAGE_COLUMNS, lit(validation.OK).alias("verdict")
        )
        return accepted_verdicts.unionByName(
            self.quarantine.select(*LINEAGE_COLUMNS, "verdict")
        )


def write_curated(
    batches: DataFrame, devices: DataFrame, out: OutputFolder
) -> dict[str, int]:
    """Write the curated readings, then write and return a report of retained and dropped counts."""
    with cached_screen(deduplicate_batches(batches), devices) as screened:
        report = count_ingest(screened)
        out.write(CURATED, kept_readings(screened))
    out.write_report(CURATION_REPORT, report)
    return report


def validate_and_route_lines(lines: DataFrame, out: OutputFolder) -> ValidatedLines:
    """Write valid lines as typed batches and malformed lines to the quarantine table."""
    with cached(validation.validate_lines(lines)) as validated:
        accepted, quarantine = run_concurrently(
            out.spark,
            lambda: write_table(
                validation.accepted_batches(validated), out.table_path(ACCEPTED)
            ),
            lambda: write_table(
                validation.get_rejected_lines(validated), out.table_path(QUARANTINE)
            ),
        )
    return ValidatedLines(accepted, quarantine)


def write_validated(
    lines: DataFrame, devices: DataFrame, out: OutputFolder
) -> dict[str, int]:
    """Validate and curate raw lines, then write and return the line counts by outcome.

    Validation runs before deduplication, so a valid retry replaces a malformed first delivery.
    """
    routed_lines = validate_and_route_lines(lines, out)
    curation_report = write_curated(routed_lines.accepted, devices, out)
    rejected_count = routed_lines.quarantine.count()
    report = {
        "lines_read": rejected_count + curation_report["batches_total"],
        "lines_rejected": rejected_count,
        "lines_discarded_as_retries": curation_report["batches_duplicate_discarded"],
        "lines_kept": curation_report["batches_unique"],
    }
    out.write_report(VALIDATION_REPORT, report)
    return report


def write_with_schema_evolution(
    lines: DataFrame, devices: DataFrame, out: OutputFolder
) -> DataFrame:
    """Like ``write_validated``, but add a column per undeclared field and return the curated table.

    The column count is unbounded, so firmware that encodes data in field names makes the table
    very wide. Use ``drift.build_drift_report`` to check for this beforehand.
    """
    with cached(validation.validate_lines(lines)) as validated:
        write_table(
            validation.get_rejected_lines(validated), out.table_path(QUARANTINE)
        )
        with cached_screen(
            deduplicate_batches(drift.parse_batches_with_extras(validated)), devices
        ) as screened:
            undeclared_fields = drift.infer_undeclared_fields(screened)
            return out.write(
                CURATED,
                drift.expand_undeclared_fields(
                    kept_readings(screened), undeclared_fields
                ),
            )
