"""The run summary: file, batch, reading and anomaly counts for one run."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterloom.plans.ingest.curation import compute_ingest_funnel
from meterloom.plans.quality.anomalies import (
    ERROR,
    SEVERITIES,
    WARNING,
    count_column_name,
    counts_by_rule,
)
from meterloom.sinks.outputs import SUMMARY, OutputFolder


def count_ingest(screened: DataFrame) -> dict[str, int]:
    """Compute the ingest funnel counts and collect them as a dict."""
    return compute_ingest_funnel(screened).first().asDict()


def count_anomalies(anomalies: DataFrame) -> dict[str, int]:
    """Count anomalies per rule, including rules with no violations."""
    return dict(zip(SEVERITIES, anomalies.agg(*counts_by_rule()).first(), strict=True))


@dataclass(frozen=True)
class RunSummary:
    """Counters for a single run."""

    files_read: int
    ingest: Mapping[str, int]
    anomalies_by_rule: Mapping[str, int]
    duration_seconds: float

    @property
    def anomalies_by_severity(self) -> dict[str, int]:
        """Anomaly counts aggregated by rule severity."""
        counts = {ERROR: 0, WARNING: 0}
        for rule, count in self.anomalies_by_rule.items():
            counts[SEVERITIES[rule]] += count
        return counts

    def as_report(self) -> dict[str, Any]:
        """The nested form that is written as ``dq_summary.json``."""
        return {
            "files_read": self.files_read,
            **self.ingest,
            "anomalies_by_rule": dict(self.anomalies_by_rule),
            "anomalies_by_severity": self.anomalies_by_severity,
            "duration_seconds": round(self.duration_seconds, 2),
        }


def read_summary_counters(output_folder: OutputFolder) -> DataFrame:
    """Read the summary report and flatten its counters into one row, preserving field order."""
    report = output_folder.read_report(SUMMARY)
    top_level_columns = [
        name for name, value in report.items() if isinstance(value, int)
    ]
    nested_columns = [
        col(group)[key].alias(count_column_name(key))
        for group in ("anomalies_by_rule", "anomalies_by_severity")
        for key in report[group]
    ]
    return output_folder.spark.read.json(
        output_folder.report_path(SUMMARY), multiLine=True
    ).select(*top_level_columns, *nested_columns)
