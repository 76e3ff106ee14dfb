"""Operational reports built on the anomaly table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, count, lit, try_divide, when

from meterloom.operators.spans import events_to_spans, merge_spans
from meterloom.plans.ingest.curation import deduplicate_batches
from meterloom.plans.quality.anomalies import (
    ERROR,
    SEVERITIES,
    WARNING,
    count_column_name,
    counts_by_rule,
)
from meterloom.plans.readings import filter_not_null, filter_has_device_and_ts
from meterloom.schemas import LINEAGE_COLUMNS


def group_into_incidents(anomalies: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Sessionize each device's anomalies into incidents, using ``gap_seconds`` as the timeout."""
    rule_flags = {f"fired_{rule}": col("rule_id") == rule for rule in SEVERITIES}
    events = filter_has_device_and_ts(anomalies).withColumns(
        {"anomaly_count": lit(1), "has_error": col("severity") == ERROR, **rule_flags}
    )
    aggregates = {
        "anomaly_count": F.sum,
        "has_error": bool_or,
        **dict.fromkeys(rule_flags, bool_or),
    }
    violated_rules = (when(col(f"fired_{rule}"), rule) for rule in sorted(SEVERITIES))
    return merge_spans(
        events_to_spans(events), ["device_id"], gap_seconds, **aggregates
    ).select(
        "device_id",
        "started_at",
        "ended_at",
        "anomaly_count",
        concat_ws(",", *violated_rules).alias("rule_ids"),
        when(col("has_error"), ERROR).otherwise(WARNING).alias("severity"),
    )


def build_scorecards(
    batches: DataFrame, readings: DataFrame, anomalies: DataFrame, devices: DataFrame
) -> DataFrame:
    """Count raw and deduplicated batches, readings and anomalies by rule per uploading device."""

    def count_by_device(df: DataFrame, name: str) -> DataFrame:
        return (
            filter_not_null(df, "device_id")
            .groupBy("device_id")
            .agg(count("*").alias(name))
        )

    deduplicated_batches = deduplicate_batches(
        batches.select("batch_id", "device_id", *LINEAGE_COLUMNS)
    )
    scorecards = count_by_device(batches, "batches_received")
    for device_metrics in (
        devices.select("device_id", lit(True).alias("registered")),
        count_by_device(deduplicated_batches, "batches_kept"),
        count_by_device(readings, "readings_kept"),
        anomalies.groupBy("device_id").agg(*counts_by_rule()),
    ):
        scorecards = scorecards.join(device_metrics, "device_id", "left")

    rule_counts = [col(count_column_name(rule)) for rule in SEVERITIES]
    return (
        scorecards.fillna(0)
        .fillna(False)
        .select(
            "device_id",
            "registered",
            "batches_received",
            "batches_kept",
            "readings_kept",
            *rule_counts,
            try_divide(1000 * sum(rule_counts), "readings_kept").alias(
                "anomalies_per_thousand"
            ),
        )
    )
