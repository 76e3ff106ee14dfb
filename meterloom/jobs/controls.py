"""Control counts for reconciling the output of a lossless run with its source data."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from meterloom.jobs.ingest import QUARANTINE
from meterloom.plans.ingest.drift import compute_field_coverage
from meterloom.sinks.outputs import ANOMALIES, BILLING, CURATED, HOURLY, OutputFolder

# Maps each section to its table and the column to group row counts by.
_SECTIONS = {
    "quarantine": (QUARANTINE, "source_file"),
    "curated": (CURATED.name, "source_file"),
    "anomalies": (ANOMALIES.name, "rule_id"),
    "hourly": (HOURLY.name, "device_id"),
    "billing": (BILLING.name, "currency"),
}


def compute_control_counts(out: OutputFolder) -> DataFrame:
    """Return the output's ``row_count`` per ``section`` and ``name``, plus the billed ``amount``.

    The ``batch`` and ``reading`` sections count curated rows that populate each undeclared field.
    """
    tables = {
        name: out.spark.read.parquet(out.table_path(name))
        for name, _ in _SECTIONS.values()
    }
    field_coverage = compute_field_coverage(tables[CURATED.name]).select(
        "scope", "member_name", "filled_rows"
    )
    counts = [field_coverage.toDF("section", "name", "row_count")]
    for section, (name, column) in _SECTIONS.items():
        amount_aggs = [F.sum("amount").alias("amount")] if name == BILLING.name else []
        grouped = tables[name].groupBy(
            lit(section).alias("section"), col(column).alias("name")
        )
        counts.append(grouped.agg(count("*").alias("row_count"), *amount_aggs))
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), counts)
