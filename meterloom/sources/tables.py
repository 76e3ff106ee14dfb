"""Read telemetry tables stored as ``<name>.parquet`` in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline
from pyspark.sql.types import ArrayType, StructType

from meterloom import schemas

TABLE_SCHEMAS = {
    "raw_batches": schemas.RAW_BATCHES,
    "raw_lines": schemas.RAW_LINES,
    "flat_readings": schemas.FLAT_READINGS,
    "devices": schemas.DEVICES,
    "device_changes": schemas.DEVICE_CHANGES,
    "rate_card": schemas.RATE_CARD,
    "rate_changes": schemas.RATE_CHANGES,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        f"{tables_dir}/{name}.parquet"
    )


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables in the order given."""
    return [read_table(spark, tables_dir, name) for name in names]


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the flat feed, which has one row per delivered reading."""
    return read_table(spark, tables_dir, "flat_readings")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.range(0).select(inline(array().cast(ArrayType(schema)))).limit(0)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, ahead of expensive per-row work.

    Large tables already have enough partitions and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
