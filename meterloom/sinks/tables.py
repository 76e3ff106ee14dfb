"""Write Parquet tables in overwrite mode."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from meterloom.functions.instants import to_utc_date

EVENT_DAY = "event_day"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return _read_back(df, path)


def sort_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sort globally by the key with nulls last, so that part files are written in key order."""
    return df.orderBy(*map(asc_nulls_last, key))


def rebalance_by_event_day(
    df: DataFrame, time_col: str, sort_by: Sequence[str]
) -> DataFrame:
    """Add the UTC day of ``time_col``, then rebalance and sort for a write partitioned by day.

    Rebalancing gives a low-volume day one file and splits a high-volume day across many tasks.
    """
    return (
        df.withColumn(EVENT_DAY, to_utc_date(time_col))
        .hint("rebalance", EVENT_DAY)
        .sortWithinPartitions(EVENT_DAY, *map(asc_nulls_last, sort_by))
    )


def write_by_event_day(
    df: DataFrame, path: str, time_col: str, sort_by: Sequence[str]
) -> DataFrame:
    """Write sorted files partitioned by UTC day, and read them back."""
    return write_day_partitions(rebalance_by_event_day(df, time_col, sort_by), path)


def write_day_partitions(sorted_df: DataFrame, path: str) -> DataFrame:
    """Like ``write_by_event_day``, for rows that already have ``event_day`` as first sort key."""
    writer = sorted_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy(EVENT_DAY).parquet(path)
    return _read_back(sorted_df, path)


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path)
