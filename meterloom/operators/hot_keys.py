"""Detects hot keys, which have too many rows for one task, and salts joins to mitigate the skew."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from meterloom.operators.keys import attach

GROUP_ROWS_OPTION = "spark.meterloom.groupRows"
PARTS_OPTION = "spark.meterloom.partsPerPartition"
TASK_ROWS_OPTION = "spark.meterloom.taskRows"
_DEFAULTS = {GROUP_ROWS_OPTION: 100_000, PARTS_OPTION: 4, TASK_ROWS_OPTION: 500_000}

# Caps the number of hot keys and of their splits, regardless of data size.
_MAX_PARTS = 20_000
# Key sizes only affect load balancing, so an estimate within a few percent is enough.
_SAMPLED_ROWS_AT_LIMIT = 1000


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys that need to be split across tasks.

    Attributes:
        holds_row: A predicate that is true for rows with a hot key.
        part_rows: The target number of rows per split.
        most_rows: The estimated row count of the hottest key.
    """

    holds_row: Column
    part_rows: int
    most_rows: int


def get_group_row_limit(spark: SparkSession) -> int:
    """Return the row count up to which a key is always processed by a single task."""
    return _get_int_option(spark, GROUP_ROWS_OPTION)


def estimate_task_count(rows: DataFrame) -> int:
    """Count the rows and return the number of tasks needed for each partition to fit in memory.

    Adaptive query execution (AQE) uses compressed sizes and never increases the shuffle partition
    count. Smaller tables still get up to one task per core, as long as each task has at least
    ``get_group_row_limit`` rows.
    """
    spark, row_count = rows.sparkSession, rows.count()
    min_tasks = min(
        spark.sparkContext.defaultParallelism, row_count // get_group_row_limit(spark)
    )
    return max(
        1, min_tasks, math.ceil(row_count / _get_int_option(spark, TASK_ROWS_OPTION))
    )


def find_hot_keys(rows: DataFrame, by: Sequence[str]) -> HotKeys | None:
    """Detect hot keys in one job that reads only the key columns, or return ``None`` if none exist.

    A key is hot if its size exceeds both ``get_group_row_limit`` and two splits of the whole table
    (half a shuffle partition by default). So there are always fewer hot keys than splits.
    """
    spark = rows.sparkSession
    key_hash = xxhash64(*by)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_splits = min(_MAX_PARTS, _get_int_option(spark, PARTS_OPTION) * num_partitions)
    row_limit = get_group_row_limit(spark)
    sample_weight = max(1, row_limit // _SAMPLED_ROWS_AT_LIMIT)
    # The rollup's grand total sorts first.
    top_keys = (
        rows.sample(1 / sample_weight, seed=0)
        .select(key_hash.alias("key"))
        .rollup("key")
        .agg((count("*") * sample_weight).alias("size"))
        .filter(col("size") > row_limit)
        .orderBy(desc("size"), asc_nulls_first("key"))
        .take(num_splits)
    )
    hot_keys = [
        row for row in top_keys[1:] if row.size > 2 * top_keys[0].size / num_splits
    ]
    if not hot_keys:
        return None
    rows_per_split = max(
        1, row_limit // 4, sum(row.size for row in hot_keys) // num_splits
    )
    return HotKeys(
        key_hash.isin([row.key for row in hot_keys]), rows_per_split, hot_keys[0].size
    )


def attach_salted(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = True,
) -> DataFrame:
    """Salted version of ``attach``, for rows that are cheap to scan and may contain duplicates.

    AQE detects skew from compressed sizes, so it misses skew caused by duplicate rows. Unless
    ``lookup`` is small enough for Spark to broadcast, this detects hot keys by row count, salts
    their rows, and replicates the lookup rows for those keys only.
    """
    hot_keys = None if _is_broadcastable(lookup) else find_hot_keys(rows, on)
    if hot_keys is None:
        return attach(rows, lookup, on, how, null_safe)
    num_salts = when(
        hot_keys.holds_row, math.ceil(hot_keys.most_rows / hot_keys.part_rows)
    ).otherwise(1)
    # Salt by partition id: content can't separate duplicates, and the id is stable on task retry.
    salted = rows.withColumn("_salt", pmod(spark_partition_id(), num_salts))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return attach(salted, replicated, [*on, "_salt"], how).drop("_salt")


def _get_int_option(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def _is_broadcastable(rows: DataFrame) -> bool:
    """The planner's own test: estimated bytes against ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
