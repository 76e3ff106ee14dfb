"""Interval overlap detection that avoids enumerating a potentially quadratic number of pairs.

Interval starts are ranked within each key, so each interval covers a range of ranks. Two
intervals overlap if and only if the start of one lies in the range of the other. Each range is
split into aligned power-of-two blocks, as in a segment tree, and each start belongs to one block
per level. Grouping by block then matches ranges to starts using O(log n) rows per interval.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    inline,
    length,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from meterloom.operators.keys import attach
from meterloom.operators.series import SUM, WindowFrame, RunningAggregate, Series
from meterloom.sinks.scratch import materialize


def earliest_overlap(
    intervals_df: DataFrame,
    by: Sequence[str],
    start_col: str,
    end_col: str,
    id_col: str,
) -> DataFrame:
    """For each closed interval, find the minimum id among overlapping intervals with the same key.

    ``id_col`` must be unique within a key. Returns the key, ``id_col`` and ``earliest_overlap``,
    which is the interval's own id if no overlapping interval has a lower one.
    """
    ranges_df = materialize(
        _to_rank_ranges(intervals_df, by, start_col, end_col, id_col), "rank-ranges"
    )
    blocks_df = _assign_range_blocks(ranges_df, by, id_col)
    block_keys = [*by, "_level", "_block"]
    is_start = col("_is_start")
    min_ids_df = blocks_df.groupBy(*block_keys).agg(
        F.min(when(is_start, col(id_col))).alias("_least_start"),
        F.min(when(~is_start, col(id_col))).alias("_least_range"),
    )
    overlap_id = when(is_start, col("_least_range")).otherwise(col("_least_start"))
    return (
        attach(
            blocks_df, min_ids_df.filter(col("_least_range").isNotNull()), block_keys
        )
        .groupBy(*by, id_col)
        .agg(F.min(overlap_id).alias("earliest_overlap"))
    )


def _to_rank_ranges(
    intervals_df: DataFrame,
    by: Sequence[str],
    start_col: str,
    end_col: str,
    id_col: str,
) -> DataFrame:
    """Convert each interval to a half-open rank range from its own start to ``_until``."""
    endpoints_df = intervals_df.select(
        *by, id_col, posexplode(array(start_col, end_col)).alias("_is_end", "_at")
    )
    start_flag = 1 - col("_is_end")
    start_counts = Series.of(endpoints_df, by, ["_at", "_is_end", id_col]).with_running(
        _starts=RunningAggregate(SUM, start_flag),
        _intervals=RunningAggregate(SUM, start_flag, WindowFrame.ALL),
    )
    return start_counts.rows.groupBy(*by, id_col, "_intervals").agg(
        (F.min("_starts") - 1).alias("_from"), F.max("_starts").alias("_until")
    )


def _assign_range_blocks(
    ranges_df: DataFrame, by: Sequence[str], id_col: str
) -> DataFrame:
    """For each level, emit the block containing the start and up to two that tile the range."""

    def get_block_index(rank: Column) -> Column:
        return call_function("shiftright", rank, col("_level"))

    def build_entry(block: Column, is_start: bool) -> Column:
        return struct(block.alias("_block"), lit(is_start).alias("_is_start"))

    # Blocks in [low, high) are fully contained in the range. A block is needed at this level
    # only if its parent extends beyond the range, which can happen at either end.
    low = get_block_index(col("_from") - 1) + 1
    high = get_block_index(col("_until"))
    candidates = array(
        build_entry(get_block_index(col("_from")), True),
        build_entry(when((low < high) & (low % 2 == 1), low), False),
        build_entry(when((low < high) & (high % 2 == 1), high - 1), False),
    )
    levels = sequence(lit(0), length(F.bin("_intervals")) - 1)
    return (
        ranges_df.withColumn("_level", explode(levels))
        .select(*by, id_col, "_level", inline(candidates))
        .filter(col("_block").isNotNull())
    )
