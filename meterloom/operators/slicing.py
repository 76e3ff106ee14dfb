"""Range-partitions keys that are too large for one task into slices of their sort order.

Calendar periods are not sufficient: a single hour, a single timestamp or null timestamps can each
account for a large share of a table. Split points are instead sampled from the full sort order,
as in a range partitioner, but only for hot keys.

Each split point has a margin on either side. A margin spans ``reach`` sampled rows, so it is
guaranteed to contain at least that many table rows. Each split point and its two margin edges
are boundaries (``_marks``) that divide a key into zones::

    ... slice 0 ................|................ slice 1 ................|... slice 2 ...
        zone 0    |   zone 1  split  zone 2   |   zone 3    |   zone 4  split  zone 5
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    pmod,
    row_number,
    sort_array,
    when,
    xxhash64,
)

from meterloom.functions.evaluation import with_optimizer_barrier
from meterloom.functions.measures import floor_div
from meterloom.operators.hot_keys import find_hot_keys
from meterloom.operators.keys import sort_key

# A key's slices are numbered consecutively in sort order.
SLICE_COL = "_slice"
# 1 for a row in the margin bordering the next slice, -1 for the previous slice, otherwise 0.
MARGIN_COL = "_margin"

_SAMPLES_PER_SLICE = 256
_NODE_BITS = 8


@dataclass(frozen=True)
class SlicePlan:
    """Slice boundaries for a table's hot keys; ``is_cut`` is true for rows with a hot key."""

    is_cut: Column
    _place: Column
    _marks: pa.Array

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the slice and margin columns.

        A row's zone is the number of boundaries at or before its sort key. The lookup uses a search
        tree of at most two levels, each a broadcast table, to keep boundaries out of the query plan.
        """
        num_bits = len(self._marks).bit_length()
        num_levels = math.ceil(num_bits / _NODE_BITS)
        fan_out = 1 << math.ceil(num_bits / num_levels)
        rows = rows.withColumns(
            {"_place": when(self.is_cut, self._place), "_zone": when(self.is_cut, 0)}
        )
        for level in reversed(range(num_levels)):
            stride = fan_out**level
            nodes_df = _build_search_nodes(
                rows.sparkSession, self._marks[stride - 1 :: stride], fan_out
            )
            rows = _refine_zone(rows, nodes_df, fan_out)
        zone = coalesce("_zone", lit(0))
        margin = when(zone % 3 == 2, -1).otherwise(zone % 3)
        sliced_df = rows.withColumns(
            {SLICE_COL: floor_div(zone + 1, 3), MARGIN_COL: margin}
        )
        return sliced_df.drop("_place", "_zone")


def plan_slices(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    reach: int,
    sized_by: DataFrame,
) -> SlicePlan | None:
    """Choose split points for the hot keys of ``rows``, or return ``None`` if none are needed.

    Runs one job over the key columns of ``sized_by``, and a second over ``rows`` only if a hot key
    is found. The numbers of slices, samples and boundaries all have fixed upper bounds.
    """
    hot_keys = find_hot_keys(sized_by, by)
    if hot_keys is None:
        return None

    sort_expr = sort_key(*by, *order)
    stride = max(1, hot_keys.part_rows // (_SAMPLES_PER_SLICE + 3 * reach))
    sample_df = (
        rows.filter(
            hot_keys.holds_row & (pmod(xxhash64(*by, *order), lit(stride)) == 0)
        )
        .select(*by, sort_expr.alias("_place"))
        .distinct()
    )
    boundaries_df = _marks(
        sample_df, by, max(2 * reach + 1, hot_keys.part_rows // stride), reach
    )
    boundaries = (
        boundaries_df.agg(sort_array(collect_list("_place"))).toArrow()[0][0].values
    )
    return (
        SlicePlan(hot_keys.holds_row, sort_expr, boundaries)
        if len(boundaries)
        else None
    )


def _marks(
    sample_df: DataFrame, by: Sequence[str], spacing: int, reach: int
) -> DataFrame:
    """Select every ``spacing``-th sample per key, plus those ``reach`` before and after it.

    A split point is skipped unless both of its margin edges exist.
    """
    key_window = Window.partitionBy(*by)
    rank = col("_rank")
    split_rank = floor_div(rank + reach, spacing) * spacing
    return sample_df.withColumns(
        {
            "_rank": row_number().over(key_window.orderBy("_place")),
            "_samples": count("*").over(key_window),
        }
    ).filter(
        (rank - split_rank).isin(-reach, 0, reach)
        & split_rank.between(1, col("_samples") - reach)
    )


def _build_search_nodes(
    spark: SparkSession, boundaries: pa.Array, fan_out: int
) -> DataFrame:
    offsets = range(0, len(boundaries), fan_out)
    node_boundaries = pa.ListArray.from_arrays([*offsets, len(boundaries)], boundaries)
    return spark.createDataFrame(
        pa.table({"_node": range(len(offsets)), "_marks": node_boundaries})
    )


def _refine_zone(rows: DataFrame, nodes_df: DataFrame, fan_out: int) -> DataFrame:
    """Refine ``_zone`` with a binary search within its node, unrolled for Spark code generation."""
    position = col("_passed")
    search_df = rows.join(broadcast(nodes_df), col("_zone") == col("_node"), "left")
    search_df = search_df.withColumn("_passed", lit(0))
    step = fan_out // 2
    while step:
        should_advance = col("_place") >= get("_marks", position + (step - 1))
        search_df = search_df.withColumn(
            "_passed", when(should_advance, position + step).otherwise(position)
        )
        step //= 2
    # If the optimizer inlined the steps, the expression would grow exponentially.
    refined_zone = with_optimizer_barrier(_zone=col("_zone") * fan_out + position)
    return search_df.select(*rows.drop("_zone").columns, refined_zone)
