"""Exponential smoothing using window sums instead of row-by-row recursion."""

import math
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from meterloom.functions.measures import floor_div
from meterloom.operators.series import (
    MAX,
    MIN,
    SUM,
    WindowFrame,
    RunningAggregate,
    Series,
)

# Target decay factor across one block, chosen to keep the powers far from overflow.
_BLOCK_DECAY = 1e-24
# Log of the decay factor beyond which even the largest double underflows.
_LOG_UNDERFLOW = math.log(math.ulp(0.0)) - math.log(sys.float_info.max)


def with_ewma(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value_col: str,
    alpha: float,
    output_col: str,
) -> DataFrame:
    """Add the EWMA ``alpha * value + (1 - alpha) * previous``, seeded with each key's first value.

    Within a block of rows, the recurrence is a running sum of values scaled by powers of the
    decay factor, plus the block's decayed initial state. That state is the sum of contributions
    from all earlier blocks. Each contribution is propagated until it would underflow to exactly
    zero for any double.
    """
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie strictly between 0 and 1")
    decay = 1 - alpha
    block_size = math.ceil(math.log(_BLOCK_DECAY) / math.log(decay))
    numbered = Series.of(df, by, order).with_running(
        _before=RunningAggregate(SUM, lit(1), WindowFrame.EARLIER),
        _low=RunningAggregate(MIN, col(value_col)),
        _high=RunningAggregate(MAX, col(value_col)),
    )
    row_index = coalesce("_before", lit(0))
    row_decay = F.pow(lit(decay), row_index % block_size)
    scaled_value = (
        when(row_index == 0, 1.0).otherwise(alpha) * col(value_col) / row_decay
    )
    blocks_df = numbered.rows.withColumns(
        {
            "_key": struct(*by),
            "_block": floor_div(row_index, block_size),
            "_scaled": scaled_value,
        }
    )

    block_keys = ["_key", "_block"]
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(row_index)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ewma = row_decay * (
        F.sum("_scaled").over(block_window) + coalesce("_state", lit(0.0))
    )
    return (
        blocks_df.join(_entry_states(blocks_df, decay**block_size), block_keys, "left")
        # Clamp the result so rounding errors cannot push it outside the range of its inputs.
        .withColumn(output_col, greatest("_low", least("_high", ewma))).select(
            *df.drop(output_col).columns, output_col
        )
    )


def _entry_states(blocks_df: DataFrame, block_decay: float) -> DataFrame:
    """Compute each block's initial state: the contribution of the key's earlier rows."""
    block_offsets = sequence(
        lit(1), lit(math.ceil(_LOG_UNDERFLOW / math.log(block_decay)))
    )
    # Apply the decay in two steps, since the full factor would underflow before the product does.
    sqrt_decay = F.pow(lit(block_decay), col("_age") / 2)
    return (
        blocks_df.groupBy("_key", "_block")
        .agg(F.sum("_scaled").alias("_total"))
        .withColumn("_age", explode(block_offsets))
        .groupBy("_key", (col("_block") + col("_age")).alias("_block"))
        .agg(F.sum(col("_total") * sqrt_decay * sqrt_decay).alias("_state"))
    )
