"""Deterministic random ordering and prefix sums within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, xxhash64

from meterloom.llm.corpus import ROW_KEY, ROW_NO
from meterloom.operators.keys import attach

RANDOM_KEY = "draw"

_SLICES_PER_PARTITION = 4
_DUPLICATE_SLICE_BITS = 20


def with_random_key(ledger_df: DataFrame, seed: int) -> DataFrame:
    """Add a random sort key, ``draw``, that depends only on the seed and the ledger row.

    Duplicate rows are numbered first, so their keys are also uniformly distributed.
    """
    slice_id = shiftright(ROW_NO, _DUPLICATE_SLICE_BITS)
    numbered_df = _with_prefix_sum(
        ledger_df, "_twin", lit(1), [ROW_KEY], slice_id, [ROW_NO]
    )
    return numbered_df.withColumn(
        RANDOM_KEY, xxhash64(lit(seed), ROW_KEY, "_twin")
    ).drop("_twin")


def with_exclusive_prefix_sum(
    df: DataFrame, output_col: str, weight: Column, group_col: str
) -> DataFrame:
    """Add the sum of ``weight`` over the preceding rows in each group, ordered by ``draw``.

    The random keys are uniform, so their leading bits split even the largest group evenly.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = (_SLICES_PER_PARTITION * num_partitions).bit_length()
    return _with_prefix_sum(
        df,
        output_col,
        weight,
        [group_col],
        shiftright(RANDOM_KEY, 64 - bits),
        [RANDOM_KEY, ROW_KEY],
    )


def _with_prefix_sum(
    df: DataFrame,
    output_col: str,
    weight: Column,
    group_cols: Sequence[str],
    slice_id: Column,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add an exclusive prefix sum using one window within slices and one over the slice totals."""

    def sum_preceding(
        value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        total = F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        return coalesce(total, lit(0))

    sliced_df = df.withColumn("_slice", slice_id)
    slice_keys = [*group_cols, "_slice"]
    offsets_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(F.sum(weight).alias("_total"))
        .select(
            *slice_keys,
            sum_preceding(col("_total"), group_cols, ["_slice"]).alias("_carried")
        )
    )
    total = col("_carried") + sum_preceding(weight, slice_keys, order_cols)
    return (
        attach(sliced_df, offsets_df, slice_keys)
        .withColumn(output_col, total)
        .drop("_slice", "_carried")
    )
