"""Iterative algorithms per group: a single task for small groups, Spark jobs for large ones."""

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterloom.operators.hot_keys import attach_salted, get_group_row_limit
from meterloom.sinks.scratch import materialize


def solve_per_group(
    rows: DataFrame,
    by: Sequence[str],
    schema: str,
    local_solver: Callable[[pd.DataFrame], pd.DataFrame],
    distributed_solver: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply one of two equivalent solvers to each group, depending on its row count.

    The distributed solver shuffles on every iteration, while the local solver needs one shuffle in
    total. So only groups larger than ``get_group_row_limit`` use the distributed solver.
    """
    large_groups = (
        rows.groupBy(*by)
        .count()
        .where(col("count") > get_group_row_limit(rows.sparkSession))
    )
    if large_groups.isEmpty():
        return rows.groupBy(*by).applyInPandas(local_solver, schema)
    large_groups = materialize(large_groups, "large-groups")
    small_group_rows = attach_salted(rows, large_groups, by, "left_anti")
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    large_group_rows = attach_salted(rows, large_groups, by, "left_semi").repartition(
        parallelism
    )
    local_results = small_group_rows.groupBy(*by).applyInPandas(local_solver, schema)
    return local_results.unionByName(
        distributed_solver(materialize(large_group_rows, "large-rows"))
    )
