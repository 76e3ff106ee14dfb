"""Null-safe joins and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct


def attach(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = True,
) -> DataFrame:
    """Join a per-key ``lookup`` table to ``rows``, whose join keys may be skewed.

    There is no broadcast hint: Spark broadcasts the lookup table if it is small enough. Otherwise
    adaptive query execution splits the skewed partition, but only when both sides come directly
    from a shuffle and no downstream operator relies on the join's partitioning. Null-safe equality
    ensures both, because it hashes different expressions than a ``groupBy`` on the keys.

    With ``null_safe=False``, null keys never match, and a window or aggregate over the same keys
    reuses the join's shuffle. Use this for keys that are known to be neither null nor skewed.
    """
    aliases = {key: f"_other_{key}" for key in on}
    key_pairs = [(col(key), col(alias)) for key, alias in aliases.items()]
    conditions = [
        left.eqNullSafe(right) if null_safe else left == right
        for left, right in key_pairs
    ]
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``keys``."""
    return attach(rows, keys.select(*on), on, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key doesn't occur in ``keys``."""
    return attach(rows, keys.select(*on), on, "left_anti")


def sort_key(*cols: Column | str) -> Column:
    """Build a struct that sorts by the given columns, ascending with nulls last."""
    fields = []
    for index, col_or_name in enumerate(cols):
        column = col(col_or_name) if isinstance(col_or_name, str) else col_or_name
        fields += [
            column.isNull().alias(f"missing{index}"),
            column.alias(f"part{index}"),
        ]
    return struct(*fields)


def first_per_key(
    rows: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return each key's first row by ``order_by``, with any ``aggs`` computed over all its rows.

    Partial aggregation means each task shuffles one row per key, however many duplicates it reads.
    """
    return _select_row_per_key(
        rows,
        key_cols,
        min_by(_non_key_struct(rows, key_cols), sort_key(*order_by)),
        aggs,
    )


def last_per_key(
    rows: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return each key's last row by ``order_by``; see ``first_per_key``."""
    return _select_row_per_key(
        rows,
        key_cols,
        max_by(_non_key_struct(rows, key_cols), sort_key(*order_by)),
        aggs,
    )


def _non_key_struct(rows: DataFrame, key_cols: Sequence[str]) -> Column:
    return struct(*(name for name in rows.columns if name not in key_cols))


def _select_row_per_key(
    rows: DataFrame,
    key_cols: Sequence[str],
    row_selector: Column,
    aggs: Sequence[Column],
) -> DataFrame:
    aggregated = rows.groupBy(*key_cols).agg(row_selector.alias("_picked"), *aggs)
    return aggregated.select(
        *key_cols, "_picked.*", *aggregated.columns[len(key_cols) + 1 :]
    )
