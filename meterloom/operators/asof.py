"""As-of joins implemented as a union and one ordered scan, which avoids a pairwise range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from meterloom.operators.series import MAX, MIN, WindowFrame, RunningAggregate, Series


def with_latest(
    rows: DataFrame, events: DataFrame, by: Sequence[str], name: str
) -> DataFrame:
    """Join each row to the latest event with the same key at or before the row's ``ts``.

    The new struct column ``name`` holds the event's ``ts`` and its other non-key columns, or null
    if there is no match. Ties on ``ts`` are broken by the greatest values in those columns,
    compared left to right. Both sides require a non-null ``ts``.
    """
    return _asof_join(
        rows,
        events,
        by,
        name,
        RunningAggregate(MAX, col("_event"), WindowFrame.EARLIER),
    )


def with_next(
    rows: DataFrame, events: DataFrame, by: Sequence[str], name: str
) -> DataFrame:
    """Join each row to the earliest strictly later event with the same key; see ``with_latest``."""
    return _asof_join(
        rows, events, by, name, RunningAggregate(MIN, col("_event"), WindowFrame.LATER)
    )


def _asof_join(
    rows: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    name: str,
    nearest_agg: RunningAggregate,
) -> DataFrame:
    value_cols = [column for column in events.columns if column not in (*by, "ts")]
    event_structs = events.select(*by, "ts", struct("ts", *value_cols).alias("_event"))
    combined = rows.unionByName(event_structs, allowMissingColumns=True)
    # The hash is only a tiebreaker, so that many rows with one timestamp can be split across tasks.
    timeline = combined.withColumns(
        {"_asks": col("_event").isNull(), "_scatter": xxhash64(*combined.columns)}
    )
    series = Series.of(timeline, by, ["ts", "_asks", "_scatter"])
    return (
        series.with_running(**{name: nearest_agg})
        .rows.filter("_asks")
        .select(*rows.columns, name)
    )
