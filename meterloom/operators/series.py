"""Exact ordered window functions that handle skew by splitting hot keys across tasks.

``Window.partitionBy(key)`` sorts each key in a single task, and one high-volume device can
produce a third of a feed. A ``Series`` splits such keys into slices and evaluates the window per
slice. Slices exchange little data: boundary rows on either side for fixed-length frames, and
one partial aggregate per slice for running totals. Without hot keys, the plan is an ordinary
window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc,
    desc_nulls_first,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    when,
)

from meterloom.operators.hot_keys import estimate_task_count
from meterloom.operators.keys import attach
from meterloom.operators.slicing import MARGIN_COL, SLICE_COL, SlicePlan, plan_slices

_BOUNDARY_COPY = "_lent"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that ignores nulls, paired with a function that merges two partial results."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda left, right: coalesce(left + right, left, right))
MIN = MergeableAggregate(F.min, least)
MAX = MergeableAggregate(F.max, greatest)


class WindowFrame(Enum):
    """The rows of a key that a running aggregate covers, relative to the current row."""

    SO_FAR = auto()
    EARLIER = auto()
    LATER = auto()
    ALL = auto()


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of ``value``; null if the frame contains no non-null values."""

    fold: MergeableAggregate
    value: Column
    over: WindowFrame = WindowFrame.SO_FAR


@dataclass(frozen=True)
class Series:
    """Rows partitioned by the ``by`` columns and sorted by ``order``, ascending with nulls last.

    Chained calls share one shuffle. Create with ``Series.of`` and read the result from ``rows``.
    """

    _rows: DataFrame
    _by: tuple[str, ...]
    _order: tuple[str, ...]
    _reach: int
    _slicing: SlicePlan | None
    _sized_by: DataFrame
    _tasks: int | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        *,
        reach: int = 1,
        sized_by: DataFrame | None = None,
    ) -> "Series":
        """Create a series, splitting any hot keys into slices. Detecting them runs a Spark job.

        Args:
            rows: Input rows. Must be deterministic, as hot keys are read more than once.
            by: The partition key columns.
            order: The sort columns. Should be unique within a key, as ties are never split.
            reach: Maximum number of rows that a fixed-length frame looks back or ahead.
            sized_by: A proxy for estimating rows per key when ``rows`` is expensive to compute.
                It needs the key columns and a similar or higher row count per key. It only
                affects task balance, never the result.
        """
        sized_by = rows if sized_by is None else sized_by
        slice_plan = plan_slices(rows, by, order, reach, sized_by)
        if slice_plan is not None:
            rows = slice_plan.assign(rows)
        return cls(rows, tuple(by), tuple(order), reach, slice_plan, sized_by)

    def in_bounded_tasks(self) -> "Series":
        """Count rows and scale the partition count to bound task size for fixed-length frames."""
        num_tasks = estimate_task_count(self._sized_by)
        # Repartitioning to one partition would also run all downstream steps in a single task.
        return replace(self, _tasks=num_tasks if num_tasks > 1 else None)

    @property
    def rows(self) -> DataFrame:
        """The input rows with the columns added so far."""
        return self._rows.drop(SLICE_COL, MARGIN_COL)

    def window(self, *extra_keys: str) -> WindowSpec:
        """Return the ordered window over a slice, further partitioned by any ``extra_keys``."""
        return self._partition(*extra_keys).orderBy(*map(asc_nulls_last, self._order))

    def with_column(self, name: str, value: Column) -> "Series":
        """Add a column that depends only on the current row."""
        return replace(self, _rows=self._rows.withColumn(name, value))

    def with_neighbours(
        self, previous: Sequence[str] = (), following: Sequence[str] = ()
    ) -> "Series":
        """Add one-row lag (``previous_<name>``) and lead (``next_<name>``) columns."""
        window = self.window()
        columns = {f"previous_{name}": lag(name).over(window) for name in previous}
        columns |= {f"next_{name}": lead(name).over(window) for name in following}
        return self.with_context(
            lambda rows: rows.withColumns(columns),
            before=1 if previous else 0,
            after=1 if following else 0,
        )

    def with_context(
        self,
        add_columns: Callable[[DataFrame], DataFrame],
        before: int = 0,
        after: int = 0,
    ) -> "Series":
        """Add ``window()`` columns that read up to ``before`` rows back and ``after`` rows ahead."""
        if max(before, after) > self._reach:
            raise ValueError(f"the series was cut for a reach of {self._reach} rows")
        if self._slicing is None:
            return replace(self, _rows=add_columns(self._dealt(self._rows)))
        # Replicate margin rows into the adjacent slice if its window frame needs them.
        margin = col(MARGIN_COL)
        needs_copy = margin.isin(
            [side for side, num_rows in ((1, before), (-1, after)) if num_rows]
        )
        slice_offsets = when(needs_copy, array(lit(0), margin)).otherwise(array(lit(0)))
        padded_df = self._rows.withColumn(
            _BOUNDARY_COPY, explode(slice_offsets)
        ).withColumn(SLICE_COL, col(SLICE_COL) + col(_BOUNDARY_COPY))
        windowed_df = add_columns(self._dealt(padded_df))
        return replace(
            self,
            _rows=windowed_df.filter(col(_BOUNDARY_COPY) == 0).drop(_BOUNDARY_COPY),
        )

    def with_running(self, **aggregates: RunningAggregate) -> "Series":
        """Add a column for each running aggregate. Names must not collide with existing columns."""
        partial_df = self._rows.withColumns(
            {
                name: agg.fold.aggregate(agg.value).over(self._frame(agg.over))
                for name, agg in aggregates.items()
            }
        )
        if self._slicing is None:
            return replace(self, _rows=partial_df)
        # Safe to broadcast: one row per slice, and the number of slices has a fixed upper bound.
        carry_df = broadcast(self._carried(aggregates))
        merged_cols = {
            name: agg.fold.combine(col(name), col(_carry_column_name(name)))
            for name, agg in aggregates.items()
        }
        merged_df = attach(
            partial_df, carry_df, [*self._by, SLICE_COL], "left"
        ).withColumns(merged_cols)
        return replace(self, _rows=merged_df.drop(*map(_carry_column_name, aggregates)))

    def _slice_key(self) -> tuple[str, ...]:
        return self._by if self._slicing is None else (SLICE_COL, *self._by)

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return (
            rows
            if self._tasks is None
            else rows.repartition(self._tasks, *self._slice_key())
        )

    def _partition(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self._slice_key(), *extra_keys)

    def _reversed_window(self) -> WindowSpec:
        return self._partition().orderBy(*map(desc_nulls_first, self._order))

    def _frame(self, frame: WindowFrame) -> WindowSpec:
        if frame is WindowFrame.ALL:
            return self._partition()
        # Spark recomputes unbounded-following frames per row; a reversed sort is incremental.
        window = (
            self._reversed_window() if frame is WindowFrame.LATER else self.window()
        )
        return window.rowsBetween(
            Window.unboundedPreceding, 0 if frame is WindowFrame.SO_FAR else -1
        )

    def _carried(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        """For each slice of a hot key, compute the other slices' contribution to each aggregate."""
        slice_aggs_df = (
            self._rows.filter(self._slicing.is_cut)
            .groupBy(*self._by, SLICE_COL)
            .agg(
                *(
                    agg.fold.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        key_window = Window.partitionBy(*self._by).rowsBetween(
            Window.unboundedPreceding, -1
        )

        def aggregate_other_slices(name: str, agg: RunningAggregate) -> Column:
            earlier = agg.fold.aggregate(name).over(key_window.orderBy(SLICE_COL))
            later = agg.fold.aggregate(name).over(key_window.orderBy(desc(SLICE_COL)))
            if agg.over is WindowFrame.ALL:
                return agg.fold.combine(earlier, later)
            return later if agg.over is WindowFrame.LATER else earlier

        carry_cols = (
            aggregate_other_slices(name, agg).alias(_carry_column_name(name))
            for name, agg in aggregates.items()
        )
        return slice_aggs_df.select(*self._by, SLICE_COL, *carry_cols)


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"
