"""Cluster rows by hour and id hash to enable data skipping on lookups.

Tables are partitioned by day. Within a partition, rows are sorted by two integer columns whose
Parquet statistics let a scan skip the row groups and pages of other hours and ids.
"""

from collections.abc import Collection
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    collect_set,
    count,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import DateType

from meterloom.functions.instants import to_utc_date, to_epoch_hours
from meterloom.schemas import LONG, build_schema
from meterloom.sinks.tables import EVENT_DAY

EVENT_HOUR = "event_hour"
LOOKUP_BUCKET = "lookup_bucket"
CLUSTERING_SCHEMA = build_schema(
    **{EVENT_DAY: DateType(), EVENT_HOUR: LONG, LOOKUP_BUCKET: LONG}
)

_NUM_BUCKETS = 1 << 16
# Maximum ranges per predicate. Beyond this, ranges are merged across the narrowest gaps.
_MAX_RANGES = 64
# More ranges than this can make a scan's generated method too long for the JVM to compile, so
# they are used only if they shrink the scanned span by at least _MIN_PRUNING_FACTOR.
_CHEAP_RANGES = 4
_MIN_PRUNING_FACTOR = 32


@dataclass(frozen=True)
class Scope:
    """The key values that a load touches, with the hours and hash buckets used to prune scans."""

    keys: DataFrame
    hours: Collection[int | None] | None = None
    lookup: str | None = None
    buckets: Collection[int] = ()
    has_nulls: bool = True

    @classmethod
    def of(
        cls, keys: DataFrame, time: str | None = None, lookup: str | None = None
    ) -> "Scope":
        """Collect the hours of the ``time`` column and the buckets of ``lookup`` in one job."""
        key_stats = keys.agg(
            collect_set(struct(to_epoch_hours(time) if time else lit(0))),
            collect_set(_hash_bucket(lookup) if lookup else lit(0)),
            count("*") > call_function("count", *keys.columns),
        )
        hours, buckets, has_nulls = key_stats.first()
        return cls(
            keys,
            [hour for (hour,) in hours] if time else None,
            lookup,
            buckets,
            has_nulls,
        )

    def as_filter(self, time: str | None, lookup: str | None) -> str:
        """Build this scope's SQL pruning predicate for a table clustered by these columns."""
        conditions = ["true"]
        if time and self.hours is not None:
            hours = [hour for hour in self.hours if hour is not None]
            day_predicate = _build_range_predicate(
                EVENT_DAY, {hour // 24 for hour in hours}, "date_from_unix_date({})"
            )
            for name, predicate in (
                (EVENT_DAY, day_predicate),
                (EVENT_HOUR, _build_range_predicate(EVENT_HOUR, hours)),
            ):
                conditions.append(
                    f"{predicate} OR {name} IS NULL"
                    if None in self.hours
                    else predicate
                )
        if lookup and lookup == self.lookup:
            conditions.append(_build_range_predicate(LOOKUP_BUCKET, self.buckets))
        return " AND ".join(f"({condition})" for condition in conditions)


def write(
    rows: DataFrame, path: str, time: str | None, lookup: str | None, in_ranges: bool
) -> DataFrame:
    """Write the rows, clustered by ``time`` and ``lookup`` where given, and read them back.

    ``in_ranges`` range-partitions the output files, at the cost of a second pass over the rows.
    """
    cluster_cols = (
        {EVENT_DAY: to_utc_date(time), EVENT_HOUR: to_epoch_hours(time)} if time else {}
    )
    cluster_cols |= {LOOKUP_BUCKET: _hash_bucket(lookup)} if lookup else {}
    clustered = rows.withColumns(cluster_cols)
    if in_ranges:
        # The row hash spreads a hot key (one id in one hour) across several tasks.
        clustered = clustered.repartitionByRange(*cluster_cols, xxhash64(*rows.columns))
    elif time:
        clustered = clustered.hint("rebalance", EVENT_DAY)
    if cluster_cols:
        clustered = clustered.sortWithinPartitions(*cluster_cols)
    writer = clustered.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    (writer.partitionBy(EVENT_DAY) if time else writer).parquet(path)
    return rows.sparkSession.read.schema(clustered.schema).parquet(path)


def _hash_bucket(name: str) -> Column:
    return pmod(xxhash64(name), lit(_NUM_BUCKETS))


def _build_range_predicate(
    name: str, values: Collection[int], literal_format: str = "{}"
) -> str:
    """Build a SQL predicate that covers all values, using ranges to allow min/max pruning."""
    if not values:
        return "false"
    gaps = [(low, high) for low, high in pairwise(sorted(values)) if high > low + 1]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]

    def count_covered(skipped_gaps: list[tuple[int, int]]) -> int:
        return (
            max(values)
            - min(values)
            + 1
            - sum(high - low - 1 for low, high in skipped_gaps)
        )

    top_gaps = widest_gaps[: _CHEAP_RANGES - 1]
    if count_covered(top_gaps) < _MIN_PRUNING_FACTOR * count_covered(widest_gaps):
        widest_gaps = top_gaps
    endpoints = sorted(
        [
            min(values),
            max(values),
            *(endpoint for gap in widest_gaps for endpoint in gap),
        ]
    )
    bounds = [literal_format.format(endpoint) for endpoint in endpoints]
    return " OR ".join(
        f"{name} BETWEEN {a} AND {b}" for a, b in zip(bounds[::2], bounds[1::2])
    )
