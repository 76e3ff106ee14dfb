"""Clustering and similarity search on devices' 24-hour rate curves."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    avg,
    broadcast,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from meterloom.functions.instants import to_utc_date, hour_of_day
from meterloom.functions.measures import is_finite
from meterloom.operators.keys import attach
from meterloom.operators.neighbours import find_neighbour_candidates
from meterloom.plans.readings import filter_has_device_and_ts
from meterloom.sinks.scratch import materialize

_HOURS_PER_DAY = 24
_FLAT_TOLERANCE = 1e-9


def build_rate_curves(readings: DataFrame, *group_cols: str) -> DataFrame:
    """Build a ``curve`` of 24 hourly mean rates for each group that has a rate in every hour."""
    return (
        filter_has_device_and_ts(readings)
        .filter(is_finite("rate"))
        .groupBy(*group_cols, hour_of_day("ts").alias("clock"))
        .agg(avg("rate").alias("rate"))
        .groupBy(*group_cols)
        .agg(sort_array(collect_list(struct("clock", "rate")))["rate"].alias("curve"))
        .filter(size("curve") == _HOURS_PER_DAY)
    )


def cluster_devices(
    readings: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster devices with k-means, standardizing curves to compare shape rather than magnitude.

    ``distance`` is the Euclidean distance from a standardized curve to its cluster centroid.
    """
    curves = build_rate_curves(readings, "device_id")
    standardized = (
        curves.filter(array_max("curve") - array_min("curve") >= _FLAT_TOLERANCE)
        .withColumn("mean", _array_sum(col("curve")) / _HOURS_PER_DAY)
        .withColumn("curve", transform("curve", lambda rate: rate - col("mean")))
        .withColumn("spread", _l2_norm(col("curve")) / _HOURS_PER_DAY**0.5)
        .select(
            "device_id", transform("curve", lambda x: x / col("spread")).alias("shape")
        )
    )
    shapes = materialize(standardized, "shapes")
    # KMeans requires k >= 2 and at least k distinct points.
    num_clusters = shapes.select("shape").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        assigned = shapes.withColumn("cluster_id", lit(0))
    else:
        points = shapes.withColumn("features", array_to_vector(col("shape")))
        kmeans = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-6, solver="row")
        assigned = kmeans.setPredictionCol("cluster_id").fit(points).transform(points)

    mean_shape = array(*(avg(col("shape")[hour]) for hour in range(_HOURS_PER_DAY)))
    centroids = assigned.groupBy("cluster_id").agg(mean_shape.alias("centre"))
    offset = zip_with("shape", "centre", lambda x, mean: x - mean)
    # Safe to broadcast: there is only one row per cluster.
    return assigned.join(broadcast(centroids), "cluster_id").select(
        "device_id", "cluster_id", _l2_norm(offset).alias("distance")
    )


def find_similar_days(readings: DataFrame, k: int = 5) -> DataFrame:
    """For each complete device-day, find the ``k`` nearest curves of other devices on any day."""
    curves = build_rate_curves(
        readings.withColumn("day_utc", to_utc_date("ts")), "device_id", "day_utc"
    )
    device_days = materialize(
        curves.withColumn("id", monotonically_increasing_id()), "curves"
    )
    points = device_days.select(
        "id", col("device_id").alias("owner"), col("curve").alias("vector")
    )
    rank_window = Window.partitionBy("id").orderBy(
        "distance", "peer_device_id", "peer_day"
    )
    peers = device_days.select(
        col("id").alias("peer_id"),
        col("device_id").alias("peer_device_id"),
        col("day_utc").alias("peer_day"),
    )
    return (
        attach(find_neighbour_candidates(points, k), peers, ["peer_id"])
        .withColumn("peer_rank", row_number().over(rank_window))
        .filter(col("peer_rank") <= k)
        .join(device_days, "id")
        .select(
            "device_id",
            "day_utc",
            "peer_rank",
            "peer_device_id",
            "peer_day",
            "distance",
        )
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _l2_norm(vector: Column) -> Column:
    return sqrt(_array_sum(transform(vector, lambda x: x * x)))
