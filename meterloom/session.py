"""Spark session setup, temporary config overrides and concurrent job submission."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Fits the line counts of a million file splits, which avoids shuffling the raw text.
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has column statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Late data is always accepted, so streaming state is never evicted and must be kept on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A job has more generated classes than the default cache holds, and each load reuses them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression makes building plans slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    # Spark regenerates the plan description on every AQE update, even if nothing reads it.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with the recommended config.

    Results don't depend on this config, so any other session works too. Values from
    ``overrides``, ``spark-submit`` or ``spark-defaults.conf`` take precedence.
    """
    explicit_conf = {
        **(overrides or {}),
        **({"spark.master": master} if master else {}),
    }
    # Externally supplied config is only visible once the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(explicit_conf.items()))
    existing_conf = SparkConf()
    defaults = {
        key: value
        for key, value in RECOMMENDED_CONFIG.items()
        if not existing_conf.contains(key)
    }
    builder = SparkSession.builder.appName("meterloom").config(
        map=defaults | explicit_conf
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


@contextmanager
def session_option(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a config key that has a default; ``None`` leaves it unchanged."""
    previous = spark.conf.get(key)
    spark.conf.set(key, previous if value is None else str(value))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that their Spark jobs use otherwise idle cores.

    Returns their results in order. If a step fails, its error is raised after all have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
