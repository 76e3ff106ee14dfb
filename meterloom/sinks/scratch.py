"""Materialize or cache intermediate results in ways that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from meterloom.session import session_option
from meterloom.sinks.tables import write_table

_COALESCE_CACHED_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_NESTED_ROWS_CONFIG = {
    # Spark sizes cache batches by row count, regardless of how large each row's arrays are.
    "spark.sql.inMemoryColumnarStorage.batchSize": 200,
    # Exploding the arrays multiplies the row count of each task that reads a partition.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new path in the shared folder that ``spark.checkpoint.dir`` names.

    Paths are grouped by application, so that they can be expired once it has ended.
    """
    app_id = spark.sparkContext.applicationId
    return f"{_get_checkpoint_dir(spark)}/meterloom-{app_id}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Truncate lineage by writing a scratch table and reading it back.

    Unlike a checkpoint, the table supports column pruning and gives the planner an accurate size.
    """
    return write_table(rows, scratch_path(rows.sparkSession, label))


@contextmanager
def cached(rows: DataFrame, nested: bool = False) -> Iterator[DataFrame]:
    """Persist rows in memory or on disk within a ``with`` block; lost partitions are recomputed.

    Set ``nested`` for rows with arrays of structs, to use smaller cache batches and partitions.
    """
    # Otherwise Spark does not coalesce the small shuffle partitions of a cached plan.
    options = {_COALESCE_CACHED_KEY: True, **(_NESTED_ROWS_CONFIG if nested else {})}
    with ExitStack() as stack:
        for key, value in options.items():
            stack.enter_context(session_option(rows.sparkSession, key, value))
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterloom-"))
    return sc.getCheckpointDir()
