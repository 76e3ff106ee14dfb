"""Run any incremental job on a stream, with exactly-once results across restarts."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterloom.incremental.job import IncrementalJob
from meterloom.session import session_option
from meterloom.sinks.store import Load
from meterloom.sources.tables import empty_dataframe


class StatefulJob(IncrementalJob):
    """A job whose ``prepare`` uses the streaming state store and emits only updated rows."""

    def apply(self, load: Load, df: DataFrame) -> None:
        # Rebalance to avoid writing one small file per state partition.
        load.merge(self.output, df.hint("rebalance"))

    def update(self, df: DataFrame) -> None:
        raise TypeError(
            f"{type(self).__name__} keeps streaming state; run it with follow()"
        )


def read_inbox(job: IncrementalJob, input_dir: str, **options: Any) -> DataFrame:
    """Stream Parquet files from a directory using the job's input schema."""
    return (
        job.store.spark.readStream.schema(job.input_schema)
        .options(**options)
        .parquet(input_dir)
    )


def start_stream(
    job: IncrementalJob,
    stream: DataFrame,
    state_partitions: int | None = None,
    **trigger: Any,
) -> StreamingQuery:
    """Start or resume the job on a stream. ``trigger`` is passed to ``DataStreamWriter.trigger``.

    Each micro-batch is committed as one load to the job's store, which also holds the checkpoint.
    Spark may replay the last micro-batch after a restart; it is skipped if already committed.

    ``state_partitions`` defaults to the session's shuffle partitions. It is fixed at the first
    start, and each partition costs a task and a file in every micro-batch.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= job.store.last_stream_batch():
            # Stateful operators must still commit their state version for this batch.
            batch_df.write.format("noop").mode("append").save()
            return
        # Rebind to the job's session: stateful streams disable AQE, which skewed joins need.
        job_session_df = empty_dataframe(job.store.spark, batch_df.schema).union(
            batch_df
        )
        with job.store.load(stream_batch=batch_id) as load:
            job.apply(load, job_session_df)

    writer = (
        job.prepare(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{job.store.path}/_checkpoint")
        .foreachBatch(commit_batch)
    )
    with session_option(
        stream.sparkSession, "spark.sql.shuffle.partitions", state_partitions
    ):
        return (writer.trigger(**trigger) if trigger else writer).start()


def process_available_files(
    job: IncrementalJob,
    input_dir: str,
    state_partitions: int | None = None,
    **options: Any,
) -> None:
    """Process the files that have arrived since the last call, then stop."""
    stream = read_inbox(job, input_dir, **options)
    start_stream(job, stream, state_partitions, availableNow=True).awaitTermination()
