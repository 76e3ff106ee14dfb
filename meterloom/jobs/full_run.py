"""End-to-end pipeline from NDJSON uploads and two CSV files to four sorted tables and a summary.

Every run is a full refresh, so late-arriving readings always update their event hour, and an
interrupted run can be restarted without cleanup.
"""

import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, when
from pyspark.sql.types import StructType

from meterloom import schemas
from meterloom.jobs.ingest import QUARANTINE
from meterloom.plans.ingest import drift, validation
from meterloom.plans.ingest.curation import (
    cached_screen,
    deduplicate_batches,
    kept_readings,
)
from meterloom.plans.metering.billing import compute_billing, compare_billing
from meterloom.plans.metering.hourly import (
    LAG_COLUMNS,
    aggregate_hourly_from_pairs,
    split_side_output,
)
from meterloom.plans.quality.anomalies import (
    detect_reading_anomalies,
    detect_silence_anomalies,
)
from meterloom.plans.quality.spikes import is_spike, with_baseline
from meterloom.plans.quality.summary import RunSummary, count_anomalies, count_ingest
from meterloom.session import run_concurrently
from meterloom.settings import DEFAULT_SETTINGS, Settings
from meterloom.sinks import files, outputs
from meterloom.sinks.outputs import OutputFolder, OutputTable
from meterloom.sinks.scratch import cached, materialize
from meterloom.sinks.tables import write_table
from meterloom.sources.dimensions import read_devices, read_rate_card
from meterloom.sources.ndjson import UploadFiles

_STATUS_FILE = "_run_status"
_WRITING, _FINISHED = "writing", "finished"
# Columns required by the anomaly rules and metering.
_DETECTION_COLUMNS = (
    "batch_id",
    "device_id",
    "site_id",
    "device_type",
    schemas.READING_POS,
    "value",
    *LAG_COLUMNS,
)
# Columns required to record a spike in the anomaly table.
_SPIKE_COLUMNS = (
    "device_id",
    "site_id",
    "ts",
    "batch_id",
    schemas.READING_POS,
    "value",
    "mu",
    "sigma",
)

_log = logging.getLogger(__name__)


def run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    schema: StructType = schemas.BATCH,
    on_written: Callable[[str], None] | None = None,
) -> RunSummary:
    """Process a data folder and overwrite the contents of the output folder.

    A blank or malformed line or an unparseable timestamp fails the run before any output is
    modified. The tables are written concurrently, followed by ``dq_summary.json``.

    Args:
        data_dir: Folder containing ``raw/readings/*.ndjson``, ``devices.csv`` and ``rate_card.csv``.
        out_dir: Destination for readings_curated, dq_anomalies, hourly_aggregates and hourly_billing.
        schema: The batch schema; see ``schemas.batch_schema`` to include additional fields.
        on_written: Callback invoked with each table's name after it is written, from any thread.
    """
    job = _PipelineRun(spark, data_dir, out_dir, settings, on_written)
    batches, devices, rate_card = job.read(lambda uploads: uploads.batches(schema))
    with cached_screen(deduplicate_batches(batches), devices) as screened:
        return job.write(screened, devices, rate_card)


def run_lossless(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> RunSummary:
    """Like ``run``, but for unvalidated uploads.

    Malformed lines go to the ``quarantine`` table with their source file, line number, verdict and
    text instead of failing the run. Every undeclared JSON field becomes a curated column.
    """
    job = _PipelineRun(spark, data_dir, out_dir, settings)
    lines, devices, rate_card = job.read(UploadFiles.lines)
    with (
        cached(validation.validate_lines(lines)) as validated,
        cached_screen(
            deduplicate_batches(drift.parse_batches_with_extras(validated)), devices
        ) as screened,
    ):
        undeclared_fields = drift.infer_undeclared_fields(screened)
        rejected = validation.get_rejected_lines(validated)
        return job.write(screened, devices, rate_card, undeclared_fields, rejected)


def is_finished(spark: SparkSession, out_dir: str) -> bool:
    """Return whether all outputs come from one completed run. Consumers should wait until they do."""
    status_path = f"{out_dir}/{_STATUS_FILE}"
    return (
        files.exists(spark, status_path)
        and files.read_text(spark, status_path) == _FINISHED
    )


def rerun(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rerun into a finished output folder and return a comparison of previous and new billing."""
    if not is_finished(spark, out_dir):
        raise ValueError(f"{out_dir} holds no finished run to compare with")
    out = OutputFolder(spark, out_dir)
    previous_billing = materialize(out.read(outputs.BILLING), "earlier-billing")
    run(spark, data_dir, out_dir, settings)
    return compare_billing(previous_billing, out.read(outputs.BILLING))


class _PipelineRun:
    """The steps before and after curation, shared by all parsing modes."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str,
        settings: Settings,
        on_written: Callable[[str], None] | None = None,
    ) -> None:
        self._started = time.monotonic()
        self._spark = spark
        self._data_dir = data_dir
        self._out = OutputFolder(spark, out_dir)
        self._settings = settings
        self._on_written = on_written
        self._uploads = UploadFiles.in_folder(spark, data_dir)

    def read(self, parse: Callable[[UploadFiles], DataFrame]) -> list[DataFrame]:
        """Return the parsed uploads, the device registry and the rate card."""
        return run_concurrently(
            self._spark,
            lambda: parse(self._uploads),
            lambda: read_devices(self._spark, self._data_dir),
            lambda: read_rate_card(self._spark, self._data_dir),
        )

    def write(
        self,
        screened: DataFrame,
        devices: DataFrame,
        rate_card: DataFrame,
        undeclared_fields: Sequence[drift.UndeclaredField] = (),
        rejected: DataFrame | None = None,
    ) -> RunSummary:
        """Write all outputs. Spike detection and metering share one pass over the readings."""
        spark = self._spark
        settings = self._settings
        readings = kept_readings(screened)
        ingest_counts, readings_with_baseline = run_concurrently(
            spark,
            lambda: count_ingest(screened),
            lambda: with_baseline(
                readings.select(*_DETECTION_COLUMNS),
                settings,
                LAG_COLUMNS,
                bounded_tasks=True,
            ),
        )
        _log.info("read %d files: %s", len(self._uploads.names), ingest_counts)
        self._set_status(_WRITING)
        if rejected is not None:
            write_table(rejected, self._out.table_path(QUARANTINE))
        anomaly_counts, _ = run_concurrently(
            spark,
            lambda: self._flag_and_bill(
                readings, readings_with_baseline, devices, rate_card
            ),
            lambda: self._publish(
                outputs.CURATED,
                drift.expand_undeclared_fields(readings, undeclared_fields),
            ),
        )
        elapsed_seconds = time.monotonic() - self._started
        summary = RunSummary(
            len(self._uploads.names), ingest_counts, anomaly_counts, elapsed_seconds
        )
        self._out.write_report(outputs.SUMMARY, summary.as_report())
        self._set_status(_FINISHED)
        return summary

    def _flag_and_bill(
        self,
        readings: DataFrame,
        readings_with_baseline: DataFrame,
        devices: DataFrame,
        rate_card: DataFrame,
    ) -> dict[str, int]:
        def write_anomalies() -> dict[str, int]:
            anomalies = detect_reading_anomalies(readings, self._settings, spikes)
            silence_anomalies = detect_silence_anomalies(
                hourly, devices, self._settings
            )
            return count_anomalies(
                self._publish(outputs.ANOMALIES, anomalies.union(silence_anomalies))
            )

        def write_hourly_and_billing() -> None:
            self._publish(outputs.HOURLY, hourly)
            self._publish(outputs.BILLING, compute_billing(hourly, rate_card))

        spike_struct = when(is_spike(self._settings), struct(*_SPIKE_COLUMNS))
        with cached(
            aggregate_hourly_from_pairs(
                readings_with_baseline, self._settings, aside=spike_struct
            )
        ) as metered:
            hourly, spikes = split_side_output(metered)
            return run_concurrently(
                self._spark, write_anomalies, write_hourly_and_billing
            )[0]

    def _publish(self, table: OutputTable, df: DataFrame) -> DataFrame:
        stored = self._out.write(table, df)
        _log.info("wrote %s", table.name)
        if self._on_written is not None:
            self._on_written(table.name)
        return stored

    def _set_status(self, status: str) -> None:
        files.write_text(self._spark, f"{self._out.path}/{_STATUS_FILE}", status)
