"""Incremental file ingestion, with a ledger of processed files and their record counts."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from meterloom.functions.measures import total
from meterloom.incremental.intake import IncrementalCurationJob, ingest_batches
from meterloom.operators.keys import anti_join
from meterloom.schemas import STRING, LONG, build_schema
from meterloom.sinks.scratch import cached
from meterloom.sinks.store import Load, Table
from meterloom.sources.ndjson import UploadFiles

_COUNT_COLUMNS = (
    "batches_total",
    "batches_kept",
    "batches_discarded",
    "readings_dropped",
    "readings_kept",
)

# Entries are additive. A file gets a correcting entry if a late file supersedes one of its batches.
LEDGER = Table(
    "ledger", build_schema(source_file=STRING, **dict.fromkeys(_COUNT_COLUMNS, LONG))
)


class FileIngestJob(IncrementalCurationJob):
    """Commit curated readings and ledger entries together. Files must be complete on arrival."""

    def update(self, rows: DataFrame) -> None:
        """Ingest batches from files not yet in the ledger. Write nothing if there are none."""
        new_batches = anti_join(
            rows, self.store.current().read(LEDGER), ["source_file"]
        )
        if not new_batches.isEmpty():
            super().update(new_batches)

    def update_from_folder(self, data_dir: str) -> tuple[str, ...]:
        """Ingest new NDJSON files and return their names. Processed files are not opened."""
        spark = self.store.spark
        file_rows = [(name,) for name in UploadFiles.in_folder(spark, data_dir).names]
        new_files = anti_join(
            spark.createDataFrame(file_rows, build_schema(source_file=STRING)),
            self.store.current().read(LEDGER),
            ["source_file"],
        )
        uploads = UploadFiles.named(
            spark, data_dir, sorted(row[0] for row in new_files.collect())
        )
        if uploads.names:
            with cached(uploads.batches()) as batches, self.store.load() as load:
                self._record(load, batches, new_files)
        return uploads.names

    def apply(self, load: Load, rows: DataFrame) -> None:
        self._record(load, rows)

    def ledger(self) -> DataFrame:
        """Return counts of kept and discarded batches and readings for each processed file."""
        entries = self.store.current().read(LEDGER)
        return entries.groupBy("source_file").agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )

    def _record(
        self, load: Load, batches: DataFrame, *possibly_empty_files: DataFrame
    ) -> None:
        changes = ingest_batches(load, batches, self.devices)
        sign = col("sign")
        count_dfs = [
            batches.select("source_file", lit(1).alias("received")),
            changes.batch_changes().select(
                "source_file",
                sign.alias("kept"),
                (sign * col("reading_count")).alias("listed"),
            ),
            changes.reading_changes().select("source_file", sign.alias("curated")),
            *possibly_empty_files,
        ]
        combined = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), count_dfs
        )
        entries = combined.groupBy("source_file").agg(
            total("received").alias("batches_total"),
            total("kept").alias("batches_kept"),
            (total("received") - total("kept")).alias("batches_discarded"),
            (total("listed") - total("curated")).alias("readings_dropped"),
            total("curated").alias("readings_kept"),
        )
        load.append(LEDGER, entries)
