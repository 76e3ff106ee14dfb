"""Base class for incremental and streaming jobs."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from meterloom.sinks.store import Load, Store, Table


class IncrementalJob(ABC):
    """A job that applies micro-batches of input to a dedicated store.

    Call ``update`` directly, or run the job on a stream with ``meterloom.streaming.runner``.
    """

    input_schema: ClassVar[StructType]
    output: ClassVar[Table]
    store: Store

    @abstractmethod
    def apply(self, load: Load, rows: DataFrame) -> None:
        """Write the changes for one micro-batch. ``rows`` may be read more than once."""

    def prepare(self, rows: DataFrame) -> DataFrame:
        """Preprocess the input before ``apply``. When streaming, this runs as part of the query."""
        return rows

    def update(self, rows: DataFrame) -> None:
        """Apply one micro-batch atomically."""
        prepared = self.prepare(rows)
        with self.store.load() as load:
            self.apply(load, prepared)

    def read(self) -> DataFrame:
        """Read the current version of the output table."""
        return self.store.current().read(self.output)
