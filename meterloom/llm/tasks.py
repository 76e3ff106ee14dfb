"""Helpers for running NumPy kernels as Arrow UDFs on slices of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, explode, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from meterloom.llm.corpus import temp_column_name, text_or_empty

# Maps a batch of input values to one array of the same length per output column.
Kernel = Callable[[pa.Array], Sequence[np.ndarray | pa.Array | list]]

# Kernels need tens of bytes of memory per byte of text.
_SLICE_LENGTH = 1 << 20


def sanitized_text() -> Column:
    """Return the kernel input text, with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return make_valid_utf8(text_or_empty())


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Return slices of about a million bytes or elements, without splitting any text or list."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    slice_ids = np.cumsum(length_fn(values).fill_null(0).to_numpy()) // _SLICE_LENGTH
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    return map(slice, boundaries, boundaries[1:])


def kernel_column(
    kernel: Kernel, schema: str, input_col: Column | None = None
) -> Column:
    """Apply the kernel to ``input_col`` (the text by default) and return a struct column."""
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def as_struct(columns: Sequence) -> pa.Array:
        typed_arrays = [
            pa.array(c, field.type) for c, field in zip(columns, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(typed_arrays, fields=fields)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                as_struct(kernel(batch[row_slice])) for row_slice in iter_slices(batch)
            )
        # The worker outlives the task and would otherwise retain its largest batch's memory.
        pa.default_memory_pool().release_unused()

    return arrow_udf(run, result_type)(
        sanitized_text() if input_col is None else input_col
    )


def annotate(
    docs: DataFrame, kernel: Kernel, schema: str, input_col: Column | None = None
) -> DataFrame:
    """Add the kernel's output columns without a shuffle, sending only its input to Python."""
    temp_col = temp_column_name()
    output_cols = StructType.fromDDL(schema).names
    # Exploding a one-element array stops a downstream filter from evaluating the kernel again.
    result = explode(array(kernel_column(kernel, schema, input_col)))
    return (
        docs.withColumn(temp_col, result)
        .drop(*output_cols)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size so that each Python worker deserialises it only once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Pickles a value along with its classes, so executors don't need this package installed."""

    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)
