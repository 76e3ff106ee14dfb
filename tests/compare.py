"""Helpers for comparing Spark results with reference SQL or each other, ignoring row order."""

from contextlib import redirect_stdout
from io import StringIO
from threading import Lock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from meterloom.sources.tables import TABLE_SCHEMAS

# stdout is shared across threads, so only one thread may redirect it at a time.
_STDOUT_LOCK = Lock()


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``tables_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            # Load eagerly: Parquet statistics exclude NaN, so pushed-down filters would let it through.
            connection.from_arrow(pq.read_table(f"{tables_dir}/{name}.parquet")).create(
                name
            )
        return connection.sql(sql).to_arrow_table()


def load_readings_as_pandas(tables_dir: str, *required_cols: str) -> pd.DataFrame:
    """Load flat readings with non-null, finite required columns, adding ``hour`` and ``day``."""
    readings = pd.read_parquet(f"{tables_dir}/flat_readings.parquet")
    readings = readings.replace([np.inf, -np.inf], np.nan).dropna(
        subset=list(required_cols)
    )
    return readings.assign(
        hour=readings["ts"].dt.floor("h"), day=readings["ts"].dt.date
    )


def assert_frames_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, with a float tolerance for summation order."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"nulls of {name} differ"
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-9, err_msg=name)
        elif not left.equals(right):
            assert left.to_pylist() == right.to_pylist(), f"{name} differs"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect columns (default: all) as tuples sorted nulls last, with tz-aware timestamps."""
    table = df.select(*(columns or df.columns)).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text (the final AQE plan if ``df`` has been collected)."""
    with _STDOUT_LOCK, redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue().split("== Initial Plan ==")[0]


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
