"""Helpers to query an archive with DuckDB, compare tables regardless of row order, and inspect query plans."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from threading import Lock

import duckdb
import pyarrow
from pyarrow import compute
from pyspark.sql import DataFrame

_STDOUT_LOCK = Lock()


def run_sql(query: str, archive_dir: str) -> pyarrow.Table:
    """Run a query in DuckDB with each dataset in the archive registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(archive_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pyarrow.table(connection.sql(query))


def assert_same_rows(
    actual: DataFrame | pyarrow.Table, expected: DataFrame | pyarrow.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and allowing for floating-point error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    sort_columns = sorted(
        actual.column_names,
        key=lambda name: pyarrow.types.is_floating(actual[name].type),
    )
    actual, expected = _normalize_and_sort(actual, sort_columns), _normalize_and_sort(
        expected, sort_columns
    )
    for name in sort_columns:
        diff_idx = compute.index(
            _values_match(actual[name], expected[name]), False
        ).as_py()
        assert diff_idx < 0, (
            name,
            *actual.slice(diff_idx, 1).to_pylist(),
            *expected.slice(diff_idx, 1).to_pylist(),
        )


def plan_of(rows: DataFrame) -> str:
    """Return the formatted physical plan, including the details of each operator."""
    with _STDOUT_LOCK, redirect_stdout(StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def _normalize_and_sort(table: pyarrow.Table, sort_columns: list[str]) -> pyarrow.Table:
    utc_fields = [
        (
            field.with_type(pyarrow.timestamp("us"))
            if pyarrow.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pyarrow.schema(utc_fields)).sort_by(
        [(name, "ascending") for name in sort_columns]
    )


def _values_match(
    actual: pyarrow.ChunkedArray, expected: pyarrow.ChunkedArray
) -> pyarrow.ChunkedArray:
    if pyarrow.types.is_floating(actual.type) and pyarrow.types.is_floating(
        expected.type
    ):
        tolerance = compute.max_element_wise(
            compute.multiply(compute.abs(expected), 1e-11), 1e-9
        )
        matches = compute.less_equal(
            compute.abs(compute.subtract(actual, expected)), tolerance
        )
    else:
        matches = compute.equal(actual, expected)
    return compute.coalesce(matches, compute.and_(actual.is_null(), expected.is_null()))
