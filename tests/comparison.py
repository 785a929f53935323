"""Compare Spark and DuckDB results by column names, types and rows, ignoring row order."""

from __future__ import annotations

import importlib
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from feeproof.plans.registry import Query


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL from the query's `_sql` module, or None if the query has no SQL equivalent."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, comparing doubles within a tolerance and all other types exactly."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_get_sorted_rows(actual), _get_sorted_rows(expected)):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} should be {wanted}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def get_type_name(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, get_type_name(field.type)) for field in table.schema]


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    sort_keys = [
        field.name
        for field in table.schema
        if field.type != pa.float64() and not pa.types.is_list(field.type)
    ]
    return list(
        zip(
            *(
                column.to_pylist()
                for column in table.sort_by(
                    [(name, "ascending") for name in sort_keys]
                ).columns
            )
        )
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
