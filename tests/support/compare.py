"""Helpers for comparing results regardless of row order and running the reference SQL."""

import math
from collections.abc import Mapping

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from stablemate.queries import plain_sql
from stablemate.sources.schemas import TABLE_SCHEMAS

STATEMENTS = plain_sql.load(plain_sql.SQL_DIR)


def run_reference_sql(
    name: str,
    data_dir: str,
    statements: Mapping[str, str] = STATEMENTS,
    **overrides: pa.Table,
) -> pa.Table:
    """Run the named statement in DuckDB against the source tables in ``data_dir``.

    Tables passed in ``overrides`` replace the source tables of the same name.
    """
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            if table_name in overrides:
                connection.register(table_name, overrides[table_name])
            else:
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
                )
        return pa.table(
            connection.sql(plain_sql.build_standalone_sql(name, statements))
        )


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the given columns (all by default) as row tuples, sorted with nulls last."""
    table = _to_arrow(result)
    table = table.select(columns) if columns else table
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_sort_key,
    )


def only(result: DataFrame | pa.Table, **filters: object) -> dict:
    """Return the row with the given column values, raising unless exactly one row matches."""
    (matched_row,) = [
        row
        for row in _to_arrow(result).to_pylist()
        if all(row[name] == value for name, value in filters.items())
    ]
    return matched_row


def assert_same(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert _get_column_types(actual) == _get_column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows in place of {expected.num_rows}"
    for got, wanted in zip(rows(actual), rows(expected), strict=True):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} in place of {wanted}"


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _get_column_types(table: pa.Table) -> list[pa.DataType]:
    """Return the column types, ignoring the engine-specific field name of list elements."""
    return [
        pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return got == wanted
