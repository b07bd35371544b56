"""Comparing a query's result with what DuckDB computes from the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the tables of a data folder as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """The rows of ``run_sql`` as tuples."""
    return list(zip(*run_sql(sql, data_dir).to_pydict().values()))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Same columns, types and rows, in any order; fractions may differ in their last digits."""
    assert_same_table(result.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} is not {_column_types(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    order = [
        (name, "ascending") for name, kind in _column_types(actual) if kind != "double"
    ]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name, kind in _column_types(actual):
        if actual[name].cast(expected[name].type).equals(expected[name]):
            continue
        for index, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            close = (
                kind == "double"
                and None not in pair
                and math.isclose(*pair, abs_tol=1e-12)
            )
            assert close or pair[0] == pair[1], (
                f"{name} differs: {actual.slice(index, 1).to_pylist()}"
                f" instead of {expected.slice(index, 1).to_pylist()}"
            )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]
