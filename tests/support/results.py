"""Helpers for computing expected query results and comparing rows regardless of order."""

import inspect
import io
import math
from collections import Counter
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from daybook.catalog import QUERIES
from tests.support import plain_compositions, plain_jobs


def get_sql_path(query: Callable) -> Path:
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


SQL_FILES = {name: get_sql_path(query) for name, query in QUERIES.items()}
EXACT_QUERIES = [
    name
    for name in QUERIES
    if SQL_FILES[name].exists() or name in vars(plain_jobs) | vars(plain_compositions)
]


def expected_rows(query: str, data_dir: Path) -> pa.Table | list[tuple]:
    """Return a query's expected rows from the SQL file next to its module, or else its brute-force implementation."""
    if SQL_FILES[query].exists():
        return run_sql(SQL_FILES[query].read_text(), data_dir)
    if hasattr(plain_compositions, query):
        return list(
            getattr(plain_compositions, query)(
                data_dir, partial(expected_tuples, data_dir=data_dir)
            )
        )
    return list(getattr(plain_jobs, query)(data_dir))


def expected_tuples(query: str, data_dir: Path) -> list[tuple]:
    expected = expected_rows(query, data_dir)
    return collect_sorted_rows(expected) if isinstance(expected, pa.Table) else expected


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sort_rows(zip(*values, strict=True))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        non_float_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return [non_float_key, [value for value in row if isinstance(value, float)]]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    result: DataFrame | pa.Table, expected: Iterable[tuple] | pa.Table
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a small tolerance."""
    if isinstance(expected, pa.Table):
        assert result.schema.names == expected.schema.names
        expected = collect_sorted_rows(expected)
    actual = collect_sorted_rows(result)
    expected = sort_rows(expected)
    if len(actual) != len(expected) or not all(map(_same_row, actual, expected)):
        unexpected = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        raise AssertionError(
            f"{len(actual)} rows instead of {len(expected)}\nsurplus: {list(unexpected)[:3]}\nabsent: {list(missing)[:3]}"
        )


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    """Run a SQL statement in DuckDB, with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in data_dir.glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql).arrow())


def get_query_plan(result: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        result.explain("formatted")
    return output.getvalue()


def _same_row(one: tuple, other: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-11)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(one, other, strict=True)
    )
