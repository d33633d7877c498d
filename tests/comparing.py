"""Helpers for comparing Spark results with each other and with DuckDB results."""

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from coverbook.sources.feeds import SCHEMAS
from coverbook.sources.warehouse import Warehouse
from coverbook.star import tables
from coverbook.star.links import read_resolved_table
from coverbook.star.plain_sql import POLICY_HISTORY


def connect(data_dir: str, **results: DataFrame) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables and given Spark results registered by name."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").to_table(name)
    for name, df in results.items():
        connection.register(name, df.toArrow())
    return connection


def _to_hashable(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return tuple(value) if isinstance(value, list) else value


def _to_row_multiset(table: pa.Table) -> Counter:
    columns = [map(_to_hashable, column.to_pylist()) for column in table.columns]
    return Counter(zip(*columns, strict=True))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            (field.name, f"list of {field.type.value_type}")
            if pa.types.is_list(field.type)
            else (field.name, str(field.type))
        )
        for field in table.schema
    ]


def _assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)}\n{_get_column_types(expected)}"
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not (unexpected or missing), (
        f"{len(unexpected)} surplus rows, such as {unexpected[:3]}\n"
        f"{len(missing)} lacking rows, such as {missing[:3]}"
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that both DataFrames have the same columns, types and rows, ignoring row order."""
    _assert_tables_equal(actual.toArrow(), expected.toArrow())


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match a DuckDB query over the input tables."""
    with connect(data_dir) as connection:
        _assert_tables_equal(actual.toArrow(), connection.sql(query).to_arrow_table())


def assert_policies_are_linked(star: Warehouse, data_dir: str) -> None:
    """Assert that the stored policy history's customer and type references match the input."""
    columns = ("row_id", "customer_row_id", "policy_type_code")
    query = f"SELECT {', '.join(columns)} FROM ({POLICY_HISTORY})"
    assert_matches_sql(
        read_resolved_table(star, tables.POLICY).select(*columns), query, data_dir
    )


def count_rows_written(before: DataFrame, after: DataFrame) -> int:
    """Count the rows in a table's new data files, asserting that all its old ones remain."""
    files_before, files_after = (
        {f for f in df.inputFiles() if "_retracted" not in f} for df in (before, after)
    )
    assert files_before <= files_after
    return sum(pq.read_metadata(file).num_rows for file in files_after - files_before)


def count_rows_scanned(df: DataFrame) -> int:
    """Count the rows a scan-and-filter query reads from its files, before row-level filtering."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples with nulls first, optionally selecting only ``columns``."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
