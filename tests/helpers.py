"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession

from starloom.execution import create_local_df
from starloom.sources.shop import SCHEMAS

DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
NAN, INF = float("nan"), float("inf")


def create_df(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples, or from scalars for a single-column schema."""
    return create_local_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset. Floats are compared to 11 significant digits, and NaN equals NaN."""
    local_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(f"{value:.11g}" if isinstance(value, float) else value for value in row)
        for row in local_rows
    )


def values(df: DataFrame, column: str, order_by: str | None = None) -> list:
    """Collect a column into a list, sorted by ``order_by`` or, by default, the column itself."""
    return [row[column] for row in df.orderBy(order_by or column).collect()]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total number of shuffle records written when ``df`` was collected."""

    def count_in_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return rows_written + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a copy of each table in ``folder``.

    Views are avoided because Parquet statistics exclude NaN, which makes DuckDB optimise away some NaN predicates.
    """
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create(name)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``result_df`` has the same column names, types and rows as ``sql`` returns in DuckDB."""
    with connect_duckdb(folder) as connection:
        relation = connection.sql(sql)
        types = [
            DUCKDB_TYPES.get(str(dtype), str(dtype).lower().replace(" ", ""))
            for dtype in relation.types
        ]
        assert result_df.dtypes == list(zip(relation.columns, types))
        actual = to_multiset(result_df)
        expected = to_multiset(relation.fetchall())
    assert (
        actual == expected
    ), f"unexpected {list(actual - expected)[:3]}, absent {list(expected - actual)[:3]}"
