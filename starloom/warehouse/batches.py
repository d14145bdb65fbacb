"""Append multiple batches to a table, accepting or rejecting each batch as a whole."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from starloom.execution import materialize
from starloom.functions.columns import named
from starloom.operators.constraints import ColumnSpec, violates_constraints
from starloom.operators.joins import lookup_join
from starloom.warehouse.loader import LOADED, REJECTED
from starloom.warehouse.tables import StoredTable


def append_batches(
    table: StoredTable,
    df: DataFrame,
    batch_col: str,
    column_specs: Sequence[ColumnSpec],
) -> DataFrame:
    """Append the batches in ``df`` that have no constraint violations, and reject the others entirely.

    Return each batch's ``status``, ``offered_rows`` and ``bad_rows``. All batches are validated in one pass and
    the valid ones written in another, so the cost does not depend on the number of batches.
    """
    counts = count("*").alias("offered_rows"), count_if(
        violates_constraints(df, column_specs)
    ).alias("bad_rows")
    batch_stats = materialize(df.groupBy(named(batch_col)).agg(*counts))
    table.append(
        lookup_join(
            df,
            batch_stats.filter("bad_rows = 0").select(named(batch_col)),
            batch_col,
            "left_semi",
            null_safe=True,
        )
    )
    status = when(col("bad_rows") == 0, LOADED).otherwise(REJECTED)
    return batch_stats.select(
        named(batch_col), status.alias("status"), "offered_rows", "bad_rows"
    )
