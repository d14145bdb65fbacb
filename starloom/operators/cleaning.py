"""Selecting columns, filling missing values and quarantining incomplete rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when
from pyspark.sql.types import DoubleType, FloatType

from starloom.functions.columns import named, require_columns
from starloom.functions.missing import is_missing, null_if_missing
from starloom.functions.numbers import fits_integer

CLEAN = "clean"


class Split(NamedTuple):
    """Clean and quarantined tables that together contain every input row exactly once. Either may be empty."""

    clean: DataFrame
    quarantined: DataFrame


class Routing(NamedTuple):
    """Rows ``routed`` to several tables, with each row's destination table in the ``label`` column."""

    routed: DataFrame
    label: str
    table_names: tuple[str, ...]

    @property
    def tables(self) -> dict[str, DataFrame]:
        """Return each table by name, including empty ones. To write all in one pass, partition ``routed`` instead."""
        return {
            name: self.routed.filter(named(self.label) == name).drop(self.label)
            for name in self.table_names
        }


def select_columns(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Select the listed columns in the given order."""
    return df.select(*map(named, require_columns(df, columns)))


def drop_columns(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Drop the listed columns. Unlike ``DataFrame.drop``, this raises an error for an unknown column."""
    return df.drop(*require_columns(df, columns))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {
            name: null_if_missing(df, name)
            for name, dtype in df.dtypes
            if dtype in ("double", "float")
        }
    )


def missing_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null or NaN."""
    require_columns(df, column)
    return df.filter(is_missing(df, column))


def drop_missing_rows(df: DataFrame, column: str) -> DataFrame:
    """Drop the rows where ``column`` is null or NaN."""
    require_columns(df, column)
    return df.filter(~is_missing(df, column))


def quarantine_split(
    df: DataFrame, required: str, drop: str | Sequence[str] = ()
) -> Split:
    """Drop the columns in ``drop``, then quarantine the rows where the ``required`` value is missing."""
    projected_df = drop_columns(df, drop)
    return Split(
        drop_missing_rows(projected_df, required), missing_rows(projected_df, required)
    )


def quarantine_cascade(
    df: DataFrame,
    rules: Mapping[str, str],
    clean_table: str = CLEAN,
    label_col: str = "destination",
) -> Routing:
    """Route each row to the table of the first rule it fails, or to ``clean_table`` if it passes them all.

    ``rules`` maps each required column to the name of the quarantine table for rows missing that value.
    """
    require_columns(df, rules)
    failures = [when(is_missing(df, column), table) for column, table in rules.items()]
    return Routing(
        df.withColumn(label_col, coalesce(*failures, lit(clean_table))),
        label_col,
        (clean_table, *rules.values()),
    )


def fill_and_cast(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Cast the listed columns to 64-bit integers, filling missing values with 0 and truncating toward zero.

    A value that cannot be cast fails the job, with or without ANSI mode.
    """
    return df.withColumns(
        {name: _to_integer(df, name) for name in require_columns(df, columns)}
    )


def _to_integer(df: DataFrame, name: str) -> Column:
    value = named(name)
    int_value = value.try_cast("bigint")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        int_value = when(fits_integer(value, 64), int_value)
    cast_error = raise_error(
        concat(lit(f"{name} does not fit a 64-bit integer: "), value.cast("string"))
    )
    return when(is_missing(df, name), 0).otherwise(coalesce(int_value, cast_error))
