"""Missing-value helpers that treat both null and NaN as missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnan, lit, nanvl
from pyspark.sql.types import DoubleType, FloatType

from starloom.functions.columns import named


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def null_if_missing(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null. Non-floating-point columns are unchanged."""
    return (
        nanvl(named(name), lit(None)).alias(name)
        if _is_floating(df, name)
        else named(name)
    )


def is_missing(df: DataFrame, name: str) -> Column:
    """Check whether the value is null or NaN. The result is never null, so it is safe to negate."""
    column = named(name)
    return (
        column.isNull() | isnan(column) if _is_floating(df, name) else column.isNull()
    )
