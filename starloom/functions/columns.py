"""Helpers for referencing columns whose names come from a caller or a file header."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starloom.errors import SchemaError


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def as_struct(schema: StructType | str) -> StructType:
    """A schema that may be given as DDL text, such as ``"id bigint, name string"``."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def require_columns(df: DataFrame, columns: str | Iterable[str]) -> list[str]:
    """Validate that ``df`` contains the given column or columns and return their names as a list."""
    required = [columns] if isinstance(columns, str) else list(columns)
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise SchemaError(
            f"no such column: {', '.join(missing)} (the table has {', '.join(df.columns)})"
        )
    return required
