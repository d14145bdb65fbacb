"""Table specifications and the checks that find constraint violations.

Parquet enforces no constraints and a database reports only the first row it rejects, so these checks
run in Spark and return every violation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    length,
    lit,
    posexplode,
    raise_error,
    shiftleft,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starloom.errors import SchemaError
from starloom.functions.columns import named, require_columns
from starloom.functions.dates import try_parse_timestamp
from starloom.functions.missing import is_missing, null_if_missing
from starloom.functions.numbers import fits_integer

# Integer keys that differ only in this many low-order bits are shuffled as one row.
BLOCK_BITS = 4


@dataclass(frozen=True)
class ColumnSpec:
    """A column's type and constraints.

    ``max_length`` is measured in code points, and ``parent`` is the table that a foreign key column references.
    ``database_type`` is the SQL type for strings that a database can store natively, such as a time of day.
    """

    name: str
    data_type: DataType
    required: bool = False
    max_length: int | None = None
    parent: TableSpec | None = None
    database_type: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A target table. A foreign key has the same name as the primary key of its parent."""

    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def foreign_keys(self) -> list[ColumnSpec]:
        return [column for column in self.columns if column.parent]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(column.name, column.data_type) for column in self.columns]
        )


def _try_cast_column(df: DataFrame, name: str, target_type: DataType) -> Column:
    """Cast the column to ``target_type``, returning null for values that are missing or cannot be cast."""
    source_type = df.schema[name].dataType
    value = null_if_missing(df, name)
    if source_type == target_type:
        return value
    if isinstance(source_type, StringType) and isinstance(
        target_type, TimestampNTZType
    ):
        return try_parse_timestamp(value)
    if isinstance(source_type, (DoubleType, FloatType)) and isinstance(
        target_type, LongType
    ):
        value = when(fits_integer(value, 64), value)
    return value.try_cast(target_type.simpleString())


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast the columns of ``df`` to match ``schema``, by name.

    Columns missing from ``df`` are filled with null. Columns not in the schema raise an error, as do
    values that cannot be cast.
    """
    extra_columns = [name for name in df.columns if name not in schema.names]
    if extra_columns:
        raise SchemaError(f"the target has no column {', '.join(extra_columns)}")

    def conform_column(field: StructField) -> Column:
        type_name = field.dataType.simpleString()
        if field.name not in df.columns:
            return lit(None).cast(type_name)
        if df.schema[field.name].dataType == field.dataType:
            return named(field.name)
        cast_error = raise_error(f"a value of {field.name} does not fit {type_name}")
        return when(
            ~is_missing(df, field.name),
            coalesce(_try_cast_column(df, field.name, field.dataType), cast_error),
        )

    return df.select(*(conform_column(field).alias(field.name) for field in schema))


def type_problems(df: DataFrame, columns: Iterable[ColumnSpec]) -> dict[str, Column]:
    """Map each declared column of ``df`` that needs a type or length check to a row's violation name or null."""
    checks = {}
    for column in columns:
        if column.name not in df.columns:
            continue
        source_type = df.schema[column.name].dataType
        if column.max_length is not None:
            checks[column.name] = when(
                length(named(column.name)) > column.max_length, "too_long"
            )
        elif source_type != column.data_type:
            cast_failed = (
                ~is_missing(df, column.name)
                & _try_cast_column(df, column.name, column.data_type).isNull()
            )
            checks[column.name] = when(
                cast_failed, _cast_failure_reason(source_type, column.data_type)
            )
    return checks


def _cast_failure_reason(source_type: DataType, target_type: DataType) -> str:
    if isinstance(target_type, TimestampNTZType):
        return "bad_timestamp"
    return "out_of_range" if isinstance(source_type, NumericType) else "unreadable"


def null_problems(df: DataFrame, columns: Iterable[ColumnSpec]) -> dict[str, Column]:
    """Map each required column of ``df`` to an expression that is ``missing`` for null or NaN, otherwise null."""
    required_columns = [
        column.name
        for column in columns
        if column.required and column.name in df.columns
    ]
    return {name: when(is_missing(df, name), "missing") for name in required_columns}


def violates_constraints(df: DataFrame, columns: Sequence[ColumnSpec]) -> Column:
    """Return whether a row is missing a required value or fails a type or length check. Never null."""
    checks = [
        *null_problems(df, columns).values(),
        *type_problems(df, columns).values(),
    ]
    return reduce(or_, (check.isNotNull() for check in checks), lit(False))


def _list_violations(
    df: DataFrame, checks: Mapping[str, Column], row_id: str
) -> DataFrame:
    require_columns(df, row_id)
    checks = checks or {row_id: lit(None).cast("string")}
    results = [
        struct(lit(name).alias("column_name"), check.alias("problem"))
        for name, check in checks.items()
    ]
    invalid_df = df.filter(coalesce(*checks.values()).isNotNull())
    return invalid_df.select(named(row_id), inline(array(*results))).filter(
        "problem IS NOT NULL"
    )


def null_violations(
    df: DataFrame, columns: Sequence[ColumnSpec], row_id: str
) -> DataFrame:
    """Return one row per missing required value, with ``row_id`` and ``column_name``."""
    return _list_violations(df, null_problems(df, columns), row_id).drop("problem")


def type_violations(
    df: DataFrame, columns: Sequence[ColumnSpec], row_id: str
) -> DataFrame:
    """Return one row per type or length violation, with ``row_id``, ``column_name`` and ``problem``."""
    return _list_violations(df, type_problems(df, columns), row_id)


def _has_integer_key(key: str, *dfs: DataFrame | None) -> bool:
    """Return whether ``key`` has the same integer type in all ``dfs`` that are not None."""
    key_type, *other_types = {
        df.select(named(key)).schema[0].dataType for df in dfs if df is not None
    }
    return not other_types and isinstance(key_type, IntegralType)


def _count_keys_by_block(
    df: DataFrame, key: str, reference_df: DataFrame | None
) -> DataFrame:
    """Return each value of an integer ``key`` with its ``row_count`` and ``_known``, true if it is in ``reference_df``.

    Adjacent values share one row of counters, which also holds the reference keys as a bitmask. Dense ids therefore
    shuffle a fraction of their rows, and no join is needed. Null is counted but never marked ``_known``.
    """
    block_size = 1 << BLOCK_BITS
    long_key = named(key).cast("bigint")
    block = shiftright(long_key, BLOCK_BITS).alias("_block")
    offset = long_key.bitwiseAND(block_size - 1).cast("int")
    keys_df = df.select(
        block,
        coalesce(offset, lit(0)).alias("_place"),
        expr("int(NULL) AS _known_place"),
    )
    if reference_df is not None:
        keys_df = keys_df.unionByName(
            reference_df.select(block, offset.alias("_known_place")),
            allowMissingColumns=True,
        )
    blocks = keys_df.groupBy("_block").agg(
        expr(
            f"array({', '.join(f'count(*) FILTER (WHERE _place = {n})' for n in range(block_size))}) AS _counts"
        ),
        expr("coalesce(bit_or(shiftleft(1L, _known_place)), 0) AS _mask"),
    )
    key_counts = blocks.select(
        "*", posexplode("_counts").alias("_place", "row_count")
    ).filter("row_count > 0")
    key_value = (shiftleft("_block", BLOCK_BITS) + col("_place")).cast(
        df.schema[key].dataType
    )
    return key_counts.select(
        key_value.alias(key), "row_count", expr("getbit(_mask, _place) = 1 AS _known")
    )


def primary_key_violations(
    df: DataFrame,
    key: str,
    existing_df: DataFrame | None = None,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return one row per value of ``key`` that is null, duplicated or already present in ``existing_df``.

    With ``per``, each group of those columns is validated as a separate append.
    """
    key_counts = df.groupBy(*map(named, require_columns(df, [*per, key]))).agg(
        count("*").alias("row_count")
    )
    is_loaded = lit(False)
    if not per and _has_integer_key(key, df, existing_df):
        key_counts = _count_keys_by_block(df, key, existing_df)
        is_loaded = col("_known")
    elif existing_df is not None:
        key_counts = key_counts.join(
            existing_df.select(named(key), lit(True).alias("_loaded")), key, "left"
        )
        is_loaded = col("_loaded").isNotNull()
    flagged_df = key_counts.select(
        *map(named, [*per, key]),
        "row_count",
        named(key).isNull().alias("key_is_null"),
        expr("row_count > 1 AS repeated_in_batch"),
        is_loaded.alias("already_loaded"),
    )
    return flagged_df.filter("key_is_null OR repeated_in_batch OR already_loaded")


def find_foreign_key_violations(
    child: DataFrame, parent: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per non-null value of ``key`` that is missing from ``parent``, with its ``row_count``.

    ``extra_aggs`` are additional aggregates over the child rows with that value. Both sides are aggregated
    to one row per value before the join, so neither can be skewed.
    """
    require_columns(child, key)
    require_columns(parent, key)
    if not extra_aggs and _has_integer_key(key, child, parent):
        return (
            _count_keys_by_block(child.filter(named(key).isNotNull()), key, parent)
            .filter("NOT _known")
            .drop("_known")
        )
    child_keys = (
        child.filter(named(key).isNotNull())
        .groupBy(named(key))
        .agg(count("*").alias("row_count"), *extra_aggs)
    )
    # An anti join would be pushed below the aggregate, onto the skewed rows; an outer join is not.
    parent_keys = parent.groupBy(named(key)).agg(lit(True).alias("_known"))
    return (
        child_keys.join(parent_keys, key, "left")
        .filter("_known IS NULL")
        .drop("_known")
    )
