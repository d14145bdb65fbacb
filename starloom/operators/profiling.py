"""Data profiling summaries, each computed in a single table scan."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collate,
    count,
    count_if,
    desc,
    first,
    inline,
    lit,
    struct,
    trim,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from starloom.functions.columns import named, require_columns
from starloom.functions.missing import is_missing, null_if_missing

# A frequent-items sketch that tracks n values has a count error of at most this factor times row_count / n.
SKETCH_ERROR_FACTOR = 3.5


def compute_column_bounds(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the minimum and maximum non-missing values, as ``min_value`` and ``max_value``."""
    require_columns(df, column)
    value = null_if_missing(df, column)
    return df.agg(F.min(value).alias("min_value"), F.max(value).alias("max_value"))


def has_missing(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Return one row per column, with its ``column_name`` and a ``has_missing`` flag."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            (count_if(is_missing(df, name)) > 0).alias("has_missing"),
        )
        for name in require_columns(df, columns)
    ]
    return df.agg(array(*column_stats).alias("facts")).select(inline("facts"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its missing-value count, plus min and max for numeric and temporal types."""

    def build_bounds(
        name: str, data_types: tuple[type, ...], target_type: str, suffix: str
    ) -> list[Column]:
        type_matches = isinstance(df.schema[name].dataType, data_types)
        return [
            (agg_func(null_if_missing(df, name)) if type_matches else lit(None))
            .cast(target_type)
            .alias(f"{prefix}_{suffix}")
            for prefix, agg_func in (("min", F.min), ("max", F.max))
        ]

    def build_column_stats(name: str) -> Column:
        missing_count = count_if(is_missing(df, name))
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            missing_count.alias("missing_count"),
            (missing_count > 0).alias("has_missing"),
            *build_bounds(name, (NumericType,), "double", "number"),
            *build_bounds(
                name,
                (DateType, TimestampNTZType, TimestampType),
                "timestamp_ntz",
                "time",
            ),
        )

    return df.agg(array(*map(build_column_stats, df.columns)).alias("facts")).select(
        inline("facts")
    )


def find_frequent_values(
    df: DataFrame, columns: str | Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find the values, including null, that occur in a large fraction of the rows.

    Every value with a relative frequency of at least ``support`` is reported, and none below half of that.
    The error in ``estimated_rows`` is at most ``support * table_rows / 10``. Each task emits one
    fixed-size sketch per column, so the raw values are not shuffled.
    """
    max_items_tracked = math.ceil(SKETCH_ERROR_FACTOR / (support / 10))
    threshold = 0.75 * support

    def build_sketch(name: str) -> Column:
        top_k = call_function(
            "approx_top_k",
            named(name).cast("string"),
            lit(math.ceil(2 / support)),
            lit(max_items_tracked),
        )
        return struct(lit(name).alias("column_name"), top_k.alias("top"))

    sketches = array(*map(build_sketch, require_columns(df, columns)))
    return (
        df.agg(count("*").alias("table_rows"), sketches.alias("sketches"))
        .select("table_rows", inline("sketches"))
        .select(
            "column_name",
            inline("top").alias("key_value", "estimated_rows"),
            "table_rows",
        )
        .filter(col("estimated_rows") >= threshold * col("table_rows"))
    )


def repeated_rows(df: DataFrame, position: str) -> DataFrame:
    """Return the first position, last position and row count of each group of duplicates, ignoring ``position``."""
    require_columns(df, position)
    group_columns = [
        null_if_missing(df, name) for name in df.columns if name != position
    ]
    bounds = [
        agg_func(named(position)).alias(f"{prefix}_{position}")
        for prefix, agg_func in (("first", F.min), ("last", F.max))
    ]
    groups = df.groupBy(*group_columns).agg(*bounds, count("*").alias("copies"))
    return groups.filter("copies > 1").drop(*df.columns)


def find_spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Find string values that differ from a more frequent one only in case, accents or leading and trailing spaces.

    Each ``spelling`` comes with its ``row_count`` and the ``usual_spelling``, so the result can be used as a mapping
    to conform a dimension. Frequency ties are broken by code point order.
    """
    require_columns(df, column)
    spellings = (
        df.groupBy(named(column).alias("spelling"))
        .agg(count("*").alias("row_count"))
        .dropna()
    )
    variant_window = Window.partitionBy(
        collate(trim("spelling"), "UNICODE_CI_AI")
    ).orderBy(desc("row_count"), "spelling")
    return spellings.withColumn(
        "usual_spelling", first("spelling").over(variant_window)
    ).filter("spelling <> usual_spelling")
