"""Hot key detection and salting for skewed data.

Two session settings control detection:

``spark.starloom.skew.sliceRows``
    The number of rows per key value that a single task is expected to handle (one slice).
``spark.starloom.skew.minTableBytes``
    Detection is skipped if the planner estimates a table to be below both this size and the broadcast threshold.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from itertools import accumulate
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
)

from starloom.execution import (
    estimate_size_bytes,
    fits_broadcast,
    materialize,
    create_lookup_df,
)
from starloom.functions.columns import named

SLICE_ROWS_SETTING = "spark.starloom.skew.sliceRows"
MIN_TABLE_BYTES_SETTING = "spark.starloom.skew.minTableBytes"
DEFAULT_SLICE_ROWS = 10_000
DEFAULT_MIN_TABLE_BYTES = 4 * 1024 * 1024
MAX_HOT_KEYS = 10_000
SAMPLED_ROWS_PER_SLICE = 50
SLICES_PER_PARTITION = 8
FREQUENT_KEY_SAMPLE_FRACTION = 0.1
# Per-row overhead of a broadcast table, excluding the key.
BROADCAST_ROW_BYTES = 48

KeyLabel = str | None
"""The string representation of a key value, used on the driver."""

HotKeys = Mapping[KeyLabel, int]
"""Maps each hot key value, including null, to the number of slices to split its rows into."""


class JoinSide(NamedTuple):
    """One input of a join and its hot keys."""

    rows: DataFrame
    hot: HotKeys = MappingProxyType({})


def label(df: DataFrame, key: str) -> Column:
    """Return each row's key as a ``KeyLabel``."""
    return (
        F.hex(named(key))
        if df.schema[key].dataType == BinaryType()
        else named(key).cast("string")
    )


def can_salt(key: str, *dfs: DataFrame) -> bool:
    """Return whether values of ``key`` across ``dfs`` are equal if and only if their labels are.

    Other keys, such as floating-point ones, are left to adaptive query execution.
    """
    data_types = [df.schema[key].dataType for df in dfs]
    key_type, *other_types = {
        LongType() if isinstance(dtype, IntegralType) else dtype for dtype in data_types
    }
    supported_types = (
        StringType(),
        BinaryType(),
        LongType(),
        BooleanType(),
        DateType(),
        TimestampNTZType(),
    )
    return not other_types and (
        key_type in supported_types or isinstance(key_type, DecimalType)
    )


def detect_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Find the values of ``key`` that have more rows than fit in one slice.

    The counts come from a sample of the key column and only affect partitioning: an operator
    produces the same rows whatever this returns. A value outside the ``MAX_HOT_KEYS`` most
    frequent accounts for less than ``1 / MAX_HOT_KEYS`` of the table and is shuffled normally.
    """
    conf = df.sparkSession.conf
    min_bytes = int(conf.get(MIN_TABLE_BYTES_SETTING, str(DEFAULT_MIN_TABLE_BYTES)))
    if (estimate_size_bytes(df) < min_bytes and fits_broadcast(df)) or not can_salt(
        key, df
    ):
        return {}
    slice_rows = int(conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    sampled_per_slice = min(SAMPLED_ROWS_PER_SLICE, slice_rows)
    max_slices = SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
    hot_key_counts = (
        df.select(label(df, key).alias("value"))
        .sample(sampled_per_slice / slice_rows, seed=0)
        .groupBy("value")
        .count()
        .filter(col("count") > sampled_per_slice)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return {
        value: min(max_slices, math.ceil(count / sampled_per_slice))
        for value, count in hot_key_counts
    }


def find_frequent_keys(df: DataFrame, key: str, max_bytes: int) -> DataFrame:
    """Return the most frequent duplicated values of ``key``, including null, that fit in a broadcast of ``max_bytes``.

    As with ``detect_hot_keys``, they come from a sample and must only affect partitioning. The counts are
    materialized, so every read of the result returns the same values.
    """
    sample = df.select(named(key)).sample(FREQUENT_KEY_SAMPLE_FRACTION, seed=0)
    counts = materialize(
        sample.groupBy(named(key)).agg(expr("count(*) AS _rows")).filter("_rows > 1")
    )
    row_bytes = coalesce(octet_length(label(df, key)), lit(0)) + BROADCAST_ROW_BYTES
    bytes_by_count = dict(
        sorted(counts.groupBy("_rows").agg(F.sum(row_bytes)).collect(), reverse=True)
    )
    cumulative_bytes = zip(bytes_by_count, accumulate(bytes_by_count.values()))
    cutoff_count = next(
        (count for count, total in cumulative_bytes if total > max_bytes), 0
    )
    return counts.filter(col("_rows") > cutoff_count).drop("_rows")


def split_by_keys(
    df: DataFrame, key: str, values: Collection[KeyLabel]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is in ``values`` (a small collection that may include null) and the rest."""
    key_label = label(df, key)
    in_values = key_label.isin([value for value in values if value is not None])
    is_match = (
        key_label.isNull() | in_values
        if None in values
        else key_label.isNotNull() & in_values
    )
    return df.filter(is_match), df.filter(~is_match)


def find_existing_keys(
    df: DataFrame, key: str, values: Collection[KeyLabel]
) -> set[KeyLabel]:
    """Return the subset of ``values``, a small collection, that occurs in ``df``."""
    if not values:
        return set()
    matched_df, _ = split_by_keys(df, key, values)
    return {
        value for (value,) in matched_df.select(label(df, key)).distinct().collect()
    }


def salt_join_side(
    sides: Sequence[JoinSide],
    index: int,
    key: str,
    unmatched_keys: Collection[KeyLabel],
) -> DataFrame:
    """Salt one side of a join, replicating each row to every ``_cell`` where it must match the other sides.

    Each hot key gets a grid with one axis per side, sized by that side's slice count. A row gets one salt on its own
    axis and is replicated along the others, so any combination of one row per side joins in exactly one cell. Other
    keys use only cell 0. ``_spread`` is a bitmask of the sides that are split into multiple slices. Rows with a key in
    ``unmatched_keys``, known to have no match, are salted but not replicated.

    Salts are assigned round-robin, so identical rows are also distributed. Each task first sorts its hot-key rows, so
    a retry assigns the same salts regardless of input order.
    """
    salt_plan = []
    for value in {value for side in sides for value in side.hot}:
        grid_shape = [
            side.hot.get(value, 1) if n == index or value not in unmatched_keys else 1
            for n, side in enumerate(sides)
        ]
        salted_mask = sum(
            1 << n for n, num_slices in enumerate(grid_shape) if num_slices > 1
        )
        salt_plan.append(
            (
                value,
                grid_shape[index],
                math.prod(grid_shape[:index]),
                math.prod(grid_shape) // grid_shape[index],
                salted_mask,
            )
        )

    df = sides[index].rows
    schema = (
        "_value string, _slices bigint, _stride bigint, _copies bigint, _spread int"
    )
    input_columns = [named(name) for name in df.columns]
    joined_df = df.join(
        create_lookup_df(df.sparkSession, salt_plan, schema),
        label(df, key).eqNullSafe(col("_value")),
        "left",
    )
    salt = lit(0)
    if sides[index].hot:
        hot_row = when(col("_slices") > 1, struct(*input_columns))
        joined_df = joined_df.sortWithinPartitions(xxhash64(hot_row), hot_row)
        salt = pmod(
            monotonically_increasing_id() + spark_partition_id(), col("_slices")
        )
    cell_id = expr(
        "(_copy div _stride * _slices + _place) * _stride + pmod(_copy, _stride)"
    )
    return (
        joined_df.withColumn("_place", salt)
        .withColumn("_copy", expr("explode(sequence(0L, coalesce(_copies, 1) - 1))"))
        .select(
            *input_columns,
            when(isnull("_slices"), 0).otherwise(cell_id).alias("_cell"),
            expr("coalesce(_spread, 0) AS _spread"),
        )
    )
