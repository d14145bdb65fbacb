"""Row numbers and running aggregates that avoid moving a whole table or group into one task.

A window function needs all rows of a window partition in one task. These operators range-partition the rows
instead, process each partition independently, and combine the results using one summary row per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from starloom.errors import SchemaError
from starloom.execution import materialize
from starloom.functions.columns import named
from starloom.operators.skew import HotKeys, detect_hot_keys, split_by_keys

OrderBy = Sequence[Column | str]

# monotonically_increasing_id stores the row number in this many low bits and the partition id above them.
ROW_BITS = 33


def _sort_keys(order_by: OrderBy) -> list[Column]:
    return [named(item) if isinstance(item, str) else item for item in order_by]


def with_dense_id(
    df: DataFrame,
    name: str,
    order_by: OrderBy,
    start: int = 1,
    keep: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Add consecutive row ids, beginning at ``start``, as the first column.

    ``order_by`` must uniquely order the rows for the ids to be deterministic. This costs one range shuffle,
    which also splits up rows with equal leading sort keys. The sorted partitions are materialized before they
    are counted, so neither executor loss nor a second read can move a row to another partition.
    Only the columns in ``keep`` are materialized and returned with the id.
    """
    if name in df.columns:
        raise SchemaError(f"the table already has a column {name}")
    sort_keys = _sort_keys(order_by)
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed_df = materialize(
        sorted_df.select(*keep).withColumn("_position", monotonically_increasing_id())
    )
    row_id = col("_position").bitwiseAND((1 << ROW_BITS) - 1) + start
    if len(indexed_df.inputFiles()) > 1:
        partition_id = shiftright("_position", ROW_BITS).cast("int")
        row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
        offsets = accumulate(
            (row_counts.get(index, 0) for index in range(max(row_counts))), initial=0
        )
        row_id += from_json(lit(str(list(offsets))), "array<bigint>")[partition_id]
    return indexed_df.select(row_id.alias(name), "*").drop("_position")


def with_preceding_sum(
    df: DataFrame,
    name: str,
    value: Column,
    order_by: OrderBy,
    key: str | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows with the same ``key``, or 0 if there are none.

    Without a key the whole table is one group. ``hot_keys`` lists the groups to range-partition; by
    default they are detected from ``df``.
    """

    def null_safe_add(left: Column, right: Column) -> Column:
        return coalesce(left + right, left, right)

    return _with_running_aggregate(
        df, name, value, F.sum, null_safe_add, order_by, key, hot_keys
    ).withColumn(name, coalesce(name, lit(0)))


def with_preceding_max(
    df: DataFrame,
    name: str,
    value: Column,
    order_by: OrderBy,
    key: str | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the maximum ``value`` over the preceding rows, or null; otherwise like ``with_preceding_sum``."""
    return _with_running_aggregate(
        df, name, value, F.max, greatest, order_by, key, hot_keys
    )


def _preceding_rows_window(partition_by: OrderBy, order_by: OrderBy):
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_running_aggregate(
    df: DataFrame,
    name: str,
    value: Column,
    aggregate: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column],
    order_by: OrderBy,
    key: str | None,
    hot_keys: HotKeys | None,
) -> DataFrame:
    sort_keys = _sort_keys(order_by)

    def aggregate_by_key(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn(
            name, aggregate(value).over(_preceding_rows_window([named(key)], sort_keys))
        )

    def aggregate_by_range(input_df: DataFrame, group_key: Column) -> DataFrame:
        partitioned_df = input_df.withColumn("_group", group_key).repartitionByRange(
            "_group", *sort_keys
        )
        materialized_df = materialize(
            partitioned_df.withColumn("_slice", spark_partition_id())
        )
        partition_totals = materialized_df.groupBy("_group", "_slice").agg(
            aggregate(value).alias("_total")
        )
        preceding_totals = partition_totals.select(
            col("_group").alias("_carried_group"),
            col("_slice").alias("_carried_slice"),
            aggregate(col("_total"))
            .over(_preceding_rows_window(["_group"], ["_slice"]))
            .alias("_carried"),
        )
        return (
            materialized_df.repartitionById(len(materialized_df.inputFiles()), "_slice")
            .withColumn(
                "_within",
                aggregate(value).over(
                    _preceding_rows_window(["_slice", "_group"], sort_keys)
                ),
            )
            .join(
                preceding_totals,
                expr("_group <=> _carried_group AND _slice = _carried_slice"),
            )
            .withColumn(name, merge(col("_carried"), col("_within")))
            .drop("_group", "_slice", "_within", *preceding_totals.columns)
        )

    if key is None:
        return aggregate_by_range(df, lit(0))
    hot_keys = detect_hot_keys(df, key) if hot_keys is None else hot_keys
    if not hot_keys:
        return aggregate_by_key(df)
    skewed_df, non_skewed_df = split_by_keys(df, key, hot_keys)
    return aggregate_by_key(non_skewed_df).unionByName(
        aggregate_by_range(skewed_df, named(key))
    )
