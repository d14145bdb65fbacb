"""Single-key equi-joins that handle skew from hot keys on either side."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr

from starloom.errors import SchemaError
from starloom.execution import MAX_LOOKUP_BROADCAST_BYTES, fits_broadcast
from starloom.functions.columns import named, require_columns
from starloom.operators.cleaning import select_columns
from starloom.operators.skew import (
    JoinSide,
    can_salt,
    find_frequent_keys,
    detect_hot_keys,
    find_existing_keys,
    salt_join_side,
)

JOIN_TYPES = ("inner", "left", "right", "outer")
SUFFIXES = ("_x", "_y")


def _join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    null_safe: bool,
    salted: bool = False,
) -> DataFrame:
    left_key = named(key)
    right_key = col("_right_key")
    condition = left_key.eqNullSafe(right_key) if null_safe else left_key == right_key
    if salted:
        condition &= expr("_cell = _right_cell")
    joined_df = left.join(
        right.withColumnsRenamed({key: "_right_key", "_cell": "_right_cell"}),
        condition,
        how,
    )
    if how in ("right", "outer"):
        joined_df = joined_df.withColumn(key, coalesce(left_key, right_key))
    return joined_df.drop("_right_key", "_right_cell")


def _verify_hot_keys(side: JoinSide, key: str) -> JoinSide:
    return JoinSide(
        side.rows,
        {
            value: side.hot[value]
            for value in find_existing_keys(side.rows, key, side.hot)
        },
    )


def salted_join(
    sides: Sequence[JoinSide], key: str, how: str, null_safe: bool = False
) -> DataFrame:
    """Join the first side to each of the others on ``key``, salting hot keys to distribute them across tasks.

    All of the joins share one shuffle. Unlike adaptive query execution, this can split skewed partitions in such a
    chain and on the nullable side of an outer join. Without hot keys these are plain joins, and the result does not
    depend on which keys are marked hot. The join key appears once, and no other column name may be shared. Only a
    ``left`` join may have more than two sides, and the right side of a semi or anti join is never split.
    """
    if how not in JOIN_TYPES:
        sides = [sides[0], JoinSide(sides[1].rows)]
    nullable_sides = {"left": range(1, len(sides)), "right": [0], "outer": [0, 1]}.get(
        how, []
    )
    # Some of a side's salt buckets may be empty, leaving the other sides' replicated rows unmatched there. Those
    # rows can be dropped only if the key is known to match in another bucket.
    sides = [
        _verify_hot_keys(side, key) if n in nullable_sides else side
        for n, side in enumerate(sides)
    ]
    dfs = [side.rows for side in sides]
    if not any(side.hot for side in sides) or not can_salt(key, *dfs):
        return reduce(partial(_join, key=key, how=how, null_safe=null_safe), dfs)

    unmatched_keys = set() if null_safe else {None}
    if len(sides) > 2:
        # A placeholder key may be hot in several detail tables but have no parent row. Avoid replicating it needlessly.
        shared_hot_keys = {
            value
            for a, b in combinations(sides, 2)
            for value in a.hot
            if value in b.hot
        } - unmatched_keys
        unmatched_keys |= shared_hot_keys - find_existing_keys(
            sides[0].rows, key, shared_hot_keys
        )
    mask_cols = [f"_spread_{n}" for n in range(len(sides))]
    salted_dfs = (
        salt_join_side(sides, n, key, unmatched_keys).withColumnRenamed(
            "_spread", mask_col
        )
        for n, mask_col in enumerate(mask_cols)
    )
    joined_df = reduce(
        partial(_join, key=key, how=how, null_safe=null_safe, salted=True), salted_dfs
    )
    for n in nullable_sides:
        joined_df = joined_df.filter(
            f"{mask_cols[n]} IS NOT NULL OR getbit(coalesce({', '.join(mask_cols)}), {n}) = 0"
        )
    return joined_df.drop("_cell", *mask_cols)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    *,
    null_safe: bool = False,
    origin: DataFrame | None = None,
    broadcast_hot: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key. ``how`` may also be a semi or anti join.

    A lookup table under the broadcast threshold is left to the planner. Above it, the hot keys of ``df``
    are salted. If ``df`` is expensive to compute, pass its stored source table as ``origin`` to scan that
    for hot keys instead. With ``broadcast_hot``, rows whose keys are returned by ``find_frequent_keys`` are
    not shuffled: their lookup rows are broadcast, at the cost of reading both sides twice.
    """
    source_df = df if origin is None else origin
    can_broadcast = fits_broadcast(lookup_df)
    if broadcast_hot and not can_broadcast and can_salt(key, df, lookup_df):
        # The wider the lookup table, the fewer keys fit in the broadcast.
        max_key_bytes = MAX_LOOKUP_BROADCAST_BYTES // max(1, len(lookup_df.columns) - 1)
        frequent_keys = broadcast(find_frequent_keys(source_df, key, max_key_bytes))
        hot_df, hot_lookup_df = (
            _join(side, frequent_keys, key, "left_semi", null_safe=True)
            for side in (df, lookup_df)
        )
        cold_df = _join(df, frequent_keys, key, "left_anti", null_safe=True)
        cold_joined_df = _join(cold_df, lookup_df, key, how, null_safe)
        return cold_joined_df.unionByName(
            _join(hot_df, broadcast(hot_lookup_df), key, how, null_safe)
        )
    return salted_join(
        [
            JoinSide(df, {} if can_broadcast else detect_hot_keys(source_df, key)),
            JoinSide(lookup_df),
        ],
        key,
        how,
        null_safe,
    )


def equi_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join two tables on a shared column using null-safe equality.

    The join key appears once, from whichever side is present. Any other column name shared by both sides gets
    the suffix ``_x`` on the left and ``_y`` on the right.
    """
    if how not in JOIN_TYPES:
        raise ValueError(
            f"join type must be one of {', '.join(JOIN_TYPES)}, not {how!r}"
        )
    require_columns(left, key)
    require_columns(right, key)
    shared_columns = [
        name for name in left.columns if name != key and name in right.columns
    ]
    left, right = (
        side.withColumnsRenamed({name: name + suffix for name in shared_columns})
        for side, suffix in zip((left, right), SUFFIXES)
    )
    output_columns = left.columns + [name for name in right.columns if name != key]
    if len(set(output_columns)) < len(output_columns):
        raise SchemaError(
            f"the suffixes leave repeated column names: {', '.join(output_columns)}"
        )
    if how in ("inner", "left") and fits_broadcast(right):
        return _join(left, right, key, how, null_safe=True)
    return salted_join(
        [JoinSide(df, detect_hot_keys(df, key)) for df in (left, right)],
        key,
        how,
        null_safe=True,
    )


def projected_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    columns: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Run ``equi_join`` with only the listed ``columns`` of the right side; an empty list selects them all."""
    if columns and key not in columns:
        raise SchemaError(f"the column list must include the join key {key}")
    return equi_join(
        left, select_columns(right, columns) if columns else right, key, how
    )


def expand_details(parents: DataFrame, details: DataFrame, key: str) -> DataFrame:
    """Left join ``parents`` to ``details``; a parent without details gets one row with null detail columns.

    ``parents`` must have one row per key. Details without a parent are dropped.
    """
    return salted_join(
        [JoinSide(parents), JoinSide(details, detect_hot_keys(details, key))],
        key,
        "left",
        null_safe=True,
    )
