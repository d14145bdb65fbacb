"""Natural keys, surrogate keys and deduplication. Null is treated as a single key value throughout."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, min_by, struct

from starloom.errors import DataError
from starloom.execution import materialize
from starloom.functions.columns import named, require_columns
from starloom.operators.cleaning import select_columns
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import OrderBy, with_dense_id


def compute_key_statistics(
    df: DataFrame, key: str, per: Sequence[str] = ()
) -> DataFrame:
    """Count rows, distinct keys, duplicate rows beyond the first per key, and rows with a null key.

    The result has one row, or one for each group of the ``per`` columns.
    """
    require_columns(df, [key, *per])
    group_cols = [named(name) for name in per]
    key_counts = df.groupBy(*group_cols, named(key).alias("_key")).agg(
        expr("count(*) AS _rows")
    )
    return key_counts.groupBy(*group_cols).agg(
        expr("coalesce(sum(_rows), 0) AS row_count"),
        expr("count(*) AS distinct_keys"),
        expr("coalesce(sum(_rows - 1), 0) AS duplicate_rows"),
        expr("coalesce(sum(_rows) FILTER (WHERE _key IS NULL), 0) AS null_rows"),
    )


def require_unique(df: DataFrame, key: str, nullable: bool = True) -> None:
    """Raise ``DataError`` if ``key`` has duplicates, or has nulls when ``nullable`` is false."""
    stats = compute_key_statistics(df, key).first()
    if stats.null_rows and not nullable:
        raise DataError(
            f"{key} must be present, but is null in {stats.null_rows} row(s)"
        )
    if stats.duplicate_rows:
        raise DataError(
            f"{key} must be unique, but is repeated in {stats.duplicate_rows} row(s)"
        )


def with_surrogate_key(
    df: DataFrame,
    id_col: str,
    natural_key: str,
    order_by: OrderBy,
    nullable: bool = True,
) -> DataFrame:
    """Assign surrogate keys 1..N after validating that ``natural_key`` is unique. The natural key is retained."""
    require_unique(df, natural_key, nullable)
    return with_dense_id(df, id_col, order_by)


def with_next_ids(
    df: DataFrame, id_col: str, order_by: OrderBy, existing_df: DataFrame
) -> DataFrame:
    """Fill nulls in ``id_col`` with consecutive ids, starting after the maximum id in ``existing_df``."""
    max_id = existing_df.agg(F.max(named(id_col))).first()[0] or 0
    new_df = with_dense_id(
        df.filter(named(id_col).isNull()).drop(id_col),
        id_col,
        order_by,
        start=max_id + 1,
    )
    return df.filter(named(id_col).isNotNull()).unionByName(new_df)


def assign_surrogate_keys_per_batch(
    df: DataFrame, id_col: str, natural_key: str, order_by: OrderBy, batch_col: str
) -> DataFrame:
    """Assign surrogate keys 1..N within each batch, rejecting batches with a duplicate ``natural_key``.

    An accepted batch keeps its rows, with ``duplicate_rows`` 0. A rejected batch becomes a single row with
    only the batch and its ``duplicate_rows`` populated. All batches share one sort, regardless of their size.
    """
    batch_stats = materialize(
        compute_key_statistics(df, natural_key, [batch_col]).select(
            named(batch_col), "duplicate_rows"
        )
    )
    accepted_df = lookup_join(
        df, batch_stats.filter("duplicate_rows = 0"), batch_col, "inner", null_safe=True
    )
    numbered_df = with_dense_id(accepted_df, id_col, [batch_col, *order_by])
    start_ids = numbered_df.groupBy(named(batch_col)).agg(
        F.min(named(id_col)).alias("_start")
    )
    renumbered_df = lookup_join(
        numbered_df, start_ids, batch_col, null_safe=True
    ).withColumn(id_col, named(id_col) - col("_start") + 1)
    return renumbered_df.drop("_start").unionByName(
        batch_stats.filter("duplicate_rows > 0"), allowMissingColumns=True
    )


def keep_first(
    df: DataFrame, key: str | Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire first row, including any null values.

    Rows are partially aggregated before the shuffle, so a hot key shuffles only one row per task.
    """
    return _deduplicate_by_key(df, key, order_by, min_by)


def keep_last(
    df: DataFrame, key: str | Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire last row; see ``keep_first``."""
    return _deduplicate_by_key(df, key, order_by, max_by)


def _deduplicate_by_key(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    key_cols = require_columns(df, key)
    sort_key = struct(*map(named, require_columns(df, order_by)))
    payload = struct(*(named(name) for name in df.columns if name not in key_cols))
    deduplicated_df = df.groupBy(*map(named, key_cols)).agg(
        agg_func(payload, sort_key).alias("_row")
    )
    return select_columns(deduplicated_df.select("*", "_row.*"), df.columns)


def build_value_dictionary(
    df: DataFrame, column: str, id_col: str, position: str
) -> DataFrame:
    """Return the distinct values of ``column`` with ids 1..N in ``id_col``, ordered by earliest ``position``."""
    require_columns(df, [column, position])
    first_seen_df = df.groupBy(named(column)).agg(
        F.min(named(position)).alias("_first")
    )
    return with_dense_id(first_seen_df, id_col, ["_first"]).drop("_first")


def dictionary_lookup(df: DataFrame, dictionary: DataFrame, column: str) -> DataFrame:
    """Add each row's id by looking up its value of ``column`` in ``dictionary``."""
    return lookup_join(df, dictionary, column, null_safe=True)


def deduplicate_entities(
    df: DataFrame, entity_key: str, id_col: str, position: str
) -> DataFrame:
    """Return the first record of each entity, with ids 1..N in ``id_col`` in order of first appearance."""
    return with_dense_id(keep_first(df, entity_key, [position]), id_col, [position])


def build_entity_crosswalk(
    df: DataFrame, entity_key: str, id_col: str, position: str
) -> DataFrame:
    """Return every record with its entity id and an ``is_first`` flag marking the entity's canonical record."""
    entities = deduplicate_entities(
        select_columns(df, [entity_key, position]), entity_key, id_col, position
    )
    crosswalk_df = lookup_join(
        df, entities.withColumnRenamed(position, "_first"), entity_key, null_safe=True
    )
    return crosswalk_df.withColumn("is_first", named(position) == col("_first")).drop(
        "_first"
    )
