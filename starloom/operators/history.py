"""Type 2 slowly changing dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, first, struct, when

from starloom.execution import materialize
from starloom.functions.columns import named, require_columns
from starloom.operators.ordering import with_preceding_max, with_preceding_sum
from starloom.operators.skew import detect_hot_keys


def build_attribute_history(
    df: DataFrame, key: str, attributes: Sequence[str], position: str
) -> DataFrame:
    """Return one SCD Type 2 version per run of a key's consecutive records with null-safe equal ``attributes``.

    ``version_no`` starts at 1 per key. ``valid_from`` is the ``position`` of the run's first record,
    ``valid_to`` is the start of the next run or null, and ``record_count`` is the length of the run.
    Unless there are hot keys, all steps share one shuffle.
    """
    require_columns(df, [key, position, *attributes])
    records = df.select(
        named(key),
        named(position).alias("_at"),
        struct(*map(named, attributes)).alias("_state"),
    )
    hot_keys = detect_hot_keys(records, key)
    lagged_df = with_preceding_max(
        records, "_previous", struct("_at", "_state"), ["_at"], key, hot_keys
    )
    flagged_df = lagged_df.withColumn(
        "_opens", expr("int(NOT _previous._state <=> _state)")
    ).drop("_previous")
    numbered_df = with_preceding_sum(
        materialize(flagged_df) if hot_keys else flagged_df,
        "_opened",
        col("_opens"),
        ["_at"],
        key,
        hot_keys,
    )
    # A record that opens a version also closes the previous one, so emit it for both.
    events = numbered_df.withColumn(
        "_version", expr("explode(sequence(greatest(_opened, 1), _opened + _opens))")
    )
    in_version = expr("_version = _opened + _opens")
    versions = events.groupBy(named(key), "_version").agg(
        first(when(in_version, col("_state")), ignorenulls=True).alias("_state"),
        F.min("_at").alias("valid_from"),
        F.max(when(~in_version, col("_at"))).alias("valid_to"),
        count_if(in_version).alias("record_count"),
    )
    version_no = col("_version").cast("int").alias("version_no")
    return versions.select(
        named(key), version_no, "_state.*", "valid_from", "valid_to", "record_count"
    )
