"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from starloom.execution import estimate_size_bytes
from starloom.functions.columns import named
from starloom.operators.joins import lookup_join

MAX_BROADCAST_BYTES = 8 * 1024 * 1024
ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_path}/{name}.parquet")


def repartition_small_table(df: DataFrame) -> DataFrame:
    """Repartition a table stored as one small file. It may be a single row group, which only one task can read."""
    if estimate_size_bytes(df) <= ROW_GROUP_BYTES and len(df.inputFiles()) == 1:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def text_or_empty(column: str) -> Column:
    """Cast ``column`` to string, replacing null with an empty string."""
    return coalesce(named(column).cast("string"), lit(""))


def stash_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Add ``working_cols``, giving the input columns positional names to avoid collisions."""
    return df.select("*", *working_cols.values()).toDF(
        *(f"aside_{i}" for i in range(len(df.columns))), *working_cols
    )


def restore_columns(
    df: DataFrame, original_df: DataFrame, result_cols: Sequence[str] = ()
) -> DataFrame:
    """Restore the columns of ``original_df`` renamed by ``stash_columns``, and append ``result_cols``."""
    names = enumerate(original_df.columns)
    return df.select(
        *(
            col(f"aside_{i}").alias(name)
            for i, name in names
            if name.lower() not in result_cols
        ),
        *result_cols,
    )


def join_materialized(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a wide ``df`` to a narrow, materialized lookup table with one row per key.

    Lookup tables up to ``MAX_BROADCAST_BYTES`` are broadcast to avoid shuffling ``df``. Otherwise both sides are
    shuffled, with hot keys salted.
    """
    if estimate_size_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), key, how)
    return lookup_join(df, lookup_df, key, how)


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows with the smallest hashes of ``key``, independent of partitioning.

    Rows are prefiltered by a hash threshold, so the final sort sees a small multiple of ``limit`` keys in total
    rather than ``limit`` from every partition.
    """
    key_hash = xxhash64(named(key))
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction).orderBy(key_hash).limit(limit)
    )


def join_sample_texts(
    docs: DataFrame, sample: DataFrame, doc_id: str, text: str
) -> DataFrame:
    """Join ``text`` to a ``bounded_sample`` on ``id``. Duplicate ids get the minimum text; unmatched ids are dropped."""
    texts = docs.select(named(doc_id).alias("id"), text_or_empty(text).alias("text"))
    return (
        texts.join(broadcast(sample), "id")
        .groupBy(*sample.columns)
        .agg(F.min("text").alias("text"))
    )
