"""Deterministic train/holdout split for model evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, substring

# Keys are random hex strings, so these suffixes select a reproducible holdout set of 3/16 of the rows.
HOLDOUT_SUFFIXES = ("0", "1", "2")


def with_holdout(df: DataFrame, key: str, label_col: str) -> DataFrame:
    """Add a ``held_out`` flag marking labelled rows that must be excluded from training."""
    return df.withColumn(
        "held_out", isnotnull(label_col) & substring(key, -1, 1).isin(*HOLDOUT_SUFFIXES)
    )


def get_training_rows(df: DataFrame, label_col: str) -> DataFrame:
    """Return the labelled rows that are not in the holdout set."""
    return df.filter(isnotnull(label_col) & ~col("held_out"))
