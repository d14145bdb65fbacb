"""Corpus pipeline that filters, deduplicates, redacts and packs raw documents into training sequences.

Each stage takes a session, the previous stage's output and the source table directory. All stages except the last
preserve their input columns. The first stage drops rows whose text is null or contains no words; nulls in other
columns pass through. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from starloom.execution import materialize_steps
from starloom.llm import minhash, pii, quality_classifier, quality_rules, queries
from starloom.llm.frames import (
    repartition_small_table,
    read_table,
    restore_columns,
    stash_columns,
)


def _select_working_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Select copies of ``columns`` and stash the originals so that quality checks cannot overwrite them."""
    return stash_columns(
        repartition_small_table(docs), **{name: col(name) for name in columns}
    )


def keep_classified_good(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that the quality classifier rejects based on their text and site."""
    input_df = _select_working_columns(docs, "text", "source", "lang")
    scored_df = quality_classifier.with_text_probability(
        input_df, queries.quality_model(spark, sf_dir)
    )
    return restore_columns(
        quality_classifier.with_posterior(scored_df, *queries.document_site()).filter(
            "kept"
        ),
        docs,
    )


def keep_within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or atypical for their language."""
    return restore_columns(
        quality_rules.apply_rules(_select_working_columns(docs, "text", "lang")).filter(
            "kept"
        ),
        docs,
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return minhash.drop_near_duplicates(repartition_small_table(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    redacted_df = pii.redact(
        repartition_small_table(docs), pii.self_trained_tagger(docs)
    )
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return queries.sequence_layout(repartition_small_table(docs))


STAGES = [
    ("quality_classifier", keep_classified_good),
    ("quality_rules", keep_within_rules),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet under ``spark.checkpoint.dir`` and read back. After the write, the
    stage's input and intermediate tables are deleted.
    """
    steps = [
        lambda docs, stage=stage: stage(spark, docs, sf_dir) for _, stage in STAGES
    ]
    return materialize_steps(read_table(spark, sf_dir, "documents"), steps)
