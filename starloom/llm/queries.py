"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables, and processes a full table.

The jobs return counts and hashes; call the operators directly for texts, spans and token ids. Tokenizer files are
loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from starloom.execution import materialize
from starloom.llm import (
    bpe,
    embeddings,
    html_extraction,
    licenses,
    minhash,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    toxicity,
)
from starloom.llm.frames import repartition_small_table, read_table
from starloom.llm.pii import patterns

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
FOLDS = 5


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return repartition_small_table(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *extra_cols)
    )


def _is_held_out() -> Column:
    """Return whether a document is in the held-out fold, which is excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(False))


def divergence_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, distances from its language reference, and ``kept`` flag."""
    return quality_rules.report(_read_documents(spark, data_dir, "lang"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 hashes of its token ids and decoded text."""
    tokenizer_path = tokenizer_file(WORD_TOKENIZER)
    return bpe.decode(
        bpe.encode(_read_documents(spark, data_dir), tokenizer_path), tokenizer_path
    ).select(
        "doc_id",
        bpe.count_ids(col("ids")).alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = packing.chunk_documents(
        docs, tokenizer_file(BYTE_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return packing.place_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``sequence_layout`` of all documents."""
    return sequence_layout(_read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels only supply the toxic ids and class prior, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(
        ~_is_held_out() & col("toxic").isin(0, 1)
    )
    prior = labels.agg(avg("toxic")).first()[0] or 0.0
    model = toxicity.fit(
        read_table(spark, data_dir, "documents").filter(~_is_held_out()),
        labels.filter("toxic = 1"),
        prior,
    )
    scored_df = toxicity.score(_read_documents(spark, data_dir), model)
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_model(
    spark: SparkSession, data_dir: str
) -> quality_classifier.QualityModel:
    """Fit the quality classifier on the labelled documents in ``data_dir``, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return quality_classifier.fit(read_table(spark, data_dir, "documents"), labels)


def document_site() -> tuple[Column, Column]:
    """Return a document's host and section. If its source is a name rather than a URL, the section is its language."""
    return quality_classifier.parse_site(col("source"), default_section=col("lang"))


def quality_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text-only quality probability, site priors, posterior score and ``kept`` flag."""
    docs = _read_documents(spark, data_dir, "source", "lang")
    scored_df = materialize(
        quality_classifier.with_text_probability(
            docs, quality_model(spark, data_dir)
        ).drop("text")
    )
    return quality_classifier.with_posterior(scored_df, *document_site()).select(
        "doc_id",
        "kept",
        "score",
        "text_chance",
        "host_prior",
        "section_prior",
        _is_held_out().alias("held_out"),
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether deduplication keeps it."""
    return minhash.find_near_duplicates(_read_documents(spark, data_dir))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its cluster, and whether deduplication keeps it."""
    return embeddings.find_near_duplicates(read_table(spark, data_dir, "embeddings"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's PII pattern matches, and all its spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    tagger = pii.self_trained_tagger(read_table(spark, data_dir, "documents"))
    return pii.find_spans(_read_documents(spark, data_dir), tagger).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in patterns.KINDS
        ),
        sha2(format_spans(filter_spans(*patterns.KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match positions for the three main license families, all labels, and max confidence."""

    def format_labels(detections: Column) -> Column:
        return array_join(sort_array(array_distinct(detections["label"])), ",")

    base_detections = F.filter("detections", lambda detection: detection["pinned"])
    return licenses.scan(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["first_word"]).alias("first_word"),
        array_max(base_detections["first_word"]).alias("last_word"),
        format_labels(base_detections).alias("base_labels"),
        format_labels(col("detections")).alias("labels"),
        coalesce(array_max("detections.confidence"), lit(0.0)).alias("score"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = repartition_small_table(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    extracted_df = html_extraction.extract(pages, html_extraction.fit_weights(pages))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
