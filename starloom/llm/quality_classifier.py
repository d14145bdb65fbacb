"""A document quality classifier with per-site priors estimated by hierarchical empirical Bayes.

A logistic regression predicts the probability that each text is high quality. These probabilities are aggregated into
a posterior quality rate for each host and each section of a host. Sections are shrunk toward their host and hosts
toward the corpus, with more shrinkage for smaller groups. That rate replaces the corpus prior in the document's odds.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    try_divide,
    when,
    xxhash64,
)

from starloom.execution import materialize
from starloom.functions.columns import named
from starloom.llm.batches import (
    WHITE_SPACE,
    make_batch_udf,
    to_binary_array,
    offsets_to_parent_indices,
    to_python_values,
    get_binary_buffers,
    sigmoid,
    split_words,
)
from starloom.llm.frames import (
    bounded_sample,
    join_materialized,
    restore_columns,
    stash_columns,
    text_or_empty,
    join_sample_texts,
)

# Character classes whose per-word rates are features. Lowercase letters, spaces and non-ASCII text are not counted.
MARKS = (string.ascii_uppercase, string.digits, "\n", "\t", *string.punctuation)
_MARK_OF_BYTE = bytes(
    next((n for n, chars in enumerate(MARKS, 1) if chr(byte) in chars), 0)
    for byte in range(256)
)
FEATURES = len(MARKS) + 6
UNTRAINED_LOGIT = 2.0
MIN_PROBABILITY = 1e-6
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1e6


class QualityModel(NamedTuple):
    """A logistic regression over ``text_features``."""

    weights: np.ndarray

    def chance(self, texts: pa.Array) -> pa.Array:
        features = text_features(texts)
        return pa.array(
            np.where(features[:, 1] > 0, sigmoid(features @ self.weights), 0)
        )


class SitePriors(NamedTuple):
    """Site priors estimated from the corpus. Each strength is the pseudo-count, in documents, of the parent's rate."""

    corpus_share: float
    host_strength: float
    section_strength: float
    sections: DataFrame


def text_features(texts: pa.Array) -> np.ndarray:
    """Return features per text: intercept, length, and per-word rates of ``MARKS``, letterless words and repetition."""
    data, offsets = get_binary_buffers(texts)
    char_classes = np.frombuffer(data.tobytes().translate(_MARK_OF_BYTE), np.uint8)
    positions = np.flatnonzero(char_classes > 0)
    bin_ids = (
        offsets_to_parent_indices(np.searchsorted(positions, offsets)) * len(MARKS)
        + char_classes[positions]
        - 1
    )
    class_counts = np.bincount(bin_ids, minlength=len(texts) * len(MARKS)).reshape(
        len(texts), -1
    )

    words = split_words(texts, WHITE_SPACE)
    row_ids = offsets_to_parent_indices(words.offsets)
    codes = words.codes
    n_words = np.diff(words.offsets)
    has_no_letters = ~to_python_values(
        pc.match_substring_regex(words.vocabulary, r"[a-z]|[^\x00-\x7F]")
    )
    same_row = row_ids[1:] == row_ids[:-1]
    vocab_size = max(len(words.vocabulary), 1)
    bigrams = np.sort(
        ((row_ids[1:] * vocab_size + codes[:-1]) * vocab_size + codes[1:])[same_row]
    )
    flagged_rows = (
        row_ids[has_no_letters[codes]],
        row_ids[1:][same_row & (codes[1:] == codes[:-1])],
        bigrams[1:][bigrams[1:] == bigrams[:-1]] // vocab_size**2,
    )
    counts = np.column_stack(
        [
            class_counts,
            *(np.bincount(rows, minlength=len(texts)) for rows in flagged_rows),
        ]
    )
    safe_n_words = np.maximum(n_words, 1)
    base_features = (
        np.ones(len(texts)),
        np.log1p(n_words) / 10,
        np.log1p(np.diff(offsets) / safe_n_words) / 3,
    )
    return np.column_stack(
        [*base_features, np.log1p(4 * counts / safe_n_words[:, None])]
    )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    l2_penalty: float = 0.1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train on up to ``max_examples`` documents whose ``label_col`` is 1 (high quality) or 0.

    Features, not texts, are collected to the driver. Other labels and null or unknown ids are ignored, and an id with
    both labels is treated as 0. If either class is missing, the model predicts high quality for any text with a word.
    """
    valid_labels = labels.select(
        named(id_col).alias("id"), named(label_col).cast("int").alias("good")
    )
    valid_labels = (
        valid_labels.filter("id IS NOT NULL AND good IN (0, 1)")
        .groupBy("id")
        .agg(F.min("good").alias("good"))
    )

    def pack_features(texts: pa.Array) -> pa.Array:
        return to_binary_array(
            text_features(texts).ravel(), np.arange(len(texts) + 1) * FEATURES
        )

    features_udf = make_batch_udf(docs.sparkSession, pack_features, "binary")
    examples = join_sample_texts(
        docs, bounded_sample(valid_labels, "id", max_examples), id_col, text_col
    )
    table = (
        examples.select("id", "good", features_udf("text").alias("features"))
        .toArrow()
        .sort_by("id")
    )
    targets = table["good"].to_numpy()
    weights = np.zeros(FEATURES)
    if len(set(targets)) < 2:
        return QualityModel(np.append(UNTRAINED_LOGIT, weights[1:]))

    features = (
        get_binary_buffers(table["features"].combine_chunks())[0]
        .view(np.float64)
        .reshape(-1, FEATURES)
    )
    for _ in range(100):
        probabilities = sigmoid(features @ weights)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + l2_penalty * np.eye(FEATURES)
        step = np.linalg.solve(
            hessian, features.T @ (targets - probabilities) - l2_penalty * weights
        )
        # Full Newton steps overshoot when the classes are almost separable.
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return QualityModel(weights)


def with_text_probability(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``text_chance``, the probability that the full text is high quality, or 0 if it is null or has no words."""
    return docs.withColumn(
        "text_chance",
        make_batch_udf(docs.sparkSession, model.chance, "double")(
            text_or_empty(text_col)
        ),
    )


def parse_site(url: Column, default_section: Column) -> tuple[Column, Column]:
    """Extract a URL's host and first path segment. A bare name, such as a dataset name, is a host with no path."""
    pattern = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?(?i:www\.)?([^/?#:]*)[^/?#]*/?([^/?#]*)"
    section = nullif(regexp_extract(url, pattern, 2), lit(""))
    return lower(regexp_extract(url, pattern, 1)), coalesce(section, default_section)


def fit_site_priors(scored_df: DataFrame, host: Column, section: Column) -> SitePriors:
    """Aggregate ``text_chance`` by section and host, and estimate prior strengths from the between-site variance."""
    probability = col("text_chance")
    sections = materialize(
        scored_df.select(
            *(key.alias(name) for name, key in _site_keys(host, section).items()),
            probability,
        )
        .filter("host IS NOT NULL")
        .groupBy("host", "section")
        .agg(F.count("*").alias("size"), F.sum(probability).alias("good"))
    )
    hosts = materialize(
        sections.groupBy("host")
        .sum("size", "good")
        .toDF("host", "host_size", "host_good")
    )
    corpus_rate = hosts.agg(
        expr("(coalesce(sum(host_good), 0) + 1) / (coalesce(sum(host_size), 0) + 2)")
    ).first()[0]
    host_strength = _estimate_prior_strength(
        hosts, col("host_size"), col("host_good"), lit(corpus_rate)
    )

    sections = materialize(join_materialized(sections, hosts, "host").drop("host"))
    host_rate = _smoothed_mean(
        col("host_size"), col("host_good"), lit(corpus_rate), host_strength
    )
    section_strength = _estimate_prior_strength(
        sections.filter("size < host_size"), col("size"), col("good"), host_rate
    )
    return SitePriors(corpus_rate, host_strength, section_strength, sections)


def with_posterior(scored_df: DataFrame, host: Column, section: Column) -> DataFrame:
    """Add ``host_prior``, ``section_prior``, the posterior ``score`` and ``kept`` to rows that have a ``text_chance``.

    Priors are leave-one-out, so a row's own evidence is not counted twice. ``kept`` is true for scores of at least
    0.5. If a row has no host, or is its host's only row, its score is its ``text_chance``. A null section forms its
    own group. Duplicate rows are each counted and get the same score. Empty input returns an empty DataFrame.

    ``scored_df`` is scanned twice and not cached. It is shuffled only if the sections table is too large to broadcast.
    """
    priors = fit_site_priors(scored_df, host, section)
    df = stash_columns(
        scored_df, section=_site_keys(host, section)["section"], own=col("text_chance")
    )
    df = join_materialized(df, priors.sections, "section", "left")
    text_prob = col("own")
    corpus_rate = lit(priors.corpus_share)
    host_prior = _smoothed_mean(
        col("host_size") - 1,
        col("host_good") - text_prob,
        corpus_rate,
        priors.host_strength,
    )
    section_prior = _smoothed_mean(
        col("size") - 1, col("good") - text_prob, host_prior, priors.section_strength
    )
    odds = _odds(text_prob) * _odds(section_prior) / _odds(corpus_rate)
    results = {
        "host_prior": host_prior,
        "section_prior": section_prior,
        "score": odds / (1 + odds),
        "kept": odds >= 1,
    }
    return restore_columns(df.withColumns(results), scored_df, list(results))


def _site_keys(host: Column, section: Column) -> dict[str, Column]:
    return {
        "host": when(host != "", xxhash64(host)),
        "section": when(host != "", xxhash64(host, section)),
    }


def _odds(probability: Column) -> Column:
    return probability / greatest(1 - probability, lit(MIN_PROBABILITY))


def _smoothed_mean(
    count: Column, positives: Column, prior_mean: Column, strength: float
) -> Column:
    """Return the mean of a beta posterior, given the prior's mean and strength."""
    return coalesce(
        (positives + strength * prior_mean) / (count + strength), prior_mean
    )


def _estimate_prior_strength(
    groups: DataFrame, count: Column, positives: Column, prior_mean: Column
) -> float:
    """Estimate a beta prior's strength from the overdispersion of the groups, using the method of moments."""
    variance = prior_mean * (1 - prior_mean)
    excess = F.sum((positives / count - prior_mean) ** 2 - variance / count)
    max_excess = F.sum(variance * (1 - 1 / count))
    correlation = (
        groups.filter(count > 1).agg(try_divide(excess, max_excess)).first()[0] or 0
    )
    return max(1 / max(correlation, 1 / MAX_STRENGTH) - 1, MIN_STRENGTH)
