"""A toxicity classifier trained with positive-unlabelled (PU) learning, which needs no labelled clean text.

Unlabelled text is a mixture with a known fraction of toxic texts, so the loss on clean texts can be estimated as the
loss on the mixture minus that fraction of the loss on the toxic ones. A flexible model drives this estimate below zero
by overfitting; the non-negative risk estimator of Kiryo et al. (NeurIPS 2017) corrects for this whenever it happens.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, explode, lit, sqrt

from starloom.execution import materialize, scratch_scope
from starloom.functions.columns import named
from starloom.llm.batches import (
    NOT_ALPHANUMERIC,
    make_batch_udf,
    sizes_to_offsets,
    offsets_to_parent_indices,
    sigmoid,
    split_words,
)
from starloom.llm.frames import bounded_sample, text_or_empty, join_sample_texts

STEM_LENGTHS = (4, 5, 7)
MAX_TERM_LENGTH = 24
WORDS_PER_DENSE_USE = 200
DENSE_PREFIX = "+"
MIN_TOXIC_TEXTS = 3
MIN_Z_SCORE = 3.0


class ToxicityModel(NamedTuple):
    """A linear model over binary term features.

    A term is a word prefix, or a whole word followed by a space. A term starting with ``DENSE_PREFIX`` matches only
    if it occurs at least twice and at least once per ``WORDS_PER_DENSE_USE`` words.
    """

    terms: Sequence[str]
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        rows, columns = _find_terms(texts, self.terms)
        return pa.array(
            sigmoid(np.bincount(rows, self.weights[columns], len(texts)) + self.bias)
        )


def fit(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    max_toxic: int = 5_000,
    max_unlabelled: int = 15_000,
    max_terms: int = 1_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Train on ``toxic_ids`` as positives and ``docs`` as unlabelled text, of which a fraction ``prior`` is toxic.

    Training samples at most ``max_toxic`` and ``max_unlabelled`` documents. Their texts stay on the executors, where
    the ``max_terms`` most discriminative terms are selected; only the sparse document-term matrix is collected.

    Null and unknown ids are ignored, a duplicate id counts once, and a null text has no terms. Without any
    positive examples, the model scores every text as ``prior``.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    baseline_model = ToxicityModel([], np.zeros(0), math.log(prior / (1 - prior)))

    def sample_ids(df: DataFrame, limit: int, is_toxic: bool) -> DataFrame:
        distinct_ids = df.select(named(doc_id).alias("id")).dropna().distinct()
        return bounded_sample(distinct_ids, "id", limit).withColumn(
            "toxic", lit(is_toxic)
        )

    with scratch_scope():
        sampled_ids = sample_ids(toxic_ids, max_toxic, True).unionByName(
            sample_ids(docs, max_unlabelled, False)
        )
        sample_df = materialize(join_sample_texts(docs, sampled_ids, doc_id, text))
        label_counts = dict(sample_df.groupBy("toxic").count().collect())
        if len(label_counts) < 2:
            return baseline_model
        terms = _select_discriminative_terms(
            sample_df, label_counts[True], label_counts[False], max_terms
        )

        def encode_terms(texts: pa.Array) -> pa.Array:
            return _to_list_array(*_find_terms(texts, terms), len(texts))

        encode_terms_udf = make_batch_udf(docs.sparkSession, encode_terms, "array<int>")
        table = sample_df.select(
            "toxic", "id", encode_terms_udf("text").alias("terms")
        ).toArrow()
    table = table.sort_by([("toxic", "ascending"), ("id", "ascending")])
    term_indices = table["terms"].combine_chunks()
    rows = term_indices.value_parent_indices().to_numpy()
    columns = term_indices.flatten().to_numpy()
    return ToxicityModel(
        terms,
        *minimize_risk(rows, columns, table["toxic"].to_numpy(), len(terms), prior),
    )


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability that each text is toxic, and ``predicted``, 1 if the score is at least 0.5.

    Texts are not truncated. A null or empty text is scored as having no terms, and duplicate rows get the same score.
    """
    scored_df = docs.withColumn(
        "score",
        make_batch_udf(docs.sparkSession, model.score, "double")(text_or_empty(text)),
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def minimize_risk(
    rows: np.ndarray,
    columns: np.ndarray,
    is_toxic: np.ndarray,
    n_features: int,
    prior: float,
    sparsity: float = 1.0,
    steps: int = 400,
    learning_rate: float = 0.1,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize the non-negative risk under logistic loss, using full-batch Adam.

    Example ``rows[n]`` has feature ``columns[n]``; examples not flagged in ``is_toxic`` are unlabelled. Weights are
    constrained to be non-negative, so harmless words never offset toxic ones. The L1 penalty on each weight is
    equivalent to ``sparsity`` toxic examples.
    """
    toxic_coeffs = prior * is_toxic / is_toxic.sum()
    clean_coeffs = ~is_toxic / (~is_toxic).sum() - toxic_coeffs
    l1_penalty = np.append(np.full(n_features, sparsity * prior / is_toxic.sum()), 0)
    rows = np.append(rows, np.arange(len(is_toxic)))
    columns = np.append(columns, np.full(len(is_toxic), n_features))
    weights = np.append(np.zeros(n_features), math.log(prior / (1 - prior)))
    moment1 = np.zeros(n_features + 1)
    moment2 = np.zeros(n_features + 1)
    for step in range(1, steps + 1):
        logits = np.bincount(rows, weights[columns])
        probabilities = sigmoid(logits)
        if clean_coeffs @ np.logaddexp(0, logits) >= 0:
            logit_gradients = clean_coeffs * probabilities - toxic_coeffs * (
                1 - probabilities
            )
        else:
            logit_gradients = -clean_coeffs * probabilities
        gradient = np.bincount(columns, logit_gradients[rows]) + l1_penalty
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        weights -= (
            learning_rate
            * (1 - step / steps)
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-9)
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights[:-1], float(weights[-1])


def _select_discriminative_terms(
    sample_df: DataFrame, n_toxic: int, n_unlabelled: int, limit: int
) -> list[str]:
    """Return the terms most overrepresented in toxic texts relative to unlabelled texts, ranked by z-score."""
    extract_terms_udf = make_batch_udf(
        sample_df.sparkSession, _extract_terms, "array<string>"
    )
    term_counts = (
        sample_df.select("toxic", explode(extract_terms_udf("text")).alias("term"))
        .groupBy("term")
        .agg(count_if("toxic").alias("toxic"), count("*").alias("all"))
    )
    pooled_rate = col("all") / (n_toxic + n_unlabelled)
    rate_diff = col("toxic") / n_toxic - (col("all") - col("toxic")) / n_unlabelled
    scored_terms = term_counts.withColumn(
        "evidence", rate_diff / sqrt(pooled_rate * (1 / n_toxic + 1 / n_unlabelled))
    )
    significant_terms = scored_terms.filter(
        (col("toxic") >= MIN_TOXIC_TEXTS) & (col("evidence") >= MIN_Z_SCORE)
    )
    return [
        row.term
        for row in significant_terms.orderBy(desc("evidence"), "term").take(limit)
    ]


def _extract_stems(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a batch's distinct stems, each word's stem id at each length, and each text's word offset."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    terminated_words = pc.binary_join_element_wise(
        pc.utf8_lower(words.vocabulary), " ", ""
    )
    lengths = (*STEM_LENGTHS, MAX_TERM_LENGTH)
    stems = pa.concat_arrays(
        [pc.utf8_slice_codeunits(terminated_words, 0, length) for length in lengths]
    ).dictionary_encode()
    stem_ids = stems.indices.to_numpy().reshape(len(lengths), -1).copy()
    # A short word has the same stem at several lengths; mask the duplicates so it counts once.
    stem_ids[1:][stem_ids[1:] == stem_ids[:-1]] = -1
    return stems.dictionary, stem_ids[:, words.codes], words.offsets


def _find_stem_occurrences(
    stem_ids: np.ndarray, offsets: np.ndarray, stem_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text and stem indices for occurrences of the stems selected by ``stem_mask``.

    A dense occurrence is listed a second time, with its stem index offset by the total number of stems.
    """
    is_selected = np.append(stem_mask, False)[stem_ids]
    text_indices = np.broadcast_to(offsets_to_parent_indices(offsets), stem_ids.shape)
    packed_pairs, counts = np.unique(
        text_indices[is_selected] << 32 | stem_ids[is_selected], return_counts=True
    )
    rows = packed_pairs >> 32
    stems = packed_pairs & 0xFFFFFFFF
    is_dense = (counts > 1) & (counts * WORDS_PER_DENSE_USE >= np.diff(offsets)[rows])
    return np.append(rows, rows[is_dense]), np.append(
        stems, stems[is_dense] + len(stem_mask)
    )


def _append_dense_terms(stems: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [stems, pc.binary_join_element_wise(DENSE_PREFIX, stems, "")]
    )


def _extract_terms(texts: pa.Array) -> pa.Array:
    stems, stem_ids, offsets = _extract_stems(texts)
    batch_term_ids = _to_list_array(
        *_find_stem_occurrences(stem_ids, offsets, np.ones(len(stems), bool)),
        len(texts),
    )
    return pa.ListArray.from_arrays(
        batch_term_ids.offsets, _append_dense_terms(stems).take(batch_term_ids.values)
    )


def _find_terms(texts: pa.Array, terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of indices into ``texts`` and ``terms``, one entry per term found in a text."""
    stems, stem_ids, offsets = _extract_stems(texts)
    term_indices = (
        pc.index_in(_append_dense_terms(stems), pa.array(terms, pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    rows, batch_term_ids = _find_stem_occurrences(
        stem_ids, offsets, (term_indices.reshape(2, -1) >= 0).any(axis=0)
    )
    in_vocabulary = term_indices[batch_term_ids] >= 0
    return rows[in_vocabulary], term_indices[batch_term_ids[in_vocabulary]]


def _to_list_array(rows: np.ndarray, values: np.ndarray, n_rows: int) -> pa.ListArray:
    sorted_values = values[np.argsort(rows, kind="stable")].astype(np.int32)
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(rows, minlength=n_rows)), sorted_values
    )
