"""Extract the main text of web pages as the maximum-scoring subsequence of their word and tag tokens.

Words have positive scores and tags negative ones, so the article is the contiguous span with the largest sum, found in
a single pass (Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence Segmentation",
WWW 2009). Word and tag weights are learned from labelled pages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby, product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from starloom.llm.batches import make_batch_udf, to_python_values
from starloom.llm.frames import text_or_empty
from starloom.llm.html_tokens import TAG_CONTEXTS, Token, tokenize_page

TAG_COST = 3.25
MIN_WEIGHT = 1e-6
# Prior probability, by zone, that a word or tag belongs to the main text. PRIOR_STRENGTH is the pseudo-count
# given to each prior.
WORD_PRIORS = {
    "article": 0.999,
    "column": 0.95,
    "margin": 0.15,
    "outside": 0.01,
    "furniture": 0.001,
}
TAG_PRIORS = {
    "article": 0.999,
    "column": 0.95,
    "margin": 0.3,
    "outside": 0.01,
    "furniture": 0.01,
}
# Main column overrides: links are less likely to be content, and a division tag often marks the end of the article.
COLUMN_PRIORS = {(False, "link"): 0.1, (True, "link"): 0.8, (True, "division"): 0.3}
PRIOR_STRENGTH = 100
# Penalty on an element's score for each kind of class or id hint. For scale, an article word adds about 1.
HINT_COSTS = {"anchor": 0.0, "part": 20.0, "whole": 150.0}

Feature = tuple[bool, str, str]
"""A token's ``is_tag``, ``setting`` and ``zone``."""


def weights_from_counts(
    counts: Mapping[Feature, tuple[int, int]],
) -> dict[Feature, float]:
    """Compute weights from each feature's main-text count and total count.

    A word's weight is its probability of being main text. A tag is penalized by up to ``TAG_COST``, in proportion to
    its probability of not being main text.
    """
    weights = {}
    for feature in product(
        (False, True), {*TAG_CONTEXTS.values(), "inline", "other"}, WORD_PRIORS
    ):
        is_tag, context, zone = feature
        prior = (TAG_PRIORS if is_tag else WORD_PRIORS)[zone]
        if zone == "column":
            prior = COLUMN_PRIORS.get((is_tag, context), prior)
        main_count, total_count = counts.get(feature, (0, 0))
        probability = (main_count + PRIOR_STRENGTH * prior) / (
            total_count + PRIOR_STRENGTH
        )
        weights[feature] = (
            -max(TAG_COST * (1 - probability), MIN_WEIGHT)
            if is_tag
            else max(probability, MIN_WEIGHT)
        )
    return weights


def fit_weights(pages: DataFrame, html: str = "html") -> dict[Feature, float]:
    """Fit weights on all labelled pages, i.e. those that mark their main text with ``article`` or a similar marker.

    To label a page manually, wrap its main text in an ``article`` element. Each page is also counted as if it had no
    marker, to learn the weights for unmarked pages. Falls back to the priors if there are no labelled pages.
    """

    def count_batch_features(batch: pa.Array) -> pa.Array:
        feature_fields = {
            "is_tag": pa.bool_(),
            "setting": pa.string(),
            "zone": pa.string(),
        }
        counts_type = pa.list_(
            pa.struct(feature_fields | {"inside": pa.int64(), "seen": pa.int64()})
        )
        # The first row holds the totals for the whole batch; the remaining rows are null.
        return pa.array(
            [_count_features(to_python_values(batch)), *[None] * (len(batch) - 1)],
            counts_type,
        )

    schema = "array<struct<is_tag: boolean, setting: string, zone: string, inside: bigint, seen: bigint>>"
    counts = pages.select(
        inline(
            make_batch_udf(pages.sparkSession, count_batch_features, schema)(
                text_or_empty(html)
            )
        )
    )
    totals = counts.groupBy("is_tag", "setting", "zone").sum("inside", "seen").collect()
    return weights_from_counts({row[:3]: row[3:] for row in totals})


def extract(
    pages: DataFrame,
    weights: Mapping[Feature, float],
    html: str = "html",
    text: str = "text",
) -> DataFrame:
    """Add a ``text`` column with each page's main text blocks in order, with whitespace collapsed to single spaces.

    Null, empty and boilerplate-only pages yield an empty string. Each page is processed in full and independently, so
    duplicate rows get the same text. Ties between spans are broken in favour of the first.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page, weights) for page in to_python_values(batch)], pa.string()
        )

    return pages.withColumn(
        text,
        make_batch_udf(pages.sparkSession, extract_batch, "string")(
            text_or_empty(html)
        ),
    )


def main_text(page: str, weights: Mapping[Feature, float]) -> str:
    """Return the text of the blocks that overlap the top-scoring span, excluding embedded boilerplate such as ads."""
    tokens = _collapse_inline_boilerplate(
        _apply_boilerplate_hints(tokenize_page(page), weights)
    )
    start, end = find_max_subarray(weights[token[:3]] * token.size for token in tokens)
    blocks = {token.block for token in tokens[start:end]}
    main_tokens = (
        token
        for token in tokens
        if token.block in blocks and token.zone not in ("furniture", "outside")
    )
    block_texts = (
        "".join(token.text for token in group)
        for _, group in groupby(main_tokens, lambda token: token.block)
    )
    return " ".join(" ".join(block_texts).split())


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the start and exclusive end of the first maximum-sum subarray, which is empty if no score is positive."""
    best_span = (0, 0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for index, score in enumerate(scores):
        if current_sum <= 0:
            start, current_sum = index, 0.0
        current_sum += score
        if current_sum > best_sum:
            best_span = (start, index + 1)
            best_sum = current_sum
    return best_span


def _apply_boilerplate_hints(
    tokens: Sequence[Token], weights: Mapping[Feature, float]
) -> list[Token]:
    """Mark each hinted element and its descendants as boilerplate unless its best span scores above the hint penalty.

    Tokens are scored with the "column" zone weights, so links do not count as prose just because they are inside an
    article. A nested element's score in excess of its own penalty is added to the enclosing hinted element.
    """
    scores_by_hint = {}
    for token in tokens:
        hint, unseen_hints = token.hint, []
        while hint and hint not in scores_by_hint:
            unseen_hints.append(hint)
            hint = hint.parent
        for hint in reversed(unseen_hints):
            scores_by_hint[hint] = []
        if token.hint:
            scores_by_hint[token.hint].append(
                weights[token.is_tag, token.setting, "column"] * token.size
            )

    net_scores = Counter()
    for hint, scores in reversed(scores_by_hint.items()):
        net_scores[hint] += (
            sum(scores[slice(*find_max_subarray(scores))]) - HINT_COSTS[hint.kind]
        )
        net_scores[hint.parent] += max(net_scores[hint], 0)
    overridden_hints = {None}
    for hint in scores_by_hint:
        if net_scores[hint] > 0 and hint.parent in overridden_hints:
            overridden_hints.add(hint)
    return [
        token if token.hint in overridden_hints else token._replace(zone="furniture")
        for token in tokens
    ]


def _collapse_inline_boilerplate(tokens: Sequence[Token]) -> list[Token]:
    """Collapse consecutive boilerplate tokens so that embedded boilerplate does not split an article.

    Each sequence is penalized as a single tag, or dropped entirely within a marked article.
    """
    return [
        token
        for previous, token in zip([None, *tokens], tokens)
        if token.zone != "furniture"
        or previous is None
        or previous.zone not in ("furniture", "article")
    ]


def _count_features(pages: Iterable[str]) -> list[tuple]:
    main_counts = Counter()
    total_counts = Counter()
    prior_weights = weights_from_counts({})
    for page in pages:
        tokens = _collapse_inline_boilerplate(
            _apply_boilerplate_hints(tokenize_page(page), prior_weights)
        )
        article_indices = [
            index for index, token in enumerate(tokens) if token.zone == "article"
        ]
        if not any(tokens[index].text.strip() for index in article_indices):
            continue
        for index, token in enumerate(tokens):
            # The first and last article tokens are the marker element's own tags, which delimit the main text.
            size = token.size
            is_main = (
                article_indices[0] < index < article_indices[-1] + (not token.is_tag)
            )
            total_counts[token[:3]] += size
            main_counts[token[:3]] += size * (is_main or token.zone == "article")
            if token.zone != "furniture":
                total_counts[token.is_tag, token.setting, token.position] += size
                main_counts[token.is_tag, token.setting, token.position] += (
                    size * is_main
                )
    return [
        (*feature, main_counts[feature], count)
        for feature, count in total_counts.items()
    ]
