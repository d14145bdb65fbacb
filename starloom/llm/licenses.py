"""Detect licenses using prioritized signature rules.

A single lookup over each batch's vocabulary acts as a keyword prefilter, so a text is only matched against signatures
whose keyword it contains. Overlapping matches are then resolved by priority and containment.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starloom.llm.batches import NOT_ALPHANUMERIC, make_batch_udf, split_words
from starloom.llm.frames import restore_columns, stash_columns, text_or_empty
from starloom.llm.license_signatures import SIGNATURES, Signature

DETECTION_SCHEMA = "struct<label: string, first_word: bigint, end_word: bigint, confidence: double, pinned: boolean>"


class Match(NamedTuple):
    """A matched word span ``[first, end)``. ``number`` is the index of the matching signature."""

    first: int
    end: int
    number: int


def scan(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES, text: str = "text"
) -> DataFrame:
    """Scan each text for licenses, adding ``n_words`` and ``detections`` (ordered by position) columns.

    Words are zero-indexed sequences of ASCII letters, digits and any non-ASCII characters. A null or empty text has no
    words and no detections. Each text is scanned in full and independently, so duplicate rows get the same result. If
    two signatures of equal priority match the same span, the one listed first takes precedence.
    """
    scan_udf = make_batch_udf(
        docs.sparkSession,
        _Scanner(signatures),
        f"n_words bigint, detections array<{DETECTION_SCHEMA}>",
    )
    scanned_docs = stash_columns(docs, found=scan_udf(text_or_empty(text))).select(
        "*", "found.*"
    )
    return restore_columns(scanned_docs, docs, ["n_words", "detections"])


def suppress_contained(
    matches: Iterable[Match], signatures: Sequence[Signature]
) -> list[Match]:
    """Drop unpinned matches contained in a match of equal or higher priority, in one pass over the sorted matches."""
    retained_matches = []
    max_end_by_priority = defaultdict(int)
    for match in sorted(
        matches,
        key=lambda m: (m.first, -m.end, -signatures[m.number].priority, m.number),
    ):
        signature = signatures[match.number]
        is_contained = any(
            priority >= signature.priority and end >= match.end
            for priority, end in max_end_by_priority.items()
        )
        if signature.pinned or not is_contained:
            retained_matches.append(match)
        max_end_by_priority[signature.priority] = max(
            max_end_by_priority[signature.priority], match.end
        )
    return retained_matches


class _Scanner:
    def __init__(self, signatures: Sequence[Signature]):
        self._signatures = signatures
        self._patterns = [
            re.compile(f" (?:{signature.pattern})(?= )") for signature in signatures
        ]
        self._by_keyword = defaultdict(list)
        for signature_id, signature in enumerate(signatures):
            self._by_keyword[signature.keyword].append(signature_id)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, NOT_ALPHANUMERIC)
        keywords = list(self._by_keyword)
        keyword_ids = (
            pc.index_in(words.vocabulary, pa.array(keywords, pa.string()))
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        hit_indices = np.flatnonzero(keyword_ids >= 0)
        candidates_by_row = defaultdict(list)
        for row, keyword_id in set(
            zip(
                np.searchsorted(words.offsets, hit_indices, "right") - 1,
                keyword_ids[hit_indices],
            )
        ):
            candidates_by_row[row] += self._by_keyword[keywords[keyword_id]]

        detections = [[] for _ in range(len(texts))]
        for row, signature_ids in candidates_by_row.items():
            row_words = words.vocabulary.take(
                words.codes[words.offsets[row] : words.offsets[row + 1]]
            )
            text = pc.binary_join(
                pa.ListArray.from_arrays([0, len(row_words)], row_words), " "
            )[0].as_py()
            for start, end, signature_id in suppress_contained(
                self._matches(f" {text} ", signature_ids), self._signatures
            ):
                signature = self._signatures[signature_id]
                detections[row].append(
                    (
                        signature.label,
                        start,
                        end,
                        signature.confidence,
                        signature.pinned,
                    )
                )
        field_names = ("label", "first_word", "end_word", "confidence", "pinned")
        detection_type = pa.struct(
            zip(
                field_names,
                (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.bool_()),
            )
        )
        columns = [
            pa.array(np.diff(words.offsets)),
            pa.array(detections, pa.list_(detection_type)),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "detections"])

    def _matches(self, text: str, signature_ids: Iterable[int]) -> Iterable[Match]:
        char_spans = sorted(
            (match.span(), i)
            for i in signature_ids
            for match in self._patterns[i].finditer(text)
        )
        char_offset = word_offset = 0
        for (start, end), signature_id in char_spans:
            word_offset += text.count(" ", char_offset, start)
            char_offset = start
            yield Match(
                word_offset, word_offset + text.count(" ", start, end), signature_id
            )
