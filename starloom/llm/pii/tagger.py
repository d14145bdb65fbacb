"""A skip-chain CRF tagger for names, secrets, usernames and ID numbers.

Adjacent words are connected as in a linear-chain CRF. Skip edges also connect every mention of a word in a document,
at any distance, to the mention with the best context, so the label of "Dr. Moreau" propagates to a bare "Moreau"
elsewhere (Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities", 2004). Mentions are matched
ignoring case, accents and a trailing "s".
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.batches import (
    WHITE_SPACE,
    offsets_to_parent_indices,
    to_python_values,
    get_binary_buffers,
    split_words,
)
from starloom.llm.linking import find_component_roots
from starloom.llm.pii.field import ConditionalRandomField, Graph, fit_crf
from starloom.llm.pii.patterns import Span, find_patterns

KINDS = ("name", "secret", "handle", "number")

# Cue words that typically precede PII, in English, German, French and Spanish.
CUES = {
    "title": "mr mrs ms dr prof herr frau mme mlle monsieur madame sra señor señora".split(),
    "name": "name surname author patient nachname vorname prénom nombre apellido".split(),
    "secret": "password passwd pwd passphrase secret token api_key apikey access_key passwort contraseña".split(),
    "handle": "user username login nickname benutzername identifiant usuario".split(),
    "number": "ssn passport iban account tel phone mobile fax konto telefon téléphone teléfono dni".split(),
}
SEPARATORS = WHITE_SPACE + b"\"'`()[]{}<>,;:=|"
TRAILING_MARKS = ".!?*#$%&"
# Delimiter types, other than spaces, that can precede a word. Later entries take precedence.
GAPS = {"pause": b",;()[]{}<>|", "line": b"\n", "assignment": b":="}
# Published formats of access keys with a known prefix, and of JSON Web Tokens.
ACCESS_KEY_PATTERNS = (
    r"A[KS]IA[A-Z0-9]{16}",
    r"AIza[\w-]{35}",
    r"(?:gh[oprsu]|github_pat|hf|npm|[rs]k_live|[rs]k_test)_\w*[A-Za-z0-9]{20}",
    r"(?:glpat|pypi|sk|xox[abprs])-[\w-]*[A-Za-z0-9]{16}[\w-]*",
    r"eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}",
)
# The first matching pattern determines a word's shape. Plain words, which make up most of a text, are only tagged
# when they appear as the value of an assignment.
PLAIN_WORD = r"^(?:[\p{Ll}\p{Lo}\p{M}]*|[^\pL\pN]+|.+@.+)$"
SHAPES = (
    f"^(?:{'|'.join(ACCESS_KEY_PATTERNS)})$",
    r"^\p{Lu}\p{Ll}+(?:-?\p{Lu}\p{Ll}+)?$",
    r"^\p{Lu}{2,}$",
    r"^(?:[A-Z]{1,2})?(?:[0-9][./-]?){7,}$",
    r"^[\pN\pP\pS]+$",
    r"^.{1,3}$",
    r"^[A-Za-z0-9+/_-]{20,}$",
    r"\pN",
    r"",
)
_CUE_WORDS = [word for words in CUES.values() for word in words]
_CUE_OF_WORD = np.array(
    [cue_id for cue_id, words in enumerate(CUES.values(), 1) for _ in words] + [0]
)
_GAP_OF_BYTE = bytes(
    next((n for n, chars in enumerate(GAPS.values(), 1) if byte in chars), 0)
    for byte in range(256)
)
_PAUSE, _LINE, _ASSIGNMENT = 1, 2, 3
_KEY_SHAPE = 1
_N_SHAPES = len(SHAPES) + 1
_N_CUES = len(CUES) + 1
_N_GAPS = len(GAPS) + 1
_FEATURE_SIZES = (
    _N_SHAPES,
    _N_SHAPES * 2,
    _N_CUES,
    _N_CUES * _N_GAPS,
    _N_CUES * _N_GAPS * _N_SHAPES,
)


class _Mentions(NamedTuple):
    """Candidate PII mentions: their graph, and the cue flag, row index and code point offsets of each."""

    graph: Graph
    cued: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Tagger(NamedTuple):
    field: ConditionalRandomField

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's pattern matches, followed by the tagged spans that do not overlap them.

        Both groups are sorted by kind and start offset. Unless a word matches ``ACCESS_KEY_PATTERNS``, its shape
        alone is not enough to tag it: its connected component must contain a mention with a cue.
        """
        strings = to_python_values(texts)
        row_spans = list(map(find_patterns, strings))
        graph, has_cue, rows, starts, ends = _extract_mentions(
            texts, strings, row_spans
        )
        components = find_component_roots(
            len(rows), np.concatenate(graph.tails), np.concatenate(graph.heads)
        )
        labels = self.field.beliefs(graph)[0].argmax(axis=0) * np.isin(
            components, components[has_cue]
        )
        extends_span = np.zeros(len(labels) + 1, bool)
        extends_span[graph.heads[0]] = labels[graph.heads[0]] == labels[graph.tails[0]]
        first_idx, last_idx = (
            np.flatnonzero((labels > 0) & ~mask)
            for mask in (extends_span[:-1], extends_span[1:])
        )
        match_masks = {
            row: _build_coverage_mask(row_spans[row], len(strings[row]))
            for row in set(rows[first_idx])
        }
        for label, row, start, end in sorted(
            zip(labels[first_idx], rows[first_idx], starts[first_idx], ends[last_idx])
        ):
            if not match_masks[row][start:end].any():
                row_spans[row].append(Span(KINDS[label - 1], int(start), int(end)))
        return row_spans


def train(examples: Sequence[tuple[str, Sequence[Span]]]) -> Tagger:
    """Fit a tagger on ``(text, spans)`` examples. Spans whose kind is not in ``KINDS`` are ignored."""
    strings = [text for text, _ in examples]
    graph, _, rows, starts, _ = _extract_mentions(
        pa.array(strings, pa.string()), strings, list(map(find_patterns, strings))
    )
    positions = rows << 32 | starts
    labels = np.zeros(len(rows), int)
    for row, (_, spans) in enumerate(examples):
        for kind, start, end in spans:
            if kind in KINDS:
                labels[
                    slice(
                        *np.searchsorted(
                            positions, [row << 32 | start, row << 32 | end]
                        )
                    )
                ] = (KINDS.index(kind) + 1)
    return Tagger(fit_crf(graph, labels, len(KINDS) + 1, sum(_FEATURE_SIZES)))


def _build_coverage_mask(spans: Sequence[Span], length: int) -> np.ndarray:
    mask = np.zeros(length, bool)
    for _, start, end in spans:
        mask[start:end] = True
    return mask


def _extract_mentions(
    texts: pa.Array, strings: Sequence[str], matches: Sequence[Sequence[Span]]
) -> _Mentions:
    data, offsets = get_binary_buffers(texts)
    words = split_words(texts, SEPARATORS, lower=False)
    trimmed = pc.ascii_rtrim(words.vocabulary, TRAILING_MARKS)
    trimmed = pc.if_else(
        pc.ends_with(trimmed, "’s"), pc.utf8_slice_codeunits(trimmed, 0, -2), trimmed
    )
    lowercased = pc.utf8_lower(trimmed).dictionary_encode()
    shapes = _classify_word_shapes(trimmed)[words.codes]
    cues = _CUE_OF_WORD[
        _find_word_indices(lowercased.dictionary, pa.array(_CUE_WORDS))
    ][lowercased.indices].astype(np.int8)[words.codes]
    # Composite (row, word) key, shared by all mentions of a word within a text.
    word_keys = (
        offsets_to_parent_indices(words.offsets) << 32
        | lowercased.indices.to_numpy()[words.codes]
    )

    gaps, prev_cues = np.zeros((2, len(shapes) + 1), np.int8)
    prev_cues[1:] = cues
    gaps[1:][
        to_python_values(pc.not_equal(trimmed, words.vocabulary))[words.codes]
        & (cues == 0)
    ] = _PAUSE
    byte_gaps = np.frombuffer(data.tobytes().translate(_GAP_OF_BYTE), np.int8)
    gap_positions = np.flatnonzero(byte_gaps > 0)
    np.maximum.at(
        gaps, np.searchsorted(words.starts, gap_positions), byte_gaps[gap_positions]
    )
    gaps[words.offsets], prev_cues[words.offsets] = _LINE, 0

    assigned_keys = word_keys[((gaps == _ASSIGNMENT) & (prev_cues > 0))[:-1]]
    nodes = np.flatnonzero(
        (shapes > 0) | to_python_values(pc.is_in(word_keys, pa.array(assigned_keys)))
    )
    shape, cue, gap, prev_cue = (
        values[nodes].astype(int) for values in (shapes, cues, gaps, prev_cues)
    )
    in_email = np.isin(
        word_keys[nodes], _find_names_in_emails(strings, matches, lowercased.dictionary)
    )
    context = prev_cue * _N_GAPS + gap
    features = np.stack(
        [shape, shape * 2 + in_email, cue, context, context * _N_SHAPES + shape]
    )
    features += np.cumsum([0, *_FEATURE_SIZES[:-1]])[:, None]
    chain_tails = np.flatnonzero((np.diff(nodes) == 1) & (gap[1:] == 0))

    rows = word_keys[nodes] >> 32
    byte_starts = words.starts[nodes]
    byte_ends = byte_starts + pc.binary_length(trimmed).to_numpy()[words.codes[nodes]]
    continuation_offsets = np.flatnonzero(data >> 6 == 2)
    row_starts, starts, ends = (
        pos - np.searchsorted(continuation_offsets, pos)
        for pos in (offsets, byte_starts, byte_ends)
    )
    has_cue = (
        in_email
        | (shape == _KEY_SHAPE)
        | ((prev_cue > 0) & ((gap == 0) | (gap == _ASSIGNMENT)))
    )
    group_keys = rows << 32 | _group_word_variants(
        lowercased.dictionary.take(word_keys[nodes] & 0xFFFFFFFF)
    )
    graph = _build_skip_chain_graph(features, chain_tails, group_keys, has_cue)
    return _Mentions(
        graph, has_cue, rows, starts - row_starts[rows], ends - row_starts[rows]
    )


def _group_word_variants(words: pa.Array) -> np.ndarray:
    """Return a group id per word, ignoring accents and a trailing "s" that follows at least four characters."""
    encoded = words.dictionary_encode()
    unaccented = pc.replace_substring_regex(
        pc.utf8_normalize(encoded.dictionary, "NFKD"), r"[\x{300}-\x{36F}]", ""
    )
    is_inflected = pc.and_(
        pc.ends_with(unaccented, "s"), pc.greater(pc.utf8_length(unaccented), 4)
    )
    stems = pc.if_else(
        is_inflected, pc.utf8_slice_codeunits(unaccented, 0, -1), unaccented
    )
    return stems.dictionary_encode().indices.to_numpy()[encoded.indices.to_numpy()]


def _build_skip_chain_graph(
    features: np.ndarray,
    chain_tails: np.ndarray,
    group_keys: np.ndarray,
    has_cue: np.ndarray,
) -> Graph:
    """Build a graph with three edge types: linear-chain edges, and skip edges from anchors with and without a cue.

    A word's anchor is its first mention with a cue, or else its first mention. Messages from the other mentions to
    the anchor are averaged; otherwise a name that is repeated often enough would lose its label.
    """
    has_cue = has_cue.copy()
    has_cue[chain_tails + 1] |= has_cue[chain_tails]
    order = np.argsort(group_keys * 2 + ~has_cue, kind="stable")
    bounds = np.flatnonzero(np.diff(group_keys[order], prepend=-1, append=-2))
    sizes = np.diff(bounds)
    anchors = np.repeat(order[bounds[:-1]], sizes)
    skip_counts = np.repeat(sizes - 1, sizes).astype(np.float32)
    skip_masks = [
        (anchors != order) & (has_cue[anchors] == cue_flag)
        for cue_flag in (True, False)
    ]
    return Graph(
        features,
        tails=[chain_tails, *(anchors[mask] for mask in skip_masks)],
        heads=[chain_tails + 1, *(order[mask] for mask in skip_masks)],
        voices=[
            np.ones(len(chain_tails), np.float32),
            *(1 / skip_counts[mask] for mask in skip_masks),
        ],
    )


def _classify_word_shapes(words: pa.Array) -> np.ndarray:
    shapes = np.zeros(len(words), np.int8)
    unclassified = np.flatnonzero(
        ~to_python_values(pc.and_(pc.utf8_is_lower(words), pc.utf8_is_alpha(words)))
    )
    for shape_id, pattern in enumerate((PLAIN_WORD, *SHAPES)):
        is_match = to_python_values(
            pc.match_substring_regex(words.take(unclassified), pattern)
        )
        shapes[unclassified[is_match]] = shape_id
        unclassified = unclassified[~is_match]
    return shapes


def _find_word_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or -1 if it is missing."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()


def _find_names_in_emails(
    strings: Sequence[str], matches: Sequence[Sequence[Span]], vocabulary: pa.Array
) -> np.ndarray:
    """Return the (row, word) keys of both names in each email address of the form first.last."""
    rows, names = [], []
    for row, spans in enumerate(matches):
        for kind, start, end in spans:
            if kind == "email" and (
                name_match := re.match(
                    r"([a-z]{3,})[._]([a-z]{3,})", strings[row][start:end].lower()
                )
            ):
                rows += [row, row]
                names += name_match.groups()
    return (
        np.array(rows, np.int64) << 32 | _find_word_indices(pa.array(names), vocabulary)
        if names
        else np.zeros(0, np.int64)
    )
