"""Byte-pair encoding (BPE) using forced token boundaries, and decoding.

Two adjacent bytes that never appear side by side in a vocabulary token cannot be merged in any context.
Splitting at these boundaries yields short, frequently repeated fragments that can be encoded independently, so a
batch's distinct fragments are merged in vectorized passes and their ids concatenated. Normalization and
pre-tokenization follow the tokenizer file.

Token ids are packed into one binary value per text, as little-endian unsigned 32-bit integers. Trainers read this
layout directly, and Spark can slice and hash it without iterating over individual ids.
"""

from __future__ import annotations

import heapq
import json
import re
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length
from tokenizers import Tokenizer

from starloom.functions.columns import named
from starloom.llm.batches import (
    SPACE,
    make_batch_udf,
    to_binary_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    to_python_values,
    get_binary_buffers,
)
from starloom.llm.frames import text_or_empty

ID = np.dtype("<u4")
CACHED_WORDS = 600_000
CACHED_WORD_LENGTH = 64
LONG_FRAGMENT = 512

# Byte-level vocabularies map each byte to a character: printable bytes to themselves, the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100)
)
# Offset added to the code point of a word's last byte, which some vocabularies treat as a separate symbol.
_WORD_END = 512


def encode(
    docs: DataFrame, tokenizer_file: str | Path, text: str = "text", ids: str = "ids"
) -> DataFrame:
    """Add the token ``ids`` of each text, matching the ``tokenizers`` library with ``add_special_tokens=False``.

    The file is read on the driver and broadcast, so executors need no copy. Special tokens in a text map to their ids.
    Null or empty text yields no ids. No truncation or padding is applied, and duplicate rows are encoded identically.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer_file))
    encode_udf = make_batch_udf(
        docs.sparkSession, lambda texts: vocabulary.value.encode(texts), "binary"
    )
    return docs.withColumn(ids, encode_udf(text_or_empty(text)))


def decode(
    docs: DataFrame,
    tokenizer_file: str | Path,
    ids: str = "ids",
    decoded: str = "decoded",
) -> DataFrame:
    """Add the text decoded from ``ids``, matching the ``tokenizers`` library with special tokens included.

    Null or empty ids decode to an empty string, and out-of-vocabulary ids are skipped.
    """
    decoder = docs.sparkSession.sparkContext.broadcast(TokenDecoder(tokenizer_file))
    decode_udf = make_batch_udf(
        docs.sparkSession, lambda packed_ids: decoder.value.decode(packed_ids), "string"
    )
    return docs.withColumn(decoded, decode_udf(coalesce(named(ids), lit(b""))))


def count_ids(ids: Column) -> Column:
    return (octet_length(ids) / ID.itemsize).cast("long")


def _load_tokenizer_config(tokenizer_file: str | Path) -> dict:
    """Load the tokenizer config, rejecting settings under which splitting the text could change the token ids."""
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    model = config["model"]
    added_tokens = config["added_tokens"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if (
        model["type"] != "BPE"
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
        or (config["decoder"] or last_step)["type"] != "ByteLevel"
        or any(set(token["content"]) & set(" .,\n") for token in added_tokens)
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    return config


def _concat_by_offsets(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the byte strings between consecutive ``offsets``."""
    data, byte_offsets = get_binary_buffers(parts)
    return to_binary_array(data, byte_offsets[offsets])


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which word-splitting pre-tokenizers always split, regardless of context.

    These are before a space adjacent to a visible character, between a letter and a full stop or comma, and after
    a newline between two visible characters.
    """
    is_visible = np.concatenate(([False], (data > SPACE) & (data < 0x7F), [False]))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    visible_before = is_visible[:-2] & ~is_boundary[:-1]
    visible_after = is_visible[2:] & ~is_boundary[1:]
    is_boundary[:-1] |= (data == SPACE) & (visible_before | visible_after)
    is_boundary[1:] |= (data == ord("\n")) & visible_before & visible_after
    lowered = data[:-1] | 0x20
    is_boundary[1:-1] |= (
        (lowered >= ord("a"))
        & (lowered <= ord("z"))
        & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    )
    return np.flatnonzero(is_boundary)


class Vocabulary:
    """A byte-level BPE vocabulary, with a lookup table of the byte pairs that occur inside its tokens."""

    def __init__(self, tokenizer_file: str | Path):
        config = _load_tokenizer_config(tokenizer_file)
        model = config["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        preprocessor = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalizer = preprocessor.normalizer
        self._pre_tokenizer = preprocessor.pre_tokenizer
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._cache: dict[str, bytes] = {}

        self._symbol_ids = np.zeros(2 * _WORD_END, np.int64)
        for symbol in _BYTE_OF:
            self._symbol_ids[[symbol, symbol + _WORD_END]] = (
                vocab[chr(symbol)],
                vocab[chr(symbol) + suffix],
            )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        rank_by_token = {
            left + right: rank for rank, (left, right) in enumerate(merges)
        }
        if any(
            rank_by_token.get(part, -1) >= rank
            for rank, merge in enumerate(merges)
            for part in merge
        ):
            raise ValueError(
                f"{tokenizer_file} has a merge that uses the result of a later one"
            )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], dtype=np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )

        # Every adjacent byte pair inside a token was joined by some merge, so scanning the merges finds them all.
        self._word_end = _WORD_END if suffix else 0
        self._joinable = np.zeros((2 * _WORD_END, 2 * _WORD_END), bool)
        for left, right in merges:
            self._joinable[
                ord(left[-1]), ord(right[0]) + self._word_end * (right[1:] == suffix)
            ] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text, encoding each distinct word only once."""
        data, offsets = get_binary_buffers(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        ids = pa.array(self._recall(to_python_values(words.dictionary)), pa.binary())
        return _concat_by_offsets(
            ids.take(words.indices), np.searchsorted(boundaries, offsets)
        )

    def fragments(self, words: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Split ``words`` at forced boundaries. Return the fragments' symbols and each word's first fragment index."""
        normalized = (
            map(self._normalizer.normalize_str, words) if self._normalizer else words
        )
        pieces, counts = [], []
        for word in normalized:
            pre_tokens = self._pre_tokenizer.pre_tokenize_str(word)
            pieces += [piece for piece, _ in pre_tokens]
            counts.append(len(pre_tokens))
        piece_offsets = sizes_to_offsets(list(map(len, pieces)))
        symbols = np.frombuffer("".join(pieces).encode("utf-16-le"), "<u2").copy()
        symbols[piece_offsets[1:] - 1] += self._word_end
        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[symbols[:-1], symbols[1:]]
        is_boundary[piece_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(symbols, boundaries), np.searchsorted(
            boundaries, piece_offsets[sizes_to_offsets(counts)]
        )

    def _recall(self, words: np.ndarray) -> np.ndarray:
        if len(self._cache) > CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._cache = dict(islice(self._cache.items(), CACHED_WORDS * 2 // 3))
        ids = np.fromiter(map(self._cache.get, words), object, len(words))
        is_miss = pd.isna(ids)
        ids[is_miss] = self._encode_words(words[is_miss])
        self._cache.update(
            entry
            for entry in zip(words[is_miss], ids[is_miss])
            if len(entry[0]) <= CACHED_WORD_LENGTH
        )
        return ids

    def _encode_words(self, words: np.ndarray) -> np.ndarray:
        ids = self._encode_plain(list(words))
        for i, word in enumerate(words):
            if self._special.search(word):
                parts = self._special.split(word)
                parts[::2] = self._encode_plain(parts[::2])
                parts[1::2] = [
                    np.array(self._special_ids[token], ID).tobytes()
                    for token in parts[1::2]
                ]
                ids[i] = b"".join(parts)
        return ids

    def _encode_plain(self, words: list[str]) -> np.ndarray:
        fragments, offsets = self.fragments(words)
        distinct = fragments.dictionary_encode()
        symbols, byte_offsets = get_binary_buffers(distinct.dictionary)
        merged = self._merge(self._symbol_ids[symbols.view("<u2")], byte_offsets // 2)
        return to_python_values(
            _concat_by_offsets(merged.take(distinct.indices), offsets)
        )

    def _merge(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Apply BPE to all fragments at once. Each pass merges every occurrence of each fragment's lowest-rank pair."""
        parent_indices = offsets_to_parent_indices(offsets)
        no_merge_rank = len(self._merged)
        is_long = np.diff(offsets) > LONG_FRAGMENT
        finished = [(ids[:0], parent_indices[:0])]
        for fragment in np.flatnonzero(is_long):
            merged = self._merge_long(
                ids[offsets[fragment] : offsets[fragment + 1]].tolist()
            )
            finished.append((np.array(merged), np.full(len(merged), fragment)))
        is_active = ~is_long[parent_indices]
        while is_active.any():
            ids = ids[is_active]
            parent_indices = parent_indices[is_active]
            boundaries = np.flatnonzero(np.diff(parent_indices, prepend=-1, append=-1))
            ranks = np.append(self._pairs.get_indexer(ids[:-1] << 32 | ids[1:]), -1)
            ranks[ranks < 0] = no_merge_rank
            ranks[boundaries[1:] - 1] = no_merge_rank
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, boundaries[:-1]), np.diff(boundaries)
            )
            is_active = min_ranks < no_merge_rank
            finished.append((ids[~is_active], parent_indices[~is_active]))
            merge_positions = np.flatnonzero(is_active & (ranks == min_ranks))
            # Pairs overlap in a run of identical symbols, so merge every other pair, starting from the left.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(merge_positions, prepend=-2) > 1, merge_positions, 0)
            )
            merge_positions = merge_positions[(merge_positions - run_starts) % 2 == 0]
            ids[merge_positions] = self._merged[ranks[merge_positions]]
            is_active[merge_positions + 1] = False
        ids, parent_indices = map(np.concatenate, zip(*finished))
        ordered_ids = ids[np.argsort(parent_indices, kind="stable")].astype(ID)
        return to_binary_array(
            ordered_ids,
            sizes_to_offsets(np.bincount(parent_indices, minlength=len(is_long))),
        )

    def _merge_long(self, ids: list[int | None]) -> list[int]:
        """Apply BPE to one long fragment using a heap, since one pass per distinct merge would take quadratic time."""
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))

        def get_merge_rank(pos: int) -> int | None:
            if pos < 0 or ids[pos] is None or next_pos[pos] == len(ids):
                return None
            pair = ids[pos] << 32 | ids[next_pos[pos]]
            return self._pairs.get_loc(pair) if pair in self._pairs else None

        ranks = self._pairs.get_indexer(
            [left << 32 | right for left, right in pairwise(ids)]
        ).tolist()
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank >= 0)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_merge_rank(pos) != rank:
                continue
            ids[pos], ids[next_pos[pos]] = int(self._merged[rank]), None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for neighbour in (prev_pos[pos], pos):
                if (rank := get_merge_rank(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        return [token for token in ids if token is not None]


class TokenDecoder:
    """Decodes token ids to text. If the tokenizer defines no decoder, the raw tokens are joined with spaces."""

    def __init__(self, tokenizer_file: str | Path):
        config = _load_tokenizer_config(tokenizer_file)
        self._byte_level = config["decoder"] is not None
        bytes_by_id = {
            token_id: (
                token.translate(_BYTE_OF).encode("latin-1")
                if self._byte_level
                else token.encode()
            )
            for token, token_id in config["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._tokens = pa.array(
            [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 2)],
            pa.binary(),
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = get_binary_buffers(packed_ids)
        tokens = self._tokens.take(np.minimum(data.view(ID), len(self._tokens) - 1))
        offsets = offsets // ID.itemsize
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                sizes_to_offsets(to_python_values(tokens.is_valid()))[offsets],
            )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens), b"" if self._byte_level else b" "
        )
        if self._byte_level:
            return pa.array(
                [text.decode(errors="replace") for text in to_python_values(joined)],
                pa.string(),
            )
        return joined.view(pa.string())
