import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.errors import DataError
from starloom.llm import packing, queries
from starloom.llm.queries import BYTE_TOKENIZER, tokenizer_file
from tests.helpers import to_multiset, create_df
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_column,
    with_conflicting_columns,
    write_documents,
)


def best_fit_decreasing(lengths, capacity):
    bin_sizes = []
    for length in sorted(lengths, reverse=True):
        best_fit_size = max(
            (size for size in bin_sizes if size + length <= capacity), default=0
        )
        if best_fit_size:
            bin_sizes.remove(best_fit_size)
        bin_sizes.append(best_fit_size + length)
    return sorted(bin_sizes)


def assert_packed(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert sorted(sequence_lengths.values()) == best_fit_decreasing(
        [row.length for row in rows], capacity
    )


@given(st.dictionaries(st.integers(1, 20), st.integers(1, 25)))
@settings(deadline=None, database=None)
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    sequence_lengths = Counter()
    for slots in packing.plan_slots(histogram, 20):
        for rank in range(slots.end_rank - slots.first_rank):
            sequence_lengths[
                slots.first_sequence + rank // slots.per_sequence
            ] += slots.length
    assert sorted(sequence_lengths.values()) == best_fit_decreasing(
        Counter(histogram).elements(), 20
    )


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(packing.plan_slots({length: 10**12 // length for length in range(1, 1025)}))
        < 10_000
    )


def test_chunks_match_reference_tokenizer_and_pack_without_gaps(
    spark, small_folder, tmp_path
):
    texts = [
        *read_column(small_folder, "documents", "text"),
        *EDGE_CASE_TEXTS,
        " a" * 1023,
        " a" * 1024,
        generate_text(1, 90_000),
    ]
    tokenizer = Tokenizer.from_file(str(tokenizer_file(BYTE_TOKENIZER)))
    expected = []
    for doc_id, text in enumerate(texts):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        starts = [0, *reversed(range(len(token_ids) - 1024, 0, -1024))]
        for chunk_index, (start, chunk) in enumerate(
            zip(starts, np.split(token_ids, starts[1:]))
        ):
            expected.append(
                (doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk.tobytes()))
            )
    packed_df = queries.packed_pieces(spark, write_documents(tmp_path, texts))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    rows = packed_df.collect()
    assert sorted(row[:5] for row in rows) == expected
    assert_packed(rows, 1024)


def test_assigns_unique_slots_with_skewed_lengths_and_null_or_duplicate_ids(
    cluster_like,
):
    rows = (
        [(n, 0, 1 + n % 16) for n in range(200)]
        + [(7, 0, 5)] * 100
        + [(None, None, 3)] * 2
    )
    chunks_df = with_conflicting_columns(
        create_df(cluster_like, "doc_id int, piece int, length int", rows),
        "place",
        "offset",
    )
    packed_rows = packing.place_pieces(chunks_df, 16).collect()
    assert to_multiset(row[:3] for row in packed_rows) == to_multiset(rows)
    assert {row.place for row in packed_rows} == {"mine"}
    assert_packed(packed_rows, 16)


def test_assembled_sequences_contain_each_chunk_at_its_offset(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [generate_text(n, n) for n in range(20)]), "ids", "length"
    )
    packed_df = packing.place_pieces(
        packing.chunk_documents(docs_df, tokenizer_file(BYTE_TOKENIZER), 2, 16), 16
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :][: 4 * chunk.length] == chunk.ids
        assert (chunk.doc_id, chunk.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(DataError, match="2 pieces"):
        packing.place_pieces(
            create_df(
                spark, "doc_id int, piece int, length int", [(0, 0, 1025), (1, 0, None)]
            )
        )


def test_empty_input(spark, tmp_path):
    assert queries.packed_pieces(spark, write_documents(tmp_path, [])).collect() == []
