import hashlib
import json
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm import bpe, queries
from starloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_file
from tests.helpers import create_df
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    read_column,
    with_conflicting_columns,
    write_documents,
)

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t.,'saé1\xa0\u0301", "  ", "The", "'re", "aaa", "<|endoftext|>", "</w>"]
)


@cache
def loaded(name):
    path = tokenizer_file(name)
    return bpe.Vocabulary(path), bpe.TokenDecoder(path), Tokenizer.from_file(str(path))


def assert_matches_reference_tokenizer(name, texts):
    vocabulary, decoder, reference = loaded(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = vocabulary.encode(pa.array(texts))
    assert [
        np.frombuffer(ids, bpe.ID).tolist() for ids in encoded.to_pylist()
    ] == expected
    assert decoder.decode(encoded).to_pylist() == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=4)).map("".join), min_size=1
    )
)
@settings(deadline=None, database=None, max_examples=200)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_handles_very_long_words_and_full_cache(name, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_WORDS", 10)
    long_word = "".join(random.Random(0).choices("aeinorst", k=30_000))
    assert_matches_reference_tokenizer(
        name, [long_word, "a" * 511, "a" * 5_001, " " * 2_000, generate_text(0, 500)]
    )


def test_splits_words_at_byte_pairs_absent_from_all_tokens():
    vocabulary, _, reference = loaded(BYTE_TOKENIZER)
    assert not any("qz" in token for token in reference.get_vocab())
    fragments, _ = vocabulary.fragments(["iraqzone"])
    assert [symbols.decode("utf-16-le") for symbols in fragments.to_pylist()] == [
        "iraq",
        "zone",
    ]


def test_round_trip_digests_match_reference_tokenizer(spark, small_folder, tmp_path):
    texts = [
        *read_column(small_folder, "documents", "text"),
        *EDGE_CASE_TEXTS,
        generate_text(1, 250_000),
    ]
    reference = loaded(WORD_TOKENIZER)[2]
    expected = []
    for doc_id, text in enumerate(texts):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert (
        list(
            map(
                tuple,
                collect_sorted(
                    queries.bpe_round_trip(spark, write_documents(tmp_path, texts))
                ),
            )
        )
        == expected
    )


def test_byte_level_round_trip_preserves_text_and_other_columns(spark):
    path = tokenizer_file(BYTE_TOKENIZER)
    rows = collect_sorted(
        bpe.decode(
            bpe.encode(
                with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "ids"), path
            ),
            path,
        )
    )
    assert [(row.decoded, row.words) for row in rows] == [
        (text or "", "mine") for text in EDGE_CASE_TEXTS
    ]


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = create_df(
        spark,
        "n int, ids binary",
        [(0, None), (1, np.array([0, 10**6, 1], bpe.ID).tobytes())],
    )
    assert [
        row.decoded
        for row in collect_sorted(bpe.decode(ids_df, tokenizer_file(WORD_TOKENIZER)))
    ] == ["", '! "']


def test_rejects_tokenizer_sensitive_to_text_splitting(tmp_path):
    config = json.loads(tokenizer_file(BYTE_TOKENIZER).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        bpe.Vocabulary(tmp_path / "other.json")


def test_empty_input(spark, tmp_path):
    assert queries.bpe_round_trip(spark, write_documents(tmp_path, [])).collect() == []
