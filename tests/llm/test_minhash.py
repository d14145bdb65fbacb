import random
import re
from itertools import combinations

import numpy as np
import pytest

from starloom.llm import minhash, queries
from tests.helpers import to_multiset, create_df
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    read_column,
    with_conflicting_columns,
    write_documents,
)
from tests.llm.test_linking import brute_force_components


def shingles(text):
    words = [
        word.encode().lower() for word in re.findall(r"[^\x20\x09-\x0D]+", text or "")
    ]
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_near_duplicates(texts):
    shingle_sets = list(map(shingles, texts))
    edges = [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2)
        if shingles_a
        and 175 * len(shingles_a & shingles_b)
        >= 75 * (len(shingles_a) + len(shingles_b))
    ]
    roots = brute_force_components(len(texts), edges)
    return [
        (n, len(shingle_sets[n]), roots[n], roots[n] == n) for n in range(len(texts))
    ]


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_matches_brute_force_on_sample_edge_case_and_long_texts(
    spark, small_folder, tmp_path
):
    long_text = generate_text(1, 60_000)
    texts = [
        *read_column(small_folder, "documents", "text"),
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        long_text,
        apply_random_edits(long_text, 0, 900),
    ]
    result_df = queries.near_duplicate_texts(spark, write_documents(tmp_path, texts))
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )
    assert list(map(tuple, collect_sorted(result_df))) == brute_force_near_duplicates(
        texts
    )


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = [f"w{n}" for n in range(200)]
    texts = [
        " ".join(words[: num_shingles + 4]) for num_shingles in (44, 60, 80, 106, 143)
    ]
    result_df = minhash.find_near_duplicates(documents(spark, texts))
    assert [row.component_id for row in collect_sorted(result_df)] == [0, 1, 1, 1, 4]


def test_matches_brute_force_with_hot_buckets_and_large_clusters(
    cluster_like, monkeypatch
):
    monkeypatch.setattr(minhash, "BLOCK_ROWS", 6)
    monkeypatch.setattr(minhash, "HOT_BUCKET_SAMPLING", 2)
    monkeypatch.setattr("starloom.llm.frames.MAX_BROADCAST_BYTES", 0)
    base_text = generate_text(1, 200)
    shared_prefix = generate_text(2, 120)
    outliers = [apply_random_edits(base_text, 1000 + seed, 8) for seed in range(10)]
    texts = [
        *(apply_random_edits(base_text, seed, seed % 9) for seed in range(70)),
        *outliers,
        *(apply_random_edits(text, 2000, 1) for text in outliers),
        *(f"{shared_prefix} {generate_text(seed, 25)}" for seed in range(30)),
        *[generate_text(3, 80)] * 60,
    ]
    result_df = minhash.find_near_duplicates(documents(cluster_like, texts))
    assert list(map(tuple, collect_sorted(result_df))) == brute_force_near_duplicates(
        texts
    )


@pytest.mark.parametrize("beyond", [0, 1])
def test_hamming_join_finds_pairs_within_max_distance_regardless_of_mismatch_positions(
    spark, beyond
):
    scheme = minhash.MinHash()
    rng = np.random.default_rng(0)
    rows = []
    for pair_id in range(scheme.symbols):
        signature = rng.integers(0, 2**16, scheme.symbols, dtype=np.uint16)
        perturbed = signature.copy().reshape(scheme.chunks, -1)
        closest_chunk, mismatch_index = divmod(pair_id, scheme.chunk_symbols)
        perturbed[np.arange(scheme.chunks) != closest_chunk, :2] ^= 1
        perturbed[closest_chunk, mismatch_index] ^= 1
        perturbed[closest_chunk - 1, 2] ^= beyond
        rows += [
            (2 * pair_id, signature.tobytes()),
            (2 * pair_id + 1, perturbed.tobytes()),
        ]
    result_df = minhash.hamming_components(
        create_df(spark, "id bigint, signature binary", rows), scheme
    )
    assert to_multiset(result_df) == to_multiset(
        []
        if beyond
        else [(2 * pair_id + 1, 2 * pair_id) for pair_id in range(scheme.symbols)]
    )


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    text_a = generate_text(1, 40)
    text_b = generate_text(2, 40)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (None, text_a),
        (3, text_b),
        (4, None),
        (5, None),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows),
        "kept",
        "component_id",
        "signature",
    )
    assert to_multiset(
        minhash.find_near_duplicates(docs_df).drop("n_shingles")
    ) == to_multiset(
        [
            (1, 1, True),
            (1, 1, True),
            (2, 1, False),
            (None, None, True),
            (3, 3, True),
            (4, 4, True),
            (5, 5, True),
        ]
    )
    deduplicated_df = minhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [(row.doc_id, row.kept) for row in collect_sorted(deduplicated_df)] == [
        (n, "mine") for n in (1, 3, 4, 5, None)
    ]


def test_empty_input(spark):
    assert minhash.find_near_duplicates(documents(spark, [])).collect() == []
