from collections import Counter

import pytest

from starloom.operators.constraints import (
    find_foreign_key_violations,
    primary_key_violations,
)
from tests.helpers import to_multiset, create_df, count_shuffled_rows


def test_key_checks_on_dense_ids_shuffle_a_fraction_of_rows(cluster_like):
    ids = cluster_like.range(8000)
    existing_ids = cluster_like.range(-8000, 1)
    pk_violations = primary_key_violations(ids, "id", existing_ids)
    fk_violations = find_foreign_key_violations(ids, ids.filter("id <> 77"), "id")
    assert to_multiset(pk_violations) == to_multiset([(0, 1, False, False, True)])
    assert to_multiset(fk_violations) == to_multiset([(77, 1)])
    assert 0 < count_shuffled_rows(pk_violations) < 1600
    assert 0 < count_shuffled_rows(fk_violations) < 1600


@pytest.mark.parametrize(("kind", "bits"), [("tinyint", 8), ("bigint", 64)])
def test_key_checks_distinguish_keys_across_full_integer_range(any_spark, kind, bits):
    min_key = -(2 ** (bits - 1))
    max_key = 2 ** (bits - 1) - 1
    incoming_keys = [
        None,
        None,
        min_key,
        min_key,
        min_key + 1,
        -17,
        -16,
        -1,
        -1,
        -1,
        0,
        15,
        16,
        16,
        max_key - 1,
        max_key,
    ]
    existing_keys = [None, min_key + 1, -16, -2, 1, 15, 15, 17, max_key]
    incoming_df, existing_df = (
        create_df(any_spark, f"id {kind}", keys)
        for keys in (incoming_keys, existing_keys)
    )
    expected_flags = [
        (key, n, key is None, n > 1, key is not None and key in existing_keys)
        for key, n in Counter(incoming_keys).items()
    ]
    pk_violations = primary_key_violations(incoming_df, "id", existing_df)
    fk_violations = find_foreign_key_violations(incoming_df, existing_df, "id")
    assert to_multiset(pk_violations) == to_multiset(
        row for row in expected_flags if any(row[2:])
    )
    assert to_multiset(fk_violations) == to_multiset(
        row[:2] for row in expected_flags if row[0] not in existing_keys
    )
    assert (
        pk_violations.dtypes[:2]
        == fk_violations.dtypes
        == [("id", kind), ("row_count", "bigint")]
    )
