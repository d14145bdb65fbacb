import pytest

from starloom.functions.packed_keys import pack_keys, text_keys, unpack_keys
from starloom.operators.joins import lookup_join
from starloom.operators.skew import detect_hot_keys
from tests.helpers import to_multiset, create_df, get_physical_plan, values

# Synthetic keys that could collide when packed: several give the same bytes when hex-decoded or UTF-8 encoded.
KEYS = [
    "ff" * 16,
    "FF" * 16,
    "61" * 16,
    "a" * 16,
    "\0" + "a" * 15,
    "a" * 15,
    "0" * 31,
    "0" * 32,
    "é" * 16,
    "",
    None,
]


def test_packing_halves_hash_size_without_collisions(spark):
    df = create_df(spark, "n int, k string", enumerate(KEYS))
    packed_df = pack_keys(df, ["k", "absent"])
    keys = [key if key is None else bytes(key) for key in values(packed_df, "k", "n")]
    assert keys[0] == b"\xff" * 16 and len(set(keys)) == len(KEYS)
    assert to_multiset(unpack_keys(packed_df, ["k"])) == to_multiset(df)


def test_key_is_not_packed_if_numeric_in_any_table(spark):
    assert text_keys(
        ["a", "b"],
        create_df(spark, "a string, b string", []),
        create_df(spark, "a int", []),
    ) == ["b"]


@pytest.mark.parametrize("broadcast_hot", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_join_on_packed_hot_keys_matches_join_on_strings(
    cluster_like, how, broadcast_hot
):
    df = create_df(
        cluster_like, "n int, k string", enumerate(KEYS + [*KEYS[:2], None] * 20)
    )
    lookup_df = create_df(cluster_like, "m int, k string", enumerate(KEYS[::2]))
    packed_dfs = [pack_keys(side, ["k"]) for side in (df, lookup_df)]
    assert len(detect_hot_keys(packed_dfs[0], "k")) == 3
    joined_df = lookup_join(
        *packed_dfs, "k", how, null_safe=True, broadcast_hot=broadcast_hot
    )
    assert ("_cell" in get_physical_plan(joined_df)) != broadcast_hot
    assert to_multiset(unpack_keys(joined_df, ["k"])) == to_multiset(
        lookup_join(df, lookup_df, "k", how, null_safe=True)
    )
