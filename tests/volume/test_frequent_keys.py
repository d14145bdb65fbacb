import pytest

from starloom.operators.joins import lookup_join
from starloom.operators.skew import BROADCAST_ROW_BYTES, find_frequent_keys
from starloom.session import changed_settings
from tests.helpers import to_multiset, create_df, count_shuffled_rows, values


def test_lookup_join_does_not_shuffle_hot_key_rows(spark):
    items = spark.range(11_000).selectExpr("if(id < 10000, id % 50, id) AS product")
    products = (
        spark.range(50)
        .union(spark.range(10_000, 11_000))
        .selectExpr("id AS product", "-id AS number")
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = lookup_join(items, products, "product", "inner", broadcast_hot=True)
        assert to_multiset(joined_df) == to_multiset(
            items.selectExpr("product", "-product")
        )
    assert 0 < count_shuffled_rows(joined_df) <= 1000 + 1050


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_key_broadcast_matches_plain_join(cluster_like, how, null_safe):
    df = create_df(
        cluster_like,
        "k string",
        ["often", "often unknown", None] * 100 + ["once", "once unknown", ""],
    )
    lookup_df = create_df(
        cluster_like,
        "k string, v int",
        [("often", 1), (None, 2), ("once", 3), ("", 4), ("never", 5)],
    )
    expected = df.join(
        lookup_df,
        df.k.eqNullSafe(lookup_df.k) if null_safe else df.k == lookup_df.k,
        how,
    ).drop(lookup_df.k)
    assert to_multiset(
        lookup_join(df, lookup_df, "k", how, null_safe=null_safe, broadcast_hot=True)
    ) == to_multiset(expected)


def test_selects_most_frequent_keys_within_byte_limit(spark):
    df = create_df(
        spark, "k string", ["a"] * 4000 + [None] * 2000 + ["b", "c", "d"] * 200
    )
    assert values(
        find_frequent_keys(df, "k", max_bytes=2 * BROADCAST_ROW_BYTES + 1), "k"
    ) == [None, "a"]
