import random
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from starloom.errors import SchemaError
from starloom.operators.joins import (
    JOIN_TYPES,
    equi_join,
    expand_details,
    lookup_join,
    projected_join,
    salted_join,
)
from starloom.operators.skew import SLICE_ROWS_SETTING, JoinSide, detect_hot_keys
from starloom.session import changed_settings
from tests.helpers import NAN, to_multiset, create_df, get_physical_plan


def make_keyed_rows(keys, count, seed):
    rng = random.Random(seed)
    return [(rng.choice(keys), row_id) for row_id in range(count)]


LEFT_ROWS = make_keyed_rows(
    ["both"] * 4
    + ["left"] * 4
    + ["few_right"] * 4
    + [None] * 3
    + ["few_left", "a", "b"],
    70,
    seed=1,
)
RIGHT_ROWS = make_keyed_rows(
    ["both"] * 4
    + ["right"] * 4
    + ["few_left"] * 4
    + [None] * 3
    + ["few_right", "a", "c"],
    70,
    seed=2,
)


def nested_loop_join(how, null_safe):
    pairs = [
        (a, b)
        for a, b in product(LEFT_ROWS, RIGHT_ROWS)
        if a[0] == b[0] and (null_safe or a[0] is not None)
    ]
    rows = [(*a, b[1]) for a, b in pairs]
    if how in ("left", "outer"):
        rows += [(*a, None) for a in set(LEFT_ROWS) - {a for a, _ in pairs}]
    if how in ("right", "outer"):
        rows += [
            (key, None, value) for key, value in set(RIGHT_ROWS) - {b for _, b in pairs}
        ]
    return to_multiset(rows)


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_equi_join_matches_nested_loop_join(any_spark, how):
    joined_df = equi_join(
        create_df(any_spark, "k string, v int", LEFT_ROWS),
        create_df(any_spark, "k string, v int", RIGHT_ROWS),
        "k",
        how,
    )
    assert joined_df.columns == ["k", "v_x", "v_y"]
    assert to_multiset(joined_df) == nested_loop_join(how, null_safe=True)


@pytest.mark.parametrize("null_safe", [True, False])
@pytest.mark.parametrize("how", JOIN_TYPES)
def test_salted_join_is_correct_with_inaccurate_hot_key_estimates(
    spark, how, null_safe
):
    left = JoinSide(
        create_df(spark, "k string, x int", LEFT_ROWS),
        {"right": 3, "a": 40, None: 2, "nowhere": 2},
    )
    right = JoinSide(
        create_df(spark, "k string, y int", RIGHT_ROWS),
        {"left": 5, "a": 7, "both": 64, None: 3},
    )
    assert to_multiset(
        salted_join([left, right], "k", how, null_safe)
    ) == nested_loop_join(how, null_safe)


def test_chained_left_joins_shuffle_each_side_once(cluster_like):
    keys = [1, 2, 3, 4, 5]
    detail_rows = [
        make_keyed_rows([hot_key] * 6 + [1, 2, 4, 9], 20, seed=hot_key)
        for hot_key in (1, 2, 3)
    ]
    detail_dfs = [
        create_df(cluster_like, f"k int, v{n} int", rows)
        for n, rows in enumerate(detail_rows)
    ]
    sides = [
        JoinSide(create_df(cluster_like, "k int", keys)),
        *(JoinSide(df, {**detect_hot_keys(df, "k"), "1": 3}) for df in detail_dfs),
    ]
    joined_df = salted_join(sides, "k", "left")
    assert get_physical_plan(joined_df).count("Exchange hashpartitioning") == len(sides)
    matches = {
        key: [[v for k, v in rows if k == key] or [None] for rows in detail_rows]
        for key in keys
    }
    assert to_multiset(joined_df) == to_multiset(
        (key, *combination) for key in keys for combination in product(*matches[key])
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda skewed_df, lookup_df: lookup_join(skewed_df, lookup_df, "k"),
        lambda skewed_df, lookup_df: expand_details(lookup_df, skewed_df, "k"),
    ],
)
@pytest.mark.parametrize(
    "payload", ["id", "0"], ids=["different rows", "identical rows"]
)
def test_skewed_key_is_spread_across_partitions(cluster_like, join, payload):
    skewed_df = cluster_like.range(30_000).selectExpr(
        "if(id < 10000, 0, id) AS k", f"{payload} AS id"
    )
    lookup_df = (
        cluster_like.range(30_000)
        .selectExpr("id AS k", "id AS v")
        .filter("k = 0 OR k >= 10000")
    )
    with changed_settings(
        cluster_like, {"spark.sql.shuffle.partitions": "16", SLICE_ROWS_SETTING: "200"}
    ):
        partition_stats_df = (
            join(skewed_df, lookup_df)
            .groupBy(spark_partition_id())
            .agg(F.count("id"), F.max("v"))
        )
        partition_sizes = [size for _, size, _ in partition_stats_df.collect()]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 2 * 30_000 / 16


def test_unmatched_hot_key_does_not_cause_join_explosion(spark):
    detail_dfs = [
        spark.range(20_000).selectExpr(
            "if(id = 0, 'real', 'unknown') AS k", f"id AS v{n}"
        )
        for n in range(3)
    ]
    sides = [
        JoinSide(create_df(spark, "k string", ["real"])),
        *(JoinSide(df, {"unknown": 5000}) for df in detail_dfs),
    ]
    assert to_multiset(salted_join(sides, "k", "left")) == to_multiset(
        [("real", 0, 0, 0)]
    )


@pytest.mark.parametrize(
    ("left_type", "left_key", "right_type", "right_key"),
    [
        ("double", NAN, "double", NAN),
        ("double", 0.0, "double", -0.0),
        ("int", 1, "bigint", 1),
        ("int", 1, "decimal(5,2)", Decimal(1)),
        (
            "timestamp_ntz",
            datetime(2023, 3, 12, 2, 30),
            "timestamp_ntz",
            datetime(2023, 3, 12, 2, 30),
        ),
    ],
)
def test_hot_keys_match_across_data_types(
    cluster_like, left_type, left_key, right_type, right_key
):
    left_df = create_df(
        cluster_like, f"k {left_type}, v int", [(left_key, n) for n in range(12)]
    )
    right_df = create_df(
        cluster_like, f"k {right_type}, v int", [(right_key, n) for n in range(12)]
    )
    assert to_multiset(
        equi_join(left_df, right_df, "k", "outer").drop("k")
    ) == to_multiset(product(range(12), repeat=2))


def test_semi_and_anti_lookup_joins_filter_without_duplicating_rows(cluster_like):
    df = create_df(cluster_like, "k string, v int", LEFT_ROWS)
    lookup_df = create_df(cluster_like, "k string", ["both", "a", None])
    assert to_multiset(lookup_join(df, lookup_df, "k", "left_semi")) == to_multiset(
        row for row in LEFT_ROWS if row[0] in ("both", "a")
    )
    unmatched_df = lookup_join(df, lookup_df, "k", "left_anti", null_safe=True)
    assert to_multiset(unmatched_df) == to_multiset(
        row for row in LEFT_ROWS if row[0] not in ("both", "a", None)
    )


def test_projected_join_selects_only_requested_columns(spark):
    left_df = create_df(spark, "k int, v int", [(1, 2)])
    right_df = create_df(spark, "k int, v int, w int", [(1, 3, 4)])
    assert projected_join(left_df, right_df, "k", ["w", "k"]).first().asDict() == {
        "k": 1,
        "v": 2,
        "w": 4,
    }
    assert projected_join(left_df, right_df, "k").columns == ["k", "v_x", "v_y", "w"]
    with pytest.raises(SchemaError, match="join key"):
        projected_join(left_df, right_df, "k", ["w"])


def test_equi_join_supports_self_join(spark):
    df = create_df(spark, "k int, v int", [(1, 1), (1, 2), (2, 3)])
    assert equi_join(df, df, "k", "inner").count() == 5


def test_equi_join_rejects_invalid_arguments(spark):
    df = create_df(spark, "k int, v int, v_x int", [])
    with pytest.raises(ValueError, match="join type"):
        equi_join(df, df, "k", "sideways")
    with pytest.raises(SchemaError, match="repeated column"):
        equi_join(df, df.drop("v_x"), "k")
