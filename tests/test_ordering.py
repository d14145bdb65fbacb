import random

import pytest
from pyspark.sql.functions import asc_nulls_last, col, expr

from starloom.errors import SchemaError
from starloom.operators.history import build_attribute_history
from starloom.operators.ordering import (
    with_dense_id,
    with_preceding_max,
    with_preceding_sum,
)
from starloom.session import changed_settings
from tests.helpers import to_multiset, create_df, get_physical_plan

_rng = random.Random(3)
ROWS = [
    (
        _rng.choice(["hot"] * 5 + [None] * 3 + ["Z", "é", "\uffee", "😀", str(n)]),
        at,
        _rng.choice([None, *range(-5, 50)]),
    )
    for n, at in enumerate(_rng.sample(range(-50, 2**40), 120))
]
SCHEMA = "k string, at bigint, v int"


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_dense_ids_do_not_depend_on_partitioning(cluster_like, partitions):
    with changed_settings(
        cluster_like, {"spark.sql.shuffle.partitions": str(partitions)}
    ):
        df = create_df(cluster_like, SCHEMA, ROWS).repartition(partitions)
        numbered_df = with_dense_id(df, "id", [asc_nulls_last("k"), "at"])
    expected = sorted(ROWS, key=lambda row: (row[0] is None, row[0] or "", row[1]))
    assert to_multiset(numbered_df) == to_multiset(
        (row_id, *row) for row_id, row in enumerate(expected, 1)
    )


def test_dense_ids_split_skewed_leading_key_without_window(cluster_like):
    with changed_settings(cluster_like, {"spark.sql.shuffle.partitions": "8"}):
        df = cluster_like.range(8000).withColumn("k", expr("id > 7900"))
        numbered_df = with_dense_id(df, "n", ["k", "id"], start=10)
    assert numbered_df.filter("n <> id + 10").isEmpty()
    assert len(numbered_df.inputFiles()) == 8
    assert "Window" not in get_physical_plan(numbered_df)


def test_dense_id_rejects_existing_column_name(spark):
    with pytest.raises(SchemaError):
        with_dense_id(spark.range(1), "id", ["id"])


@pytest.mark.parametrize("key", ["k", None])
def test_running_aggregates_match_python_reference(any_spark, key):
    df = create_df(any_spark, SCHEMA, ROWS)

    def get_preceding_values(row):
        return [
            v
            for k, at, v in ROWS
            if at < row[1] and v is not None and (key is None or k == row[0])
        ]

    assert to_multiset(
        with_preceding_sum(df, "s", col("v"), ["at"], key)
    ) == to_multiset((*row, sum(get_preceding_values(row))) for row in ROWS)
    max_df = with_preceding_max(df, "m", col("v"), ["at"], key)
    assert to_multiset(max_df) == to_multiset(
        (*row, max(get_preceding_values(row), default=None)) for row in ROWS
    )


def test_reverting_to_previous_value_creates_new_version(any_spark):
    cities = ["a", "a", None, None, None, "a", "b", "b", "b", "b"]
    rows = [("x", 10 * n, city) for n, city in enumerate(cities)] + [("y", 5, None)]
    versions = build_attribute_history(
        create_df(any_spark, "k string, at bigint, city string", rows),
        "k",
        ["city"],
        "at",
    )
    assert to_multiset(versions) == to_multiset(
        [
            ("x", 1, "a", 0, 20, 2),
            ("x", 2, None, 20, 50, 3),
            ("x", 3, "a", 50, 60, 1),
            ("x", 4, "b", 60, None, 4),
            ("y", 1, None, 5, None, 1),
        ]
    )
