import pytest

from starloom.errors import DataError
from starloom.operators import keys
from tests.helpers import to_multiset, create_df

SCHEMA = "k string, at bigint, v string"
ROWS = [
    ("b", 30, "late"),
    ("b", 10, None),
    (None, 40, "x"),
    (None, 20, "y"),
    ("B", 50, "z"),
    ("a", 60, "w"),
]


def test_key_statistics_count_repeated_nulls_as_duplicates(spark):
    stats = keys.compute_key_statistics(
        create_df(spark, "k string", ["a", "a", None, None]), "k"
    ).first()
    assert stats.asDict() == {
        "row_count": 4,
        "distinct_keys": 2,
        "duplicate_rows": 2,
        "null_rows": 2,
    }


def test_surrogate_key_error_reports_column_and_duplicate_count(spark):
    with pytest.raises(DataError, match=r"k must be unique, but is repeated in 2 row"):
        keys.with_surrogate_key(create_df(spark, SCHEMA, ROWS), "id", "k", ["at"])


def test_single_null_key_is_allowed_only_when_nullable(spark):
    df = create_df(spark, "k int, at int", [(7, 2), (None, 1)])
    assert to_multiset(keys.with_surrogate_key(df, "id", "k", ["at"])) == to_multiset(
        [(1, None, 1), (2, 7, 2)]
    )
    with pytest.raises(DataError, match="null in 1 row"):
        keys.with_surrogate_key(df, "id", "k", ["at"], nullable=False)


def test_keep_first_preserves_entire_row_and_is_idempotent(spark):
    deduplicated_df = keys.keep_first(create_df(spark, SCHEMA, ROWS), "k", ["at"])
    assert to_multiset(deduplicated_df) == to_multiset(
        [("b", 10, None), (None, 20, "y"), ("B", 50, "z"), ("a", 60, "w")]
    )
    assert to_multiset(keys.keep_first(deduplicated_df, "k", ["at"])) == to_multiset(
        deduplicated_df
    )


def test_dictionary_ids_are_stable_when_rows_are_appended(spark):
    expected = [(1, "b"), (2, None), (3, "B"), (4, "a")]
    assert to_multiset(
        keys.build_value_dictionary(create_df(spark, SCHEMA, ROWS), "k", "id", "at")
    ) == to_multiset(expected)
    extended_df = create_df(spark, SCHEMA, [*ROWS, ("A", 70, None), ("b", 80, None)])
    assert to_multiset(
        keys.build_value_dictionary(extended_df, "k", "id", "at")
    ) == to_multiset([*expected, (5, "A")])


def test_next_ids_start_after_max_existing_id(spark):
    df = create_df(spark, "id bigint, at int", [(None, 9), (2, 5), (None, 1)])
    assert to_multiset(
        keys.with_next_ids(df, "id", ["at"], spark.range(1, 8))
    ) == to_multiset([(9, 9), (2, 5), (8, 1)])
