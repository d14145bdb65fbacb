import pytest

from starloom.errors import DataError, SchemaError, data_errors
from starloom.operators import cleaning
from tests.helpers import INF, NAN, to_multiset, create_df, values


def test_select_preserves_requested_order_and_handles_special_column_names(spark):
    df = create_df(spark, "`a.b` int, c int, `d``e` int", [(1, 2, 3)])
    assert cleaning.select_columns(df, ["d`e", "a.b"]).first() == (3, 1)
    assert cleaning.drop_columns(df, "a.b").columns == ["c", "d`e"]


@pytest.mark.parametrize(
    "operator",
    [
        cleaning.select_columns,
        cleaning.drop_columns,
        cleaning.missing_rows,
        cleaning.quarantine_split,
        cleaning.fill_and_cast,
    ],
)
def test_unknown_column_raises_schema_error(spark, operator):
    with pytest.raises(SchemaError, match="wieght"):
        operator(create_df(spark, "weight int", [1]), "wieght")


def test_split_treats_nan_as_missing_and_preserves_all_rows(spark):
    df = create_df(
        spark,
        "id int, x double, note string",
        [(1, NAN, ""), (2, None, ""), (3, 1.5, ""), (4, INF, "")],
    )
    clean_df, quarantined_df = cleaning.quarantine_split(df, "x", drop="note")
    assert values(clean_df, "id") == [3, 4]
    assert values(quarantined_df, "id") == [1, 2]
    assert clean_df.columns == quarantined_df.columns == ["id", "x"]


def test_quarantine_is_empty_for_clean_input(spark):
    clean_df, quarantined_df = cleaning.quarantine_split(
        create_df(spark, "name string", ["", " ", "NaN", "NULL"]), "name"
    )
    assert clean_df.count() == 4
    assert quarantined_df.isEmpty()


def test_cascade_quarantines_rows_by_first_failed_rule(spark):
    df = create_df(
        spark,
        "id int, a string, b double, c int",
        [(1, None, NAN, 1), (2, "x", NAN, None), (3, "x", 0.0, 0)],
    )
    tables = cleaning.quarantine_cascade(
        df, {"a": "no_a", "b": "no_b", "c": "no_c"}
    ).tables
    ids_by_table = {name: values(table, "id") for name, table in tables.items()}
    assert ids_by_table == {"clean": [3], "no_a": [1], "no_b": [2], "no_c": []}
    assert all(table.columns == df.columns for table in tables.values())


def test_fill_and_cast_truncates_toward_zero(any_spark):
    df = create_df(
        any_spark,
        "x double, n int",
        [(2.9, 1), (-2.9, None), (None, 3), (NAN, 4), (-(2.0**63), 5)],
    )
    result_df = cleaning.fill_and_cast(df, ["x", "n"])
    assert result_df.dtypes == [("x", "bigint"), ("n", "bigint")]
    assert to_multiset(result_df) == to_multiset(
        [(2, 1), (-2, 0), (0, 3), (0, 4), (-(2**63), 5)]
    )


@pytest.mark.parametrize("value", [INF, -INF, 2.0**63, -1e19])
def test_fill_and_cast_raises_on_overflow(any_spark, value):
    with pytest.raises(DataError, match="x does not fit"), data_errors():
        cleaning.fill_and_cast(create_df(any_spark, "x double", [value]), "x").collect()
