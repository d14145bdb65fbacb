from decimal import Decimal

import pytest
from pyspark.sql.types import StructType, TimestampNTZType

from starloom.errors import DataError, SchemaError, data_errors
from starloom.operators import constraints
from starloom.operators.constraints import ColumnSpec
from starloom.plans.schema import AMOUNT, ID, INT, TEXT
from tests.helpers import INF, NAN, to_multiset, create_df


@pytest.mark.parametrize(
    ("source", "target", "fitting", "misfits", "problem"),
    [
        (
            "string",
            TEXT,
            ["abc", "😀😀😀", "", None],
            ["abc ", "e\u0301e\u0301"],
            "too_long",
        ),
        (
            "double",
            INT,
            [2147483647.9, -2147483648.9, NAN],
            [2.0**31, -2147483649.0, INF],
            "out_of_range",
        ),
        ("bigint", INT, [2**31 - 1, None], [2**31], "out_of_range"),
        ("double", ID, [-(2.0**63)], [2.0**63], "out_of_range"),
        (
            "double",
            AMOUNT,
            [9.999999999999998e19, 1e-30, NAN],
            [1e20, -1e20, -INF],
            "out_of_range",
        ),
        (
            "string",
            TimestampNTZType(),
            ["2024-02-29 00:00:00", None],
            ["2024-02-29", ""],
            "bad_timestamp",
        ),
    ],
)
def test_type_limits(any_spark, source, target, fitting, misfits, problem):
    column = ColumnSpec("v", target, max_length=3 if target == TEXT else None)
    df = create_df(any_spark, f"id int, v {source}", enumerate([*misfits, *fitting]))
    assert to_multiset(constraints.type_violations(df, [column], "id")) == to_multiset(
        (n, "v", problem) for n in range(len(misfits))
    )


def test_primary_key_violations_flag_null_duplicate_and_existing_keys(spark):
    incoming_df = create_df(spark, "id int", [1, 2, 2, 3, None])
    existing_df = create_df(spark, "id int", [3, 4])
    violations_df = constraints.primary_key_violations(incoming_df, "id", existing_df)
    assert to_multiset(violations_df) == to_multiset(
        [
            (2, 2, False, True, False),
            (3, 1, False, False, True),
            (None, 1, True, False, False),
        ]
    )


def test_foreign_key_check_allows_nulls_and_duplicate_parent_keys(spark):
    child_df = create_df(spark, "id int", [1, 2, 2, None])
    parent_df = create_df(spark, "id int", [1, 1, None])
    assert to_multiset(
        constraints.find_foreign_key_violations(child_df, parent_df, "id")
    ) == to_multiset([(2, 2)])


def test_conform_to_schema_matches_by_name_and_preserves_decimal_values(spark):
    schema = StructType.fromDDL("id bigint, note string, price decimal(38,18)")
    conformed_df = constraints.conform_to_schema(
        create_df(spark, "price double, id int", [(19.9, 1), (NAN, 2)]), schema
    )
    assert to_multiset(conformed_df) == to_multiset(
        [(1, None, Decimal("19.9")), (2, None, None)]
    )
    with pytest.raises(SchemaError, match="colour"):
        constraints.conform_to_schema(create_df(spark, "colour string", []), schema)
    with pytest.raises(DataError, match="price"), data_errors():
        constraints.conform_to_schema(
            create_df(spark, "price double", [1e20]), schema
        ).collect()
