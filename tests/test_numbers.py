import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col

from starloom.functions.numbers import to_cents, floor_mul_div, sum_money
from tests.helpers import INF, NAN, create_df


def test_to_cents_matches_decimal_half_up_rounding(any_spark):
    rng = random.Random(1)
    amounts = [
        1.005,
        -1.005,
        2.675,
        0.125,
        -0.004,
        0.1 + 0.2,
        1e13,
        1e20,
        9999999999999.99,
    ]
    amounts += [
        rng.randrange(-(10**digits), 10**digits) / 1000
        for digits in (3, 6, 14)
        for _ in range(300)
    ]
    for amount, cents in (
        create_df(any_spark, "x double", amounts).select("x", to_cents("x")).collect()
    ):
        assert cents == (Decimal(repr(amount)) * 100).to_integral_value(ROUND_HALF_UP)


def test_sum_money_ignores_null_and_non_finite_amounts(any_spark):
    amounts = create_df(any_spark, "x double", [0.1, 0.2, None, NAN, INF, -INF])
    assert amounts.agg(sum_money("x")).first()[0] == Decimal("0.30")
    assert amounts.limit(0).agg(sum_money("x")).first()[0] == 0


def test_floor_mul_div_is_exact_beyond_64_bits_and_for_negative_values(spark):
    cases = [
        (-1, 1, 3),
        (7, 2, 3),
        (10**18 + 1, 10**18 - 1, 10**18),
        (-(10**18) - 1, 10**17 + 3, 10**18 + 7),
    ]
    rows = [tuple(map(Decimal, case)) for case in cases]
    df = create_df(spark, "a decimal(38,0), b decimal(38,0), c decimal(38,0)", rows)
    results = df.select(floor_mul_div(col("a"), col("b"), col("c"))).collect()
    assert [quotient for (quotient,) in results] == [a * b // c for a, b, c in cases]
