"""Exact monetary and integer arithmetic for floating-point columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, expr, lit, try_multiply

MONEY = "decimal(28,2)"
CENTS = "decimal(28,0)"


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinite values, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def fits_integer(value: Column, bits: int) -> Column:
    """Check whether a floating-point value, truncated toward zero, fits a signed integer of width ``bits``."""
    limit = float(2 ** (bits - 1))
    # At 64 bits, -limit - 1 rounds to the same double as -limit, so the minimum integer needs a separate check.
    return (value < limit) & ((value > -limit - 1) | (value == -limit))


def to_cents(name: str) -> Column:
    """Convert an amount to whole cents, rounding half away from zero. Null and non-finite values become 0.

    Decimal sums are exact, so totals do not depend on task completion order. Spark casts doubles to decimals via
    strings, so amounts that are already whole cents use a fast path that skips this conversion.
    """
    return expr(f"""CASE WHEN abs({name}) < 1e13 AND rint({name} * 100) / 100 = {name}
                 THEN CAST(bigint(rint({name} * 100)) AS {CENTS})
                 WHEN abs({name}) < double('inf') THEN CAST(CAST({name} AS {MONEY}) * 100 AS {CENTS})
                 ELSE 0 END""")


def cents_to_money(total_cents: Column) -> Column:
    """Convert cents to a ``MONEY`` amount, treating null (an empty sum) as 0."""
    return money_or_zero(total_cents * expr("0.01"))


def sum_money(name: str) -> Column:
    """Sum an amount column, rounding each value to the nearest cent first."""
    return cents_to_money(F.sum(to_cents(name)))


def money_or_zero(total: Column | str) -> Column:
    """Cast a decimal total to ``MONEY``, treating null (an empty sum) as 0."""
    return coalesce(total, lit(0)).cast(MONEY)


def floor_mul_div(amount: Column, factor: Column, denom: Column) -> Column:
    """Compute floor(amount * factor / denom) exactly, for integer-valued decimals and a positive ``denom``.

    Decimal division is slow, so it is only used as a fallback for rows where 64-bit arithmetic overflows.
    """

    def floor_divide(dividend: Column, divisor: Column) -> Column:
        return call_function("div", dividend, divisor) - (dividend % divisor < 0).cast(
            "int"
        )

    bigint_product = try_multiply(amount.try_cast("bigint"), factor.try_cast("bigint"))
    return coalesce(
        floor_divide(bigint_product, denom.try_cast("bigint")),
        floor_divide(amount * factor, denom),
    )
