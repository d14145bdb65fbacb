"""Order-grain and item-grain fact tables with additive amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, greatest, lit

from starloom.functions.numbers import (
    MONEY,
    to_cents,
    floor_mul_div,
    money_or_zero,
    sum_money,
)
from starloom.operators.joins import salted_join
from starloom.operators.ordering import with_dense_id, with_preceding_sum
from starloom.operators.skew import JoinSide, detect_hot_keys
from starloom.plans.dimensions import purchase_month
from starloom.sources.shop import POSITION_COLUMN, Shop


def is_valid_score() -> Column:
    """Check whether the review score is between 1 and 5, inclusive."""
    return col("review_score").between(1, 5)


def aggregate_order_payments(payments: DataFrame) -> DataFrame:
    """Return ``payment_count`` and ``paid_total`` for each ``order_id`` that has payments."""
    return payments.groupBy("order_id").agg(
        count("*").alias("payment_count"),
        sum_money("payment_value").alias("paid_total"),
    )


def compute_order_totals(shop: Shop) -> DataFrame:
    """Return totals and mean review score per order. ``balance`` is the amount paid minus price and freight."""
    orders = with_dense_id(
        shop.orders.select("order_id", POSITION_COLUMN, purchase_month()),
        "id_order",
        [POSITION_COLUMN],
    )
    item_totals = shop.order_items.groupBy("order_id").agg(
        count("*").alias("item_count"),
        sum_money("price").alias("price_total"),
        sum_money("freight_value").alias("freight_total"),
    )
    mean_scores = (
        shop.order_reviews.filter(is_valid_score())
        .groupBy("order_id")
        .agg(avg("review_score").alias("mean_score"))
    )
    return (
        orders.join(item_totals, "order_id", "left")
        .join(aggregate_order_payments(shop.order_payments), "order_id", "left")
        .join(mean_scores, "order_id", "left")
        .fillna(0, ["item_count", "payment_count"])
        .withColumns(
            {
                name: money_or_zero(name)
                for name in ("price_total", "freight_total", "paid_total")
            }
        )
        .selectExpr(
            "id_order",
            "order_id",
            "purchase_month",
            "item_count",
            "price_total",
            "freight_total",
            "payment_count",
            "paid_total",
            f"CAST(paid_total - price_total - freight_total AS {MONEY}) AS balance",
            "mean_score",
        )
    )


def allocate_payments(shop: Shop) -> DataFrame:
    """Allocate each order's payments to its items in proportion to price plus freight, exact to the cent.

    An item's allocation is the difference between the cumulative shares including and excluding it, each rounded
    down to whole cents. The rounding errors cancel, so an order's ``paid_cents`` sum to the amount paid. Items with
    a negative cost get zero weight. If all of an order's items have zero weight, the amount is split equally.
    """
    cost = greatest(to_cents("price") + to_cents("freight_value"), lit(0)).alias("cost")
    items = shop.order_items.filter("order_id IS NOT NULL").select(
        POSITION_COLUMN, "order_id", "product_id", cost
    )
    payment_totals = shop.order_payments.groupBy("order_id").agg(
        F.sum(to_cents("payment_value")).alias("paid")
    )
    order_totals = (
        items.groupBy("order_id")
        .agg(
            expr("sum(cost) = 0 AS equal_shares"),
            expr("if(sum(cost) = 0, count(*), sum(cost)) AS order_weight"),
        )
        .join(shop.orders.select("order_id"), "order_id")
        .join(payment_totals, "order_id", "left")
    )
    hot_keys = detect_hot_keys(items, "order_id")
    weighted_items = salted_join(
        [JoinSide(items, hot_keys), JoinSide(order_totals)], "order_id", "inner"
    )
    weighted_items = weighted_items.withColumn(
        "weight", expr("if(equal_shares, 1, cost)")
    ).drop("equal_shares", "cost")
    cumulative_weights = with_preceding_sum(
        weighted_items,
        "weight_before",
        col("weight"),
        [POSITION_COLUMN],
        "order_id",
        hot_keys,
    )

    def prorate_payment(weight_expr: str) -> Column:
        return floor_mul_div(
            expr("coalesce(paid, 0)"), expr(weight_expr), col("order_weight")
        )

    paid_cents = (
        prorate_payment("weight_before + weight") - prorate_payment("weight_before")
    ).alias("paid_cents")
    return cumulative_weights.select(
        col(POSITION_COLUMN).alias("item_src_ord"), "order_id", "product_id", paid_cents
    )
