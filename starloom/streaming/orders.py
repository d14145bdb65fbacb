"""Streaming aggregations over orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from starloom.functions.numbers import MONEY, sum_money
from starloom.plans.dimensions import purchase_date
from starloom.streaming.job import (
    DEFAULT_SHUFFLE_PARTITIONS,
    PARTITIONS_SETTING,
    AggregationJob,
)


class DailyOrders(AggregationJob):
    """Counts orders by purchase date and status, including those that arrive weeks late."""

    table_name = "daily_orders"
    schema = (
        "purchase_date date, order_status string, order_count bigint, "
        "first_purchase timestamp_ntz, last_purchase timestamp_ntz"
    )
    key = ("purchase_date", "order_status")

    def state_settings(self) -> dict[str, str]:
        """Use a fixed partition count, since state is one row per date and status regardless of order volume."""
        return {PARTITIONS_SETTING: str(DEFAULT_SHUFFLE_PARTITIONS)}

    def plan(self, orders: DataFrame) -> DataFrame:
        return orders.groupBy(purchase_date(), "order_status").agg(
            count("*").alias("order_count"),
            F.min("order_purchase_timestamp").alias("first_purchase"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
        )


class PaymentMatch(AggregationJob):
    """Tracks whether the order, its payments or both have arrived for each order id.

    The two streams are unioned and aggregated rather than joined. This keeps state to one small row per order
    and lets a payment arrive any time before or after its order.
    """

    table_name = "payment_match"
    schema = (
        "order_id string, match_state string, order_purchase_timestamp timestamp_ntz, "
        f"payment_count bigint, paid_total {MONEY}"
    )
    key = ("order_id",)

    def plan(self, orders: DataFrame, payments: DataFrame) -> DataFrame:
        events = orders.selectExpr(
            "order_id", "true AS is_order", "order_purchase_timestamp"
        ).unionByName(
            payments.selectExpr("order_id", "false AS is_order", "payment_value"),
            allowMissingColumns=True,
        )
        match_state = """CASE WHEN every(is_order) THEN 'without_payment'
                        WHEN any(is_order) THEN 'paid' ELSE 'without_order' END"""
        return (
            events.filter("order_id IS NOT NULL")
            .groupBy("order_id")
            .agg(
                expr(match_state).alias("match_state"),
                F.max("order_purchase_timestamp").alias("order_purchase_timestamp"),
                expr("count_if(NOT is_order)").alias("payment_count"),
                sum_money("payment_value").alias("paid_total"),
            )
        )
