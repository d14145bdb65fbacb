"""Audits of the data that the star schema drops, duplicates or quarantines.

None of these builds the fact table. Each join input is aggregated per order first, so their cost does not depend
on the fact table's join fan-out.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from starloom.execution import union_all
from starloom.functions.missing import null_if_missing
from starloom.functions.numbers import cents_to_money, to_cents
from starloom.operators.cleaning import quarantine_cascade
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import with_preceding_max, with_preceding_sum
from starloom.plans.dimensions import (
    filter_categorised,
    count_daily_orders,
    purchase_month,
)
from starloom.plans.schema import (
    FCT_SALES,
    SALES_WITHOUT_PAYMENT,
    SALES_WITHOUT_PRODUCT,
)
from starloom.sources.shop import POSITION_COLUMN, Shop

FANOUT_COUNT_COLUMNS = ("customer_records", "payment_rows", "item_rows", "review_rows")


def _count_per_order(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("order_id").agg(count("*").alias(name))


def _count_valid_items(shop: Shop) -> DataFrame:
    items = shop.order_items.select("order_id", "product_id", POSITION_COLUMN)
    valid_items = lookup_join(
        items,
        filter_categorised(shop.products).select("product_id"),
        "product_id",
        "left_semi",
    )
    return _count_per_order(valid_items, "item_rows")


def _with_customer_and_review_counts(shop: Shop) -> DataFrame:
    customer_counts = shop.customers.groupBy("customer_id").agg(
        count("*").alias("customer_records")
    )
    orders = shop.orders.select("order_id", "customer_id", purchase_month())
    orders = lookup_join(orders, customer_counts, "customer_id", null_safe=True)
    return orders.join(
        _count_per_order(shop.order_reviews, "review_rows"), "order_id", "left"
    )


def _combinations(*count_columns: str) -> Column:
    """Multiply the row counts of the join inputs, counting an input with no match as one row."""
    return expr(" * ".join(f"greatest({column}, 1)" for column in count_columns))


def route_orders(shop: Shop) -> DataFrame:
    """Tag each order with the ``target_table`` that its sales rows are routed to."""
    orders = shop.orders.join(
        _count_per_order(shop.order_payments, "payment_rows"), "order_id", "left"
    )
    orders = orders.join(_count_valid_items(shop), "order_id", "left")
    rules = {
        "payment_rows": SALES_WITHOUT_PAYMENT.name,
        "item_rows": SALES_WITHOUT_PRODUCT.name,
    }
    return quarantine_cascade(
        orders, rules, FCT_SALES.name, "target_table"
    ).routed.drop(*rules)


def compute_quarantine_rates(shop: Shop) -> DataFrame:
    """Count the orders routed to the fact table and to each quarantine table, by month and status."""
    target = col("target_table")
    counts = (
        route_orders(shop)
        .groupBy(purchase_month(), "order_status")
        .agg(
            count("*").alias("order_count"),
            count_if(target == FCT_SALES.name).alias("in_fact"),
            count_if(target == SALES_WITHOUT_PAYMENT.name).alias("without_payment"),
            count_if(target == SALES_WITHOUT_PRODUCT.name).alias("without_product"),
        )
    )
    return counts.withColumn(
        "quarantine_share", expr("(without_payment + without_product) / order_count")
    )


def compute_join_fanout(shop: Shop) -> DataFrame:
    """Group the orders by their counts of customer records, payments, items and reviews.

    ``sales_rows`` is the number of rows that the group will add to the three sales tables.
    """
    fanout_groups = (
        _with_customer_and_review_counts(shop)
        .join(_count_per_order(shop.order_payments, "payment_rows"), "order_id", "left")
        .join(_count_valid_items(shop), "order_id", "left")
        .fillna(0, list(FANOUT_COUNT_COLUMNS))
        .groupBy(*FANOUT_COUNT_COLUMNS)
        .agg(count("*").alias("order_count"))
    )
    return fanout_groups.withColumn(
        "sales_rows", col("order_count") * _combinations(*FANOUT_COUNT_COLUMNS)
    )


def reconcile_amounts(shop: Shop) -> DataFrame:
    """Compare the source total, the amount that reaches the fact table, and the fact total, by month and measure.

    ``source_total - reached_total`` is the amount dropped; ``fact_total - reached_total`` is the amount overcounted.
    """
    valid_products = filter_categorised(shop.products).select(
        "product_id", lit(True).alias("usable")
    )
    items = lookup_join(shop.order_items, valid_products, "product_id").groupBy(
        "order_id"
    )
    items = items.agg(
        count("usable").alias("item_rows"),
        *(F.sum(to_cents(name)).alias(name) for name in ("price", "freight_value")),
        *(
            F.sum(when(col("usable"), to_cents(name))).alias(f"usable_{name}")
            for name in ("price", "freight_value")
        ),
    )
    payments = shop.order_payments.groupBy("order_id").agg(
        count("*").alias("payment_rows"),
        F.sum(to_cents("payment_value")).alias("payment_value"),
    )
    orders = (
        _with_customer_and_review_counts(shop)
        .join(payments, "order_id", "left")
        .join(items, "order_id", "left")
    )

    def build_totals(measure: str, eligible_column: str, fanout_column: str) -> Column:
        reached_amount = when(
            expr("payment_rows > 0 AND item_rows > 0"), col(eligible_column)
        )
        fact_amount = reached_amount * _combinations(
            "customer_records", "review_rows", fanout_column
        )
        return struct(
            lit(measure).alias("measure"),
            cents_to_money(F.sum(measure)).alias("source_total"),
            cents_to_money(F.sum(reached_amount)).alias("reached_total"),
            cents_to_money(F.sum(fact_amount)).alias("fact_total"),
        )

    measures = array(
        build_totals("payment_value", "payment_value", "item_rows"),
        build_totals("price", "usable_price", "payment_rows"),
        build_totals("freight_value", "usable_freight_value", "payment_rows"),
    )
    monthly_totals = orders.groupBy("purchase_month").agg(measures.alias("measures"))
    return monthly_totals.select("purchase_month", inline("measures"))


def invalid_product_reason() -> Column:
    """Return the reason an item's product is invalid, or null. Requires ``has_category`` from a left join to products."""
    return expr("""CASE WHEN product_id IS NULL THEN 'no_product_id'
                WHEN has_category IS NULL THEN 'unknown_product'
                WHEN NOT has_category THEN 'uncategorised_product' END""")


def find_dropped_rows(shop: Shop) -> DataFrame:
    """Find the items, payments and reviews that are excluded from all sales tables, each with its ``reason``."""
    known_orders = shop.orders.select("order_id", lit(True).alias("known"))
    order_reason = expr(
        "CASE WHEN order_id IS NULL THEN 'no_order_id' WHEN known IS NULL THEN 'unknown_order' END"
    )

    def build_audit_rows(
        table_name: str,
        source_df: DataFrame,
        df: DataFrame,
        reason: Column,
        amount: Column,
    ) -> DataFrame:
        return lookup_join(df, known_orders, "order_id", origin=source_df).select(
            lit(table_name).alias("table_name"),
            POSITION_COLUMN,
            "order_id",
            reason.alias("reason"),
            amount.alias("amount"),
        )

    items = shop.order_items
    payments = shop.order_payments
    reviews = shop.order_reviews.select(POSITION_COLUMN, "order_id")
    products = shop.products.selectExpr(
        "product_id", "product_category_name IS NOT NULL AS has_category"
    )
    enriched_items = lookup_join(items.drop("freight_value"), products, "product_id")
    item_reason = coalesce(order_reason, invalid_product_reason())
    return union_all(
        [
            build_audit_rows(
                "shop_order_items",
                items,
                enriched_items,
                item_reason,
                null_if_missing(items, "price"),
            ),
            build_audit_rows(
                "shop_order_payments",
                payments,
                payments,
                order_reason,
                null_if_missing(payments, "payment_value"),
            ),
            build_audit_rows(
                "shop_order_reviews", reviews, reviews, order_reason, lit(None)
            ),
        ]
    ).filter("reason IS NOT NULL")


def find_late_arriving_orders(
    orders: DataFrame, tolerance: timedelta = timedelta(days=7)
) -> DataFrame:
    """Find the orders that were exported after an order purchased more than ``tolerance`` later.

    An incremental load with a purchase-time watermark and that lookback window would miss exactly these orders.
    """
    purchases = orders.select("order_id", POSITION_COLUMN, "order_purchase_timestamp")
    watermarked_df = with_preceding_max(
        purchases, "newest_before", col("order_purchase_timestamp"), [POSITION_COLUMN]
    )
    delay = col("newest_before") - col("order_purchase_timestamp")
    return (
        watermarked_df.filter(delay > lit(tolerance))
        .withColumn("seconds_late", delay.cast("bigint"))
        .drop(POSITION_COLUMN)
    )


def find_order_date_gaps(orders: DataFrame) -> DataFrame:
    """Find runs of consecutive days without orders. ``between_sales`` distinguishes an outage from a closed shop."""
    days = with_preceding_sum(
        count_daily_orders(orders),
        "orders_before",
        col("order_count"),
        ["purchase_date"],
    )
    total_orders = days.agg(F.sum("order_count")).scalar()
    # Gaps and islands: empty days are in the same gap if and only if they have the same running order count.
    grouped_days = days.filter("order_count = 0").groupBy("orders_before")
    gaps = grouped_days.agg(
        F.min("purchase_date").alias("first_day"),
        F.max("purchase_date").alias("last_day"),
        count("*").cast("int").alias("day_count"),
    )
    return gaps.withColumn(
        "between_sales", col("orders_before").between(1, total_orders - 1)
    ).drop("orders_before")
