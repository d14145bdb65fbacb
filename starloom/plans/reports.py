"""Sales reports. Monetary totals use the source tables because join fan-out duplicates amounts in the fact table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lag,
    lit,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    when,
)

from starloom.execution import materialize
from starloom.functions.dates import month_index, year_end, year_start
from starloom.functions.numbers import is_finite, money_or_zero, sum_money
from starloom.operators.calendars import expand_days
from starloom.operators.joins import lookup_join
from starloom.plans.dimensions import filter_categorised, purchase_date, purchase_month
from starloom.plans.order_facts import is_valid_score
from starloom.sources.shop import POSITION_COLUMN, Shop

CATEGORY_COLUMN = "product_category_name"
ROLLUP_LEVELS = (
    "order_purchase_year",
    "customer_state",
    CATEGORY_COLUMN,
    "payment_type",
    "order_status",
)


def _get_product_categories(shop: Shop) -> DataFrame:
    return filter_categorised(shop.products).select("product_id", CATEGORY_COLUMN)


def _aggregate_by_order_and_category(shop: Shop) -> DataFrame:
    """Return ``units``, ``revenue`` and ``freight`` per known order and category, with the purchase timestamp.

    Items are pre-aggregated before the join to orders, so even a large order has at most one row per category.
    """
    item_totals = (
        lookup_join(
            shop.order_items, _get_product_categories(shop), "product_id", "inner"
        )
        .groupBy("order_id", CATEGORY_COLUMN)
        .agg(
            count("*").alias("units"),
            sum_money("price").alias("revenue"),
            sum_money("freight_value").alias("freight"),
        )
    )
    return item_totals.join(
        shop.orders.select("order_id", "order_purchase_timestamp"), "order_id"
    )


def compute_monthly_revenue(shop: Shop) -> DataFrame:
    """Aggregate units, orders, revenue and freight by month and category, and add the previous month's revenue."""
    monthly_sales = (
        _aggregate_by_order_and_category(shop)
        .groupBy(purchase_month(), CATEGORY_COLUMN)
        .agg(
            F.sum("units").alias("units"),
            count("*").alias("order_count"),
            money_or_zero(F.sum("revenue")).alias("revenue"),
            money_or_zero(F.sum("freight")).alias("freight"),
        )
    )
    previous_month_window = (
        Window.partitionBy(CATEGORY_COLUMN)
        .orderBy(month_index("purchase_month"))
        .rangeBetween(-1, -1)
    )
    return monthly_sales.withColumn(
        "previous_revenue", money_or_zero(F.sum("revenue").over(previous_month_window))
    )


def build_category_day_grid(
    shop: Shop, start_date: Column, end_date: Column
) -> DataFrame:
    """Return ``units`` and ``revenue`` for every category and day in a date range, zero-filling days without sales.

    ``start_date`` and ``end_date`` are aggregate expressions over the orders.
    """
    date_range = shop.orders.agg(
        struct(start_date.alias("first"), end_date.alias("last"))
    ).scalar()
    categories = (
        _get_product_categories(shop)
        .select(CATEGORY_COLUMN)
        .distinct()
        .withColumn("period", date_range)
    )
    date_spine = expand_days(
        categories, col("period.first"), col("period.last"), "purchase_date"
    )
    sales = _aggregate_by_order_and_category(shop).groupBy(
        purchase_date(), CATEGORY_COLUMN
    )
    sales = sales.agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    return date_spine.join(sales, ["purchase_date", CATEGORY_COLUMN], "left").select(
        "purchase_date",
        CATEGORY_COLUMN,
        expr("coalesce(units, 0) AS units"),
        money_or_zero("revenue").alias("revenue"),
    )


def compute_daily_sales(shop: Shop) -> DataFrame:
    """Compute daily sales and rolling 7-day revenue per category over the full calendar years the orders span."""
    daily_sales = build_category_day_grid(
        shop, year_start(F.min(purchase_date())), year_end(F.max(purchase_date()))
    )
    rolling_window = (
        Window.partitionBy(CATEGORY_COLUMN).orderBy("purchase_date").rowsBetween(-6, 0)
    )
    return daily_sales.withColumn(
        "revenue_7d", money_or_zero(F.sum("revenue").over(rolling_window))
    )


def aggregate_payments_by_type(shop: Shop) -> DataFrame:
    """Return the payment count, share, total and mean number of installments by month and payment type."""
    valid_installments = expr(
        "if(payment_installments >= 1, payment_installments, NULL)"
    )
    order_totals = shop.order_payments.groupBy("order_id", "payment_type").agg(
        count("*").alias("payments"),
        sum_money("payment_value").alias("paid"),
        F.sum(valid_installments).alias("installments"),
        count(valid_installments).alias("with_installments"),
    )
    monthly_payments = (
        order_totals.join(shop.orders.select("order_id", purchase_month()), "order_id")
        .groupBy("purchase_month", "payment_type")
        .agg(
            F.sum("payments").alias("payment_count"),
            count("*").alias("order_count"),
            money_or_zero(F.sum("paid")).alias("paid_total"),
            try_divide(F.sum("installments"), F.sum("with_installments")).alias(
                "mean_installments"
            ),
        )
    )
    monthly_payment_count = F.sum("payment_count").over(
        Window.partitionBy("purchase_month")
    )
    return monthly_payments.withColumn(
        "payment_share", col("payment_count") / monthly_payment_count
    )


def compute_category_ratings(shop: Shop) -> DataFrame:
    """Aggregate review scores by category. A review counts once for each category in its order."""
    review_totals = (
        shop.order_reviews.filter(is_valid_score())
        .groupBy("order_id")
        .agg(
            *map(
                expr,
                (
                    "count(*) AS reviews",
                    "count_if(review_score <= 2) AS low",
                    "sum(review_score) AS points",
                ),
            )
        )
    )
    return (
        _aggregate_by_order_and_category(shop)
        .join(review_totals, "order_id", "left")
        .groupBy(CATEGORY_COLUMN)
        .agg(
            expr("count(*) AS order_count"),
            expr("count_if(reviews IS NULL) AS unrated_orders"),
            expr("coalesce(sum(reviews), 0) AS review_count"),
            expr("coalesce(sum(low), 0) AS low_reviews"),
            expr("sum(points) / sum(reviews) AS mean_score"),
        )
    )


def rank_top_products(shop: Shop, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by revenue in each category, breaking ties by earliest source position."""
    items = shop.order_items.select(POSITION_COLUMN, "order_id", "product_id", "price")
    product_sales = (
        lookup_join(items, shop.orders.select("order_id"), "order_id", "left_semi")
        .groupBy("product_id")
        .agg(count("*").alias("units"), sum_money("price").alias("revenue"))
        .join(filter_categorised(shop.products), "product_id")
    )
    # Spark applies the top-N limit within each task before this window's shuffle, so large categories stay cheap.
    rank = row_number().over(
        Window.partitionBy(CATEGORY_COLUMN).orderBy(desc("revenue"), POSITION_COLUMN)
    )
    ranked_products = product_sales.select(
        CATEGORY_COLUMN, rank.alias("place"), "product_id", "units", "revenue"
    )
    return ranked_products.filter(col("place") <= top_n)


def estimate_price_quantiles(shop: Shop, relative_error: float = 0.001) -> DataFrame:
    """Estimate the median, 90th and 99th percentile price per category using mergeable sketches.

    Each estimate is an observed price whose rank is within ``relative_error`` of the target rank. Items with an
    unknown or uncategorised product are grouped under a null category.
    """
    prices = shop.order_items.filter(is_finite(col("price"))).select(
        POSITION_COLUMN, "product_id", "price"
    )
    quantiles = percentile_approx("price", [0.5, 0.9, 0.99], int(1 / relative_error))
    return (
        lookup_join(prices, _get_product_categories(shop), "product_id")
        .groupBy(CATEGORY_COLUMN)
        .agg(count("*").alias("price_count"), quantiles.alias("found"))
        .selectExpr(
            CATEGORY_COLUMN,
            "price_count",
            "found[0] AS p50",
            "found[1] AS p90",
            "found[2] AS p99",
        )
    )


def build_sales_rollup(star_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count fact rows and distinct orders and customers by ``ROLLUP_LEVELS``, with a subtotal at every ``depth``.

    ``star_tables`` holds the fact and dimension tables by name, freshly built or read from a warehouse. The fact
    table is first aggregated by ids and category, which removes most of its fan-out. Each order or customer is
    counted only on its first row in each group, so only aggregated counts need to be exploded across depths.
    """
    fact = star_tables["fct_sales"]

    def join_dimension(
        df: DataFrame, dimension_name: str, key: str, attribute: str
    ) -> DataFrame:
        return lookup_join(
            df, star_tables[dimension_name].select(key, attribute), key, origin=fact
        )

    id_columns = ["id_order", "id_customer", "orders_date_id", "payment_type_id"]
    sales = join_dimension(
        fact.select("id_sales", "id_product", *id_columns),
        "dim_products",
        "id_product",
        CATEGORY_COLUMN,
    )
    sales = sales.groupBy(*id_columns, CATEGORY_COLUMN).agg(
        count("*").alias("fact_rows")
    )
    sales = join_dimension(
        sales, "dim_order_payments", "payment_type_id", "payment_type"
    )
    sales = join_dimension(
        sales, "dim_order_dates", "orders_date_id", "order_purchase_year"
    )
    sales = join_dimension(sales, "dim_orders", "id_order", "order_status")
    sales = materialize(
        join_dimension(sales, "dim_customers", "id_customer", "customer_state")
    )

    def mark_first_occurrences(key: str, df: DataFrame) -> DataFrame:
        """Group by ``key`` and all levels. ``new_from`` is the minimum depth at which a row is its key's first in a group."""
        groups = df.groupBy(key, *ROLLUP_LEVELS).agg(
            F.sum("fact_rows").alias("fact_rows")
        )
        key_window = Window.partitionBy(key).orderBy(*ROLLUP_LEVELS)
        change_flags = [
            ~col(name).eqNullSafe(lag(name).over(key_window))
            for name in (key, *ROLLUP_LEVELS)
        ]
        return groups.withColumn(
            "new_from",
            coalesce(
                *(
                    when(has_changed, depth)
                    for depth, has_changed in enumerate(change_flags)
                )
            ),
        )

    customer_groups = mark_first_occurrences(
        "id_customer", sales.filter("id_customer IS NOT NULL")
    ).drop("fact_rows")
    counts = (
        mark_first_occurrences("id_order", sales)
        .unionByName(customer_groups, allowMissingColumns=True)
        .groupBy("new_from", *ROLLUP_LEVELS)
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            count("id_order").alias("order_count"),
            count("id_customer").alias("customer_count"),
        )
        .withColumn("depth", explode(lit(list(range(len(ROLLUP_LEVELS) + 1)))))
    )
    grouping_columns = {
        name: when(col("depth") > index, col(name))
        for index, name in enumerate(ROLLUP_LEVELS)
    }
    distinct_counts = (
        expr(f"sum(if(new_from <= depth, {name}, 0)) AS {name}")
        for name in ("order_count", "customer_count")
    )
    subtotals = counts.withColumns(grouping_columns).groupBy("depth", *ROLLUP_LEVELS)
    return subtotals.agg(F.sum("fact_rows").alias("fact_rows"), *distinct_counts)
