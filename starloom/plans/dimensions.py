"""Builders for the five dimensions and their two quarantine tables.

Each function keeps the natural key, which the fact table needs for its lookups. ``starloom.plans.star`` projects
the tables to their warehouse columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, greatest, lit

from starloom.errors import DataError
from starloom.functions.dates import month_start
from starloom.functions.missing import null_if_missing
from starloom.operators.calendars import (
    fill_calendar_gaps,
    split_timestamp,
    with_date_parts,
)
from starloom.operators.cleaning import (
    Split,
    drop_missing_rows,
    fill_and_cast,
    missing_rows,
    quarantine_split,
)
from starloom.operators.keys import (
    deduplicate_entities,
    build_value_dictionary,
    with_surrogate_key,
)
from starloom.operators.ordering import with_dense_id, with_preceding_sum
from starloom.sources.shop import POSITION_COLUMN, PRODUCT_MEASURES

ADDRESS_COLUMNS = ("customer_zip_code_prefix", "customer_city", "customer_state")


def purchase_date() -> Column:
    """Return the date on which an order was placed."""
    return col("order_purchase_timestamp").cast("date").alias("purchase_date")


def purchase_month() -> Column:
    """Return the first day of the month in which an order was placed."""
    return month_start(col("order_purchase_timestamp")).alias("purchase_month")


def filter_categorised(products: DataFrame) -> DataFrame:
    """Return the products that have a category. Only their items are loaded into the sales tables."""
    return drop_missing_rows(products, "product_category_name")


def _split_uncategorised(products: DataFrame) -> Split:
    projected_df = products.select(
        "product_id", POSITION_COLUMN, "product_category_name", *PRODUCT_MEASURES
    )
    return quarantine_split(projected_df, "product_category_name")


def _assign_product_ids(products: DataFrame) -> DataFrame:
    return with_surrogate_key(
        products, "id_product", "product_id", [POSITION_COLUMN]
    ).drop(POSITION_COLUMN)


def build_product_dimension(products: DataFrame) -> DataFrame:
    """Return the categorised products with surrogate keys in source order and integer measures (0 if missing)."""
    return _assign_product_ids(
        fill_and_cast(_split_uncategorised(products).clean, PRODUCT_MEASURES)
    )


def build_product_id_map(products: DataFrame) -> DataFrame:
    """Return only the ``id_product`` and ``product_id`` columns of ``build_product_dimension``."""
    return _assign_product_ids(
        filter_categorised(products).select("product_id", POSITION_COLUMN)
    )


def build_uncategorised_products(products: DataFrame) -> DataFrame:
    """Return the products without a category. They use a separate id sequence, and missing measures are left null."""
    quarantined_df = _split_uncategorised(products).quarantined
    return _assign_product_ids(
        quarantined_df.withColumns(
            {name: null_if_missing(quarantined_df, name) for name in PRODUCT_MEASURES}
        )
    )


def build_payment_type_dimension(payments: DataFrame) -> DataFrame:
    """Return one row per payment type, including null, with surrogate keys in order of first appearance."""
    return build_value_dictionary(
        payments, "payment_type", "payment_type_id", POSITION_COLUMN
    )


def build_customer_dimension(customers: DataFrame) -> DataFrame:
    """Deduplicate customers to one row per person, keeping the address from their first record."""
    records = customers.select("customer_unique_id", POSITION_COLUMN, *ADDRESS_COLUMNS)
    return deduplicate_entities(
        records, "customer_unique_id", "id_customer", POSITION_COLUMN
    ).drop(POSITION_COLUMN)


def build_order_dimension(orders: DataFrame) -> DataFrame:
    """Return one row per order, with surrogate keys in source order. A null or duplicate ``order_id`` is an error."""
    projected_df = orders.select(
        "order_id", POSITION_COLUMN, "customer_id", "order_status"
    )
    return with_surrogate_key(
        projected_df, "id_order", "order_id", [POSITION_COLUMN], nullable=False
    ).drop(POSITION_COLUMN)


def extract_purchase_dates(orders: DataFrame) -> DataFrame:
    """Return each order's purchase timestamp and date. Raise ``DataError`` if any timestamp is missing."""
    missing_count = missing_rows(orders, "order_purchase_timestamp").count()
    if missing_count:
        raise DataError(
            f"order_purchase_timestamp must be present, but is null in {missing_count} row(s)"
        )
    return orders.select(
        "order_id", POSITION_COLUMN, "order_purchase_timestamp", purchase_date()
    )


def build_order_date_dimension(orders: DataFrame) -> DataFrame:
    """Return one row per order with the parts of its purchase timestamp. A missing timestamp is an error.

    Ids are assigned by date, then by source order. Each day without orders reserves one id, which
    ``find_days_without_sales`` returns.
    """
    date_rows = fill_calendar_gaps(extract_purchase_dates(orders), "purchase_date")
    date_rows = with_dense_id(
        date_rows, "orders_date_id", ["purchase_date", POSITION_COLUMN]
    )
    order_dates = drop_missing_rows(date_rows, "order_purchase_timestamp").drop(
        POSITION_COLUMN, "purchase_date"
    )
    return split_timestamp(order_dates, "order_purchase_timestamp", "order_purchase")


def count_daily_orders(orders: DataFrame) -> DataFrame:
    """Return the ``order_count`` per ``purchase_date`` over the orders' full calendar years, with 0 for empty days."""
    daily_counts = orders.groupBy(purchase_date()).agg(count("*").alias("order_count"))
    return fill_calendar_gaps(daily_counts, "purchase_date").fillna(0, "order_count")


def find_days_without_sales(orders: DataFrame) -> DataFrame:
    """Return the days without orders, with the ids that ``build_order_date_dimension`` skips."""
    ids_used = greatest("order_count", lit(1))
    days = with_preceding_sum(
        count_daily_orders(orders), "ids_before", ids_used, ["purchase_date"]
    )
    empty_days = days.filter("order_count = 0").selectExpr(
        "ids_before + 1 AS orders_date_id", "purchase_date AS order_purchase_date"
    )
    return with_date_parts(
        empty_days,
        "order_purchase_date",
        "order_purchase_day",
        "order_purchase_month",
        "order_purchase_year",
    )
