"""Sales tables with one row per combination of an order's customer records, payments, items and reviews.

An order with two payments and three items fans out to six rows with duplicated amounts, so summing the sales
tables directly overcounts. See ``starloom.plans.order_facts`` for tables with additive amounts.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from starloom.execution import run_concurrently
from starloom.operators.cleaning import fill_and_cast, nan_to_null, quarantine_cascade
from starloom.operators.joins import lookup_join, salted_join
from starloom.operators.keys import dictionary_lookup
from starloom.operators.ordering import with_dense_id
from starloom.operators.skew import (
    MAX_HOT_KEYS,
    HotKeys,
    JoinSide,
    detect_hot_keys,
    label,
    split_by_keys,
)
from starloom.plans import dimensions
from starloom.plans.schema import (
    FCT_SALES,
    SALES_WITHOUT_PAYMENT,
    SALES_WITHOUT_PRODUCT,
)
from starloom.sources.shop import POSITION_COLUMN, Shop

SOURCE_POSITION_COLUMNS = (
    "customer_src_ord",
    "payment_src_ord",
    "item_src_ord",
    "review_src_ord",
)
DETAIL_SOURCES = ("payment", "item", "review")
SALES_SORT_COLUMNS = (
    "customer_src_ord",
    "payment_src_ord",
    "id_product",
    "item_src_ord",
    "review_src_ord",
)
QUARANTINE_RULES = {
    "payment_src_ord": SALES_WITHOUT_PAYMENT.name,
    "item_src_ord": SALES_WITHOUT_PRODUCT.name,
}
PRESENCE_FLAGS = {"payment_src_ord": "has_payment", "item_src_ord": "has_item"}


class Dimensions(NamedTuple):
    """The five dimension tables, with their natural keys retained."""

    customers: DataFrame
    order_dates: DataFrame
    orders: DataFrame
    products: DataFrame
    payment_types: DataFrame


def build_dimensions(shop: Shop) -> Dimensions:
    """Validate the five independent dimensions and assign their surrogate keys concurrently."""
    builders = [
        lambda: dimensions.build_customer_dimension(shop.customers),
        lambda: dimensions.build_order_date_dimension(shop.orders),
        lambda: dimensions.build_order_dimension(shop.orders),
        lambda: dimensions.build_product_dimension(shop.products),
        lambda: dimensions.build_payment_type_dimension(shop.order_payments),
    ]
    return Dimensions(*run_concurrently(shop.orders.sparkSession, builders))


def _position(source_name: str) -> Column:
    return col(POSITION_COLUMN).alias(f"{source_name}_src_ord")


def _build_join_side(df: DataFrame, source: DataFrame, key: str) -> JoinSide:
    """Pair ``df`` with hot keys detected on ``source``, which scans one column instead of recomputing a join."""
    return JoinSide(df, detect_hot_keys(source, key))


def _build_detail_side(df: DataFrame, source: DataFrame) -> JoinSide:
    """Build a join side without null ``order_id`` rows, which never match and would cost a shuffle to redistribute."""
    return _build_join_side(
        df.filter("order_id IS NOT NULL"),
        source.filter("order_id IS NOT NULL"),
        "order_id",
    )


def _join_order_details(
    orders: JoinSide, customers: JoinSide, *details: JoinSide
) -> DataFrame:
    """Left-join orders to customer records on ``customer_id``, then to the detail tables on ``order_id``."""
    order_headers = salted_join(
        [orders, customers], "customer_id", "left", null_safe=True
    ).drop("customer_id")
    return salted_join(
        [
            JoinSide(order_headers, _derive_hot_order_keys(orders.rows, customers.hot)),
            *details,
        ],
        "order_id",
        "left",
    )


def _derive_hot_order_keys(orders: DataFrame, hot_customer_keys: HotKeys) -> HotKeys:
    """Derive hot order keys from hot customer keys. Orders fan out per customer record, so they inherit the skew."""
    if not hot_customer_keys:
        return {}
    hot_orders, _ = split_by_keys(orders, "customer_id", hot_customer_keys)
    key_pairs = hot_orders.select(
        label(hot_orders, "order_id"), label(hot_orders, "customer_id")
    ).take(MAX_HOT_KEYS)
    return {
        order_key: hot_customer_keys[customer_key]
        for order_key, customer_key in key_pairs
    }


def _build_order_side(shop: Shop, keyed: Dimensions) -> JoinSide:
    return _build_join_side(
        keyed.orders.select("order_id", "id_order", "customer_id"),
        shop.orders,
        "customer_id",
    )


def _build_date_side(_: Shop, keyed: Dimensions) -> JoinSide:
    return JoinSide(keyed.order_dates.select("order_id", "orders_date_id"))


def _build_customer_side(shop: Shop, keyed: Dimensions) -> JoinSide:
    customers = shop.customers.select(
        "customer_id", "customer_unique_id", _position("customer")
    )
    customers = dictionary_lookup(
        customers,
        keyed.customers.select("customer_unique_id", "id_customer"),
        "customer_unique_id",
    )
    return _build_join_side(
        customers.drop("customer_unique_id"), shop.customers, "customer_id"
    )


def _build_payment_side(shop: Shop, keyed: Dimensions) -> JoinSide:
    columns = (
        "order_id",
        "payment_type",
        "payment_value",
        "payment_installments",
        _position("payment"),
    )
    payments = dictionary_lookup(
        nan_to_null(shop.order_payments.select(*columns)),
        keyed.payment_types,
        "payment_type",
    )
    return _build_detail_side(payments.drop("payment_type"), shop.order_payments)


def _build_review_side(shop: Shop, _: Dimensions) -> JoinSide:
    reviews = shop.order_reviews.select("order_id", "review_score", _position("review"))
    return _build_detail_side(reviews, shop.order_reviews)


def _build_item_side(shop: Shop, keyed: Dimensions) -> JoinSide:
    items = shop.order_items.select(
        "order_id", "product_id", "price", "freight_value", _position("item")
    )
    products = keyed.products.select("product_id", "id_product")
    items = lookup_join(
        nan_to_null(items), products, "product_id", "inner", broadcast_hot=True
    )
    return _build_detail_side(items.drop("product_id"), shop.order_items)


def build_sales_rows(shop: Shop, keyed: Dimensions) -> DataFrame:
    """Build all sales rows with their dimension keys, numbered 1..N before any are quarantined.

    Surrogate keys are looked up on each side before the join fans out. The joined rows are all numeric, so sorting
    them shuffles fewer bytes than counting and ranking every side by its natural key would. Source positions are used
    only for sorting and are not stored; ``PRESENCE_FLAGS`` columns are true where that side matched and null otherwise.
    """
    # Join items last because they have the largest fan-out.
    builders = (
        _build_order_side,
        _build_customer_side,
        _build_date_side,
        _build_payment_side,
        _build_review_side,
        _build_item_side,
    )
    sales = _join_order_details(
        *run_concurrently(
            shop.orders.sparkSession,
            [partial(builder, shop, keyed) for builder in builders],
        )
    )
    value_columns = [name for name in FCT_SALES.column_names if name != "id_sales"]
    flag_columns = [
        when(isnotnull(position_column), True).alias(flag)
        for position_column, flag in PRESENCE_FLAGS.items()
    ]
    return with_dense_id(
        sales,
        "id_sales",
        ["id_order", *SALES_SORT_COLUMNS],
        keep=[*value_columns, *flag_columns],
    )


def build_sales_tables(shop: Shop, keyed: Dimensions) -> dict[str, DataFrame]:
    """Build the fact table and its two quarantine tables, keyed by name.

    Nulls are filled only in the fact table, where 0 installments or a score of 0 means the value is unknown.
    """
    integer_columns = ["payment_installments", "review_score"]
    sales = build_sales_rows(shop, keyed).withColumns(
        {name: col(name).cast("bigint") for name in integer_columns}
    )
    rules = {
        PRESENCE_FLAGS[position_column]: table
        for position_column, table in QUARANTINE_RULES.items()
    }
    tables = quarantine_cascade(sales, rules, FCT_SALES.name).tables
    tables[FCT_SALES.name] = fill_and_cast(tables[FCT_SALES.name], integer_columns)
    return {
        name: table.selectExpr(*FCT_SALES.column_names)
        for name, table in tables.items()
    }


def _build_position_side(
    source_name: str, source: DataFrame, key: str, *extra_columns: str
) -> JoinSide:
    return _build_join_side(
        source.select(key, *extra_columns, _position(source_name)), source, key
    )


def _with_target_table(df: DataFrame) -> DataFrame:
    return quarantine_cascade(
        df, QUARANTINE_RULES, FCT_SALES.name, "target_table"
    ).routed


def trace_source_rows(
    orders: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    items: DataFrame,
) -> DataFrame:
    """Return the source row positions and ``target_table`` of each joined sales row."""
    header_sides = _build_position_side(
        "order", orders, "customer_id", "order_id"
    ), _build_position_side("customer", customers, "customer_id")
    details = {"payment": payments, "review": reviews, "item": items}
    return _with_target_table(
        _join_order_details(
            *header_sides,
            *(
                _build_position_side(name, df, "order_id")
                for name, df in details.items()
            ),
        )
    )


def build_sales_lineage(shop: Shop) -> DataFrame:
    """Map every ``id_sales``, loaded or quarantined, to its source rows.

    Surrogate keys increase with source position, so sorting by position reproduces the same ids
    without building any dimension.
    """
    products = dimensions.filter_categorised(shop.products).select(
        "product_id", col(POSITION_COLUMN).alias("id_product")
    )
    items, hot_order_keys = _build_position_side(
        "item", shop.order_items, "order_id", "product_id"
    )
    sales = _join_order_details(
        _build_position_side("order", shop.orders, "customer_id", "order_id"),
        _build_position_side("customer", shop.customers, "customer_id"),
        _build_position_side("payment", shop.order_payments, "order_id"),
        _build_position_side("review", shop.order_reviews, "order_id"),
        JoinSide(lookup_join(items, products, "product_id", "inner"), hot_order_keys),
    )
    sales_with_id = with_dense_id(
        sales.drop("product_id"),
        "id_sales",
        ["order_src_ord", "order_id", *SALES_SORT_COLUMNS],
    )
    return _with_target_table(sales_with_id).select(
        "id_sales", "target_table", "order_id", *SOURCE_POSITION_COLUMNS
    )
