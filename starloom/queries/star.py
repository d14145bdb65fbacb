"""Queries that build the star schema tables, individually or all together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.execution import create_local_df
from starloom.plans import dimensions, schema
from starloom.plans.sales import (
    build_dimensions,
    build_sales_lineage,
    build_sales_tables,
)
from starloom.plans.star import build_star, select_declared_columns, summarize_ids
from starloom.queries.shared_sql import STAR_TABLES_SQL, union_sql
from starloom.sources.shop import read_shop, read_table

DIM_PRODUCTS_SQL = f"WITH {STAR_TABLES_SQL} SELECT * FROM dim_products"
PRODUCTS_WITHOUT_NAME_SQL = (
    f"WITH {STAR_TABLES_SQL} SELECT * FROM products_without_name"
)
DIM_ORDER_PAYMENTS_SQL = f"WITH {STAR_TABLES_SQL} SELECT * FROM dim_order_payments"
DIM_ORDER_DATES_SQL = f"WITH {STAR_TABLES_SQL} SELECT * FROM dim_order_dates"
DATES_WITHOUT_SALES_SQL = f"WITH {STAR_TABLES_SQL} SELECT * FROM dates_without_sales"
DIM_ORDERS_SQL = f"WITH {STAR_TABLES_SQL} SELECT * FROM dim_orders"
DIM_CUSTOMERS_SQL = f"WITH {STAR_TABLES_SQL} SELECT * FROM dim_customers"
FCT_SALES_SQL = f"WITH {STAR_TABLES_SQL} SELECT * FROM fct_sales"
SALES_WITHOUT_PAYMENT_SQL = (
    f"WITH {STAR_TABLES_SQL} SELECT * FROM sales_without_payment"
)
SALES_WITHOUT_PRODUCT_SQL = (
    f"WITH {STAR_TABLES_SQL} SELECT * FROM sales_without_product"
)
FACT_ASSEMBLY_SQL = f"""WITH {STAR_TABLES_SQL}
SELECT id_sales, target_table, order_id, customer_src_ord, payment_src_ord, item_src_ord, review_src_ord
FROM combinations"""
STAR_SCHEMA_SQL = f"WITH {STAR_TABLES_SQL} " + union_sql(
    f"""SELECT '{group}' AS table_group, '{spec.name}' AS table_name, count(*) AS row_count, min(id) AS min_id,
               max(id) AS max_id, sum(id)::DECIMAL(38,0) AS id_sum
        FROM (SELECT {spec.primary_key} AS id FROM {spec.name})"""
    for group, specs in schema.TABLE_GROUPS.items()
    for spec in specs
)


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension from categorised products, with integer measures and dense surrogate keys."""
    products = read_table(spark, folder, "shop_products")
    return select_declared_columns(
        dimensions.build_product_dimension(products), schema.DIM_PRODUCTS
    )


def products_without_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products quarantined for a missing category."""
    products = read_table(spark, folder, "shop_products")
    return select_declared_columns(
        dimensions.build_uncategorised_products(products), schema.PRODUCTS_WITHOUT_NAME
    )


def dim_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Build the payment type dimension, with surrogate keys in order of first appearance."""
    return dimensions.build_payment_type_dimension(
        read_table(spark, folder, "shop_order_payments")
    )


def dim_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's purchase timestamp and date parts, with surrogate keys assigned over a full calendar."""
    orders = read_table(spark, folder, "shop_orders")
    return select_declared_columns(
        dimensions.build_order_date_dimension(orders), schema.DIM_ORDER_DATES
    )


def dates_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the calendar days on which no order was placed."""
    return dimensions.find_days_without_sales(read_table(spark, folder, "shop_orders"))


def dim_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Build the order dimension, with a dense surrogate key and the status of each order."""
    return select_declared_columns(
        dimensions.build_order_dimension(read_table(spark, folder, "shop_orders")),
        schema.DIM_ORDERS,
    )


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension: one row per unique customer, with the address from their first record."""
    customers = read_table(spark, folder, "shop_customers")
    return select_declared_columns(
        dimensions.build_customer_dimension(customers), schema.DIM_CUSTOMERS
    )


def _build_sales_tables_from_folder(
    spark: SparkSession, folder: str
) -> dict[str, DataFrame]:
    shop = read_shop(spark, folder).packed()
    return build_sales_tables(shop, build_dimensions(shop))


def fct_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales fact: every combination of an order's payments, items and reviews, with five dimension keys."""
    return _build_sales_tables_from_folder(spark, folder)[schema.FCT_SALES.name]


def sales_without_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales rows of orders that have no payment."""
    return _build_sales_tables_from_folder(spark, folder)[
        schema.SALES_WITHOUT_PAYMENT.name
    ]


def sales_without_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales rows of paid orders that have no valid product."""
    return _build_sales_tables_from_folder(spark, folder)[
        schema.SALES_WITHOUT_PRODUCT.name
    ]


def fact_assembly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source-row lineage of every sales row, whether loaded or quarantined."""
    return build_sales_lineage(read_shop(spark, folder))


def star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Build all ten tables together and summarise the primary keys of each."""
    star = build_star(read_shop(spark, folder))
    table_groups = [
        (name, group) for group, tables in star.groups.items() for name in tables
    ]
    summary = summarize_ids(star.tables)
    joined = summary.join(
        create_local_df(spark, table_groups, "table_name string, table_group string"),
        "table_name",
    )
    return joined.select("table_group", *summary.columns)
