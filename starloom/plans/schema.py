"""Schemas of the ten warehouse tables (columns, types, lengths and keys), in load order."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from starloom.operators.constraints import ColumnSpec, TableSpec
from starloom.sources.shop import PRODUCT_MEASURES

ID = LongType()
INT = IntegerType()
TEXT = StringType()
AMOUNT = DecimalType(38, 18)

CATEGORY = ColumnSpec("product_category_name", TEXT, required=True, max_length=60)
PAYMENT_TYPE = ColumnSpec("payment_type", TEXT, required=True, max_length=20)
ORDER_STATUS = ColumnSpec("order_status", TEXT, required=True, max_length=50)
PURCHASE_TIMESTAMP = ColumnSpec("order_purchase_timestamp", TimestampNTZType())

_DATE_COLUMNS = (
    ColumnSpec("order_purchase_date", DateType()),
    ColumnSpec("order_purchase_day", INT),
    ColumnSpec("order_purchase_month", INT),
    ColumnSpec("order_purchase_year", INT),
)


def _table(name: str, primary_key: str, *columns: ColumnSpec) -> TableSpec:
    return TableSpec(name, (ColumnSpec(primary_key, ID), *columns), primary_key)


DIM_CUSTOMERS = _table(
    "dim_customers",
    "id_customer",
    ColumnSpec("customer_zip_code_prefix", INT),
    ColumnSpec("customer_city", TEXT, max_length=50),
    ColumnSpec("customer_state", TEXT, max_length=50),
)
DIM_ORDER_DATES = _table(
    "dim_order_dates",
    "orders_date_id",
    *_DATE_COLUMNS,
    PURCHASE_TIMESTAMP,
    ColumnSpec("order_purchase_time", TEXT, database_type="TIME"),
)
DIM_ORDERS = _table("dim_orders", "id_order", ORDER_STATUS)
DIM_PRODUCTS = _table(
    "dim_products",
    "id_product",
    CATEGORY,
    *(ColumnSpec(name, INT) for name in PRODUCT_MEASURES),
)
DIM_ORDER_PAYMENTS = _table("dim_order_payments", "payment_type_id", PAYMENT_TYPE)

_SALES_COLUMNS = (
    ColumnSpec("id_order", ID, parent=DIM_ORDERS),
    ColumnSpec("id_customer", ID, parent=DIM_CUSTOMERS),
    ColumnSpec("orders_date_id", ID, parent=DIM_ORDER_DATES),
    ColumnSpec("payment_type_id", ID, parent=DIM_ORDER_PAYMENTS),
    ColumnSpec("payment_value", AMOUNT),
    ColumnSpec("payment_installments", INT),
    ColumnSpec("price", AMOUNT),
    ColumnSpec("freight_value", AMOUNT),
    ColumnSpec("id_product", ID, parent=DIM_PRODUCTS),
    ColumnSpec("review_score", INT),
)
_QUARANTINED_SALES_COLUMNS = tuple(
    replace(column, parent=None) for column in _SALES_COLUMNS
)

FCT_SALES = _table("fct_sales", "id_sales", *_SALES_COLUMNS)
DATES_WITHOUT_SALES = _table("dates_without_sales", "orders_date_id", *_DATE_COLUMNS)
SALES_WITHOUT_PAYMENT = _table(
    "sales_without_payment", "id_sales", *_QUARANTINED_SALES_COLUMNS
)
SALES_WITHOUT_PRODUCT = _table(
    "sales_without_product", "id_sales", *_QUARANTINED_SALES_COLUMNS
)
PRODUCTS_WITHOUT_NAME = _table(
    "products_without_name",
    "id_product",
    replace(CATEGORY, required=False),
    *(ColumnSpec(name, AMOUNT) for name in PRODUCT_MEASURES),
)

DIMENSIONS = (
    DIM_CUSTOMERS,
    DIM_ORDER_DATES,
    DIM_ORDERS,
    DIM_PRODUCTS,
    DIM_ORDER_PAYMENTS,
)
INCONSISTENCIES = (
    DATES_WITHOUT_SALES,
    SALES_WITHOUT_PAYMENT,
    SALES_WITHOUT_PRODUCT,
    PRODUCTS_WITHOUT_NAME,
)
TABLE_GROUPS = {
    "dimensions": DIMENSIONS,
    "fact": (FCT_SALES,),
    "inconsistencies": INCONSISTENCIES,
}
STAR_TABLES = (*DIMENSIONS, FCT_SALES, *INCONSISTENCIES)

# Target warehouse column specs, matched to source columns by name.
SOURCE_COLUMN_RULES = tuple(
    column for table in (*DIMENSIONS, FCT_SALES) for column in table.columns
)
