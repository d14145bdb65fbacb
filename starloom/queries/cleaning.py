"""Column selection, null handling and quarantine queries on the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.operators import cleaning
from starloom.queries.shared_sql import (
    PRESENT_MEASURES_SQL,
    WHOLE_MEASURES_SQL,
    nan_to_null_sql,
)
from starloom.sources.shop import (
    POSITION_COLUMN,
    PRODUCT_LISTING_SIZES,
    PRODUCT_MEASURES,
    read_table,
)

REQUIRED_ITEM_COLUMNS = ("order_id", "product_id", "price", "freight_value")


def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select the purchase timestamp, status and ID of each order."""
    orders = read_table(spark, folder, "shop_orders")
    return cleaning.select_columns(
        orders, ["order_purchase_timestamp", "order_status", "order_id"]
    )


SELECT_COLUMNS_SQL = (
    "SELECT order_purchase_timestamp, order_status, order_id FROM shop_orders"
)


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return products without the listing metadata columns."""
    products = read_table(spark, folder, "shop_products")
    return cleaning.nan_to_null(cleaning.drop_columns(products, PRODUCT_LISTING_SIZES))


DROP_COLUMNS_SQL = f"SELECT product_id, src_ord, product_category_name, {PRESENT_MEASURES_SQL} FROM shop_products"


def missing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments whose ``payment_value`` is null or NaN."""
    payments = read_table(spark, folder, "shop_order_payments")
    return cleaning.nan_to_null(cleaning.missing_rows(payments, "payment_value"))


MISSING_ROWS_SQL = """
SELECT * REPLACE (NULL::DOUBLE AS payment_value) FROM shop_order_payments p
WHERE p.payment_value IS NULL OR isnan(p.payment_value)"""


def drop_missing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Drop payments whose ``payment_value`` is null or NaN."""
    return cleaning.drop_missing_rows(
        read_table(spark, folder, "shop_order_payments"), "payment_value"
    )


DROP_MISSING_ROWS_SQL = (
    "SELECT * FROM shop_order_payments WHERE NOT isnan(payment_value)"
)


def quarantine_split(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the comment column and flag reviews with no score as ``quarantined``."""
    reviews = read_table(spark, folder, "shop_order_reviews")
    valid_df, quarantined_df = cleaning.quarantine_split(
        reviews, "review_score", drop="review_comment"
    )
    return valid_df.withColumn("quarantined", lit(False)).unionByName(
        quarantined_df.withColumn("quarantined", lit(True))
    )


QUARANTINE_SPLIT_SQL = """
SELECT src_ord, order_id, review_score, review_score IS NULL AS quarantined FROM shop_order_reviews"""


def quarantine_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each item a ``destination``: clean, or the quarantine table for its first missing required column."""
    items = cleaning.nan_to_null(read_table(spark, folder, "shop_order_items"))
    routing = cleaning.quarantine_cascade(
        items, {name: f"missing_{name}" for name in REQUIRED_ITEM_COLUMNS}
    )
    return routing.routed.select(POSITION_COLUMN, routing.label, *REQUIRED_ITEM_COLUMNS)


QUARANTINE_CASCADE_SQL = f"""
SELECT src_ord,
       CASE WHEN order_id IS NULL THEN 'missing_order_id' WHEN product_id IS NULL THEN 'missing_product_id'
            WHEN price IS NULL THEN 'missing_price' WHEN freight_value IS NULL THEN 'missing_freight_value'
            ELSE 'clean' END AS destination,
       order_id, product_id, price, freight_value
FROM (SELECT * REPLACE ({nan_to_null_sql("price")} AS price, {nan_to_null_sql("freight_value")} AS freight_value)
      FROM shop_order_items)"""


def fill_and_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Cast product measures to integers, filling missing values with 0."""
    products = read_table(spark, folder, "shop_products").select(
        "product_id", *PRODUCT_MEASURES
    )
    return cleaning.fill_and_cast(products, PRODUCT_MEASURES)


FILL_AND_CAST_SQL = f"SELECT product_id, {WHOLE_MEASURES_SQL} FROM shop_products"
