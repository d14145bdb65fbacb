"""Joins, keys and deduplication on the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from starloom.operators import joins, keys
from starloom.operators.cleaning import nan_to_null
from starloom.operators.ordering import with_dense_id
from starloom.plans.dimensions import build_product_id_map
from starloom.queries.shared_sql import STAR_TABLES_SQL, nan_to_null_sql
from starloom.sources.shop import POSITION_COLUMN, read_table, read_tables


def equi_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full outer join of orders and customers on ``customer_id``."""
    orders, customers = read_tables(spark, folder, "shop_orders", "shop_customers")
    return joins.equi_join(orders, customers, "customer_id", "outer")


EQUI_JOIN_SQL = """
SELECT order_id, o.src_ord AS src_ord_x, coalesce(o.customer_id, c.customer_id) AS customer_id, order_status,
       order_purchase_timestamp, order_delivered_timestamp, c.src_ord AS src_ord_y, customer_unique_id,
       customer_zip_code_prefix, customer_city, customer_state
FROM shop_orders o FULL JOIN shop_customers c ON o.customer_id IS NOT DISTINCT FROM c.customer_id"""


def projected_join(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join order items to products, adding only the product category and weight."""
    items, products = read_tables(spark, folder, "shop_order_items", "shop_products")
    product_columns = ["product_id", "product_category_name", "product_weight_g"]
    return nan_to_null(
        joins.projected_join(items, products, "product_id", product_columns, "inner")
    )


PROJECTED_JOIN_SQL = f"""
SELECT i.src_ord, order_id, product_id,
       {nan_to_null_sql("price")} AS price, {nan_to_null_sql("freight_value")} AS freight_value,
       product_category_name, {nan_to_null_sql("product_weight_g")} AS product_weight_g
FROM shop_order_items i JOIN shop_products USING (product_id)"""


def detail_expand(spark: SparkSession, folder: str) -> DataFrame:
    """Left join the product dimension's keys to order items, keeping one row for each unsold product."""
    products, items = read_tables(spark, folder, "shop_products", "shop_order_items")
    details = nan_to_null(items).withColumnRenamed(POSITION_COLUMN, "item_src_ord")
    return joins.expand_details(build_product_id_map(products), details, "product_id")


DETAIL_EXPAND_SQL = f"""WITH {STAR_TABLES_SQL}
SELECT id_product, product_id, i.src_ord AS item_src_ord, order_id,
       {nan_to_null_sql("price")} AS price, {nan_to_null_sql("freight_value")} AS freight_value
FROM keyed_products LEFT JOIN shop_order_items i USING (product_id)"""


def value_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Assign an ID to each distinct city spelling, in order of first appearance."""
    return keys.build_value_dictionary(
        read_table(spark, folder, "shop_customers"),
        "customer_city",
        "city_id",
        POSITION_COLUMN,
    )


VALUE_DICTIONARY_SQL = """
SELECT row_number() OVER (ORDER BY min(src_ord)) AS city_id, customer_city FROM shop_customers GROUP BY customer_city"""


def dictionary_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each customer record's ``city_id`` in ``value_dictionary``."""
    cities = read_table(spark, folder, "shop_customers").select(
        POSITION_COLUMN, "customer_city"
    )
    return keys.dictionary_lookup(
        cities, value_dictionary(spark, folder), "customer_city"
    )


DICTIONARY_LOOKUP_SQL = f"""
SELECT src_ord, c.customer_city, city_id
FROM shop_customers c JOIN ({VALUE_DICTIONARY_SQL}) d ON c.customer_city IS NOT DISTINCT FROM d.customer_city"""


def entity_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Map each customer record to its ``id_customer`` surrogate key by ``customer_unique_id``."""
    customers = read_table(spark, folder, "shop_customers").select(
        POSITION_COLUMN, "customer_id", "customer_unique_id"
    )
    return keys.build_entity_crosswalk(
        customers, "customer_unique_id", "id_customer", POSITION_COLUMN
    )


ENTITY_CROSSWALK_SQL = f"""WITH {STAR_TABLES_SQL}
SELECT c.src_ord, c.customer_id, c.customer_unique_id, id_customer, c.src_ord = k.src_ord AS is_first
FROM shop_customers c JOIN keyed_customers k ON c.customer_unique_id IS NOT DISTINCT FROM k.customer_unique_id"""


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate reviews by ``order_id``, keeping the first row in source order."""
    first_reviews = keys.keep_first(
        read_table(spark, folder, "shop_order_reviews"), "order_id", [POSITION_COLUMN]
    )
    return first_reviews.select(
        "order_id", POSITION_COLUMN, "review_score", "review_comment"
    )


DEDUP_KEEP_FIRST_SQL = """
SELECT order_id, src_ord, review_score, review_comment
FROM shop_order_reviews QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY src_ord) = 1"""


def dense_id(spark: SparkSession, folder: str) -> DataFrame:
    """Assign sequential IDs 1..N to all items, ordered by product and then source position."""
    items = read_table(spark, folder, "shop_order_items").select(
        "product_id", POSITION_COLUMN, "order_id"
    )
    return with_dense_id(
        items, "id_item", [asc_nulls_last("product_id"), POSITION_COLUMN]
    )


DENSE_ID_SQL = """
SELECT row_number() OVER (ORDER BY product_id NULLS LAST, src_ord) AS id_item, product_id, src_ord, order_id
FROM shop_order_items"""


def checked_surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Assign sequential surrogate keys per batch; a batch with duplicate order IDs yields one rejection row."""
    batches = read_table(spark, folder, "order_batches").select(
        "batch_no", POSITION_COLUMN, "order_id"
    )
    keyed_df = keys.assign_surrogate_keys_per_batch(
        batches, "id_order", "order_id", [POSITION_COLUMN], "batch_no"
    )
    return keyed_df.select(
        "batch_no", "id_order", POSITION_COLUMN, "order_id", "duplicate_rows"
    )


CHECKED_SURROGATE_KEY_SQL = """
WITH verdicts AS (
    SELECT batch_no, count(*) - count(DISTINCT [order_id]) AS duplicate_rows FROM order_batches GROUP BY batch_no
)
SELECT batch_no, row_number() OVER (PARTITION BY batch_no ORDER BY src_ord) AS id_order,
       src_ord, order_id, duplicate_rows
FROM order_batches JOIN verdicts USING (batch_no) WHERE duplicate_rows = 0
UNION ALL
SELECT batch_no, NULL, NULL, NULL, duplicate_rows FROM verdicts WHERE duplicate_rows > 0"""
