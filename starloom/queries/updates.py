"""Incremental loads that apply product updates and order batches to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.execution import scratch_path
from starloom.plans.dimensions import build_product_dimension
from starloom.plans.order_batches import OrderStore
from starloom.plans.product_updates import (
    ProductStore,
    find_recovered_items,
    build_product_id_remap,
)
from starloom.queries.shared_sql import (
    PARSED_PURCHASE_SQL,
    STAR_TABLES_SQL,
    WHOLE_MEASURES_SQL,
    nan_to_null_sql,
)
from starloom.sources.shop import read_shop, read_table, read_tables

_NEWEST_UPDATES_SQL = """newest AS (
    SELECT *, min(src_ord) OVER (PARTITION BY product_id) AS first_sent
    FROM product_updates WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY src_ord DESC) = 1
)"""


def dim_products_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the updates into the stored product dimension and return it with each product's merge action."""
    products, updates = read_tables(spark, folder, "shop_products", "product_updates")
    store = ProductStore(spark, scratch_path(spark, "products"))
    store.dimension.merge(build_product_dimension(products))
    actions = store.merge(updates)
    merged = (
        store.dimension.read()
        .join(actions, "product_id", "left")
        .fillna("unchanged", "merge_action")
    )
    return merged.select(*store.dimension.columns, "merge_action")


DIM_PRODUCTS_UPSERT_SQL = f"""WITH {STAR_TABLES_SQL}, {_NEWEST_UPDATES_SQL},
earlier AS (SELECT id_product, product_id, product_category_name, {WHOLE_MEASURES_SQL} FROM keyed_products),
offered AS (
    SELECT coalesce(id_product, (SELECT count(*) FROM earlier)
                                + row_number() OVER (PARTITION BY id_product IS NULL ORDER BY src_ord)) AS id_product,
           product_id, product_category_name, {WHOLE_MEASURES_SQL}
    FROM newest LEFT JOIN (SELECT id_product, product_id FROM earlier) USING (product_id)
    WHERE product_category_name IS NOT NULL
), changed AS (SELECT * FROM offered EXCEPT SELECT * FROM earlier)
SELECT *, CASE WHEN product_id IN (SELECT product_id FROM earlier) THEN 'updated' ELSE 'inserted' END AS merge_action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM earlier WHERE product_id NOT IN (SELECT product_id FROM changed)"""


def surrogate_key_remap(spark: SparkSession, folder: str) -> DataFrame:
    """Map current product surrogate keys to those a full rebuild would assign after the updates."""
    return build_product_id_remap(
        *read_tables(spark, folder, "shop_products", "product_updates")
    )


SURROGATE_KEY_REMAP_SQL = f"""WITH {STAR_TABLES_SQL}, {_NEWEST_UPDATES_SQL}, rebuilt AS (
    SELECT product_id, row_number() OVER (ORDER BY p.src_ord NULLS LAST, first_sent) AS new_id
    FROM shop_products p FULL JOIN newest n USING (product_id)
    WHERE CASE WHEN first_sent IS NULL THEN p.product_category_name ELSE n.product_category_name END IS NOT NULL
)
SELECT product_id, id_product AS old_id, new_id,
       CASE WHEN old_id IS NULL THEN 'added' WHEN new_id IS NULL THEN 'removed'
            WHEN old_id = new_id THEN 'same' ELSE 'moved' END AS id_change
FROM keyed_products FULL JOIN rebuilt USING (product_id)"""


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Return the items that were dropped for having no valid product and are recovered by the product updates."""
    return find_recovered_items(
        read_shop(spark, folder), read_table(spark, folder, "product_updates")
    )


QUARANTINE_REPLAY_SQL = f"""WITH {STAR_TABLES_SQL}, {_NEWEST_UPDATES_SQL}
SELECT i.src_ord AS item_src_ord, order_id, product_id, product_category_name, {nan_to_null_sql("price")} AS price,
       target_table AS order_was_in,
       CASE WHEN target_table = 'sales_without_payment' THEN target_table ELSE 'fct_sales' END AS order_now_in
FROM shop_order_items i JOIN newest USING (product_id)
     JOIN (SELECT DISTINCT order_id, target_table FROM combinations) USING (order_id)
WHERE product_category_name IS NOT NULL AND product_id NOT IN (SELECT product_id FROM keyed_products)"""


def order_batch_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge incremental batches into the stored orders and return the latest valid version of each order."""
    orders, batches = read_tables(spark, folder, "shop_orders", "order_batches")
    store = OrderStore(spark, scratch_path(spark, "orders"))
    store.start_from(orders)
    store.merge(batches)
    return store.read()


ORDER_BATCH_MERGE_SQL = f"""
SELECT order_id, customer_id, order_status, moment AS order_purchase_timestamp, batch_no AS last_batch_no
FROM (SELECT * EXCLUDE (order_purchase_timestamp), {PARSED_PURCHASE_SQL} AS moment FROM order_batches
      WHERE order_id IS NOT NULL AND length(order_status) <= 50 AND moment IS NOT NULL
      UNION ALL BY NAME
      SELECT order_id, customer_id, order_status, order_purchase_timestamp AS moment FROM shop_orders)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_no DESC NULLS LAST, src_ord DESC) = 1"""
