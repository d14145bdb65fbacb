"""Incremental product updates received after the initial export. Rows with a higher ``src_ord`` are newer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, max_by, struct, when

from starloom.execution import run_concurrently, materialize
from starloom.functions.missing import null_if_missing
from starloom.operators.cleaning import fill_and_cast
from starloom.operators.joins import lookup_join
from starloom.operators.keys import keep_last, with_next_ids
from starloom.operators.ordering import with_dense_id
from starloom.plans.audits import route_orders
from starloom.plans.dimensions import filter_categorised, build_product_id_map
from starloom.plans.schema import FCT_SALES, SALES_WITHOUT_PRODUCT
from starloom.sources.shop import POSITION_COLUMN, PRODUCT_MEASURES, SCHEMAS, Shop
from starloom.warehouse.tables import KeyedTable, StoredTable

ATTRIBUTE_COLUMNS = ("product_category_name", *PRODUCT_MEASURES)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each product."""
    updates_with_id = updates.filter("product_id IS NOT NULL").select(
        "product_id", POSITION_COLUMN, *ATTRIBUTE_COLUMNS
    )
    return keep_last(updates_with_id, "product_id", [POSITION_COLUMN])


class ProductStore:
    """Stores the product dimension under ``base_path``, retaining its natural key to support upserts."""

    def __init__(self, spark: SparkSession, base_path: str):
        measures_ddl = ", ".join(f"{name} bigint" for name in PRODUCT_MEASURES)
        schema = f"id_product bigint, product_id string, product_category_name string, {measures_ddl}"
        self.dimension = KeyedTable.create(
            spark, f"{base_path}/dim_products", schema, ["product_id"]
        )
        self.quarantine = StoredTable.create(
            spark, f"{base_path}/refused_updates", SCHEMAS["product_updates"]
        )

    def merge(self, updates: DataFrame) -> DataFrame:
        """Atomically upsert the latest update per product and return the ``merge_action`` of each changed product.

        Existing products keep their surrogate keys, so stored facts stay valid, and new products get the next keys
        in sequence. Updates without a product id or category are quarantined instead of applied. The merge is
        idempotent for both tables.
        """
        existing_products = self.dimension.read()
        valid_updates = fill_and_cast(
            filter_categorised(get_latest_updates(updates)), PRODUCT_MEASURES
        )
        existing_attributes = existing_products.select(
            "product_id", "id_product", struct(*ATTRIBUTE_COLUMNS).alias("before")
        )
        changes = materialize(
            valid_updates.join(existing_attributes, "product_id", "left")
            .filter(~col("before").eqNullSafe(struct(*ATTRIBUTE_COLUMNS)))
            .drop("before")
        )
        self.quarantine.append_absent(
            updates.filter("product_id IS NULL OR product_category_name IS NULL")
        )
        self.dimension.merge(
            with_next_ids(
                changes, "id_product", [POSITION_COLUMN], existing_products
            ).drop(POSITION_COLUMN)
        )
        return changes.selectExpr(
            "product_id",
            "if(id_product IS NULL, 'inserted', 'updated') AS merge_action",
        )


def build_product_id_remap(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Map each product's ``old_id`` to the ``new_id`` it gets if the dimension is rebuilt instead of merged.

    Existing products keep their order and new ones are appended. A product that gains or loses its category shifts
    the id of every subsequent product, and stored facts must then be remapped through this table.
    """
    update_summary = (
        updates.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            F.min(POSITION_COLUMN).alias("first_sent"),
            max_by("product_category_name", POSITION_COLUMN).alias("newest"),
        )
    )
    rebuilt_products = (
        products.join(update_summary, "product_id", "outer")
        .filter("if(first_sent IS NULL, product_category_name, newest) IS NOT NULL")
        .select("product_id", POSITION_COLUMN, "first_sent")
    )
    old_ids, new_ids = run_concurrently(
        products.sparkSession,
        [
            lambda: build_product_id_map(products).withColumnRenamed(
                "id_product", "old_id"
            ),
            lambda: with_dense_id(
                rebuilt_products,
                "new_id",
                [asc_nulls_last(POSITION_COLUMN), "first_sent"],
            ),
        ],
    )
    id_change_expr = """CASE WHEN old_id IS NULL THEN 'added' WHEN new_id IS NULL THEN 'removed'
                     WHEN old_id = new_id THEN 'same' ELSE 'moved' END AS id_change"""
    return old_ids.join(new_ids, "product_id", "outer").selectExpr(
        "product_id", "old_id", "new_id", id_change_expr
    )


def find_recovered_items(shop: Shop, updates: DataFrame) -> DataFrame:
    """Return items dropped for an unknown or uncategorised product that become valid after the updates.

    ``order_was_in`` and ``order_now_in`` name the target sales table of the item's order before and after the updates.
    """
    valid_products = filter_categorised(shop.products).select(
        "product_id", lit(True).alias("usable")
    )
    recovered_products = (
        filter_categorised(get_latest_updates(updates))
        .join(valid_products, "product_id", "left")
        .filter("usable IS NULL")
        .select("product_id", "product_category_name")
    )
    recovered_items = lookup_join(
        shop.order_items.drop("freight_value"),
        recovered_products,
        "product_id",
        "inner",
    )
    order_routes = route_orders(shop).selectExpr(
        "order_id", "target_table AS order_was_in"
    )
    previous_table = col("order_was_in")
    return lookup_join(
        recovered_items, order_routes, "order_id", "inner", origin=shop.order_items
    ).select(
        col(POSITION_COLUMN).alias("item_src_ord"),
        "order_id",
        "product_id",
        "product_category_name",
        null_if_missing(recovered_items, "price"),
        previous_table,
        when(previous_table == SALES_WITHOUT_PRODUCT.name, FCT_SALES.name)
        .otherwise(previous_table)
        .alias("order_now_in"),
    )
