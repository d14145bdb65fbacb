"""The shop's source tables and their schemas.

Spark tables are unordered, but deduplication and id assignment depend on row order. Every source therefore
includes ``src_ord``: the row's position in its export, unique but not necessarily consecutive.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.packed_keys import pack_keys, text_keys

POSITION_COLUMN = "src_ord"
NATURAL_KEYS = ("order_id", "product_id", "customer_id", "customer_unique_id")
PRODUCT_MEASURES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
# The misspelling "lenght" matches the source exports.
PRODUCT_LISTING_SIZES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
)

_PRODUCT_COLUMNS = ", ".join(
    [
        "product_category_name string",
        *(f"{name} int" for name in PRODUCT_LISTING_SIZES),
        *(f"{name} double" for name in PRODUCT_MEASURES),
    ]
)

SCHEMAS = {
    "shop_products": f"product_id string, src_ord bigint, {_PRODUCT_COLUMNS}",
    "shop_customers": (
        "src_ord bigint, customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
        "customer_city string, customer_state string"
    ),
    "shop_orders": (
        "order_id string, src_ord bigint, customer_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_delivered_timestamp timestamp_ntz"
    ),
    "shop_order_items": "src_ord bigint, order_id string, product_id string, price double, freight_value double",
    "shop_order_payments": (
        "src_ord bigint, order_id string, payment_type string, payment_installments int, payment_value double"
    ),
    "shop_order_reviews": "src_ord bigint, order_id string, review_score int, review_comment string",
    "product_updates": f"src_ord bigint, product_id string, {_PRODUCT_COLUMNS}",
    "order_batches": (
        "src_ord bigint, batch_no bigint, order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp string"
    ),
    "export_files": "file_name string, header_line string",
    "export_records": "src_ord bigint, file_name string, record_text string",
}


@dataclass(frozen=True)
class Shop:
    """The six source tables that the star schema is built from."""

    products: DataFrame
    customers: DataFrame
    orders: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame

    @property
    def tables(self) -> list[DataFrame]:
        return [getattr(self, field.name) for field in fields(self)]

    @property
    def text_keys(self) -> list[str]:
        return text_keys(NATURAL_KEYS, *self.tables)

    def packed(self) -> Shop:
        """Return a copy with the ``text_keys`` columns packed to reduce shuffle cost."""
        keys = self.text_keys
        return Shop(*(pack_keys(table, keys) for table in self.tables))


SHOP_TABLES = tuple(f"shop_{field.name}" for field in fields(Shop))


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<source_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source_dir}/{name}.parquet")


def read_tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    """Read each named table with ``read_table``."""
    return [read_table(spark, source_dir, name) for name in names]


def read_shop(spark: SparkSession, source_dir: str) -> Shop:
    """Read the six ``shop_`` tables from ``source_dir``."""
    return Shop(*read_tables(spark, source_dir, *SHOP_TABLES))
