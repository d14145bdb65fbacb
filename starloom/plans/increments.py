"""Incremental batch loads into a stored star schema, keeping existing surrogate keys stable."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from starloom.errors import DataError
from starloom.execution import run_concurrently, materialize, scratch_scope, union_all
from starloom.functions.packed_keys import pack_keys, unpack_keys
from starloom.operators.calendars import (
    split_timestamp,
    build_full_year_calendar,
    with_date_parts,
)
from starloom.operators.constraints import TableSpec
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import with_dense_id
from starloom.plans import dimensions, schema
from starloom.plans.sales import Dimensions, build_sales_tables
from starloom.plans.star import select_declared_columns
from starloom.sources.shop import POSITION_COLUMN, Shop
from starloom.warehouse.tables import StoredTable

SALES_TABLES = (
    schema.FCT_SALES,
    schema.SALES_WITHOUT_PAYMENT,
    schema.SALES_WITHOUT_PRODUCT,
)
# Natural keys that the ten star tables drop but that later batches must be matched against. The last
# table is published last, so its loads act as commit markers for completed batches.
KEY_TABLES = {
    "order_keys": "order_id string",
    "product_keys": "product_id string, id_product bigint",
    "unnamed_product_keys": "product_id string",
    "person_keys": "customer_unique_id string, id_customer bigint",
    "customer_records": "customer_id string, customer_unique_id string, src_ord bigint",
}


class IncrementalStarStore:
    """The ten star tables under ``base_path``. Batch n becomes load n of each table and is computed from earlier loads.

    Loading is therefore idempotent: retrying an interrupted batch completes it, and retrying a completed one is a no-op.
    Values are stored as ``build_star`` returns them; a warehouse's narrower types are validated when it is loaded.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        schemas = {
            spec.name: _widen_schema(spec) for spec in schema.STAR_TABLES
        } | KEY_TABLES
        create_tasks = [
            partial(StoredTable.create, spark, f"{base_path}/{name}", schemas[name])
            for name in schemas
        ]
        self._tables: dict[str, StoredTable] = dict(
            zip(schemas, run_concurrently(spark, create_tasks))
        )

    def read(self, spec: TableSpec, with_load: bool = False) -> DataFrame:
        """Read a table. For ``DATES_WITHOUT_SALES``, exclude the dates that received orders in a later batch."""
        df = self._tables[spec.name].read(with_load=with_load)
        if spec != schema.DATES_WITHOUT_SALES:
            return df
        order_dates = (
            self.read(schema.DIM_ORDER_DATES).select("order_purchase_date").distinct()
        )
        return df.join(order_dates, "order_purchase_date", "left_anti").select(
            df.columns
        )

    def add(self, batch: Shop, batch_id: int) -> None:
        """Append a batch, continuing every surrogate key sequence. Batches are numbered from 1.

        Its orders are matched to the customer records and products of all batches so far. If a natural key is
        duplicated, within the batch or from an earlier one, ``DataError`` is raised and nothing is stored.
        """
        completed_count = len(self._tables["customer_records"].loads())
        if batch_id <= completed_count:
            return
        if batch_id > completed_count + 1:
            raise DataError(
                f"delivery {completed_count + 1} has to come before delivery {batch_id}"
            )
        text_keys = batch.text_keys
        stored = {
            name: pack_keys(table.read(range(1, batch_id)), text_keys)
            for name, table in self._tables.items()
        }
        with scratch_scope():
            increments = {
                name: unpack_keys(df, text_keys)
                for name, df in _build_increment(batch.packed(), stored).items()
            }
            pending = {
                name: table
                for name, table in self._tables.items()
                if not table.has_load(batch_id)
            }
            stage_tasks = [
                partial(table.stage, increments[name], batch_id)
                for name, table in pending.items()
            ]
            for staged in run_concurrently(self.spark, stage_tasks):
                staged.publish()


def _build_increment(batch: Shop, stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the rows that a batch appends to each table."""

    def offset_ids(df: DataFrame, *specs: TableSpec) -> DataFrame:
        key = specs[0].primary_key
        max_id = (
            union_all(stored[spec.name].select(key) for spec in specs)
            .agg(F.max(key))
            .first()[0]
        )
        return df.withColumn(key, col(key) + (max_id or 0))

    def filter_new_rows(df: DataFrame, table_name: str, key: str) -> DataFrame:
        return lookup_join(
            df, stored[table_name].select(key), key, "left_anti", null_safe=True
        )

    new_customers = filter_new_rows(
        batch.customers, "person_keys", "customer_unique_id"
    )
    new_payments = filter_new_rows(
        batch.order_payments, schema.DIM_ORDER_PAYMENTS.name, "payment_type"
    )
    build_tasks = [
        lambda: offset_ids(
            dimensions.build_customer_dimension(new_customers), schema.DIM_CUSTOMERS
        ),
        lambda: offset_ids(
            dimensions.build_order_dimension(batch.orders), schema.DIM_ORDERS
        ),
        lambda: offset_ids(
            dimensions.build_product_dimension(batch.products), schema.DIM_PRODUCTS
        ),
        lambda: offset_ids(
            dimensions.build_payment_type_dimension(new_payments),
            schema.DIM_ORDER_PAYMENTS,
        ),
        lambda: offset_ids(
            dimensions.build_uncategorised_products(batch.products),
            schema.PRODUCTS_WITHOUT_NAME,
        ),
        lambda: offset_ids(
            _build_new_date_rows(batch.orders, stored),
            schema.DIM_ORDER_DATES,
            schema.DATES_WITHOUT_SALES,
        ),
    ]
    persons, orders, products, payment_types, uncategorised, date_rows = (
        run_concurrently(batch.orders.sparkSession, build_tasks)
    )
    dates = split_timestamp(
        date_rows.filter("order_id IS NOT NULL"),
        "order_purchase_timestamp",
        "order_purchase",
    )
    date_columns = (
        f"order_purchase_{part}" for part in ("date", "day", "month", "year")
    )
    empty_days = with_date_parts(date_rows.filter("order_id IS NULL"), *date_columns)

    key_sources = dict(
        zip(KEY_TABLES, (orders, products, uncategorised, persons, batch.customers))
    )
    new_keys = {
        name: df.select(stored[name].columns) for name, df in key_sources.items()
    }
    for name in ("order_keys", "product_keys", "unnamed_product_keys"):
        key = new_keys[name].columns[0]
        if (
            duplicate_count := new_keys[name]
            .join(stored[name], key, "left_semi")
            .count()
        ):
            raise DataError(
                f"{key} must be unique, but {duplicate_count} value(s) are stored already"
            )

    all_keys = {name: stored[name].unionByName(df) for name, df in new_keys.items()}
    all_payment_types = stored[schema.DIM_ORDER_PAYMENTS.name].unionByName(
        payment_types
    )
    shop = replace(batch, customers=all_keys["customer_records"])
    dimension_lookups = Dimensions(
        all_keys["person_keys"],
        dates,
        orders,
        all_keys["product_keys"],
        all_payment_types,
    )
    sales = build_sales_tables(shop, dimension_lookups)

    tables = dict(
        zip(schema.DIMENSIONS, (persons, dates, orders, products, payment_types))
    )
    tables |= {
        spec: offset_ids(sales[spec.name], *SALES_TABLES) for spec in SALES_TABLES
    }
    tables |= {
        schema.DATES_WITHOUT_SALES: empty_days,
        schema.PRODUCTS_WITHOUT_NAME: uncategorised,
    }
    return {
        spec.name: select_declared_columns(df, spec) for spec, df in tables.items()
    } | new_keys


def _build_new_date_rows(orders: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """Build date rows, numbered from 1, for the new orders and the empty days of any years they add to the calendar."""
    date_column = "order_purchase_date"
    purchases = dimensions.extract_purchase_dates(orders).withColumnRenamed(
        "purchase_date", date_column
    )
    sources = (
        purchases,
        stored[schema.DIM_ORDER_DATES.name],
        stored[schema.DATES_WITHOUT_SALES.name],
    )
    known_days = materialize(
        union_all(df.select(date_column) for df in sources).distinct()
    )
    empty_days = build_full_year_calendar(known_days, date_column).join(
        known_days, date_column, "left_anti"
    )
    return with_dense_id(
        union_all([purchases, empty_days], fill_absent=True),
        "orders_date_id",
        [date_column, POSITION_COLUMN],
    )


def _widen_schema(spec: TableSpec) -> StructType:
    widened_types = {schema.AMOUNT: DoubleType(), schema.INT: LongType()}
    return StructType(
        [
            StructField(field.name, widened_types.get(field.dataType, field.dataType))
            for field in spec.schema
        ]
    )
