"""Incremental ingestion of unvalidated order files after the initial export. ``batch_no`` identifies each file."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.constraints import ColumnSpec, TableSpec, violates_constraints
from starloom.operators.keys import keep_last
from starloom.plans.schema import ID, ORDER_STATUS, PURCHASE_TIMESTAMP, TEXT
from starloom.sources.shop import POSITION_COLUMN, SCHEMAS
from starloom.warehouse.tables import KeyedTable, StoredTable

_ORDER_COLUMNS = (
    ColumnSpec("order_id", TEXT, required=True),
    ColumnSpec("customer_id", TEXT),
    ORDER_STATUS,
)

RECEIVED_ORDERS = TableSpec(
    "received_orders",
    (
        ColumnSpec(POSITION_COLUMN, ID),
        ColumnSpec("batch_no", ID),
        *_ORDER_COLUMNS,
        PURCHASE_TIMESTAMP,
    ),
)
CURRENT_ORDERS = TableSpec(
    "current_orders",
    (
        *_ORDER_COLUMNS,
        replace(PURCHASE_TIMESTAMP, required=True),
        ColumnSpec("last_batch_no", ID),
        ColumnSpec("last_src_ord", ID),
    ),
    primary_key="order_id",
)


class OrderStore:
    """Stores the latest valid version of each order under ``base_path``."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.orders = KeyedTable.create(
            spark,
            f"{base_path}/{CURRENT_ORDERS.name}",
            CURRENT_ORDERS.schema,
            ["order_id"],
        )
        self.quarantine = StoredTable.create(
            spark, f"{base_path}/unsound_orders", SCHEMAS["order_batches"]
        )

    def start_from(self, orders: DataFrame) -> None:
        """Insert missing orders from the initial export. Orders already loaded from a batch are newer and are kept."""
        initial_orders = orders.select(
            *(column.name for column in (*_ORDER_COLUMNS, PURCHASE_TIMESTAMP))
        )
        self.orders.merge(
            initial_orders.join(self.orders.read(), "order_id", "left_anti")
        )

    def merge(self, batches: DataFrame) -> None:
        """Upsert orders, quarantining individual rows that violate constraints.

        Each stored order tracks its batch number and source position and is overwritten only by a newer row.
        The merge is therefore idempotent, and batches can be applied together, individually or out of order.
        """
        is_invalid = violates_constraints(batches, CURRENT_ORDERS.columns)
        self.quarantine.append_absent(batches.filter(is_invalid))
        latest_orders = keep_last(
            batches.filter(~is_invalid), "order_id", ["batch_no", POSITION_COLUMN]
        )
        versioned_orders = self.orders.read().filter("last_batch_no IS NOT NULL")
        stored_versions = versioned_orders.select(
            "order_id", "last_batch_no", "last_src_ord"
        )
        upserts = latest_orders.join(stored_versions, "order_id", "left").filter(
            "last_batch_no IS NULL OR (batch_no, src_ord) > (last_batch_no, last_src_ord)"
        )
        column_mapping = {"batch_no": "last_batch_no", POSITION_COLUMN: "last_src_ord"}
        self.orders.merge(
            upserts.drop(*column_mapping.values()).withColumnsRenamed(column_mapping)
        )

    def read(self) -> DataFrame:
        """Return the stored orders. ``last_batch_no`` is null for orders that no batch has upserted."""
        return self.orders.read().drop("last_src_ord")
