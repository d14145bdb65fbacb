"""Incremental updates to the order item and sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    every,
    explode,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from starloom.execution import fits_broadcast, materialize, union_all
from starloom.functions.missing import null_if_missing
from starloom.functions.packed_keys import pack_keys, text_keys, unpack_keys
from starloom.operators.cleaning import CLEAN, missing_rows
from starloom.operators.joins import lookup_join
from starloom.plans.audits import invalid_product_reason
from starloom.plans.dimensions import filter_categorised, build_product_id_map
from starloom.plans.sales import (
    DETAIL_SOURCES,
    SOURCE_POSITION_COLUMNS,
    trace_source_rows,
)
from starloom.sources.shop import POSITION_COLUMN
from starloom.streaming.job import StatefulJob, StreamJob, batch_timestamp
from starloom.warehouse.tables import LOAD, KeyedTable, StoredTable

ROUTED_ITEM_SCHEMA = "src_ord bigint, destination string, order_id string, id_product bigint, price double, freight_value double"
EVENT_SCHEMA = "side string, order_id string, src_ord bigint, customer_id string"
# Join keys that each streaming source needs in addition to order_id.
COLUMNS_BY_SIDE = {
    "order": ["customer_id"],
    "item": ["product_id"],
    "payment": [],
    "review": [],
}


class ItemRouting(StreamJob):
    """Enriches incoming items with ``id_product`` and quarantines those without an order id or a valid product."""

    def __init__(self, spark: SparkSession, output_dir: str, products: DataFrame):
        super().__init__(spark, output_dir)
        self.clean = StoredTable.create(
            spark, f"{output_dir}/items", ROUTED_ITEM_SCHEMA
        )
        self.quarantine = StoredTable.create(
            spark, f"{output_dir}/quarantined_items", ROUTED_ITEM_SCHEMA
        )
        uncategorised = missing_rows(products, "product_category_name").select(
            "product_id"
        )
        product_lookup = build_product_id_map(products).unionByName(
            uncategorised, allowMissingColumns=True
        )
        self._products = product_lookup.withColumn(
            "has_category", isnotnull("id_product")
        )

    def apply(self, batch_df: DataFrame, load_id: int) -> None:
        has_order = isnotnull("order_id")
        routed_df = lookup_join(batch_df, self._products, "product_id").select(
            POSITION_COLUMN,
            coalesce(
                when(~has_order, "no_order_id"), invalid_product_reason(), lit(CLEAN)
            ).alias("destination"),
            "order_id",
            when(has_order, col("id_product")).alias("id_product"),
            null_if_missing(batch_df, "price"),
            null_if_missing(batch_df, "freight_value"),
        )
        routed_df.persist()
        try:
            self.clean.append(routed_df.filter("id_product IS NOT NULL"), load_id)
            self.quarantine.append(routed_df.filter("id_product IS NULL"), load_id)
        finally:
            routed_df.unpersist()

    def read(self) -> DataFrame:
        return self.clean.read().unionByName(self.quarantine.read())


class SalesAssembly(StatefulJob):
    """Incrementally maintains the join of orders with their customer records, payments, items and reviews.

    A row may arrive before its order or long after it, so chained stream-stream joins would need watermarks that
    drop late rows. Instead, events are appended to a log table and each batch joins only the affected orders. It
    inserts the joined rows that include a new event, and deletes the placeholder rows for a missing payment, item
    or review that has now arrived.

    Streaming state tracks which batches contained events for each order. A batch reads only those loads from the log
    and never reads the sales table, so its cost does not grow with the history of other orders.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        products: DataFrame,
        customers: DataFrame,
    ):
        super().__init__(spark, output_dir)
        schema = ", ".join(
            [
                "order_id string",
                *(f"{name} bigint" for name in SOURCE_POSITION_COLUMNS),
                "target_table string",
            ]
        )
        self.arrivals = StoredTable.create(
            spark, f"{output_dir}/arrivals", EVENT_SCHEMA
        )
        self.sales = KeyedTable.create(
            spark, f"{output_dir}/sales", schema, ["order_id", *SOURCE_POSITION_COLUMNS]
        )
        self._usable_products = filter_categorised(products).select("product_id")
        self._keys = text_keys(
            ("order_id", "customer_id"), customers.select("customer_id")
        )
        self._customers = pack_keys(customers, self._keys)

    def plan(
        self,
        orders: DataFrame,
        items: DataFrame,
        payments: DataFrame,
        reviews: DataFrame,
    ) -> DataFrame:
        tagged_streams = [
            stream.select(lit(side).alias("side"), "order_id", POSITION_COLUMN, *keys)
            for (side, keys), stream in zip(
                COLUMNS_BY_SIDE.items(), (orders, items, payments, reviews)
            )
        ]
        events = (
            union_all(tagged_streams, fill_absent=True)
            .filter("order_id IS NOT NULL")
            .withColumn("stamp", batch_timestamp())
        )
        batches_by_order = events.groupBy("order_id").agg(
            collect_set("stamp").alias("stamps")
        )
        return union_all([events, batches_by_order], fill_absent=True)

    def apply(self, batch_df: DataFrame, load_id: int) -> None:
        batch_df = materialize(batch_df)
        affected_orders = batch_df.filter("stamps IS NOT NULL")
        batch_ts = batch_df.agg(F.max("stamp")).first()[0]
        if batch_ts is None or self.sales.has_load(load_id):
            return
        valid_items = lookup_join(
            batch_df.filter("side = 'item'"),
            self._usable_products,
            "product_id",
            "left_semi",
        )
        self.arrivals.append(
            batch_df.filter("side <> 'item'")
            .unionByName(valid_items)
            .select(self.arrivals.schema.names),
            batch_ts,
        )

        timestamps = [
            ts
            for (ts,) in affected_orders.select(explode("stamps")).distinct().collect()
        ]
        history = pack_keys(self.arrivals.read(timestamps, with_load=True), self._keys)
        if len(timestamps) > 1:
            history = _filter_to_orders(
                history, pack_keys(affected_orders.select("order_id"), self._keys)
            )
        new_sales = self._combinations(history).filter(
            array_contains("stamps", batch_ts)
        )
        self.sales.merge(
            new_sales.drop("stamps"),
            load_id,
            self._outdated_rows(history, batch_ts) if len(timestamps) > 1 else None,
        )

    def _combinations(self, history: DataFrame) -> DataFrame:
        """Join the events in ``history`` into sales rows, listing their batch timestamps in ``stamps``."""
        events = history.withColumn(POSITION_COLUMN, struct(POSITION_COLUMN, LOAD))
        orders, items, payments, reviews = (
            events.filter(col("side") == side) for side in COLUMNS_BY_SIDE
        )
        return (
            unpack_keys(
                trace_source_rows(orders, self._customers, payments, reviews, items),
                self._keys,
            )
            .withColumn(
                "stamps", array(*(f"{side}_src_ord.{LOAD}" for side in COLUMNS_BY_SIDE))
            )
            .withColumns(
                {
                    f"{side}_src_ord": col(f"{side}_src_ord.{POSITION_COLUMN}")
                    for side in DETAIL_SOURCES
                }
            )
            .select(*self.sales.columns, "stamps")
        )

    def _outdated_rows(self, history: DataFrame, batch_ts: int) -> DataFrame:
        """Return all previous sales rows for orders whose first payment, item or review arrived in this batch."""
        all_new = {
            side: every(when(col("side") == side, col(LOAD) == batch_ts))
            for side in COLUMNS_BY_SIDE
        }
        is_outdated = ~all_new["order"] & greatest(
            *(all_new[side] for side in DETAIL_SOURCES)
        )
        outdated_ids = (
            history.groupBy("order_id")
            .agg(is_outdated.alias("outdated"))
            .filter("outdated")
            .select("order_id")
        )
        return self._combinations(
            _filter_to_orders(
                history.filter(col(LOAD) != batch_ts), materialize(outdated_ids)
            )
        ).drop("stamps")

    def read(self) -> DataFrame:
        return self.sales.read()


def _filter_to_orders(events: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Filter ``events`` so that they produce sales rows only for ``order_ids``.

    Detail rows of other orders are kept if removing them would need a shuffle; the join to orders drops them anyway.
    """
    if fits_broadcast(order_ids):
        return materialize(lookup_join(events, order_ids, "order_id", "left_semi"))
    orders = materialize(
        lookup_join(events.filter("side = 'order'"), order_ids, "order_id", "left_semi")
    )
    return orders.filter("side = 'order'").unionByName(events.filter("side <> 'order'"))
