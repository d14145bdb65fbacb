"""Incremental updates to the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from starloom.execution import materialize
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import with_dense_id
from starloom.plans.customers import PERSON_KEY
from starloom.plans.dimensions import ADDRESS_COLUMNS
from starloom.sources.shop import POSITION_COLUMN
from starloom.streaming.job import StatefulJob, batch_timestamp
from starloom.warehouse.tables import KeyedTable, StoredTable

ATTRIBUTES_SCHEMA = (
    "customer_unique_id string, first_src_ord bigint, customer_zip_code_prefix int, customer_city string, "
    "customer_state string, record_count bigint"
)


class CustomerDimension(StatefulJob):
    """Assigns each new customer a stable, sequential surrogate key.

    A customer's address comes from their first record in source order, even if that record arrives last. Streaming
    state tracks each customer's attributes and whether they are new, so a batch only reads back the last assigned id.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.ids = StoredTable.create(
            spark,
            f"{output_dir}/customer_ids",
            f"id_customer bigint, {PERSON_KEY} string",
        )
        self.last_ids = StoredTable.create(spark, f"{output_dir}/last_ids", "id bigint")
        self.attributes = KeyedTable.create(
            spark, f"{output_dir}/customer_attributes", ATTRIBUTES_SCHEMA, [PERSON_KEY]
        )

    def plan(self, records: DataFrame) -> DataFrame:
        grouped = records.withColumn("stamp", batch_timestamp()).groupBy(PERSON_KEY)
        customers = grouped.agg(
            F.min(
                struct(col(POSITION_COLUMN).alias("first_src_ord"), *ADDRESS_COLUMNS)
            ).alias("first"),
            count("*").alias("record_count"),
            expr("min(stamp) = max(stamp) AS is_new"),
        )
        return customers.select(PERSON_KEY, "first.*", "record_count", "is_new")

    def apply(self, batch_df: DataFrame, load_id: int) -> None:
        customers = materialize(batch_df)
        if self.attributes.has_load(load_id):
            return
        last_id = self.last_ids.read([load_id - 1]).first().id if load_id > 1 else 0
        new_customers = customers.filter("is_new").select(PERSON_KEY, "first_src_ord")
        new_ids = with_dense_id(
            new_customers, "id_customer", ["first_src_ord"], start=last_id + 1
        )
        self.ids.append(new_ids.drop("first_src_ord"), load_id)
        self.last_ids.append(
            new_customers.agg((count("*") + last_id).alias("id")), load_id
        )
        self.attributes.merge(customers.drop("is_new"), load_id)

    def read(self) -> DataFrame:
        customers = lookup_join(
            self.ids.read(), self.attributes.read(), PERSON_KEY, "inner", null_safe=True
        )
        return customers.select("id_customer", *self.attributes.columns)
