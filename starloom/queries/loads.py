"""Queries that create, load and append to warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, substring_index

from starloom.execution import create_local_df, scratch_path, scratch_scope, union_all
from starloom.operators.constraints import ColumnSpec
from starloom.plans.dimensions import build_customer_dimension
from starloom.plans.etl import dump_shop, load_and_summarize, stored_summary
from starloom.plans.order_batches import RECEIVED_ORDERS
from starloom.plans.schema import AMOUNT, DIM_CUSTOMERS, PURCHASE_TIMESTAMP, STAR_TABLES
from starloom.plans.star import build_star, select_declared_columns
from starloom.queries.shared_sql import PARSED_PURCHASE_SQL, STAR_TABLES_SQL, union_sql
from starloom.sources.shop import (
    POSITION_COLUMN,
    PRODUCT_MEASURES,
    read_shop,
    read_table,
    read_tables,
)
from starloom.warehouse.batches import append_batches
from starloom.warehouse.database import DatabaseWarehouse
from starloom.warehouse.dump import DumpWarehouse
from starloom.warehouse.loader import load_tables
from starloom.warehouse.parquet import ParquetWarehouse
from starloom.warehouse.tables import StoredTable

_MEASURES_SQL = ", ".join(PRODUCT_MEASURES)
_OVERSIZED_SALE_SQL = (
    "greatest(abs(payment_value), abs(price), abs(freight_value)) >= 1e20"
)
# Table name -> (NOT NULL column, predicate that detects a column type violation).
_RULES_SQL = {
    "dim_customers": ("1", "length(customer_city) > 50 OR length(customer_state) > 50"),
    "dim_order_dates": ("1", "false"),
    "dim_orders": ("order_status", "length(order_status) > 50"),
    "dim_products": (
        "product_category_name",
        "length(product_category_name) > 60"
        f" OR greatest({_MEASURES_SQL}) > 2147483647 OR least({_MEASURES_SQL}) < -2147483648",
    ),
    "dim_order_payments": ("payment_type", "length(payment_type) > 20"),
    "fct_sales": ("1", _OVERSIZED_SALE_SQL),
    "dates_without_sales": ("1", "false"),
    "sales_without_payment": ("1", _OVERSIZED_SALE_SQL),
    "sales_without_product": ("1", _OVERSIZED_SALE_SQL),
    "products_without_name": (
        "1",
        f"greatest({_MEASURES_SQL}) >= 1e20 OR least({_MEASURES_SQL}) <= -1e20",
    ),
}
_OWN_FAULTS_SQL = union_sql(
    f"""SELECT {load_order} AS load_order, '{spec.name}' AS table_name, count(*) AS offered_rows,
               sum({spec.primary_key}) AS ids,
               CASE WHEN count({required_column}) < count(*) THEN 'not_null'
                    WHEN bool_or({type_violation}) THEN 'column_type' END AS fault
        FROM {spec.name}"""
    for load_order, (spec, (required_column, type_violation)) in enumerate(
        zip(STAR_TABLES, _RULES_SQL.values()), 1
    )
)

LOAD_OUTCOMES_SQL = f"""{STAR_TABLES_SQL}, own_faults AS ({_OWN_FAULTS_SQL}), reasons AS (
    SELECT *, coalesce(fault, CASE WHEN table_name = 'fct_sales' AND offered_rows > 0 AND EXISTS (
                  SELECT 1 FROM own_faults WHERE load_order <= 5 AND fault IS NOT NULL
                  AND (table_name <> 'dim_customers' OR (SELECT count(id_customer) FROM fct_sales) > 0)
              ) THEN 'foreign_key' END) AS reason
    FROM own_faults
), outcomes AS (
    SELECT *, CASE WHEN reason IS NULL THEN 'loaded' ELSE 'rejected' END AS status,
           CASE WHEN reason IS NULL THEN offered_rows ELSE 0 END AS stored_rows,
           CASE WHEN reason IS NULL THEN ids END::DECIMAL(38,0) AS id_sum
    FROM reasons
)"""


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star schema into an empty Parquet warehouse and return per-table load results."""
    load_results = load_and_summarize(
        read_shop(spark, folder),
        ParquetWarehouse(spark, scratch_path(spark, "warehouse")),
    )
    return load_results.select(
        "load_order", "table_name", "status", "offered_rows", "stored_rows"
    )


WAREHOUSE_LOAD_SQL = f"""WITH {LOAD_OUTCOMES_SQL}
SELECT load_order, table_name, status, offered_rows, stored_rows FROM outcomes"""


def warehouse_load_database(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star schema into a database with declared constraints and return per-table load results.

    Uses the database in the session's ``spark.starloom.jdbc.*`` settings, falling back to an embedded database.
    """
    configured_warehouse = DatabaseWarehouse.from_settings(spark)
    warehouse = configured_warehouse or DatabaseWarehouse.embedded(
        spark, scratch_path(spark, "database")
    )
    load_results = load_and_summarize(read_shop(spark, folder), warehouse)
    return load_results.select("table_name", "status", "stored_rows", "id_sum")


WAREHOUSE_LOAD_DATABASE_SQL = f"WITH {LOAD_OUTCOMES_SQL} SELECT table_name, status, stored_rows, id_sum FROM outcomes"


def warehouse_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Export the star schema as PostgreSQL bulk-load files with a load script and return the data lines."""
    dump = DumpWarehouse(spark, scratch_path(spark, "dump"))
    dump_shop(read_shop(spark, folder), dump)
    lines = union_all(
        dump.lines(spec).withColumn("table_name", lit(spec.name))
        for spec in STAR_TABLES
    )
    return lines.select(
        "table_name",
        substring_index("line", "\t", 1).cast("bigint").alias("row_id"),
        "line",
    )


def _dump_field_sql(column: ColumnSpec) -> str:
    expr = f"{column.name}::VARCHAR"
    if column.data_type == AMOUNT:
        expr = f"rtrim(rtrim(try_cast({expr} AS DECIMAL(38,18))::VARCHAR, '0'), '.')"
    elif column == PURCHASE_TIMESTAMP:
        expr = f"strftime({column.name}, '%Y-%m-%d %H:%M:%S.%f')"
    for char_code, escape_char in ((92, "\\"), (9, "t"), (10, "n"), (13, "r")):
        expr = f"replace({expr}, chr({char_code}), '\\{escape_char}')"
    return rf"coalesce({expr}, '\N')"


WAREHOUSE_DUMP_SQL = f"WITH {LOAD_OUTCOMES_SQL} " + union_sql(
    f"""SELECT '{spec.name}' AS table_name, {spec.primary_key} AS row_id,
               concat_ws(chr(9), {", ".join(map(_dump_field_sql, spec.columns))}) AS line
        FROM {spec.name} WHERE (SELECT status FROM outcomes WHERE table_name = '{spec.name}') = 'loaded'"""
    for spec in STAR_TABLES
)


def warehouse_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Load the same star schema twice to show that primary key constraints reject the second load."""
    warehouse_path = scratch_path(spark, "warehouse")
    with scratch_scope():
        tables = build_star(read_shop(spark, folder)).tables
        first_load = load_tables(
            ParquetWarehouse(spark, warehouse_path), STAR_TABLES, tables
        )
        reopened_warehouse = ParquetWarehouse(spark, warehouse_path)
        second_load = load_tables(reopened_warehouse, STAR_TABLES, tables)
    return (
        first_load.to_frame(spark)
        .selectExpr("table_name", "status AS first_status")
        .join(
            second_load.to_frame(spark).selectExpr(
                "table_name", "status AS second_status", "key_conflicts"
            ),
            "table_name",
        )
        .join(stored_summary(reopened_warehouse).drop("id_sum"), "table_name")
    )


WAREHOUSE_RERUN_SQL = f"""WITH {LOAD_OUTCOMES_SQL}
SELECT table_name, status AS first_status,
       CASE WHEN offered_rows = 0 THEN 'loaded' ELSE 'rejected' END AS second_status,
       stored_rows AS key_conflicts, stored_rows
FROM outcomes"""


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the customer dimension, then create the remaining tables to show that existing rows are preserved."""
    warehouse = ParquetWarehouse(spark, scratch_path(spark, "warehouse"))
    customers = select_declared_columns(
        build_customer_dimension(read_table(spark, folder, "shop_customers")),
        DIM_CUSTOMERS,
    )
    load_tables(warehouse, [DIM_CUSTOMERS], {DIM_CUSTOMERS.name: customers})
    warehouse.create_tables(STAR_TABLES)
    column_counts = [
        (spec.name, len(warehouse.read(spec).columns)) for spec in STAR_TABLES
    ]
    column_counts_df = create_local_df(
        spark, column_counts, "table_name string, column_count int"
    )
    return column_counts_df.join(stored_summary(warehouse).drop("id_sum"), "table_name")


CREATE_TABLES_SQL = f"""WITH {LOAD_OUTCOMES_SQL}
SELECT table_name, [4, 7, 2, 6, 2, 11, 5, 11, 11, 6][load_order] AS column_count,
       CASE WHEN table_name = 'dim_customers' THEN stored_rows ELSE 0 END AS stored_rows
FROM outcomes"""


def append_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Append the initial export and the incremental order batches to one order log, matching columns by name."""
    orders, batches = read_tables(spark, folder, "shop_orders", "order_batches")
    path = scratch_path(spark, "order_log")
    schema = "src_ord bigint, batch_no bigint, order_id string, customer_id string, order_status string"
    for source_df in (
        orders.select("order_status", "customer_id", "order_id", POSITION_COLUMN),
        batches.select(
            "customer_id", "order_status", "batch_no", POSITION_COLUMN, "order_id"
        ),
    ):
        StoredTable.create(spark, path, schema).append(source_df)
    return StoredTable.open(spark, path).read()


APPEND_BY_NAME_SQL = """
SELECT src_ord, batch_no, order_id, customer_id, order_status FROM order_batches
UNION ALL BY NAME
SELECT order_status, customer_id, order_id, src_ord FROM shop_orders"""


def atomic_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load each order batch atomically and return per-batch load results."""
    table = StoredTable.create(
        spark, scratch_path(spark, RECEIVED_ORDERS.name), RECEIVED_ORDERS.schema
    )
    load_results = append_batches(
        table,
        read_table(spark, folder, "order_batches"),
        "batch_no",
        RECEIVED_ORDERS.columns,
    )
    stored_counts = (
        table.read().groupBy("batch_no").agg(count("*").alias("stored_rows"))
    )
    return load_results.join(stored_counts, "batch_no", "left").fillna(0, "stored_rows")


ATOMIC_TABLE_LOAD_SQL = f"""
SELECT batch_no, CASE WHEN bad_rows = 0 THEN 'loaded' ELSE 'rejected' END AS status, offered_rows, bad_rows,
       CASE WHEN bad_rows = 0 THEN offered_rows ELSE 0 END AS stored_rows
FROM (SELECT batch_no, count(*) AS offered_rows,
             count(*) FILTER (order_id IS NULL OR order_status IS NULL OR length(order_status) > 50
                              OR (order_purchase_timestamp IS NOT NULL AND {PARSED_PURCHASE_SQL} IS NULL)) AS bad_rows
      FROM order_batches GROUP BY batch_no)"""
