"""Data quality checks and profiling to run on the source tables before a load."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starloom.execution import scratch_path, union_all
from starloom.operators import constraints, profiling
from starloom.operators.keys import compute_key_statistics
from starloom.plans.schema import SOURCE_COLUMN_RULES
from starloom.queries.shared_sql import (
    EXPORT_CELLS_SQL,
    PARSED_PURCHASE_SQL,
    split_fields_sql,
    nan_to_null_sql,
    union_sql,
)
from starloom.sources import csv_audit
from starloom.sources.shop import (
    POSITION_COLUMN,
    PRODUCT_MEASURES,
    SCHEMAS,
    SHOP_TABLES,
    read_table,
    read_tables,
)
from starloom.warehouse.tables import StoredTable

# (child table, foreign key column, parent table)
SOURCE_FOREIGN_KEYS = (
    ("shop_orders", "customer_id", "shop_customers"),
    ("shop_order_items", "product_id", "shop_products"),
    ("shop_order_items", "order_id", "shop_orders"),
    ("shop_order_payments", "order_id", "shop_orders"),
    ("shop_order_reviews", "order_id", "shop_orders"),
)
CANDIDATE_KEYS = (
    ("shop_products", "product_id"),
    ("shop_orders", "order_id"),
    ("shop_customers", "customer_id"),
    ("shop_customers", "customer_unique_id"),
    ("shop_order_items", "product_id"),
    ("shop_order_payments", "order_id"),
    ("shop_order_reviews", "order_id"),
)
JOIN_KEYS = {
    "shop_order_items": ["product_id", "order_id"],
    "shop_customers": ["customer_unique_id"],
    "shop_orders": ["customer_id"],
}
DIMENSION_TEXT_COLUMNS = (
    ("shop_products", "product_category_name"),
    ("shop_customers", "customer_city"),
    ("shop_customers", "customer_state"),
    ("shop_orders", "order_status"),
    ("shop_order_payments", "payment_type"),
)
# Order items are excluded because a duplicate item row represents another unit of the same product.
TABLES_WITHOUT_KEY = ("shop_customers", "shop_order_payments", "shop_order_reviews")
REQUIRED_COLUMNS = {
    "shop_products": "product_category_name",
    "product_updates": "product_category_name",
    "shop_order_payments": "payment_type",
    "shop_orders": "order_status",
    "order_batches": "order_status",
}


def _run_check_per_table(
    spark: SparkSession,
    folder: str,
    table_names: Iterable[str],
    check: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    return union_all(
        _with_labels(check(read_table(spark, folder, table)), table_name=table)
        for table in table_names
    )


def _with_labels(df: DataFrame, **labels: str) -> DataFrame:
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find order IDs in each batch that are null, duplicated within the batch or already loaded."""
    batches, orders = read_tables(spark, folder, "order_batches", "shop_orders")
    return constraints.primary_key_violations(
        batches, "order_id", orders, per=["batch_no"]
    )


CHECK_PRIMARY_KEY_SQL = """
SELECT * FROM (
    SELECT batch_no, b.order_id, count(*) AS row_count, b.order_id IS NULL AS key_is_null,
           count(*) > 1 AS repeated_in_batch, count(o.order_id) > 0 AS already_loaded
    FROM order_batches b LEFT JOIN shop_orders o ON o.order_id = b.order_id GROUP BY batch_no, b.order_id
) WHERE key_is_null OR repeated_in_batch OR already_loaded"""


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign key values in the source tables with no matching parent row."""

    def find_orphan_keys(child: str, key: str, parent: str) -> DataFrame:
        first_position = F.min(POSITION_COLUMN).alias("first_src_ord")
        violations = constraints.find_foreign_key_violations(
            *read_tables(spark, folder, child, parent), key, first_position
        )
        return _with_labels(
            violations.withColumnRenamed(key, "key_value"),
            table_name=child,
            column_name=key,
        )

    return union_all(
        find_orphan_keys(*foreign_key) for foreign_key in SOURCE_FOREIGN_KEYS
    )


CHECK_FOREIGN_KEYS_SQL = union_sql(
    f"""SELECT '{child}' AS table_name, '{key}' AS column_name, {key} AS key_value, count(*) AS row_count,
               min(src_ord) AS first_src_ord
        FROM {child} c WHERE {key} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{key})
        GROUP BY {key}"""
    for child, key, parent in SOURCE_FOREIGN_KEYS
)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find source rows that violate a warehouse NOT NULL constraint."""
    check = partial(
        constraints.null_violations, columns=SOURCE_COLUMN_RULES, row_id=POSITION_COLUMN
    )
    return _run_check_per_table(spark, folder, REQUIRED_COLUMNS, check).select(
        "table_name", "column_name", POSITION_COLUMN
    )


CHECK_NOT_NULL_SQL = union_sql(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, src_ord FROM {table} WHERE {column} IS NULL"
    for table, column in REQUIRED_COLUMNS.items()
)


def check_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Find source values that are too long, out of range or malformed for their warehouse column type."""
    tables = [*REQUIRED_COLUMNS, "shop_customers", "shop_order_items"]
    check = partial(
        constraints.type_violations, columns=SOURCE_COLUMN_RULES, row_id=POSITION_COLUMN
    )
    return _run_check_per_table(spark, folder, tables, check).select(
        "table_name", "column_name", POSITION_COLUMN, "problem"
    )


CHECK_COLUMN_TYPES_SQL = union_sql(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, src_ord, '{problem}' AS problem
        FROM (SELECT *, {column} AS v FROM {table}) WHERE {condition}"""
    for tables, columns, problem, condition in (
        (
            ["shop_products", "product_updates"],
            ["product_category_name"],
            "too_long",
            "length(v) > 60",
        ),
        (["shop_order_payments"], ["payment_type"], "too_long", "length(v) > 20"),
        (
            ["shop_orders", "order_batches"],
            ["order_status"],
            "too_long",
            "length(v) > 50",
        ),
        (
            ["shop_customers"],
            ["customer_city", "customer_state"],
            "too_long",
            "length(v) > 50",
        ),
        (
            ["shop_products", "product_updates"],
            PRODUCT_MEASURES,
            "out_of_range",
            "NOT isnan(v) AND trunc(v) NOT BETWEEN -2147483648 AND 2147483647",
        ),
        (
            ["shop_order_items"],
            ["price", "freight_value"],
            "out_of_range",
            "NOT isnan(v) AND abs(v) >= 1e20",
        ),
        (
            ["shop_order_payments"],
            ["payment_value"],
            "out_of_range",
            "NOT isnan(v) AND abs(v) >= 1e20",
        ),
        (
            ["order_batches"],
            ["order_purchase_timestamp"],
            "bad_timestamp",
            f"v IS NOT NULL AND {PARSED_PURCHASE_SQL} IS NULL",
        ),
    )
    for table in tables
    for column in columns
)


def duplicate_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicates for each candidate key to show which columns uniquely identify a row."""
    return union_all(
        _with_labels(
            compute_key_statistics(read_table(spark, folder, table), key),
            table_name=table,
            column_name=key,
        )
        for table, key in CANDIDATE_KEYS
    ).drop("null_rows")


DUPLICATE_KEY_COUNT_SQL = union_sql(
    f"""SELECT '{table}' AS table_name, '{key}' AS column_name, count(*) AS row_count,
               count(DISTINCT [{key}]) AS distinct_keys, row_count - distinct_keys AS duplicate_rows FROM {table}"""
    for table, key in CANDIDATE_KEYS
)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each source column: missing value count, plus min and max for numeric and timestamp columns."""
    return _run_check_per_table(
        spark,
        folder,
        SHOP_TABLES,
        lambda df: profiling.profile_columns(df.drop(POSITION_COLUMN)),
    )


COLUMN_PROFILE_SQL = union_sql(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count(v) AS missing_count, missing_count > 0 AS has_missing,
               min(number)::DOUBLE AS min_number, max(number)::DOUBLE AS max_number,
               min(moment)::TIMESTAMP AS min_time, max(moment)::TIMESTAMP AS max_time
        FROM (SELECT {nan_to_null_sql(column) if data_type == "double" else column} AS v,
                     {"v" if data_type in ("int", "double") else "NULL::DOUBLE"} AS number,
                     {"v" if data_type == "timestamp_ntz" else "NULL::TIMESTAMP"} AS moment FROM {table})"""
    for table in SHOP_TABLES
    for column, data_type in map(str.split, SCHEMAS[table].split(","))
    if column != POSITION_COLUMN
)


def has_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each source column contains missing values."""
    return _run_check_per_table(
        spark,
        folder,
        SHOP_TABLES,
        lambda df: profiling.has_missing(df, df.drop(POSITION_COLUMN).columns),
    )


HAS_MISSING_SQL = (
    f"SELECT table_name, column_name, has_missing FROM ({COLUMN_PROFILE_SQL})"
)


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find skewed join key values that account for roughly 1% or more of their table's rows."""
    return union_all(
        _with_labels(
            profiling.find_frequent_values(read_table(spark, folder, table), keys),
            table_name=table,
        )
        for table, keys in JOIN_KEYS.items()
    )


def repeated_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate customer, payment and review rows, which cause join fan-out in the fact table."""
    return _run_check_per_table(
        spark,
        folder,
        TABLES_WITHOUT_KEY,
        partial(profiling.repeated_rows, position=POSITION_COLUMN),
    )


REPEATED_SOURCE_ROWS_SQL = union_sql(
    f"""SELECT '{table}' AS table_name, min(src_ord) AS first_src_ord, max(src_ord) AS last_src_ord, count(*) AS copies
        FROM {table} GROUP BY {group_columns} HAVING copies > 1"""
    for table, group_columns in (
        (
            "shop_customers",
            "customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state",
        ),
        (
            "shop_order_payments",
            f"order_id, payment_type, payment_installments, {nan_to_null_sql('payment_value')}",
        ),
        ("shop_order_reviews", "order_id, review_score, review_comment"),
    )
)


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find spelling variants in the dimension text columns and map each to its most frequent spelling."""
    return union_all(
        _with_labels(
            profiling.find_spelling_variants(read_table(spark, folder, table), column),
            table_name=table,
            column_name=column,
        )
        for table, column in DIMENSION_TEXT_COLUMNS
    )


SPELLING_VARIANTS_SQL = union_sql(
    f"""(SELECT '{table}' AS table_name, '{column}' AS column_name, spelling, row_count,
                first(spelling) OVER (PARTITION BY lower(strip_accents(trim(spelling, ' ')))
                                      ORDER BY row_count DESC, spelling) AS usual_spelling
         FROM (SELECT {column} AS spelling, count(*) AS row_count FROM {table} GROUP BY ALL)
         QUALIFY spelling <> usual_spelling)"""
    for table, column in DIMENSION_TEXT_COLUMNS
)


def csv_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer column types for the current CSV exports from all values, without sampling."""
    files, records = read_tables(spark, folder, "export_files", "export_records")
    return csv_audit.infer_column_types(
        csv_audit.filter_current_exports(files), records
    )


CSV_SCHEMA_INFERENCE_SQL = rf"""WITH {EXPORT_CELLS_SQL},
header_columns AS (
    SELECT file_name, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name FROM headers
)
SELECT file_name, column_no::INT AS column_no, column_name,
       CASE WHEN count(src_ord) = 0 THEN 'string'
            WHEN count(cell) = 0 THEN 'double'
            WHEN bool_and(regexp_full_match(cell, '[+-]?\d+'))
                 AND count(try_cast(cell AS BIGINT)) = count(cell) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(cell) AS present_count
FROM (SELECT c.*, src_ord, trim(cells[column_no], ' ') AS cell
      FROM header_columns c LEFT JOIN records USING (file_name))
GROUP BY file_name, column_no, column_name"""


def csv_record_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return CSV records that are unparseable or do not match their header's field count."""
    malformed_df = csv_audit.malformed_records(
        *read_tables(spark, folder, "export_files", "export_records")
    )
    schema = "src_ord bigint, file_name string, problem string, field_count int, record_text string"
    quarantine_table = StoredTable.create(
        spark, scratch_path(spark, "malformed_records"), schema
    )
    quarantine_table.append(malformed_df)
    return quarantine_table.read()


CSV_RECORD_VALIDATION_SQL = f"""
SELECT src_ord, file_name,
       CASE WHEN field_count IS NULL THEN 'broken' WHEN field_count > width THEN 'long' ELSE 'short' END AS problem,
       field_count, record_text
FROM (SELECT *, len({split_fields_sql("record_text")})::INT AS field_count, len({split_fields_sql("header_line")}) AS width
      FROM export_records JOIN export_files USING (file_name))
WHERE field_count IS DISTINCT FROM width"""
