"""Audit queries for rows that are dropped, duplicated or quarantined when building the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import audits
from starloom.queries.shared_sql import (
    PURCHASE_MONTH_SQL,
    STAR_TABLES_SQL,
    money_sql,
    nan_to_null_sql,
    union_sql,
)
from starloom.sources.shop import read_shop, read_table


def lost_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return items, payments and reviews missing from both the fact and quarantine tables, with the reason."""
    return audits.find_dropped_rows(read_shop(spark, folder))


LOST_SOURCE_ROWS_SQL = f"WITH {STAR_TABLES_SQL} " + union_sql(
    f"""SELECT '{table}' AS table_name, src_ord, order_id,
               CASE WHEN order_id IS NULL THEN 'no_order_id'
                    WHEN order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'unknown_order'
                    WHEN {product_expr} IS NULL THEN 'no_product_id'
                    WHEN {product_expr} NOT IN (SELECT product_id FROM shop_products) THEN 'unknown_product'
                    ELSE 'uncategorised_product' END AS reason,
               {nan_to_null_sql(amount_expr)} AS amount
        FROM {table} s WHERE NOT EXISTS (SELECT 1 FROM combinations WHERE {source_name}_src_ord = s.src_ord)"""
    for table, source_name, product_expr, amount_expr in (
        ("shop_order_items", "item", "product_id", "price"),
        ("shop_order_payments", "payment", "NULL", "payment_value"),
        ("shop_order_reviews", "review", "NULL", "NULL::DOUBLE"),
    )
)


def fact_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the expected number of sales rows, grouping orders by their join fan-out."""
    return audits.compute_join_fanout(read_shop(spark, folder))


FACT_FANOUT_AUDIT_SQL = f"""WITH {STAR_TABLES_SQL}
SELECT customer_records, payment_rows, item_rows, review_rows, count(*) AS order_count, sum(n)::BIGINT AS sales_rows
FROM (SELECT count(DISTINCT customer_src_ord) AS customer_records, count(DISTINCT payment_src_ord) AS payment_rows,
             count(DISTINCT item_src_ord) AS item_rows, count(DISTINCT review_src_ord) AS review_rows, count(*) AS n
      FROM combinations GROUP BY order_id)
GROUP BY ALL"""


def fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monthly fact table totals against the sources, distinguishing dropped from duplicated amounts."""
    return audits.reconcile_amounts(read_shop(spark, folder))


FACT_RECONCILIATION_SQL = f"WITH {STAR_TABLES_SQL} " + union_sql(
    f"""SELECT {PURCHASE_MONTH_SQL} AS purchase_month, '{measure}' AS measure,
               sum({money_sql(measure)})::DECIMAL(28,2) AS source_total,
               sum({money_sql(measure)} * (uses IS NOT NULL)::INT)::DECIMAL(28,2) AS reached_total,
               sum({money_sql(measure)} * coalesce(uses, 0)::INT)::DECIMAL(28,2) AS fact_total
        FROM shop_orders LEFT JOIN {table} s USING (order_id)
        LEFT JOIN (SELECT {source_name}_src_ord AS used, count(*) AS uses FROM combinations
                   WHERE target_table = 'fct_sales' GROUP BY used) ON used = s.src_ord
        GROUP BY purchase_month"""
    for measure, table, source_name in (
        ("payment_value", "shop_order_payments", "payment"),
        ("price", "shop_order_items", "item"),
        ("freight_value", "shop_order_items", "item"),
    )
)


def quarantine_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the order quarantine rate by month and status, with counts for each reason."""
    return audits.compute_quarantine_rates(read_shop(spark, folder))


QUARANTINE_RATE_BY_MONTH_SQL = f"""WITH {STAR_TABLES_SQL}
SELECT {PURCHASE_MONTH_SQL} AS purchase_month, order_status, count(*) AS order_count,
       count(*) FILTER (target_table = 'fct_sales') AS in_fact,
       count(*) FILTER (target_table = 'sales_without_payment') AS without_payment,
       count(*) FILTER (target_table = 'sales_without_product') AS without_product,
       (without_payment + without_product) / order_count AS quarantine_share
FROM (SELECT DISTINCT order_id, order_purchase_timestamp, order_status, target_table FROM combinations)
GROUP BY purchase_month, order_status"""


def late_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return late-arriving orders: those more than a week older than an order that precedes them in the export."""
    return audits.find_late_arriving_orders(read_table(spark, folder, "shop_orders"))


LATE_ORDER_AUDIT_SQL = """
SELECT *, (epoch_us(newest_before) - epoch_us(order_purchase_timestamp)) // 1000000 AS seconds_late
FROM (SELECT order_id, order_purchase_timestamp,
             max(order_purchase_timestamp) OVER (ORDER BY src_ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 AS newest_before
      FROM shop_orders)
WHERE order_purchase_timestamp < newest_before - INTERVAL 7 DAY"""


def no_sale_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Group consecutive days without sales into date ranges, flagging outages between the first and last sale."""
    return audits.find_order_date_gaps(read_table(spark, folder, "shop_orders"))


NO_SALE_STREAKS_SQL = f"""WITH {STAR_TABLES_SQL}
SELECT *, first_day > (SELECT min(order_purchase_timestamp) FROM shop_orders)
          AND last_day < (SELECT max(order_purchase_timestamp) FROM shop_orders) AS between_sales
FROM (SELECT min(day) AS first_day, max(day) AS last_day, count(*)::INT AS day_count
      FROM (SELECT order_purchase_date AS day, row_number() OVER (ORDER BY order_purchase_date)::INT AS n
            FROM dates_without_sales)
      GROUP BY day - n)"""
