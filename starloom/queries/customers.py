"""Customer history, analytics and identity resolution queries across shop accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import customers
from starloom.queries.shared_sql import (
    BUYER_ORDERS_SQL,
    PURCHASE_MONTH_SQL,
    STAR_TABLES_SQL,
    money_total_sql,
)
from starloom.sources.shop import read_shop, read_table


def customer_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history of the address changes that the customer dimension drops."""
    return customers.build_address_history(read_table(spark, folder, "shop_customers"))


CUSTOMER_ADDRESS_HISTORY_SQL = """
WITH runs AS (
    SELECT customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, run,
           min(src_ord) AS valid_from, count(*) AS record_count
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY src_ord) - row_number() OVER (
                        PARTITION BY customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
                        ORDER BY src_ord) AS run
          FROM shop_customers WHERE customer_unique_id IS NOT NULL)
    GROUP BY ALL
)
SELECT customer_unique_id, row_number() OVER person::INT AS version_no, customer_zip_code_prefix, customer_city,
       customer_state, valid_from, lead(valid_from) OVER person AS valid_to, record_count
FROM runs WINDOW person AS (PARTITION BY customer_unique_id ORDER BY valid_from)"""


def customer_state_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders by the customer's state in the dimension and at order time, flagging mismatches."""
    return customers.compare_state_attribution(read_shop(spark, folder))


CUSTOMER_STATE_ATTRIBUTION_SQL = f"""WITH {BUYER_ORDERS_SQL}, {STAR_TABLES_SQL}
SELECT k.customer_state AS dimension_state, o.customer_state AS order_state, count(*) AS order_count,
       dimension_state IS DISTINCT FROM order_state AS misattributed
FROM buyer_orders o JOIN keyed_customers k USING (customer_unique_id) GROUP BY dimension_state, order_state"""


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first purchase month."""
    return customers.compute_cohort_retention(read_shop(spark, folder))


CUSTOMER_COHORT_RETENTION_SQL = f"""WITH {BUYER_ORDERS_SQL}, cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_unique_id, min({PURCHASE_MONTH_SQL}) AS cohort_month FROM buyer_orders GROUP BY ALL)
)
SELECT *, active_persons / cohort_size AS retention
FROM (SELECT cohort_month, date_diff('month', cohort_month, {PURCHASE_MONTH_SQL})::INT AS month_offset,
             count(DISTINCT customer_unique_id) AS active_persons, cohort_size
      FROM buyer_orders JOIN cohorts USING (customer_unique_id) GROUP BY ALL)"""


def customer_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compute recency, order count, total paid and spending decile for each customer."""
    return customers.compute_spending_deciles(read_shop(spark, folder))


CUSTOMER_VALUE_SQL = f"""WITH {BUYER_ORDERS_SQL}
SELECT customer_unique_id,
       ((SELECT max(order_purchase_timestamp)::DATE FROM shop_orders) - last_day)::INT AS recency_days,
       order_count, paid_total,
       (1 + 10 * (rank() OVER (ORDER BY paid_total) - 1) // count(*) OVER ())::INT AS spend_decile
FROM (SELECT customer_unique_id, max(order_purchase_timestamp)::DATE AS last_day,
             count(DISTINCT order_id) AS order_count, {money_total_sql("payment_value")} AS paid_total
      FROM buyer_orders LEFT JOIN shop_order_payments USING (order_id) GROUP BY ALL)"""


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly and cumulative distinct buyer counts per state."""
    return customers.estimate_buyers_by_state(read_shop(spark, folder))


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster ``customer_unique_id`` values linked by shared accounts; each cluster is likely one customer."""
    return customers.find_identity_clusters(read_table(spark, folder, "shop_customers"))


CUSTOMER_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT a.customer_unique_id AS person, b.customer_unique_id AS other
    FROM shop_customers a JOIN shop_customers b USING (customer_id) WHERE a.customer_unique_id <> b.customer_unique_id
), reached(person, other) AS (
    SELECT customer_unique_id, customer_unique_id FROM shop_customers WHERE customer_unique_id IS NOT NULL
    UNION
    SELECT r.person, l.other FROM reached r JOIN links l ON l.person = r.other
)
SELECT person AS customer_unique_id, arg_min(other, src_ord) AS cluster_id, count(DISTINCT other) AS person_count,
       count(DISTINCT customer_id) AS account_count
FROM reached JOIN shop_customers c ON c.customer_unique_id = other GROUP BY person"""
