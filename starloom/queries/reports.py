"""Sales reports and fact tables with additive measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.execution import scratch_path
from starloom.operators.baskets import find_frequent_pairs
from starloom.plans import order_facts, reports
from starloom.plans.star import build_sales_core
from starloom.queries.shared_sql import (
    CALENDAR_SQL,
    PURCHASE_MONTH_SQL,
    SOLD_ITEMS_SQL,
    STAR_TABLES_SQL,
    money_sql,
    money_total_sql,
)
from starloom.sources.shop import read_shop, read_table
from starloom.warehouse.tables import StoredTable


def order_grain_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the order-grain fact table. A nonzero ``balance`` indicates a payment mismatch."""
    totals = order_facts.compute_order_totals(read_shop(spark, folder))
    table = StoredTable.create(spark, scratch_path(spark, "fct_orders"), totals.schema)
    table.append(totals)
    return table.read()


ORDER_GRAIN_FACT_SQL = f"""
SELECT row_number() OVER (ORDER BY src_ord) AS id_order, order_id, {PURCHASE_MONTH_SQL} AS purchase_month,
       item_count, price_total, freight_total, payment_count, paid_total,
       (paid_total - price_total - freight_total)::DECIMAL(28,2) AS balance, mean_score
FROM shop_orders o,
     LATERAL (SELECT count(*) AS item_count, {money_total_sql("price")} AS price_total,
                     {money_total_sql("freight_value")} AS freight_total
              FROM shop_order_items WHERE order_id = o.order_id),
     LATERAL (SELECT count(*) AS payment_count, {money_total_sql("payment_value")} AS paid_total
              FROM shop_order_payments WHERE order_id = o.order_id),
     LATERAL (SELECT avg(review_score) AS mean_score
              FROM shop_order_reviews WHERE order_id = o.order_id AND review_score BETWEEN 1 AND 5)"""


def payment_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each order's payments across its items, exact to the cent."""
    return order_facts.allocate_payments(read_shop(spark, folder))


PAYMENT_ALLOCATION_SQL = f"""
WITH priced AS (
    SELECT src_ord, order_id, product_id,
           greatest((({money_sql("price")} + {money_sql("freight_value")}) * 100)::HUGEINT, 0) AS cents,
           (SELECT ({money_total_sql("payment_value")} * 100)::HUGEINT
            FROM shop_order_payments WHERE order_id = i.order_id) AS paid
    FROM shop_order_items i WHERE order_id IN (SELECT order_id FROM shop_orders)
), weighted AS (
    SELECT *, CASE WHEN max(cents) OVER (PARTITION BY order_id) = 0 THEN 1 ELSE cents END AS weight FROM priced
), shares AS (
    SELECT *, sum(weight) OVER (PARTITION BY order_id) AS w,
           paid * sum(weight) OVER (PARTITION BY order_id ORDER BY src_ord) AS b, b - paid * weight AS a
    FROM weighted
)
SELECT src_ord AS item_src_ord, order_id, product_id,
       ((b // w - (b // w * w > b)::INT) - (a // w - (a // w * w > a)::INT))::BIGINT AS paid_cents
FROM shares"""


def star_join_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count fact rows, orders and customers by year, state, category, payment type and status, with subtotals."""
    return reports.build_sales_rollup(build_sales_core(read_shop(spark, folder)))


_LEVELS_SQL = ", ".join(reports.ROLLUP_LEVELS)

STAR_JOIN_ROLLUP_SQL = f"""WITH {STAR_TABLES_SQL}
SELECT (5 - bit_count(grouping({_LEVELS_SQL})))::INT AS depth, {_LEVELS_SQL},
       count(*) AS fact_rows, count(DISTINCT id_order) AS order_count, count(DISTINCT id_customer) AS customer_count
FROM fct_sales JOIN dim_order_dates USING (orders_date_id) JOIN dim_products USING (id_product)
     JOIN dim_order_payments USING (payment_type_id) JOIN dim_orders USING (id_order)
     LEFT JOIN dim_customers USING (id_customer)
GROUP BY ROLLUP ({_LEVELS_SQL}) HAVING count(*) > 0"""


def monthly_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate units, orders, revenue and freight by month and category."""
    return reports.compute_monthly_revenue(read_shop(spark, folder))


MONTHLY_CATEGORY_REVENUE_SQL = f"""WITH {SOLD_ITEMS_SQL}, months AS (
    SELECT {PURCHASE_MONTH_SQL} AS purchase_month, product_category_name, count(*) AS units,
           count(DISTINCT order_id) AS order_count, {money_total_sql("price")} AS revenue,
           {money_total_sql("freight_value")} AS freight
    FROM sold GROUP BY ALL
)
SELECT m.*, coalesce(p.revenue, 0)::DECIMAL(28,2) AS previous_revenue
FROM months m LEFT JOIN months p
     ON p.product_category_name = m.product_category_name AND p.purchase_month = m.purchase_month - INTERVAL 1 MONTH"""


def daily_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sales per category for every calendar day, with rolling 7-day revenue."""
    return reports.compute_daily_sales(read_shop(spark, folder))


DAILY_CATEGORY_SALES_SQL = f"""WITH {SOLD_ITEMS_SQL}, {CALENDAR_SQL}, grid AS (
    SELECT product_category_name, unnest((SELECT list(day) FROM calendar)) AS purchase_date
    FROM (SELECT DISTINCT product_category_name FROM shop_products WHERE product_category_name IS NOT NULL)
), days AS (
    SELECT purchase_date, product_category_name, count(src_ord) AS units, {money_total_sql("price")} AS revenue
    FROM grid LEFT JOIN (SELECT *, order_purchase_timestamp::DATE AS purchase_date FROM sold)
         USING (purchase_date, product_category_name)
    GROUP BY ALL
)
SELECT *, (sum(revenue) OVER week)::DECIMAL(28,2) AS revenue_7d
FROM days WINDOW week AS (PARTITION BY product_category_name ORDER BY purchase_date ROWS 6 PRECEDING)"""


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate payments by purchase month and payment type."""
    return reports.aggregate_payments_by_type(read_shop(spark, folder))


PAYMENT_MIX_SQL = f"""
SELECT *, payment_count / sum(payment_count) OVER (PARTITION BY purchase_month) AS payment_share
FROM (SELECT {PURCHASE_MONTH_SQL} AS purchase_month, payment_type, count(*) AS payment_count,
             count(DISTINCT order_id) AS order_count, {money_total_sql("payment_value")} AS paid_total,
             avg(payment_installments) FILTER (payment_installments >= 1) AS mean_installments
      FROM shop_order_payments JOIN shop_orders USING (order_id) GROUP BY ALL)"""


def category_review_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate order review scores by product category."""
    return reports.compute_category_ratings(read_shop(spark, folder))


CATEGORY_REVIEW_SCORES_SQL = f"""WITH {SOLD_ITEMS_SQL}
SELECT product_category_name, count(DISTINCT order_id) AS order_count,
       count(*) FILTER (review_score IS NULL) AS unrated_orders, count(review_score) AS review_count,
       count(*) FILTER (review_score <= 2) AS low_reviews, avg(review_score) AS mean_score
FROM (SELECT DISTINCT order_id, product_category_name FROM sold)
LEFT JOIN (SELECT * FROM shop_order_reviews WHERE review_score BETWEEN 1 AND 5) USING (order_id)
GROUP BY product_category_name"""


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    return reports.rank_top_products(read_shop(spark, folder))


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""WITH {SOLD_ITEMS_SQL}
SELECT product_category_name,
       row_number() OVER (PARTITION BY product_category_name ORDER BY revenue DESC, product_src_ord)::INT AS place,
       product_id, units, revenue
FROM (SELECT product_category_name, product_id, product_src_ord, count(*) AS units,
             {money_total_sql("price")} AS revenue
      FROM sold GROUP BY ALL)
QUALIFY place <= 10"""


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of item prices in each category."""
    return reports.estimate_price_quantiles(read_shop(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    pairs = find_frequent_pairs(
        read_table(spark, folder, "shop_order_items"), "order_id", "product_id"
    )
    return pairs.withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM shop_order_items)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT *, together::DOUBLE * (SELECT count(DISTINCT order_id) FROM contents) / (baskets_a * baskets_b) AS lift
FROM (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
             a.baskets AS baskets_a, b.baskets AS baskets_b
      FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
WHERE together >= 2"""
