"""DuckDB SQL fragments shared by the jobs' queries."""

from __future__ import annotations

from collections.abc import Iterable

from starloom.sources.shop import PRODUCT_MEASURES


def union_sql(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(statements)


def nan_to_null_sql(amount: str) -> str:
    """Return SQL that replaces a NaN amount with null."""
    return f"CASE WHEN NOT isnan({amount}) THEN {amount} END"


def money_sql(amount: str) -> str:
    """Return SQL that rounds an amount to cents via its string form. Null and non-finite values become 0."""
    return (
        f"CASE WHEN isfinite({amount}) THEN {amount}::VARCHAR::DECIMAL(28,2) ELSE 0 END"
    )


def money_total_sql(amount: str) -> str:
    return f"coalesce(sum({money_sql(amount)}), 0)::DECIMAL(28,2)"


PURCHASE_MONTH_SQL = "date_trunc('month', order_purchase_timestamp)::DATE"

PRESENT_MEASURES_SQL = ", ".join(
    f"{nan_to_null_sql(name)} AS {name}" for name in PRODUCT_MEASURES
)

WHOLE_MEASURES_SQL = ", ".join(
    f"coalesce(trunc({nan_to_null_sql(name)}), 0)::BIGINT AS {name}"
    for name in PRODUCT_MEASURES
)

PARSED_PURCHASE_SQL = r"""CASE
    WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
     AND order_purchase_timestamp NOT LIKE '0000%'
    THEN try_cast(order_purchase_timestamp AS TIMESTAMP) END"""

CALENDAR_SQL = """calendar AS (
    SELECT unnest(generate_series(make_date(year(min(order_purchase_timestamp)), 1, 1),
                                  make_date(year(max(order_purchase_timestamp)), 12, 31), INTERVAL 1 DAY))::DATE AS day
    FROM shop_orders
)"""

SOLD_ITEMS_SQL = """sold AS (
    SELECT i.*, o.order_purchase_timestamp, p.product_category_name, p.src_ord AS product_src_ord
    FROM shop_order_items i JOIN shop_orders o USING (order_id) JOIN shop_products p USING (product_id)
    WHERE p.product_category_name IS NOT NULL
)"""

BUYER_ORDERS_SQL = """buyer_orders AS (
    SELECT o.*, c.customer_unique_id, c.customer_state
    FROM shop_orders o
    JOIN (SELECT * FROM shop_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY src_ord) = 1) c
         USING (customer_id)
    WHERE c.customer_unique_id IS NOT NULL
)"""

_SALE_SQL = f"""id_sales, id_order, id_customer, orders_date_id, payment_type_id,
           {nan_to_null_sql("payment_value")} AS payment_value, payment_installments::BIGINT AS payment_installments,
           {nan_to_null_sql("price")} AS price, {nan_to_null_sql("freight_value")} AS freight_value,
           id_product, review_score::BIGINT AS review_score"""

_DAY_SQL = """orders_date_id, day AS order_purchase_date, day(day)::INT AS order_purchase_day,
           month(day)::INT AS order_purchase_month, year(day)::INT AS order_purchase_year"""

STAR_TABLES_SQL = f"""{CALENDAR_SQL},
keyed_products AS (
    SELECT row_number() OVER (ORDER BY src_ord) AS id_product, *
    FROM shop_products WHERE product_category_name IS NOT NULL
), keyed_orders AS (
    SELECT row_number() OVER (ORDER BY src_ord) AS id_order, * FROM shop_orders
), keyed_customers AS (
    SELECT row_number() OVER (ORDER BY src_ord) AS id_customer, *
    FROM (SELECT * FROM shop_customers QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY src_ord) = 1)
), calendar_entries AS (
    SELECT row_number() OVER (ORDER BY day, src_ord) AS orders_date_id, day, order_id, order_purchase_timestamp
    FROM calendar LEFT JOIN shop_orders ON day = order_purchase_timestamp::DATE
), dim_products AS (
    SELECT id_product, product_category_name, {WHOLE_MEASURES_SQL} FROM keyed_products
), products_without_name AS (
    SELECT row_number() OVER (ORDER BY src_ord) AS id_product, product_category_name, {PRESENT_MEASURES_SQL}
    FROM shop_products WHERE product_category_name IS NULL
), dim_order_payments AS (
    SELECT row_number() OVER (ORDER BY min(src_ord)) AS payment_type_id, payment_type
    FROM shop_order_payments GROUP BY payment_type
), dim_orders AS (
    SELECT id_order, order_status FROM keyed_orders
), dim_customers AS (
    SELECT id_customer, customer_zip_code_prefix, customer_city, customer_state FROM keyed_customers
), dim_order_dates AS (
    SELECT {_DAY_SQL},
           order_purchase_timestamp, strftime(order_purchase_timestamp, '%H:%M:%S') AS order_purchase_time
    FROM calendar_entries WHERE order_id IS NOT NULL
), dates_without_sales AS (
    SELECT {_DAY_SQL} FROM calendar_entries WHERE order_id IS NULL
), combinations AS (
    SELECT row_number() OVER (ORDER BY o.src_ord, c.src_ord, p.src_ord, i.id_product, i.src_ord, r.src_ord) AS id_sales,
           CASE WHEN p.src_ord IS NULL THEN 'sales_without_payment'
                WHEN i.src_ord IS NULL THEN 'sales_without_product' ELSE 'fct_sales' END AS target_table,
           o.order_id, o.order_purchase_timestamp, o.order_status, c.src_ord AS customer_src_ord,
           p.src_ord AS payment_src_ord, i.src_ord AS item_src_ord, r.src_ord AS review_src_ord,
           o.id_order, c.id_customer, d.orders_date_id, p.payment_type_id, p.payment_value, p.payment_installments,
           i.price, i.freight_value, i.id_product, r.review_score
    FROM keyed_orders o
    JOIN calendar_entries d ON d.order_id = o.order_id
    LEFT JOIN (SELECT s.*, k.id_customer FROM shop_customers s
               JOIN keyed_customers k ON k.customer_unique_id IS NOT DISTINCT FROM s.customer_unique_id) c
           ON c.customer_id IS NOT DISTINCT FROM o.customer_id
    LEFT JOIN (SELECT s.*, k.payment_type_id FROM shop_order_payments s
               JOIN dim_order_payments k ON k.payment_type IS NOT DISTINCT FROM s.payment_type) p
           ON p.order_id = o.order_id
    LEFT JOIN (SELECT s.*, k.id_product FROM shop_order_items s JOIN keyed_products k USING (product_id)) i
           ON i.order_id = o.order_id
    LEFT JOIN shop_order_reviews r ON r.order_id = o.order_id
), fct_sales AS (
    SELECT * REPLACE (coalesce(payment_installments, 0) AS payment_installments,
                      coalesce(review_score, 0) AS review_score)
    FROM (SELECT {_SALE_SQL} FROM combinations WHERE target_table = 'fct_sales')
), sales_without_payment AS (
    SELECT {_SALE_SQL} FROM combinations WHERE target_table = 'sales_without_payment'
), sales_without_product AS (
    SELECT {_SALE_SQL} FROM combinations WHERE target_table = 'sales_without_product'
)"""

_FIELD_SQL = r'("([^"]|"")*"|[^",\r\n]*)'

MISSING_SQL = """'', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"""


def split_fields_sql(record: str) -> str:
    """Return SQL that splits a CSV record into a list of unquoted fields, or yields null if it is malformed."""
    return f"""CASE WHEN regexp_full_match({record}, '{_FIELD_SQL}(,{_FIELD_SQL})*')
        THEN [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
              FOR field IN regexp_extract_all({record} || ',', '{_FIELD_SQL},', 1)] END"""


EXPORT_CELLS_SQL = f"""headers AS (
    SELECT file_name, {split_fields_sql("header_line")} AS names
    FROM export_files WHERE file_name LIKE '%.csv' AND file_name NOT LIKE '%/%'
), records AS (
    SELECT src_ord, file_name, names,
           [CASE WHEN cell NOT IN ({MISSING_SQL}) THEN cell END FOR cell IN {split_fields_sql("record_text")}] AS cells
    FROM export_records JOIN headers USING (file_name) WHERE trim(record_text, ' ' || chr(9)) <> ''
)"""
