"""Timestamp parsing, date part and calendar queries on orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, expr, year

from starloom.operators import calendars, profiling
from starloom.plans.dimensions import purchase_date
from starloom.queries.shared_sql import CALENDAR_SQL, PARSED_PURCHASE_SQL
from starloom.sources.shop import POSITION_COLUMN, read_table

_PARTS_SQL = """moment::DATE AS purchase_date, strftime(moment, '%H:%M:%S') AS purchase_time,
       day(moment)::INT AS purchase_day, month(moment)::INT AS purchase_month, year(moment)::INT AS purchase_year"""


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and split the purchase timestamps in the order batches, flagging missing and malformed values."""
    batches = read_table(spark, folder, "order_batches")
    outcome_expr = """CASE WHEN order_purchase_timestamp IS NULL THEN 'missing'
                      WHEN purchase_timestamp IS NULL THEN 'malformed' ELSE 'ok' END AS outcome"""
    parsed_df = calendars.parse_timestamps(
        batches, "order_purchase_timestamp", "purchase_timestamp"
    )
    flagged_df = parsed_df.selectExpr(
        POSITION_COLUMN, outcome_expr, "purchase_timestamp"
    )
    return calendars.split_timestamp(flagged_df, "purchase_timestamp", "purchase")


PARSE_TIMESTAMP_SQL = f"""
SELECT src_ord,
       CASE WHEN order_purchase_timestamp IS NULL THEN 'missing' WHEN moment IS NULL THEN 'malformed'
            ELSE 'ok' END AS outcome,
       moment AS purchase_timestamp, {_PARTS_SQL}
FROM (SELECT *, {PARSED_PURCHASE_SQL} AS moment FROM order_batches)"""


def split_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Split each order's purchase timestamp into date, time of day, day, month and year."""
    orders = read_table(spark, folder, "shop_orders").select(
        "order_id", "order_purchase_timestamp"
    )
    return calendars.split_timestamp(orders, "order_purchase_timestamp", "purchase")


SPLIT_TIMESTAMP_SQL = f"""
SELECT order_id, order_purchase_timestamp, {_PARTS_SQL}
FROM (SELECT *, order_purchase_timestamp AS moment FROM shop_orders)"""


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each order's delivery day, month and year (null for undelivered orders)."""
    orders = read_table(spark, folder, "shop_orders")
    deliveries = orders.selectExpr(
        "order_id", "date(order_delivered_timestamp) AS delivery_date"
    )
    return calendars.with_date_parts(
        deliveries, "delivery_date", "delivery_day", "delivery_month", "delivery_year"
    )


DATE_PARTS_SQL = """
SELECT order_id, order_delivered_timestamp::DATE AS delivery_date, day(delivery_date)::INT AS delivery_day,
       month(delivery_date)::INT AS delivery_month, year(delivery_date)::INT AS delivery_year
FROM shop_orders"""


def date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each order into one row per day from purchase to delivery, inclusive."""
    orders = read_table(spark, folder, "shop_orders").select(
        "order_id", purchase_date(), "order_delivered_timestamp"
    )
    order_days = calendars.expand_days(
        orders,
        col("purchase_date"),
        expr("date(order_delivered_timestamp)"),
        "open_date",
    )
    return order_days.select(
        "order_id",
        "open_date",
        datediff("open_date", "purchase_date").alias("day_offset"),
    )


DATE_RANGE_SQL = """
SELECT order_id, first_day + day_offset AS open_date, day_offset
FROM (SELECT order_id, order_purchase_timestamp::DATE AS first_day,
             unnest(generate_series(0, order_delivered_timestamp::DATE - first_day))::INT AS day_offset
      FROM shop_orders)"""


def column_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum and maximum purchase year."""
    years = read_table(spark, folder, "shop_orders").select(
        year(purchase_date()).alias("year")
    )
    return profiling.compute_column_bounds(years, "year")


COLUMN_BOUNDS_SQL = """
SELECT min(year(order_purchase_timestamp))::INT AS min_value, max(year(order_purchase_timestamp))::INT AS max_value
FROM shop_orders"""


def whole_year_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Build a daily calendar from 1 January of the first purchase year to 31 December of the last."""
    purchases = read_table(spark, folder, "shop_orders").select(purchase_date())
    return calendars.build_full_year_calendar(purchases, "purchase_date")


WHOLE_YEAR_CALENDAR_SQL = (
    f"WITH {CALENDAR_SQL} SELECT day AS purchase_date FROM calendar"
)


def calendar_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Left join the calendar to orders on purchase date, so each date without orders gets a null-filled row."""
    orders = read_table(spark, folder, "shop_orders").select(
        purchase_date(), "order_id", "order_status"
    )
    return calendars.fill_calendar_gaps(orders, "purchase_date")


CALENDAR_GAP_FILL_SQL = f"""WITH {CALENDAR_SQL}
SELECT day AS purchase_date, order_id, order_status
FROM calendar LEFT JOIN shop_orders ON day = order_purchase_timestamp::DATE"""
