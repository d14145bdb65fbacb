"""Run streaming jobs by name on files in a landing directory."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.sources.shop import SCHEMAS, read_tables
from starloom.streaming.customers import CustomerDimension
from starloom.streaming.job import StreamJob
from starloom.streaming.orders import DailyOrders, PaymentMatch
from starloom.streaming.sales import ItemRouting, SalesAssembly


class JobSpec(NamedTuple):
    """A job class with its streaming (``arriving``) and static (``standing``) input tables."""

    job: type[StreamJob]
    arriving: tuple[str, ...]
    standing: tuple[str, ...] = ()


JOB_SPECS = {
    "daily_orders": JobSpec(DailyOrders, ("shop_orders",)),
    "payment_match": JobSpec(PaymentMatch, ("shop_orders", "shop_order_payments")),
    "dim_customers": JobSpec(CustomerDimension, ("shop_customers",)),
    "item_routing": JobSpec(ItemRouting, ("shop_order_items",), ("shop_products",)),
    "sales_assembly": JobSpec(
        SalesAssembly,
        (
            "shop_orders",
            "shop_order_items",
            "shop_order_payments",
            "shop_order_reviews",
        ),
        ("shop_products", "shop_customers"),
    ),
}


def read_parquet_stream(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Stream rows from Parquet files discovered recursively under ``<source_dir>/<name>.parquet``."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(
        f"{source_dir}/{name}.parquet", recursiveFileLookup=True
    )


def start_job(
    spark: SparkSession,
    name: str,
    source_dir: str,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a job from ``JOB_SPECS`` on the shop tables in ``source_dir``; see ``StreamJob.start``."""
    spec = JOB_SPECS[name]
    job = spec.job(spark, output_dir, *read_tables(spark, source_dir, *spec.standing))
    return job.start(
        *(read_parquet_stream(spark, source_dir, table) for table in spec.arriving),
        interval=interval,
    )
