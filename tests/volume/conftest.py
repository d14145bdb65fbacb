"""Fixtures for testing a job's shuffle volume and intermediate writes."""

from pathlib import Path
from typing import NamedTuple
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from starloom.functions.columns import as_struct
from starloom.operators.constraints import conform_to_schema
from starloom.sources.shop import NATURAL_KEYS, SCHEMAS, read_shop
from tests.helpers import get_physical_plan


class RecordedWrite(NamedTuple):
    types: dict[str, str]
    plan: str
    rows: int
    is_step: bool

    @property
    def text_keys(self) -> set[str]:
        return {key for key in NATURAL_KEYS if self.types.get(key) == "string"}


@pytest.fixture
def writes(monkeypatch) -> list[RecordedWrite]:
    """Record every Parquet table written during the test."""
    original_write = DataFrameWriter.parquet
    recorded_writes = []

    def write_and_record(writer, path):
        original_write(writer, path)
        df, folder = writer._df, Path(urlparse(path).path)
        row_count = sum(
            pq.read_metadata(file).num_rows for file in folder.glob("*.parquet")
        )
        recorded_writes.append(
            RecordedWrite(
                dict(df.dtypes),
                get_physical_plan(df),
                row_count,
                folder.name.startswith("step-"),
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    return recorded_writes


@pytest.fixture(scope="session")
def hashed_folder(spark, tmp_path_factory) -> str:
    """Write synthetic shop data with MD5 keys: 100 unique customers, 300 orders (3 items, 1 payment, 1 review each)."""
    order_id_expr = "md5('o' || id % 300) AS order_id"
    customer_id_expr = "md5('c' || id) AS customer_id"
    product_id_expr = "md5('p' || id % 40) AS product_id"
    timestamp_expr = "timestamp_ntz'2024-01-01' AS order_purchase_timestamp"
    table_specs = {
        "shop_products": (40, product_id_expr, "'toys' AS product_category_name"),
        "shop_customers": (
            300,
            customer_id_expr,
            "md5('u' || id % 100) AS customer_unique_id",
        ),
        "shop_orders": (
            300,
            order_id_expr,
            customer_id_expr,
            "'shipped' AS order_status",
            timestamp_expr,
        ),
        "shop_order_items": (900, order_id_expr, product_id_expr),
        "shop_order_payments": (300, order_id_expr, "'voucher' AS payment_type"),
        "shop_order_reviews": (300, order_id_expr),
    }
    folder = tmp_path_factory.mktemp("hashed")
    for name, (row_count, *columns) in table_specs.items():
        df = conform_to_schema(
            spark.range(row_count).selectExpr("id AS src_ord", *columns),
            as_struct(SCHEMAS[name]),
        )
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture
def hashed_shop(spark, hashed_folder):
    return read_shop(spark, hashed_folder)
