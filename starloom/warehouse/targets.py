"""Select a warehouse implementation from a target URL or path."""

from __future__ import annotations

from pyspark.sql import SparkSession

from starloom.warehouse.database import DatabaseWarehouse, get_connection_settings
from starloom.warehouse.loader import Warehouse
from starloom.warehouse.parquet import ParquetWarehouse


def open_warehouse(spark: SparkSession, target: str) -> Warehouse:
    """Open a database warehouse for a JDBC URL, or a Parquet warehouse for a folder path.

    JDBC connection properties come from the session's ``spark.starloom.jdbc.*`` settings, which keeps
    passwords off the command line and lets Spark redact them.
    """
    if not target.startswith("jdbc:"):
        return ParquetWarehouse(spark, target)
    properties = {
        name: value
        for name, value in get_connection_settings(spark).items()
        if name != "url"
    }
    return DatabaseWarehouse(spark, target, properties)
