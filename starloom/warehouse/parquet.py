"""A file-based warehouse that stores one Parquet table per subfolder."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.execution import run_concurrently
from starloom.operators.constraints import TableSpec
from starloom.warehouse.tables import StagedFiles, StoredTable


class ParquetWarehouse:
    """A warehouse rooted at ``path``. Any Parquet reader can open ``<path>/<table>`` directly."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._tables: dict[str, StoredTable] = {}

    def _table(self, spec: TableSpec) -> StoredTable:
        if spec.name not in self._tables:
            self._tables[spec.name] = StoredTable.open(
                self.spark, f"{self.path}/{spec.name}"
            )
        return self._tables[spec.name]

    def create_tables(self, specs: Sequence[TableSpec]) -> None:
        tasks = [
            partial(
                StoredTable.create, self.spark, f"{self.path}/{spec.name}", spec.schema
            )
            for spec in specs
        ]
        self._tables.update(
            zip((spec.name for spec in specs), run_concurrently(self.spark, tasks))
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return self._table(spec).read()

    def is_empty(self, spec: TableSpec) -> bool:
        return not self._table(spec).loads() or self.read(spec).isEmpty()

    def stage(self, spec: TableSpec, df: DataFrame) -> StagedFiles:
        return self._table(spec).stage(df)
