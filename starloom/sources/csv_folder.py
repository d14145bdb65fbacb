"""Expose a folder of CSV exports as a catalog of named tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, lit
from pyspark.sql.types import StructType

from starloom import storage
from starloom.errors import SchemaError
from starloom.execution import run_concurrently, create_local_df, union_all
from starloom.functions.columns import named
from starloom.functions.csv_text import CsvStyle
from starloom.sources.csv_tables import read_csv
from starloom.sources.shop import POSITION_COLUMN

EXTENSION = ".csv"

_SUMMARY_SCHEMA = "table_name string, file_name string, column_count int, row_count bigint, missing_cells bigint"


def table_name(file_name: str) -> str:
    """The table that a file holds: ``shop_order_items_dataset.csv`` holds ``order_items``.

    The first part of the name is the shop's and the next two are the table's, unless the name ends there in
    ``dataset``. A name with fewer than three parts is kept whole.
    """
    stem = file_name.removesuffix(EXTENSION)
    parts = stem.split("_")
    if len(parts) < 3:
        return stem
    return parts[1] if parts[2:] == ["dataset"] else "_".join(parts[1:3])


class CsvFolder:
    """Catalog of a folder's top-level ``.csv`` files, keyed by table name. Tables are read on demand.

    An export written in parallel may be a folder of part files under the same name. Spark ignores files whose
    names start with a dot or an underscore, so these are read in place under an alias, unless ``skip_hidden``
    is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        style: CsvStyle = CsvStyle(),
        skip_hidden: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.style = style
        self.skip_hidden = skip_hidden
        self.files: dict[str, storage.FileEntry] = {}
        for entry in filter(self._is_export, storage.list_folder(spark, folder)):
            name = table_name(entry.name)
            if name in self.files:
                raise SchemaError(
                    f"{self.files[name].name} and {entry.name} both hold the table {name}"
                )
            self.files[name] = entry

    def _is_export(self, entry: storage.FileEntry) -> bool:
        if not entry.name.endswith(EXTENSION) or (self.skip_hidden and entry.is_hidden):
            return False
        return not entry.is_folder or storage.has_part_files(self.spark, entry.path)

    def read(
        self,
        name: str,
        schema: StructType | str | None = None,
        infer_types: bool = True,
    ) -> DataFrame:
        """Read a table by name; see ``read_csv``."""
        if name not in self.files:
            raise SchemaError(f"{self.folder} has no file for the table {name}")
        path = storage.visible_path(self.spark, self.files[name])
        return read_csv(
            self.spark, path, schema, infer_types=infer_types, style=self.style
        )

    def read_all(
        self,
        schemas: Mapping[str, StructType | str] | None = None,
        infer_types: bool = True,
    ) -> dict[str, DataFrame]:
        """Read all tables into a dict keyed by name, applying any schemas given in ``schemas``."""
        read_tasks = [
            partial(self.read, name, (schemas or {}).get(name), infer_types)
            for name in self.files
        ]
        return dict(zip(self.files, run_concurrently(self.spark, read_tasks)))

    def summary(self) -> DataFrame:
        """Return one row per table with its file name and its column, row and missing-cell counts."""
        summaries = [create_local_df(self.spark, [], _SUMMARY_SCHEMA)]
        for name, df in self.read_all(infer_types=False).items():
            cells = array(
                *(named(column) for column in df.columns if column != POSITION_COLUMN)
            )
            counts = df.select(cells.alias("cells")).agg(
                lit(name).alias("table_name"),
                lit(self.files[name].name).alias("file_name"),
                lit(len(df.columns) - 1).alias("column_count"),
                expr("count(*) AS row_count"),
                expr(
                    "coalesce(sum(size(cells) - size(array_compact(cells))), 0) AS missing_cells"
                ),
            )
            summaries.append(counts)
        return union_all(summaries)
