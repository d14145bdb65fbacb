"""Export tables for PostgreSQL as bulk-load files, with a ``psql`` script that creates and loads the tables.

No database connection is made. Executors write the files in parallel in ``COPY`` text format, which loads much faster
than JDBC inserts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    replace,
    rpad,
    split,
    transform,
    when,
)
from pyspark.sql.types import DecimalType, StringType, TimestampNTZType

from starloom import storage
from starloom.errors import StorageError
from starloom.operators.constraints import ColumnSpec, TableSpec, conform_to_schema
from starloom.warehouse.dialects import STANDARD
from starloom.warehouse.tables import StagedFiles

LOAD_SCRIPT_NAME = "load.sql"
NULL = r"\N"
# COPY escape sequences for field and line delimiters. Backslashes are escaped by doubling.
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}


class DumpWarehouse:
    """A dump in a new folder at ``path``, with one subfolder of data files per non-empty table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def create_tables(self, specs: Sequence[TableSpec]) -> None:
        if storage.exists(self.spark, f"{self.path}/{LOAD_SCRIPT_NAME}"):
            raise StorageError(f"{self.path} holds a finished dump")
        storage.make_folder(self.spark, self.path)

    def is_empty(self, spec: TableSpec) -> bool:
        return not storage.exists(self.spark, self._folder(spec))

    def lines(self, spec: TableSpec) -> DataFrame:
        """Read a table's data files as raw text into a single ``line`` column."""
        folders = (
            [] if self.is_empty(spec) else [storage.literal_path(self._folder(spec))]
        )
        return self.spark.read.schema("line string").text(folders, lineSep="\n")

    def read(self, spec: TableSpec) -> DataFrame:
        split_df = self.lines(spec).select(split("line", "\t").alias("values"))
        return split_df.select(
            *(
                _parse_column(col("values")[i], column)
                for i, column in enumerate(spec.columns)
            )
        )

    def stage(self, spec: TableSpec, df: DataFrame) -> StagedFiles:
        lines_df = conform_to_schema(df, spec.schema).select(
            concat_ws("\t", *map(_serialize_column, spec.columns))
        )
        staged = StagedFiles(
            self.spark,
            storage.TempFolder(self.spark, self.path, "_staging"),
            self._folder(spec),
        )
        return staged.filled_by(lines_df.write.text)

    def write_script(self, specs: Sequence[TableSpec]) -> None:
        """Finalize the dump by writing the load script.

        The script must be run from the dump folder. It loads the tables in order, one transaction per table.
        """
        create_statements = [
            f"{STANDARD.create_table(spec, if_absent=True)};" for spec in specs
        ]
        script = [
            r"\set ON_ERROR_STOP on",
            r"\encoding UTF8",
            "BEGIN;",
            *create_statements,
            "COMMIT;",
        ]
        for spec in specs:
            if not self.is_empty(spec):
                entries = storage.list_folder(self.spark, self._folder(spec))
                files = [entry.name for entry in entries if not entry.is_hidden]
                target = f"{spec.name} ({', '.join(spec.column_names)})"
                script += [
                    "BEGIN;",
                    *(rf"\copy {target} FROM '{spec.name}/{name}'" for name in files),
                    "COMMIT;",
                ]
        storage.write_new_file(
            self.spark,
            f"{self.path}/{LOAD_SCRIPT_NAME}",
            "".join(f"{line}\n" for line in script).encode(),
        )

    def _folder(self, spec: TableSpec) -> str:
        return f"{self.path}/{spec.name}"


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda acc, old: replace(acc, lit(old), lit(replacements[old])),
        replacements,
        text,
    )


def _serialize_column(column: ColumnSpec) -> Column:
    # Unlike cast, try_cast never formats decimals in scientific notation, regardless of the session config.
    text = col(column.name).try_cast("string")
    if isinstance(column.data_type, StringType):
        text = _replace_all(text, {"\\": r"\\", **ESCAPES})
    elif isinstance(column.data_type, DecimalType):
        text = regexp_replace(text, r"\.0+$|(\.[0-9]*[1-9])0+$", "$1")
    elif isinstance(column.data_type, TimestampNTZType):
        text = rpad(
            when(text.contains("."), text).otherwise(concat(text, lit("."))), 26, "0"
        )
    return coalesce(text, lit(NULL))


def _parse_column(value: Column, column: ColumnSpec) -> Column:
    text = when(value != NULL, value)
    if isinstance(column.data_type, StringType):
        unescapes = {escape: character for character, escape in ESCAPES.items()}
        text = array_join(
            transform(split(text, r"\\\\"), lambda part: _replace_all(part, unescapes)),
            "\\",
        )
    return text.cast(column.data_type).alias(column.name)
