"""Parquet tables with atomic loads.

A table is a folder partitioned by ``load``. Spark writes each load to a hidden staging folder, and a single rename
publishes it as the next partition, so readers never see a partial load. Published files are immutable.
This requires a file system with atomic folder renames, and only one writer per table at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from starloom import storage
from starloom.errors import SchemaError, StorageError
from starloom.execution import (
    estimate_size_bytes,
    fits_broadcast,
    materialize,
    table_writer,
)
from starloom.functions.columns import as_struct, named
from starloom.functions.packed_keys import pack_keys, text_keys, unpack_keys
from starloom.operators.cleaning import select_columns
from starloom.operators.constraints import conform_to_schema
from starloom.operators.joins import lookup_join
from starloom.operators.keys import keep_last

LOAD = "load"
DELETED = "is_deleted"
SNAPSHOT_INTERVAL = 64
CHANGES_ONLY = "_CHANGES_ONLY"


@dataclass(frozen=True)
class StagedFiles:
    """A load in a staging folder, not yet visible to readers."""

    spark: SparkSession
    folder: storage.TempFolder
    destination: str

    def filled_by(self, write: Callable[[str], None]) -> StagedFiles:
        """Call ``write`` with the staging path, cleaning up any partial output on failure."""
        try:
            write(self.folder.path)
        except Exception:
            self.discard()
            raise
        return self

    def publish(self) -> None:
        storage.move(self.spark, self.folder.path, self.destination)

    def discard(self) -> None:
        """Delete the staged files. This is a no-op after ``publish``."""
        self.folder.remove()


class StoredTable:
    """An append-only table. Load 0 is empty and defines the schema."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> StoredTable:
        """Open the existing table at ``path``."""
        return cls(
            spark,
            path,
            spark.read.parquet(storage.literal_path(f"{path}/{LOAD}=0")).schema,
        )

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, schema: StructType | str
    ) -> StoredTable:
        """Create the table if it does not exist. An existing table keeps its schema and rows."""
        if storage.exists(spark, f"{path}/{LOAD}=0"):
            return cls.open(spark, path)
        if storage.exists(spark, path) and not all(
            entry.is_hidden for entry in storage.list_folder(spark, path)
        ):
            raise StorageError(f"{path} holds files, but is not a table of this kind")
        struct = as_struct(schema)
        if LOAD in struct.names:
            raise SchemaError(f"the column name {LOAD} is reserved")
        table = cls(
            spark,
            path,
            StructType([StructField(field.name, field.dataType) for field in struct]),
        )
        table.append(spark.range(0).select(), load=0)
        return table

    def loads(self) -> list[int]:
        """Return the published load IDs in ascending order, excluding the schema-only load 0."""
        name_parts = (
            entry.name.partition("=")
            for entry in storage.list_folder(self.spark, self.path)
        )
        return sorted(
            int(load_id)
            for prefix, _, load_id in name_parts
            if prefix == LOAD and load_id != "0"
        )

    def next_load(self) -> int:
        return max(self.loads(), default=0) + 1

    def has_load(self, load: int) -> bool:
        return storage.exists(self.spark, self.folder_of(load))

    def read(
        self, loads: Sequence[int] | None = None, with_load: bool = False
    ) -> DataFrame:
        """Read the given loads, or all currently published loads by default."""
        reader = self.spark.read.schema(
            StructType([*self.schema]).add(LOAD, "long")
        ).option("basePath", self.path)
        folders = (
            [self.path]
            if loads is None
            else [self.folder_of(load) for load in loads or [0]]
        )
        df = reader.parquet(*map(storage.literal_path, folders))
        return df if with_load else df.drop(LOAD)

    def stage(self, df: DataFrame, load: int | None = None) -> StagedFiles:
        """Conform ``df`` to the table schema by column name and write it to a hidden staging folder."""
        conformed_df = conform_to_schema(df, self.schema)
        load_id = self.next_load() if load is None else load
        staged = StagedFiles(
            self.spark,
            storage.TempFolder(self.spark, self.path, "_staging"),
            self.folder_of(load_id),
        )
        return staged.filled_by(table_writer(conformed_df).parquet)

    def append(self, df: DataFrame, load: int | None = None) -> None:
        """Append ``df`` atomically. Repeating a call with the same ``load`` ID is a no-op."""
        if load is None or not self.has_load(load):
            self.stage(df, load).publish()

    def append_absent(self, df: DataFrame) -> None:
        """Idempotently append the distinct rows of ``df`` that are not already in the table."""
        self.append(conform_to_schema(df, self.schema).subtract(self.read()))

    def folder_of(self, load: int) -> str:
        return f"{self.path}/{LOAD}={load}"


class KeyedTable:
    """A merge-on-read table with one row per key, using null-safe key equality.

    A merge appends only the changed rows, and ``read`` returns the latest version of each key. To bound read cost,
    every ``SNAPSHOT_INTERVAL``-th load after the first compacts the table into a full snapshot, provided that the
    changes since the previous snapshot have reached its size. Compaction then costs no more than writing the changes.
    Loads before the latest snapshot are no longer read.
    """

    def __init__(self, log: StoredTable, key: Sequence[str]):
        self.log, self.key = log, list(key)
        self.columns = [name for name in log.schema.names if name != DELETED]

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
    ) -> KeyedTable:
        """Open the table, creating it if it does not exist."""
        return cls(
            StoredTable.create(
                spark, path, StructType([*as_struct(schema)]).add(DELETED, "boolean")
            ),
            key,
        )

    def has_load(self, load: int) -> bool:
        return self.log.has_load(load)

    def merge(
        self,
        upserts_df: DataFrame,
        load: int | None = None,
        withdrawn: DataFrame | None = None,
    ) -> None:
        """Atomically upsert the rows in ``upserts_df`` and delete those in ``withdrawn``.

        Keys must be unique across both inputs combined. Repeating a ``load`` ID is a no-op.
        """
        load = self.log.next_load() if load is None else load
        changes_df = upserts_df.withColumn(DELETED, lit(False))
        if withdrawn is not None:
            changes_df = changes_df.unionByName(
                withdrawn.withColumn(DELETED, lit(True))
            )
        if self.has_load(load):
            return
        snapshot_due = load > 1 and load % SNAPSHOT_INTERVAL == 1
        should_compact = snapshot_due and self._has_doubled()
        if should_compact:
            changes_df = materialize(conform_to_schema(changes_df, self.log.schema))
            changes_df = self._overlay(
                self.read().withColumn(DELETED, lit(False)), changes_df, changes_df
            )
        staged = self.log.stage(changes_df, load)
        if snapshot_due and not should_compact:
            storage.write_new_file(
                self.log.spark, f"{staged.folder.path}/{CHANGES_ONLY}", b""
            )
        staged.publish()

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows. Later merges do not affect the returned DataFrame.

        ``keys_df`` holds distinct values of one key column. Stored versions are filtered to these keys
        before deduplication, so looking up a small batch only costs a scan.
        """
        loads = self._live_loads()

        def scan(load_ids: Sequence[int]) -> DataFrame:
            df = self.log.read(load_ids, with_load=True)
            return (
                df
                if keys_df is None
                else lookup_join(
                    df, keys_df, *keys_df.columns, "left_semi", null_safe=True
                )
            )

        def get_latest_versions(versions_df: DataFrame) -> DataFrame:
            string_keys = text_keys(self.key, versions_df)
            packed_df = pack_keys(versions_df, string_keys).repartition(
                *map(named, self.key)
            )
            return unpack_keys(keep_last(packed_df, self.key, [LOAD]), string_keys)

        current_df = scan(loads[:1]).filter(f"NOT {DELETED}")
        if len(loads) > 1:
            changes_df = scan(loads[1:])
            if keys_df is not None or fits_broadcast(
                select_columns(changes_df, self.key)
            ):
                current_df = self._overlay(
                    current_df, changes_df, get_latest_versions(changes_df)
                )
            else:
                # The base snapshot must be shuffled anyway, and _overlay would shuffle the changes twice.
                current_df = get_latest_versions(scan(loads)).filter(f"NOT {DELETED}")
        return current_df.drop(DELETED, LOAD)

    def _has_doubled(self) -> bool:
        loads = self._live_loads()
        return estimate_size_bytes(self.log.read(loads[1:])) >= estimate_size_bytes(
            self.log.read(loads[:1])
        )

    def _is_snapshot(self, load: int) -> bool:
        marker_path = f"{self.log.folder_of(load)}/{CHANGES_ONLY}"
        return load % SNAPSHOT_INTERVAL == 1 and not storage.exists(
            self.log.spark, marker_path
        )

    def _live_loads(self) -> list[int]:
        loads = self.log.loads()
        latest_snapshot = next(filter(self._is_snapshot, reversed(loads)), 0)
        return [load for load in loads if load >= latest_snapshot]

    def _overlay(
        self, base_df: DataFrame, changes_df: DataFrame, latest_df: DataFrame
    ) -> DataFrame:
        """Replace the base rows whose keys appear in ``changes_df`` with the non-deleted rows of ``latest_df``.

        ``base_df`` is not shuffled as long as the changed keys are small enough to broadcast.
        """
        aliases = {name: f"_key_{i}" for i, name in enumerate(self.key)}
        conditions = [
            named(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
        ]
        unchanged_df = base_df.join(
            select_columns(changes_df, self.key).toDF(*aliases.values()),
            conditions,
            "left_anti",
        )
        return unchanged_df.unionByName(latest_df.filter(f"NOT {DELETED}"))
