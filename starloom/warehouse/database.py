"""A warehouse backed by a relational database, accessed through JDBC.

Spark's JDBC writer commits per task, so a failed write would leave a partially loaded table. Executors therefore
write to a staging table in parallel, and the database copies it into the target in one transaction.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from starloom import storage
from starloom.errors import StorageError
from starloom.operators.constraints import ColumnSpec, TableSpec, conform_to_schema
from starloom.warehouse.dialects import DERBY, STANDARD, staging_table, travels_as_text

# Pages and log buffers sized for bulk loads. Existing JVM system properties take precedence.
EMBEDDED_SETTINGS = {
    "derby.storage.pageSize": "32768",
    "derby.storage.pageCacheSize": "4000",
    "derby.storage.logBufferSize": "1048576",
    "derby.storage.checkpointInterval": "134217728",
    "derby.storage.indexStats.auto": "false",
}
JDBC_SETTING_PREFIX = "spark.starloom.jdbc."


def get_connection_settings(spark: SparkSession) -> dict[str, str]:
    """Return the session's ``spark.starloom.jdbc.*`` settings with the prefix removed."""
    settings = spark.conf.getAll
    return {
        name.removeprefix(JDBC_SETTING_PREFIX): settings[name]
        for name in settings
        if name.startswith(JDBC_SETTING_PREFIX)
    }


class DatabaseWarehouse:
    """Manages tables with a primary key in the database at ``url``.

    ``properties`` are the JDBC connection properties, such as ``user`` and ``password``. Spark reads or writes
    a table through at most ``connections`` connections.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections
        self.dialect = DERBY if url.startswith("jdbc:derby:") else STANDARD
        self._fresh_tables: set[str] = set()
        self._write_lock = Lock()

    @classmethod
    def from_settings(cls, spark: SparkSession) -> DatabaseWarehouse | None:
        """The database at ``spark.starloom.jdbc.url``, if that is set.

        The other settings with that prefix, such as ``spark.starloom.jdbc.user``, are connection properties.
        """
        properties = get_connection_settings(spark)
        return (
            cls(spark, properties.pop("url"), properties)
            if "url" in properties
            else None
        )

    @classmethod
    def embedded(cls, spark: SparkSession, db_dir: str) -> DatabaseWarehouse:
        """Create an embedded Derby warehouse in local ``db_dir``. It needs no server, but only this process can open it."""
        master = spark.sparkContext.master
        location = urlparse(db_dir)
        if master.partition("[")[0] != "local" or location.scheme not in ("", "file"):
            raise StorageError(
                "executors cannot reach an embedded database; give the JDBC URL of a shared one"
            )
        storage.make_folder(spark, db_dir)
        system_properties = spark._jvm.java.lang.System.getProperties()
        for name, value in {
            **EMBEDDED_SETTINGS,
            "derby.stream.error.file": f"{location.path}/derby.log",
        }.items():
            system_properties.putIfAbsent(name, value)
        return cls(
            spark, f"jdbc:derby:{location.path}/database;create=true", connections=4
        )

    def table_names(self) -> set[str]:
        """Return the lowercase names of the tables in the connection's schema."""
        names = set()
        with self._transaction() as connection:
            result_set = connection.getMetaData().getTables(
                connection.getCatalog(), connection.getSchema(), "%", None
            )
            while result_set.next():
                names.add(result_set.getString("TABLE_NAME").lower())
        return names

    def execute(self, *statements: str) -> None:
        """Run SQL statements in one transaction."""
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    def create_tables(self, specs: Sequence[TableSpec]) -> None:
        existing = self.table_names()
        missing_specs = [spec for spec in specs if spec.name.lower() not in existing]
        drop_stale_staging = [
            f"DROP TABLE {name}"
            for name in map(staging_table, specs)
            if name in existing
        ]
        self.execute(
            *drop_stale_staging, *map(self.dialect.create_table, missing_specs)
        )
        self._fresh_tables.update(spec.name for spec in missing_specs)

    def is_empty(self, spec: TableSpec) -> bool:
        return self._value(f"SELECT MIN({spec.primary_key}) FROM {spec.name}") is None

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table in parallel, partitioned by primary key range."""
        key = spec.primary_key
        min_key, max_key = (
            int(self._value(f"SELECT {agg}({key}) FROM {spec.name}") or 0)
            for agg in ("MIN", "MAX")
        )
        select_list = ", ".join(
            (
                f"CAST({column.name} AS VARCHAR(64)) AS {column.name}"
                if travels_as_text(column)
                else column.name
            )
            for column in spec.columns
        )
        num_partitions = min(self.connections, max_key - min_key + 1)
        query = f"(SELECT {select_list} FROM {spec.name}) stored_rows"
        df = self.spark.read.jdbc(
            self.url,
            query,
            key,
            min_key,
            max_key + 1,
            num_partitions,
            properties=self.properties,
        )
        return df.select(
            *(
                col(column.name).cast(column.data_type).alias(column.name)
                for column in spec.columns
            )
        )

    def stage(self, spec: TableSpec, df: DataFrame) -> StagedRows:
        schema = StructType(
            [
                StructField(column.name, self.dialect.stored_type(column))
                for column in spec.columns
            ]
        )
        string_casts = {
            column.name: col(column.name).cast("string")
            for column in filter(travels_as_text, spec.columns)
        }
        staging_df = conform_to_schema(df, schema).withColumns(string_casts)
        staged = StagedRows(self, spec, staging_table(spec), staging_df.count())
        with self._write_lock:
            try:
                writer = staging_df.write.options(
                    numPartitions=self.connections, batchsize=10_000
                )
                writer.jdbc(self.url, staged.table, properties=self.properties)
            except Exception:
                staged.discard()
                raise
        return staged

    def publish(self, staged: StagedRows) -> None:
        """Copy a staging table into its target in one transaction."""
        spec = staged.spec
        # A task retried after committing stages its rows twice. Keys are unique, so DISTINCT safely deduplicates them.
        has_duplicates = (
            int(self._value(f"SELECT COUNT(*) FROM {staged.table}")) > staged.row_count
        )
        columns_to_widen = [
            column
            for column in spec.columns
            if self._needs_more_units(column, staged.table)
        ]
        # Constraints are disabled only within this transaction, and only for the first load of a newly created table.
        self.execute(
            *self.dialect.copy_staged(
                spec, has_duplicates, spec.name in self._fresh_tables, columns_to_widen
            )
        )
        self._fresh_tables.discard(spec.name)

    def _needs_more_units(self, column: ColumnSpec, table: str) -> bool:
        """Return whether validated text fits the column in characters but exceeds it in the database's length units."""
        if (
            not column.max_length
            or travels_as_text(column)
            or self.dialect.units_per_character == 1
        ):
            return False
        return (
            int(self._value(f'SELECT MAX(LENGTH("{column.name}")) FROM {table}') or 0)
            > column.max_length
        )

    def _value(self, query: str) -> str | None:
        with self._transaction() as connection:
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            return result_set.getString(1)

    @contextmanager
    def _transaction(self) -> Iterator:
        # Use the same connection factory as Spark's writer so that JDBC drivers added with --jars are found.
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {**self.properties, "url": self.url, "dbtable": "unused"}
        )
        options = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )(settings)
        dialect = getattr(jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(self.url)
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


@dataclass(frozen=True)
class StagedRows:
    """A staging table ready to be copied into the target table defined by ``spec``."""

    warehouse: DatabaseWarehouse
    spec: TableSpec
    table: str
    row_count: int

    def publish(self) -> None:
        self.warehouse.publish(self)

    def discard(self) -> None:
        if self.table in self.warehouse.table_names():
            self.warehouse.execute(f"DROP TABLE {self.table}")
