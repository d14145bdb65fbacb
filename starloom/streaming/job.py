"""Base classes for streaming jobs, with exactly-once writes and one directory for tables and checkpoints."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, unix_millis
from pyspark.sql.streaming import StreamingQuery

from starloom import storage
from starloom.errors import StorageError
from starloom.execution import scratch_scope
from starloom.session import changed_settings
from starloom.warehouse.tables import KeyedTable

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
DEFAULT_SHUFFLE_PARTITIONS = 8


class StreamJob(ABC):
    """A streaming job that writes to tables under ``output_dir`` and resumes from any checkpoint there.

    Each micro-batch is written to every table it changes with its batch number as the load id. When Spark replays
    a batch after a failure, tables that already have that load skip it. Batch numbers are only valid for the lifetime
    of the checkpoint, so a job whose checkpoint was lost or reset fails instead of writing.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark, self.folder = spark, output_dir

    def plan(self, source: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""
        return source

    @abstractmethod
    def apply(self, batch_df: DataFrame, load_id: int) -> None:
        """Write one micro-batch. Must be idempotent for a given ``load_id``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    def start(self, *sources: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval``, such as "1 minute". If omitted, process all available data and stop."""
        writer = (
            self.plan(*sources)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._handle)
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, *sources: DataFrame) -> None:
        """Process all data that has arrived since the last run, then return."""
        self.start(*sources).awaitTermination()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self._record_progress(batch_id)
        with scratch_scope():
            self.apply(batch_df, batch_id + 1)

    def _record_progress(self, batch_id: int) -> None:
        """Record the query id and latest batch id in the name of a marker directory next to the tables."""
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        marker_dir = f"{self.folder}/written_by"
        marker_name = f"{query_id}_{batch_id}"
        storage.make_folder(self.spark, marker_dir)
        markers = storage.list_folder(self.spark, marker_dir)
        if not markers:
            storage.make_folder(self.spark, f"{marker_dir}/{marker_name}")
        elif markers[0].name != marker_name:
            last_query_id, _, last_batch_id = markers[0].name.rpartition("_")
            if last_query_id != query_id or int(last_batch_id) > batch_id:
                raise StorageError(
                    f"{self.folder}/progress does not belong to these tables; restore it or start anew"
                )
            storage.move(self.spark, markers[0].path, f"{marker_dir}/{marker_name}")


class StatefulJob(StreamJob):
    """A job with a stateful aggregation, so each batch looks up state by key instead of scanning history.

    There is no watermark, because late rows must never be dropped. ``apply`` must evaluate its batch exactly once,
    even on replay, or Spark will not commit the state.
    """

    output_mode = "update"

    def state_settings(self) -> dict[str, str]:
        """Return the session settings for the state store. Spark pins them when the job first starts.

        Unless the session overrides them, state is stored off-heap in RocksDB and partitioned across all cores.
        """
        num_partitions = max(
            DEFAULT_SHUFFLE_PARTITIONS, self.spark.sparkContext.defaultParallelism
        )
        defaults = {
            STATE_STORE_SETTING: ROCKSDB_STATE_STORE,
            PARTITIONS_SETTING: str(num_partitions),
        }
        return {
            name: self.spark.conf.get(name, value) for name, value in defaults.items()
        }

    def start(self, *sources: DataFrame, interval: str | None = None) -> StreamingQuery:
        with changed_settings(self.spark, self.state_settings()):
            return super().start(*sources, interval=interval)


def batch_timestamp() -> Column:
    """Return the current micro-batch's original start time in epoch milliseconds. It is unchanged on replay."""
    return unix_millis(current_timestamp())


class AggregationJob(StatefulJob):
    """A streaming aggregation that upserts changed groups into a table after each batch."""

    table_name: str
    schema: str
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.table = KeyedTable.create(
            spark, f"{output_dir}/{self.table_name}", self.schema, self.key
        )

    def apply(self, batch_df: DataFrame, load_id: int) -> None:
        if self.table.has_load(load_id):
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.merge(batch_df, load_id)

    def read(self) -> DataFrame:
        return self.table.read()
