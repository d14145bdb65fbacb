"""Streaming ingestion of CSV files from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.functions.csv_text import CsvStyle
from starloom.sources.csv_tables import read_csv_with_quarantine
from starloom.sources.shop import POSITION_COLUMN
from starloom.streaming.job import StreamJob
from starloom.warehouse.tables import StoredTable

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def stream_file_paths(
    spark: SparkSession,
    source_dir: str,
    pattern: str = "*.csv",
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream the ``path`` of each new file under ``source_dir`` without reading its contents.

    Files must be fully written before they are moved into the directory.
    """
    options = {
        "pathGlobFilter": pattern,
        "recursiveFileLookup": "true",
        "maxFilesPerTrigger": str(files_per_batch),
    }
    return spark.readStream.load(
        source_dir, "binaryFile", _BINARY_FILE_SCHEMA, **options
    ).select("path")


class CsvIngest(StreamJob):
    """Ingests the files from ``stream_file_paths`` exactly once and quarantines malformed records.

    Spark's file source tracks which files are new. The batch reader then parses them, so streaming ingestion also
    matches columns by name against each file's header and splits large files across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        schema: StructType | str,
        style: CsvStyle = CsvStyle(),
    ):
        super().__init__(spark, output_dir)
        self.style = style
        self.records = StoredTable.create(spark, f"{output_dir}/records", schema)
        self.quarantine = StoredTable.create(
            spark,
            f"{output_dir}/unreadable_records",
            "file_name string, problem string, record_text string",
        )

    def apply(self, batch_df: DataFrame, load_id: int) -> None:
        paths = [row.path for row in batch_df.collect()]
        if paths:
            valid_df, malformed_df = read_csv_with_quarantine(
                self.spark, paths, self.records.schema, self.style
            )
            self.records.append(valid_df.drop(POSITION_COLUMN), load_id)
            self.quarantine.append(malformed_df, load_id)

    def read(self) -> DataFrame:
        return self.records.read()
