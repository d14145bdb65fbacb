"""Pre-ingestion checks on raw CSV records stored in tables.

``files`` has ``file_name`` and ``header_line`` columns. ``records`` has ``file_name`` and ``record_text`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, expr, posexplode

from starloom.functions.csv_text import (
    parse_field,
    inferred_type,
    is_blank,
    split_fields,
    type_rank,
    unquote,
)
from starloom.operators.joins import lookup_join
from starloom.sources.csv_folder import EXTENSION


def filter_current_exports(files: DataFrame) -> DataFrame:
    """Return the files that a folder ingest reads, excluding backups, other extensions and subfolders."""
    file_name = col("file_name")
    return files.filter(file_name.endswith(EXTENSION) & ~file_name.contains("/"))


def _with_fields(files: DataFrame, records: DataFrame) -> DataFrame:
    widths = files.select(
        "file_name", array_size(split_fields(col("header_line"))).alias("width")
    )
    return lookup_join(records, widths, "file_name", "inner").withColumn(
        "fields", split_fields(col("record_text"))
    )


def malformed_records(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return the records that do not match their header, with their ``field_count``.

    ``problem`` is ``broken`` for invalid quoting, ``long`` for extra fields and ``short`` for missing fields.
    """
    problem_sql = """CASE WHEN fields IS NULL THEN array('broken')
                      WHEN size(fields) > width THEN array('long')
                      WHEN size(fields) < width THEN array('short') END"""
    # Exploding drops the valid records. A filter would be pushed down and split each record several times.
    malformed = _with_fields(files, records).selectExpr(
        "*", f"explode({problem_sql}) AS problem"
    )
    return malformed.withColumn("field_count", array_size("fields")).drop(
        "fields", "width"
    )


def infer_column_types(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per header column, with its ``present_count`` and the ``inferred_type`` of all its values.

    As in the CSV reader, blank lines are skipped, and invalid quoting or extra fields fail the job.
    """
    validated_sql = "if(array_size(fields) <= width, fields, raise_error('malformed record in ' || file_name))"
    column_stats = (
        _with_fields(files, records.filter(~is_blank(col("record_text"))))
        .selectExpr("file_name", f"posexplode({validated_sql}) AS (position, field)")
        .withColumn("value", parse_field(col("field")))
        .groupBy("file_name", "position")
        .agg(
            count("value").alias("present"),
            F.max(type_rank(col("value"))).alias("widest"),
        )
    )
    columns = files.select(
        "file_name",
        posexplode(split_fields(col("header_line"))).alias("position", "name"),
    )
    has_records = count("present").over(Window.partitionBy("file_name")) > 0
    return columns.join(column_stats, ["file_name", "position"], "left").select(
        "file_name",
        expr("position + 1 AS column_no"),
        unquote(col("name")).alias("column_name"),
        inferred_type(col("widest"), has_records).alias("inferred_type"),
        expr("coalesce(present, 0) AS present_count"),
    )
