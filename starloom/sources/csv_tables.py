"""Read CSV files into typed DataFrames, recording source order in ``src_ord``."""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    expr,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    shiftright,
    size,
    struct,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from starloom.errors import SchemaError
from starloom.execution import materialize
from starloom.functions.columns import as_struct, named
from starloom.functions.csv_text import (
    CsvStyle,
    parse_field,
    inferred_type,
    is_blank,
    split_fields,
    try_parse_as,
    type_rank,
)
from starloom.operators.cleaning import Split
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import with_preceding_sum
from starloom.sources.csv_records import CsvRecords, scan_records
from starloom.sources.shop import POSITION_COLUMN


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    infer_types: bool = True,
    style: CsvStyle = CsvStyle(),
) -> DataFrame:
    """Read one CSV file, or a directory of part files that each have a header.

    Columns in ``schema`` are matched to the header by name, and other columns are ignored. Without a schema,
    all columns are read with inferred types, or as strings if ``infer_types`` is false. Missing trailing
    fields and missing-value tokens become null. Malformed quoting, an extra field or a type mismatch fails
    the job that reads the rows, with the file name and line number in the error.
    """
    scan = scan_records(spark, [path])
    if not scan.header_lines:
        raise SchemaError(f"{path} has no header line")
    if schema is None:
        schema = StructType(
            [
                StructField(name, StringType())
                for name in column_names(scan.header_lines[0])
            ]
        )
        if infer_types:
            schema = infer_schema(
                _parse_or_fail(scan, schema, style).drop(POSITION_COLUMN)
            )
    return _parse_or_fail(scan, as_struct(schema), style)


def read_numbered_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    style: CsvStyle = CsvStyle(),
) -> DataFrame:
    """Read like ``read_csv``, replacing the line number ``src_ord`` with a consecutive, 1-based ``record_no``."""
    return number_records(read_csv(spark, path, schema, style=style))


def number_records(df: DataFrame) -> DataFrame:
    """Replace ``src_ord`` with ``record_no`` without sorting rows. The input is materialized so it is parsed once.

    Each block of 64 lines is aggregated into a bitmask of the lines that start a record. A record's number is the
    count of set bits in all preceding masks, plus those in its own mask up to its line. Rows are shuffled only if the
    masks are too large to broadcast.
    """
    if "record_no" in df.columns:
        raise SchemaError("the table already has a column record_no")
    row = struct(*(named(name) for name in df.columns if name != POSITION_COLUMN))
    lines = materialize(df).select(
        shiftright(POSITION_COLUMN, 6).alias("block"), POSITION_COLUMN, row.alias("row")
    )
    bit_index = f"int({POSITION_COLUMN} & 63)"
    masks = lines.groupBy("block").agg(
        expr(f"bit_or(shiftleft(1L, {bit_index})) AS starts")
    )
    masks = materialize(
        with_preceding_sum(masks, "earlier", bit_count("starts"), ["block"])
    )
    record_no_expr = (
        f"earlier + bit_count(shiftleft(starts, 63 - {bit_index})) AS record_no"
    )
    return lookup_join(lines, masks, "block").selectExpr(record_no_expr, "row.*")


def read_csv_with_quarantine(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | str,
    style: CsvStyle = CsvStyle(),
) -> Split:
    """Read like ``read_csv``, but quarantine malformed records instead of failing, with the reason in ``problem``."""
    parsed_df = _parse_records(scan_records(spark, paths), as_struct(schema), style)
    malformed_text = when(isnotnull("problem"), make_valid_utf8("record_text"))
    records_df = materialize(parsed_df.withColumn("record_text", malformed_text))
    return Split(
        records_df.filter("problem IS NULL").select("row.*"),
        records_df.filter("problem IS NOT NULL").select(
            "file_name", "problem", "record_text"
        ),
    )


def infer_schema(raw_df: DataFrame) -> StructType:
    """Infer the narrowest type (bigint, double or string) that fits each column's non-missing values."""
    has_rows = count("*") > 0
    type_exprs = [
        inferred_type(F.max(type_rank(named(name))), has_rows)
        for name in raw_df.columns
    ]
    types = raw_df.agg(*type_exprs).first()
    return StructType(
        [
            StructField(name, DataType.fromDDL(ddl_type))
            for name, ddl_type in zip(raw_df.columns, types)
        ]
    )


def column_names(header_line: str) -> list[str]:
    """Parse a header into column names, suffixing empty, duplicate or reserved names with their column number."""
    try:
        (fields,) = csv.reader([header_line], strict=True)
    except csv.Error as error:
        raise SchemaError(f"unreadable header line {header_line!r}: {error}") from error
    names, used_names = [], {POSITION_COLUMN, ""}
    for position, name in enumerate(fields or [""], 1):
        while name.lower() in used_names:
            name = f"{name}_{position}"
        used_names.add(name.lower())
        names.append(name)
    return names


def _lookup_by_layout(values: Sequence[int]) -> Column:
    return lit(values[0]) if len(set(values)) == 1 else lit(list(values))[col("layout")]


def _parse_records(scan: CsvRecords, schema: StructType, style: CsvStyle) -> DataFrame:
    """Parse each record into a typed ``row`` struct, with its first parse error, if any, in ``problem``."""
    headers = [column_names(line) for line in scan.header_lines] or [schema.names]
    for header in headers:
        missing_columns = [name for name in schema.names if name not in header]
        if missing_columns:
            raise SchemaError(
                f"no such column: {', '.join(missing_columns)} (the header has {', '.join(header)})"
            )
    fields_by_suffix = {f"_{index}": field for index, field in enumerate(schema)}

    def extract_text(field: StructField) -> Column:
        return parse_field(
            get(
                "fields",
                _lookup_by_layout([header.index(field.name) for header in headers]),
            )
        )

    records = (
        scan.records.filter(~is_blank(col("record_text")))
        if style.skip_blank_lines
        else scan.records
    )
    casts = {
        f"value{suffix}": try_parse_as(col(f"text{suffix}"), field.dataType, style)
        for suffix, field in fields_by_suffix.items()
    }
    parsed_df = (
        records.withColumn("fields", split_fields(col("record_text")))
        .withColumns(
            {
                f"text{suffix}": extract_text(field)
                for suffix, field in fields_by_suffix.items()
            }
        )
        .withColumns(casts)
    )
    parse_error = coalesce(
        when(~is_valid_utf8("record_text"), "not UTF-8"),
        when(isnull("fields"), "broken quoting"),
        when(
            size("fields") > _lookup_by_layout([len(header) for header in headers]),
            "surplus fields",
        ),
        *(
            when(
                expr(f"text{suffix} IS NOT NULL AND value{suffix} IS NULL"),
                f"unreadable {field.name}",
            )
            for suffix, field in fields_by_suffix.items()
            if field.dataType != StringType()
        ),
    )
    row = struct(
        POSITION_COLUMN,
        *(
            col(f"value{suffix}").alias(field.name)
            for suffix, field in fields_by_suffix.items()
        ),
    )
    return parsed_df.select(
        POSITION_COLUMN,
        "file_name",
        "record_text",
        parse_error.alias("problem"),
        row.alias("row"),
    )


def _parse_or_fail(scan: CsvRecords, schema: StructType, style: CsvStyle) -> DataFrame:
    # Expand the struct with a generator so column pruning and filter pushdown cannot bypass the check.
    error_expr = "raise_error(concat(file_name, ', line ', src_ord, ': ', problem))"
    return _parse_records(scan, schema, style).selectExpr(
        f"inline(array(if(problem IS NULL, row, {error_expr})))"
    )
