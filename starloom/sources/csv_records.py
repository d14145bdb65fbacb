"""Split CSV files into ordered records, in parallel.

Spark's CSV source either splits a file across tasks or honours line breaks in quoted fields, never both, and it does
not expose record positions. This module reads files as lines, which can be split across any number of tasks. A first
scan reduces each file split to its line count and the few lines with an odd number of quotes. A multiline record
runs from one such line that opens a quoted field to the next, which must close it. Any other line is a record by
itself, so a stray quote corrupts at most one record.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    every,
    expr,
    lag,
    left,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from starloom.errors import SchemaError
from starloom.execution import estimate_size_bytes, materialize
from starloom.functions.csv_text import (
    closes_quoted_field,
    continues_quoted_field,
    opens_quoted_field,
)
from starloom.operators.ordering import ROW_BITS
from starloom.session import clone_session
from starloom.storage import literal_path

MAX_HEADER_CHARACTERS = 1_000_000
# The offset table for this many splits takes about 50 MB. At 128 MB per split, that covers 130 TB of text.
MAX_BROADCAST_SPLITS = 1_000_000


class CsvRecords(NamedTuple):
    """Raw records and the distinct header lines of their source files.

    ``records`` has ``file_name``, ``record_text``, ``layout`` and ``src_ord``. ``layout`` is the index of the
    file's header in ``header_lines``. ``src_ord`` is the record's starting line number, cumulative across files.
    """

    records: DataFrame
    header_lines: list[str]


def scan_records(spark: SparkSession, paths: Sequence[str]) -> CsvRecords:
    """Read records from UTF-8 files or folders of files. Each file must start with a header line.

    The text is not copied, so the source files must not change while the records are in use.
    """
    lines = _read_lines(spark, paths)
    splits = materialize(_summarize_splits(lines))
    agg_exprs = (count("*").alias("splits"), F.max(size("odd_lines")).alias("odd"))
    header_stats = splits.groupBy("header").agg(*agg_exprs).collect()
    header_lines = sorted(row.header for row in header_stats if row.header is not None)
    if any(len(line) >= MAX_HEADER_CHARACTERS for line in header_lines):
        raise SchemaError(
            f"a header line does not end within {MAX_HEADER_CHARACTERS} characters"
        )

    split_context = _compute_split_context(splits, header_lines)
    split_offsets = split_context.select("split", "shift", "layout")
    if sum(row.splits for row in header_stats) <= MAX_BROADCAST_SPLITS:
        split_offsets = broadcast(split_offsets)
    records = lines.filter("line > 0 OR first_byte > 0").join(split_offsets, "split")
    records = records.selectExpr(
        "line + shift AS src_ord", "file_name", "layout", "text"
    )
    if any(row.odd for row in header_stats):
        records = _merge_multiline_records(
            records, materialize(_find_multiline_records(splits, split_context))
        )
    return CsvRecords(
        records.withColumn("record_text", _strip_carriage_return(col("text"))).drop(
            "text"
        ),
        header_lines,
    )


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines with their ``split`` id and zero-based ``line`` index in the split, both stable across scans.

    Spark recomputes file splits for each scan from the current session settings and cluster size. This scan is
    therefore planned in a cloned session, with a fixed split size and one task per split. A union with an empty
    DataFrame then rebinds it to the caller's session.
    """
    scan_session = clone_session(spark)
    text_df = scan_session.read.text(
        [literal_path(path) for path in paths], lineSep="\n"
    )
    bytes_per_core = (
        estimate_size_bytes(text_df) // spark.sparkContext.defaultParallelism + 1
    )
    split_bytes = min(
        spark._jconf.filesMaxPartitionBytes(),
        max(spark._jconf.filesOpenCostInBytes(), bytes_per_core),
    )
    scan_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    scan_session.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    scan_session.conf.unset("spark.sql.files.maxPartitionNum")
    lines = text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS first_byte",
        "spark_partition_id() AS split",
        f"monotonically_increasing_id() & {(1 << ROW_BITS) - 1} AS line",
        "value AS text",
    )
    return spark.range(0).limit(0).select().unionByName(lines, allowMissingColumns=True)


def _strip_carriage_return(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _summarize_splits(lines: DataFrame) -> DataFrame:
    text = col("text")
    quote_count = octet_length(text) - octet_length(replace(text, lit('"')))
    quote_info = struct(
        "line",
        opens_quoted_field(text).alias("opens"),
        closes_quoted_field(text).alias("closes"),
    )
    header = when(
        col("first_byte") == 0,
        substring(_strip_carriage_return(text), 1, MAX_HEADER_CHARACTERS),
    )
    split_info = when(
        col("line") == 0, struct("file_name", "first_byte", header.alias("header"))
    )
    # Pre-aggregating the ordinary lines in generated code leaves few rows for the slower collect_list.
    splits = (
        lines.groupBy(
            "split",
            split_info.alias("place"),
            when(quote_count % 2 == 1, quote_info).alias("odd_line"),
        )
        .count()
        .groupBy("split")
        .agg(
            F.max("place").alias("place"),
            F.sum("count").alias("lines"),
            sort_array(collect_list("odd_line")).alias("odd_lines"),
        )
    )

    def is_quote_open_after(open_before: str) -> Column:
        return expr(
            f"aggregate(odd_lines, {open_before}, (was, odd) -> odd.opens AND NOT (was AND odd.closes))"
        )

    summary_columns = {
        "last_odd": array_max("odd_lines.line"),
        "if_closed": is_quote_open_after("false"),
        "if_open": is_quote_open_after("true"),
    }
    return splits.select("*", "place.*").withColumns(summary_columns).drop("place")


def _with_quote_state(
    df: DataFrame, partition_by: str, order_by: str, initially: str = "false"
) -> DataFrame:
    """Add ``open_before``, which is true if a quoted field is open before the row.

    Each row is a state transition: ``if_closed`` and ``if_open`` give the next state for each prior state.
    A transition sets, preserves or toggles the state, so the current state is the last value set, inverted once
    for each toggle since.
    """
    preceding = f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    base_state = (
        f"last(if(if_closed = if_open, if_open <> flipped, NULL), true) {preceding}"
    )
    with_parity = df.withColumn(
        "flipped", expr(f"count_if(if_closed AND NOT if_open) {preceding} % 2 = 1")
    )
    return with_parity.withColumn(
        "open_before", expr(f"coalesce({base_state}, {initially}) <> flipped")
    )


def _compute_split_context(splits: DataFrame, header_lines: list[str]) -> DataFrame:
    """Compute each split's line offset, header index and incoming quote state.

    The windows here process only one narrow row per split.
    """
    # Zero-pad numbers so that part 9 sorts before part 10.
    padded_name = regexp_replace(
        regexp_replace("file_name", "[0-9]+", "0" * 20 + "$0"), "0+([0-9]{20})", "$1"
    )
    global_window = Window.orderBy(padded_name, "file_name", "first_byte")
    file_window = Window.partitionBy("file_name").orderBy("first_byte")
    header_index = (
        array_position(lit(header_lines).cast("array<string>"), col("header")) - 1
    )
    context_columns = {
        "layout": F.max(header_index).over(file_window).cast("int"),
        "odd_before": F.max(expr("last_odd + shift")).over(
            file_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    line_offset = F.sum("lines").over(global_window) - col("lines") + 1
    split_context = (
        splits.drop("odd_lines")
        .withColumn("shift", line_offset)
        .withColumns(context_columns)
    )
    return _with_quote_state(split_context, "file_name", "first_byte")


def _find_multiline_records(splits: DataFrame, split_context: DataFrame) -> DataFrame:
    """Return the ``src_ord`` of each line in a multiline record, with the first line's ``src_ord`` as ``record``."""
    odd_quote_lines = splits.selectExpr("split", "inline(odd_lines)").join(
        split_context, "split"
    )
    transitions = odd_quote_lines.withColumns(
        {"if_closed": col("opens"), "if_open": expr("opens AND NOT closes")}
    )
    previous_odd_line = lag("line").over(
        Window.partitionBy("split").orderBy("line")
    ) + col("shift")
    return (
        _with_quote_state(transitions, "split", "line", initially="open_before")
        .withColumn("record", coalesce(previous_odd_line, "odd_before"))
        .filter("open_before AND closes")
        .selectExpr("record", "explode(sequence(record, line + shift)) AS src_ord")
    )


def _merge_multiline_records(lines: DataFrame, multiline_index: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record.

    If an interior line is invalid inside a quoted field, the span came from two stray quotes and its lines stay
    separate. Only the lines in ``multiline_index`` are shuffled, provided it is small enough to broadcast.
    """
    record_window = Window.partitionBy("record")
    is_boundary_line = col("src_ord").isin(
        col("record"), F.max("src_ord").over(record_window)
    )
    merged = (
        lines.join(multiline_index, "src_ord")
        .withColumn("fits", is_boundary_line | continues_quoted_field(col("text")))
        .withColumn(
            "start",
            when(every("fits").over(record_window), col("record")).otherwise(
                col("src_ord")
            ),
        )
        .groupBy("record", "start", "file_name", "layout")
        .agg(
            expr(
                r"array_join(sort_array(collect_list(struct(src_ord, text))).text, '\n') AS text"
            )
        )
        .selectExpr("start AS src_ord", "file_name", "layout", "text")
    )
    return lines.join(multiline_index, "src_ord", "left_anti").unionByName(merged)
