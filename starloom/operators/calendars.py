"""Parsing and splitting timestamps, and generating calendars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    dayofmonth,
    explode,
    lit,
    month,
    raise_error,
    sequence,
    unix_date,
    when,
    year,
)

from starloom.execution import materialize
from starloom.functions.columns import named, require_columns
from starloom.functions.dates import (
    time_of_day,
    try_parse_with_pattern,
    try_parse_timestamp,
    year_end,
    year_start,
)


def parse_timestamps(
    df: DataFrame,
    column: str,
    output_col: str,
    *,
    strict: bool = False,
    pattern: str | None = None,
) -> DataFrame:
    """Parse the strings in ``column`` into ``output_col`` as timestamps without a time zone.

    Values must exactly match yyyy-MM-dd HH:mm:ss, or the Spark datetime ``pattern`` if one is given.
    Nulls are preserved. Malformed values become null, or fail the job if ``strict`` is set.
    """
    require_columns(df, column)
    text = named(column)
    parsed = (
        try_parse_timestamp(text)
        if pattern is None
        else try_parse_with_pattern(text, pattern)
    )
    if strict:
        parse_error = raise_error(concat(lit(f"{column} is not a timestamp: "), text))
        parsed = when(text.isNotNull(), coalesce(parsed, parse_error))
    return df.withColumn(output_col, parsed)


def with_date_parts(
    df: DataFrame, column: str, day_col: str, month_col: str, year_col: str
) -> DataFrame:
    """Add the day of the month, the month and the year of a date column, under the given names."""
    require_columns(df, column)
    date = named(column)
    return df.withColumns(
        {day_col: dayofmonth(date), month_col: month(date), year_col: year(date)}
    )


def split_timestamp(
    df: DataFrame, column: str, prefix: str, fraction: bool = False
) -> DataFrame:
    """Add the parts of a timestamp as ``<prefix>_date``, ``_time``, ``_day``, ``_month`` and ``_year``."""
    require_columns(df, column)
    timestamp = named(column)
    split_df = df.withColumns(
        {
            f"{prefix}_date": timestamp.cast("date"),
            f"{prefix}_time": time_of_day(timestamp, fraction),
        }
    )
    return with_date_parts(
        split_df, f"{prefix}_date", f"{prefix}_day", f"{prefix}_month", f"{prefix}_year"
    )


def expand_days(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per date from ``start`` to ``end``; a null or reversed range yields no rows."""
    # A sequence of epoch days, unlike a sequence of dates, does not depend on the session time zone.
    epoch_days = when(start <= end, sequence(unix_date(start), unix_date(end)))
    return df.withColumn(output_col, explode(epoch_days)).withColumn(
        output_col, date_from_unix_date(named(output_col))
    )


def build_full_year_calendar(df: DataFrame, column: str) -> DataFrame:
    """Return every date from 1 January of the earliest year in a date column to 31 December of the latest."""
    require_columns(df, column)
    date_range = df.agg(
        year_start(F.min(named(column))).alias("_first"),
        year_end(F.max(named(column))).alias("_last"),
    )
    return expand_days(date_range, col("_first"), col("_last"), column).select(
        named(column)
    )


def fill_calendar_gaps(events: DataFrame, column: str) -> DataFrame:
    """Return ``events`` plus one otherwise null row for each date missing from their full-year calendar.

    Only the distinct dates are joined to the calendar. The events themselves are not shuffled, so
    date skew adds no cost.
    """
    event_dates = materialize(events.select(named(column)).distinct())
    missing_dates = build_full_year_calendar(event_dates, column).join(
        event_dates, column, "left_anti"
    )
    return events.unionByName(missing_dates, allowMissingColumns=True)
