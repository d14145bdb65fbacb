"""Column expressions for dates and timestamps without a time zone (``timestamp_ntz``).

These helpers avoid the implicit time zone conversion in ``date_format`` and ``timestampdiff``. Results
are therefore independent of the session time zone, even for times that fall in a DST gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_json,
    lit,
    make_date,
    month,
    struct,
    substring,
    substring_index,
    to_json,
    trunc,
    when,
    year,
)

# Strict yyyy-MM-dd HH:mm:ss format. The Gregorian calendar has no year 0.
EXACT_TIMESTAMP_REGEX = r"\A(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# A year-first date with an optional time. Seconds and fractional seconds are also optional.
ISO_TIMESTAMP_REGEX = (
    r"\A *(?!0000)\d{4}-\d{1,2}-\d{1,2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)? *\z"
)


def try_parse_timestamp(text: Column, regex: str = EXACT_TIMESTAMP_REGEX) -> Column:
    """Parse ``text`` as a timestamp, returning null if it is invalid or does not match ``regex``."""
    return when(text.rlike(regex), text.try_cast("timestamp_ntz"))


def try_parse_with_pattern(text: Column, pattern: str) -> Column:
    """Parse ``text`` as a timestamp using a Spark datetime ``pattern``, returning null on failure."""
    # try_to_timestamp would apply the session time zone; the JSON parser supports timestamp_ntz directly.
    json_text = to_json(struct(text.alias("moment")))
    return from_json(
        json_text, "moment timestamp_ntz", {"timestampNTZFormat": pattern}
    )["moment"]


def time_of_day(timestamp: Column, include_fraction: bool = False) -> Column:
    """Format the time as HH:mm:ss, appending any fractional seconds if ``include_fraction`` is set."""
    time = substring_index(timestamp.cast("string"), " ", -1)
    return time if include_fraction else substring(time, 1, 8)


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(timestamp.cast("date"), "month")


def year_start(date: Column) -> Column:
    """Return 1 January of the date's year."""
    return trunc(date, "year")


def year_end(date: Column) -> Column:
    """Return 31 December of the date's year."""
    return make_date(year(date), lit(12), lit(31))


def month_index(date: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by 1."""
    return year(date) * 12 + month(date)
