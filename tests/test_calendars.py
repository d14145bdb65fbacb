from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from starloom.errors import DataError, data_errors
from starloom.operators import calendars
from starloom.session import changed_settings
from tests.helpers import create_df, values

NEW_YORK_DST_GAP_TIMESTAMP = datetime(2023, 3, 12, 2, 30)


def test_preserves_timestamp_in_dst_gap(cluster_like):
    parsed_df = calendars.parse_timestamps(
        create_df(cluster_like, "text string", ["2023-03-12 02:30:00"]), "text", "at"
    )
    row = calendars.split_timestamp(parsed_df.drop("text"), "at", "p").first()
    assert row == (
        NEW_YORK_DST_GAP_TIMESTAMP,
        date(2023, 3, 12),
        "02:30:00",
        12,
        3,
        2023,
    )


def test_invalid_or_malformed_timestamps_parse_to_null(any_spark):
    texts = ["2023-02-29 10:00:00", "2024-01-01 24:00:00", "2024-01-01", "", None]
    texts += ["2024-01-01 10:00:00 ", "2024-01-01 10:00:00\n"]
    parsed_df = calendars.parse_timestamps(
        create_df(any_spark, "text string", texts), "text", "at"
    )
    assert values(parsed_df, "at") == [None] * len(texts)


def test_strict_mode_fails_on_malformed_text_but_not_on_null(any_spark):
    def parse(text):
        return (
            calendars.parse_timestamps(
                create_df(any_spark, "text string", [text]), "text", "at", strict=True
            )
            .first()
            .at
        )

    assert parse(None) is None
    with pytest.raises(DataError, match="text is not a timestamp: soon"), data_errors():
        parse("soon")


def test_custom_pattern_ignores_session_time_zone(cluster_like):
    df = create_df(
        cluster_like,
        "text string",
        ["12/03/2023 02:30", "31/02/2023 10:00", "1678588200", None],
    )
    parsed_df = calendars.parse_timestamps(df, "text", "at", pattern="dd/MM/yyyy HH:mm")
    assert values(parsed_df, "at") == [None, None, None, NEW_YORK_DST_GAP_TIMESTAMP]


def test_truncates_fractional_seconds_unless_requested(spark):
    df = create_df(
        spark, "at timestamp_ntz", [datetime(2024, 1, 1, 23, 59, 59, 999500)]
    )
    assert calendars.split_timestamp(df, "at", "p").first().p_time == "23:59:59"
    assert (
        calendars.split_timestamp(df, "at", "p", fraction=True).first().p_time
        == "23:59:59.9995"
    )


@pytest.mark.parametrize(
    ("first", "last", "count"),
    [
        (date(2024, 2, 28), date(2024, 3, 1), 3),
        (date(2011, 12, 29), date(2011, 12, 31), 3),
        (date(2024, 1, 1), date(2024, 1, 1), 1),
        (date(2024, 1, 2), date(2024, 1, 1), 0),
        (date(2024, 1, 1), None, 0),
    ],
)
def test_expand_days_generates_inclusive_date_range(spark, first, last, count):
    # Samoa (Pacific/Apia) skipped 30 December 2011.
    with changed_settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        days_df = calendars.expand_days(
            create_df(spark, "a date, b date", [(first, last)]),
            col("a"),
            col("b"),
            "day",
        )
        assert values(days_df, "day") == [
            date.fromordinal(first.toordinal() + n) for n in range(count)
        ]


def test_gap_fill_covers_whole_years_and_keeps_every_event(spark):
    events_df = create_df(
        spark,
        "day date, id int",
        [(date(2019, 6, 1), 1), (date(2019, 6, 1), 2), (date(2021, 1, 1), 3)],
    )
    filled_rows = calendars.fill_calendar_gaps(events_df, "day").collect()
    assert len({row.day for row in filled_rows}) == 365 + 366 + 365
    assert sum(row.id is None for row in filled_rows) == 365 + 366 + 365 - 2
    assert sorted(row.id for row in filled_rows if row.id) == [1, 2, 3]
