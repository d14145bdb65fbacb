from starloom.sources.csv_tables import number_records
from tests.helpers import to_multiset, create_df


def test_number_records_handles_gaps_with_single_write_and_no_sort(any_spark, writes):
    line_numbers = [2, 3, 63, *range(64, 130), 191, 192, 1000, 2**40]
    df = create_df(
        any_spark,
        "src_ord bigint, block string",
        [(line, str(line)) for line in reversed(line_numbers)],
    )
    numbered_df = number_records(df)
    assert numbered_df.dtypes == [("record_no", "bigint"), ("block", "string")]
    assert to_multiset(numbered_df) == to_multiset(enumerate(map(str, line_numbers), 1))
    (records_write,) = [write for write in writes if "string" in write.types.values()]
    assert "Exchange" not in records_write.plan
