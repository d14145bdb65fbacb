"""CSV reader tests. All file contents are synthetic, and some are intentionally malformed."""

import csv
import gzip
import random
from datetime import datetime

import pytest

from starloom.errors import DataError, SchemaError, StorageError, data_errors
from starloom.functions.csv_text import MISSING_TOKENS, CsvStyle
from starloom.session import changed_settings
from starloom.sources.csv_folder import CsvFolder, table_name
from starloom.sources.csv_tables import column_names, read_csv, read_csv_with_quarantine
from starloom.storage import list_folder, visible_path
from tests.helpers import INF, to_multiset, get_physical_plan, values


@pytest.fixture
def read(spark, tmp_path):
    def read_text(text, schema=None, **options):
        path = tmp_path / "file.csv"
        path.write_bytes(text.encode())
        with data_errors():
            return collect_in_file_order(read_csv(spark, str(path), schema, **options))

    return read_text


def collect_in_file_order(df):
    return [tuple(row)[1:] for row in sorted(df.collect(), key=lambda row: row.src_ord)]


def test_preserves_quoted_fields(read):
    text = 'a,b\n"x, y","say ""hi"""\n"two\nlines", spaced \nback\\,"\\"\n"cr\r\nlf",""""\n'
    assert read(text) == [
        ("x, y", 'say "hi"'),
        ("two\nlines", " spaced "),
        ("back\\", "\\"),
        ("cr\r\nlf", '"'),
    ]


def test_handles_bom_crlf_and_missing_trailing_newline(read):
    assert read('\ufeffa,b\r\n1,"x\r\ny"\r\n2,z', "a int, b string") == [
        (1, "x\r\ny"),
        (2, "z"),
    ]


def test_quoted_and_unquoted_missing_tokens_parse_as_null(read):
    text = (
        "a,b,c\n"
        + "".join(f'{token},"{token}"\n' for token in MISSING_TOKENS)
        + 'na, NA,"""NA"""\n'
    )
    assert read(text) == [(None, None, None)] * len(MISSING_TOKENS) + [
        ("na", " NA", '"NA"')
    ]


def test_schema_columns_are_matched_by_name(read):
    text = "extra,at,zip,size\n?,2023-03-12 02:30:00,01037, 1.5e2\n?,2024-01-31T08:00,+7,-inf\n"
    assert read(text, "zip int, size double, at timestamp_ntz") == [
        (1037, 150.0, datetime(2023, 3, 12, 2, 30)),
        (7, -INF, datetime(2024, 1, 31, 8)),
    ]


def test_blank_line_skipping_is_configurable(read):
    text = 'a\n1\n\n"x\n\ny"\n \t\r\n'
    assert read(text, "a string") == [("1",), ("x\n\ny",)]
    assert read(text, "a string", style=CsvStyle(skip_blank_lines=False)) == [
        ("1",),
        (None,),
        ("x\n\ny",),
        (" \t",),
    ]


def test_decimal_integers_and_custom_timestamp_formats_are_opt_in(read):
    schema = "n int, at timestamp_ntz"
    style = CsvStyle(decimal_integers=True, timestamp_pattern="dd/MM/yyyy HH:mm")
    text = "n,at\n4.0,12/03/2023 02:30\n-10.00,\n"
    assert read(text, schema, style=style) == [
        (4, datetime(2023, 3, 12, 2, 30)),
        (-10, None),
    ]
    for record, record_style in (
        ("4.0,", CsvStyle()),
        ("4.5,", style),
        (",2023-03-12 02:30:00", style),
    ):
        with pytest.raises(DataError, match="unreadable"):
            read(f"n,at\n{record}\n", schema, style=record_style)


@pytest.mark.parametrize(
    ("record", "problem"),
    [
        ("1,2,3", "surplus fields"),
        ("1,2,", "surplus fields"),
        ('1,"open', "broken quoting"),
        ('1,"2"x', "broken quoting"),
        ("1.5,2", "unreadable a"),
        ("2147483648,2", "unreadable a"),
        ("1,5d", "unreadable b"),
    ],
)
def test_malformed_record_raises_with_line_number(read, record, problem):
    with pytest.raises(DataError, match=f"file.csv, line 3: {problem}"):
        read(f"a,b\n1,2\n{record}\n", "a int, b double")


def test_missing_column_or_header_raises_schema_error(read):
    with pytest.raises(SchemaError, match="no such column: b"):
        read("a\n1\n", "b int")
    with pytest.raises(SchemaError, match="no header"):
        read("")


def test_types_are_inferred_from_all_values(spark, tmp_path):
    path = tmp_path / "file.csv"
    records = "007,1,1,1,2024-01-01,\n" * 50 + " -3 ,.5,9223372036854775808,1x,NA,NA\n"
    path.write_text("whole,real,huge,text,day,none\n" + records)
    types = [dtype for _, dtype in read_csv(spark, str(path)).dtypes[1:]]
    assert types == ["bigint", "double", "double", "string", "string", "double"]


@pytest.mark.parametrize("split_bytes", [61, 700])
def test_parses_records_across_split_boundaries(spark, tmp_path, split_bytes):
    rng = random.Random(split_bytes)
    rows = [
        (str(n), "x" + "".join(rng.choices('ab,"\n\né', k=rng.choice([0, 3, 9, 150]))))
        for n in range(60)
    ]
    path = tmp_path / "file.csv"
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([("n", "text"), *rows])
    split_settings = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.maxPartitionNum": "8",
    }
    with changed_settings(spark, split_settings):
        df = read_csv(spark, str(path), infer_types=False)
    assert collect_in_file_order(df) == rows


@pytest.mark.parametrize("split_bytes", [97, 10**8])
def test_unbalanced_quote_quarantines_one_record_at_any_split_size(
    spark, tmp_path, split_bytes
):
    malformed_lines = {
        2: '2,5" nail',
        100: '100,"never closed',
        200: '200,"open',
        300: '300,6"',
        400: '400,"x"y"',
        999: '999,"',
    }
    valid_texts = {
        n: {150: "two\nlines", 250: "a, b", 500: "\n,\n"}.get(n, "plain")
        for n in range(1000)
        if n not in malformed_lines
    }
    lines = {
        n: f"{n},{text}" if text == "plain" else f'{n},"{text}"'
        for n, text in valid_texts.items()
    } | malformed_lines
    path = tmp_path / "file.csv"
    path.write_text("n,text\n" + "".join(f"{lines[n]}\n" for n in sorted(lines)))
    split_settings = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.maxPartitionNum": "8",
    }
    with changed_settings(spark, split_settings):
        valid_df, quarantined_df = read_csv_with_quarantine(
            spark, [str(path)], "n int, text string"
        )
    assert collect_in_file_order(valid_df) == list(valid_texts.items())
    assert to_multiset(quarantined_df.drop("file_name")) == to_multiset(
        ("broken quoting", line) for line in malformed_lines.values()
    )


def test_only_multiline_records_are_shuffled(spark, tmp_path):
    path = tmp_path / "file.csv"
    path.write_text('text\n"two\nlines"\n' + "plain\n" * 100)
    df = read_csv(spark, str(path), "text string")
    shuffles = [
        line
        for line in get_physical_plan(df).splitlines()
        if "Exchange hashpartitioning" in line
    ]
    assert len(shuffles) == 1 and "hashpartitioning(record" in shuffles[0]
    assert df.sparkSession is spark


def test_part_files_are_read_in_order_with_per_file_headers(spark, tmp_path):
    (tmp_path / "part-10").write_text("a,b\n3,z\n")
    (tmp_path / "part-9.gz").write_bytes(gzip.compress(b"b,extra,a\ny,?,2\n"))
    (tmp_path / "part-1").write_text("a,b\n1,x\n")
    (tmp_path / "part-2").write_text("")
    assert collect_in_file_order(read_csv(spark, str(tmp_path), "a int, b string")) == [
        (1, "x"),
        (2, "y"),
        (3, "z"),
    ]


def test_quarantines_malformed_records(spark, tmp_path):
    path = tmp_path / "file.csv"
    path.write_text("a,b\n1,x\nten,y\n3,z,surplus\n4\n5,são\n", encoding="latin-1")
    valid_df, quarantined_df = read_csv_with_quarantine(
        spark, [str(path)], "a int, b string"
    )
    assert collect_in_file_order(valid_df) == [(1, "x"), (4, None)]
    assert to_multiset(quarantined_df.drop("file_name")) == to_multiset(
        [
            ("unreadable a", "ten,y"),
            ("surplus fields", "3,z,surplus"),
            ("not UTF-8", "5,s\ufffdo"),
        ]
    )


def test_duplicate_and_empty_header_names_are_made_unique():
    assert column_names('a,A,,"x, y",src_ord') == [
        "a",
        "A_2",
        "_3",
        "x, y",
        "src_ord_5",
    ]


@pytest.mark.parametrize(
    ("file_name", "table"),
    [
        ("x_orders_dataset.csv", "orders"),
        ("x_order_items_dataset.csv", "order_items"),
        ("x_orders_dataset_2.csv", "orders_dataset"),
        ("a_B_c.csv", "B_c"),
        ("a_b.csv", "a_b"),
        ("a.csv.csv", "a.csv"),
    ],
)
def test_table_names(file_name, table):
    assert table_name(file_name) == table


def test_folder_lists_only_top_level_csv_exports(spark, tmp_path):
    folder = tmp_path / "export [1]"
    exports = ["x_a_dataset.csv", "odd {name} 100%.csv", "x_parts_dataset.csv/part-0"]
    for name in (
        *exports,
        "y.CSV",
        "y.csv.bak",
        "old.csv/y.csv",
        "._y.csv",
        "_x_y_dataset.csv",
    ):
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text("n,unit.price\n1,NA\n2\n")
    catalog = CsvFolder(spark, str(folder))
    visible_tables = {"a", "odd {name} 100%", "parts"}
    summary_df = catalog.summary().drop("file_name")
    assert to_multiset(summary_df) == to_multiset(
        (name, 2, 2, 2) for name in (*visible_tables, "._y", "x_y")
    )
    assert (
        CsvFolder(spark, str(folder), skip_hidden=True).files.keys() == visible_tables
    )
    tables = catalog.read_all({"a": "n string"})
    assert (values(tables["a"], "n"), values(tables["parts"], "n")) == (
        ["1", "2"],
        [1, 2],
    )


@pytest.mark.parametrize(
    "name", ["_a.csv", ".odd {name} 100%.csv", "_a.csv/part-0", ".a.csv/part-0"]
)
def test_hidden_export_is_read_in_place_with_multiple_partitions(spark, tmp_path, name):
    folder = tmp_path / "export [1]"
    text = "n,note\n" + "".join(f"{n},old note\n" for n in range(200))
    (folder / name).parent.mkdir(parents=True)
    (folder / name).write_text(text)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1_000)
    (df,) = CsvFolder(session, str(folder)).read_all(infer_types=False).values()
    assert df.selectExpr("spark_partition_id()").distinct().count() > 1
    # Modify the source file to verify that Spark reads the original rather than a copy.
    (folder / name).write_text(text.replace("old", "new"))
    assert to_multiset(df.select("n", "note")) == to_multiset(
        (str(n), "new note") for n in range(200)
    )


def test_reads_hidden_export_in_mounted_folder(spark, tmp_path):
    (tmp_path / "_exports").mkdir()
    (tmp_path / "_exports" / "_a.csv").write_text("n\n1\n2\n")
    mounted_path = visible_path(spark, *list_folder(spark, str(tmp_path)))
    assert values(CsvFolder(spark, mounted_path).read("_a"), "n") == [1, 2]


def test_rejects_duplicate_table_names_and_missing_folder(spark, tmp_path):
    for name in ("x_orders_dataset.csv", "y_orders_dataset.csv"):
        (tmp_path / name).write_text("a\n")
    with pytest.raises(SchemaError, match="both hold the table orders"):
        CsvFolder(spark, str(tmp_path))
    with pytest.raises(StorageError, match="not a folder"):
        CsvFolder(spark, str(tmp_path / "absent"))
