import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.errors import PySparkException

from starloom.errors import SchemaError, StorageError
from starloom.warehouse import tables
from starloom.warehouse.tables import KeyedTable, StoredTable
from tests.helpers import to_multiset, create_df, values


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable.create(spark, str(tmp_path / "table"), "id bigint, name string")


def test_create_preserves_existing_schema_and_rows(spark, table):
    table.append(create_df(spark, "name string, id int", [("a", 1)]))
    reopened = StoredTable.create(spark, table.path, "other double")
    reopened.append(spark.range(2, 3))
    assert reopened.read().dtypes == [("id", "bigint"), ("name", "string")]
    assert to_multiset(reopened.read()) == to_multiset([(1, "a"), (2, None)])


def test_create_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(StorageError, match="holds files"):
        StoredTable.create(spark, str(tmp_path), "id bigint")
    assert [entry.name for entry in tmp_path.iterdir()] == ["notes.txt"]


def test_append_writes_nothing_on_unknown_column_or_task_failure(
    spark, table, tmp_path
):
    with pytest.raises(SchemaError):
        table.append(create_df(spark, "id int, colour string", [(1, "red")]))
    with pytest.raises(PySparkException):
        table.append(
            spark.range(0, 100, 1, 1).selectExpr(
                "if(id = 99, raise_error('lost'), id) AS id"
            )
        )
    assert table.read().isEmpty()
    assert [entry.name for entry in (tmp_path / "table").iterdir()] == ["load=0"]


def test_staged_load_is_not_visible_until_published(spark, table):
    staged_load = table.stage(spark.range(5))
    assert table.read().count() == spark.read.parquet(table.path).count() == 0
    staged_load.publish()
    assert table.read().count() == spark.read.parquet(table.path).count() == 5


def test_second_concurrent_writer_fails_to_publish(spark, table):
    first_load = table.stage(spark.range(1))
    second_load = table.stage(spark.range(5))
    first_load.publish()
    with pytest.raises(StorageError):
        second_load.publish()
    assert values(table.read(), "id") == [0]


def test_append_with_same_load_number_is_idempotent(spark, table):
    for _ in range(2):
        table.append(spark.range(2), load=7)
    assert values(table.read(), "id") == [0, 1]


def test_keyed_table_matches_reference_dict_across_merges_and_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "SNAPSHOT_INTERVAL", 5)
    schema = "k string, v int"
    table = KeyedTable.create(spark, str(tmp_path), schema, ["k"])
    keys, expected, versions = ["a", None, "", "b", "c"], {}, []
    for step in range(12):
        upserts, deleted_key = {keys[step % 5]: step, keys[(step + 1) % 5]: None}, keys[
            (step + 3) % 5
        ]
        table.merge(
            create_df(spark, schema, upserts.items()),
            withdrawn=create_df(spark, schema, [(deleted_key, None)]),
        )
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key != deleted_key
        }
        versions.append((table.read(), expected))
    for version_df, expected_rows in versions:
        assert to_multiset(version_df) == to_multiset(expected_rows.items())
    assert to_multiset(
        table.read(create_df(spark, "k string", [None, "z"]))
    ) == to_multiset([(None, expected[None])])
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "load=11",
        "load=12",
    }


def test_small_merges_do_not_rewrite_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "SNAPSHOT_INTERVAL", 2)
    table = KeyedTable.create(spark, str(tmp_path), "id bigint", ["id"])
    table.merge(spark.range(50_000))
    for step in range(3):
        table.merge(spark.range(0), withdrawn=spark.range(step, step + 1))
    assert table.log.read([2, 3, 4]).count() == 3
    assert table.read().agg(F.min("id"), count("*")).first() == (3, 49_997)
