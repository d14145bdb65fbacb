"""Test loader guarantees against both Parquet and embedded database warehouses."""

from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import DateType, TimestampNTZType

from starloom.errors import StorageError
from starloom.operators.constraints import ColumnSpec, TableSpec
from starloom.plans.schema import AMOUNT, DIM_ORDER_PAYMENTS, FCT_SALES, ID, TEXT
from starloom.session import changed_settings
from starloom.warehouse.database import STANDARD, DatabaseWarehouse
from starloom.warehouse.parquet import ParquetWarehouse
from starloom.warehouse.targets import open_warehouse
from tests.helpers import to_multiset, create_df

KINDS = TableSpec(
    "kinds",
    (ColumnSpec("kind_id", ID), ColumnSpec("name", TEXT, required=True, max_length=3)),
    "kind_id",
)
SALES = TableSpec(
    "sales",
    (
        ColumnSpec("sale_id", ID),
        ColumnSpec("kind_id", ID, parent=KINDS),
        ColumnSpec("price", AMOUNT),
    ),
    "sale_id",
)
NOTES = TableSpec(
    "notes",
    (
        ColumnSpec("note_id", ID),
        ColumnSpec("note", TEXT),
        ColumnSpec("noted_at", TimestampNTZType()),
        ColumnSpec("noted_on", DateType()),
        ColumnSpec("noted_time", TEXT, database_type="TIME"),
    ),
    "note_id",
)
SPECS = (KINDS, SALES, NOTES)
NOTE_ROWS = [
    (
        2**40,
        "it's ",
        datetime(2023, 3, 12, 2, 30, 0, 120),
        date(2024, 2, 29),
        "02:30:00",
    ),
    (1, None, None, None, None),
]


@pytest.fixture
def database(spark, tmp_path):
    return DatabaseWarehouse.embedded(spark, str(tmp_path))


@pytest.fixture
def parquet(spark, tmp_path):
    return ParquetWarehouse(spark, str(tmp_path))


@pytest.fixture(params=["parquet", "database"])
def warehouse(request):
    return request.getfixturevalue(request.param)


def make_input_tables(spark, kind_name="😀😀😀"):
    return {
        "kinds": create_df(spark, "name string, kind_id bigint", [(kind_name, 1)]),
        "sales": create_df(
            spark,
            "sale_id bigint, kind_id bigint, price double",
            [(1, 1, 12.75), (2, None, 9.9e19)],
        ),
        "notes": create_df(spark, NOTES.schema.toDDL(), NOTE_ROWS),
    }


def get_load_outcomes(report):
    return [outcome.reason or outcome.status for outcome in report.outcomes]


def get_row_counts(warehouse):
    return [warehouse.read(spec).count() for spec in SPECS]


def test_failed_publish_rolls_back_and_restores_constraints(spark, database):
    database.create_tables(SPECS)
    with pytest.raises(Py4JJavaError):
        database.stage(SALES, make_input_tables(spark)["sales"]).publish()
    assert database.is_empty(SALES)
    with pytest.raises(Py4JJavaError, match="foreign key"):
        database.execute("INSERT INTO sales VALUES (3, 9, 0)")


def test_publish_deduplicates_rows_staged_by_task_retries(spark, database):
    database.create_tables(SPECS)
    staged = database.stage(NOTES, make_input_tables(spark)["notes"])
    database.execute(f"INSERT INTO {staged.table} SELECT * FROM {staged.table}")
    staged.publish()
    assert to_multiset(database.read(NOTES)) == to_multiset(NOTE_ROWS)


def test_standard_sql_declares_lengths_and_keys():
    assert STANDARD.create_table(DIM_ORDER_PAYMENTS) == (
        "CREATE TABLE dim_order_payments (payment_type_id BIGINT NOT NULL, payment_type VARCHAR(20) NOT NULL, "
        "PRIMARY KEY (payment_type_id))"
    )
    fact_ddl = STANDARD.create_table(FCT_SALES)
    assert fact_ddl.count("FOREIGN KEY") == 5
    assert "price DECIMAL(38,18)" in fact_ddl


def test_standard_sql_copies_staged_rows_and_restores_foreign_keys():
    fk_column = SALES.foreign_keys[0].name
    constraint_name = f"sales_{SALES.foreign_keys[0].name}_fk"
    quoted_columns = ", ".join(f'"{column}"' for column in SALES.column_names)
    assert STANDARD.copy_staged(SALES, distinct=True, lift_keys=True) == [
        f"ALTER TABLE sales DROP CONSTRAINT {constraint_name}",
        f"INSERT INTO sales ({', '.join(SALES.column_names)}) SELECT DISTINCT {quoted_columns} FROM starloom_staging_sales",
        f"ALTER TABLE sales ADD CONSTRAINT {constraint_name} FOREIGN KEY ({fk_column}) REFERENCES kinds ({fk_column})",
    ]


def test_connection_properties_are_read_from_session_config(spark):
    # The URL and user are placeholders; no connection is opened.
    url = "jdbc:postgresql://db.example/shop"
    assert DatabaseWarehouse.from_settings(spark) is None
    with changed_settings(
        spark, {"spark.starloom.jdbc.url": url, "spark.starloom.jdbc.user": "loader"}
    ):
        for warehouse in (
            DatabaseWarehouse.from_settings(spark),
            open_warehouse(spark, url),
        ):
            assert (warehouse.url, warehouse.properties) == (url, {"user": "loader"})


def test_embedded_database_requires_local_path(spark):
    with pytest.raises(StorageError, match="JDBC URL"):
        DatabaseWarehouse.embedded(spark, "hdfs:///shared")
