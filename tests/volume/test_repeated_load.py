from starloom.queries.loads import warehouse_rerun
from starloom.session import changed_settings
from starloom.warehouse.tables import StoredTable


def test_repeated_load_writes_no_string_keys(spark, hashed_folder, writes):
    fact_summary = (
        warehouse_rerun(spark, hashed_folder).filter("table_name = 'fct_sales'").first()
    )
    assert tuple(fact_summary) == ("fct_sales", "loaded", "rejected", 900, 900)
    assert not any(write.text_keys for write in writes)


def test_loads_use_zstd_unless_session_sets_codec(spark, tmp_path):
    table = StoredTable.create(spark, str(tmp_path), "id bigint")
    table.append(spark.range(3))
    with changed_settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        table.append(spark.range(3))
    codecs = [
        {file.split(".")[-2] for file in table.read([load]).inputFiles()}
        for load in table.loads()
    ]
    assert codecs == [{"zstd"}, {"snappy"}]
