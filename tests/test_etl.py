import re
from pathlib import Path

import pytest

from starloom.cli import main
from starloom.plans.reports import build_sales_rollup
from starloom.plans.schema import FCT_SALES, STAR_TABLES
from starloom.warehouse.dump import DumpWarehouse
from starloom.warehouse.parquet import ParquetWarehouse
from tests import five_orders
from tests.five_orders import FILES, write_export
from tests.helpers import to_multiset


def read_fact_rows(warehouse):
    fact_df = warehouse.read(FCT_SALES)
    amount_columns = ("payment_value", "price", "freight_value")
    return to_multiset(
        fact_df.withColumns(
            {name: fact_df[name].cast("double") for name in amount_columns}
        )
    )


def test_load_command_rejects_rerun_unless_resuming(spark, tmp_path, capsys):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_step_dirs = set(checkpoint_dir.glob("*/step-*"))
    command = ["load", write_export(tmp_path / "export"), str(tmp_path / "warehouse")]
    assert main(command) == 0
    assert capsys.readouterr().out.count(" loaded ") == 10
    assert main(command) == 1
    assert (
        "fct_sales was rejected (id_sales is stored already in 9 row(s))"
        in capsys.readouterr().err
    )
    assert main([*command, "--resume"]) == 0
    assert set(checkpoint_dir.glob("*/step-*")) == existing_step_dirs

    warehouse = ParquetWarehouse(spark, command[-1])
    assert read_fact_rows(warehouse) == to_multiset(five_orders.FCT_SALES)
    grand_total = (
        build_sales_rollup({spec.name: warehouse.read(spec) for spec in STAR_TABLES})
        .filter("depth = 0")
        .first()
    )
    assert (
        grand_total.fact_rows,
        grand_total.order_count,
        grand_total.customer_count,
    ) == (9, 2, 2)


def test_dump_command_converts_spreadsheet_style_export_for_postgresql(spark, tmp_path):
    orders_csv = re.sub(r"(\d{4})-(\d\d)-(\d\d)", r"\3/\2/\1", FILES["orders"]) + "\n"
    export_dir = write_export(
        tmp_path / "export",
        orders=orders_csv,
        order_reviews=FILES["order_reviews"] + "o9,4.0\n",
    )
    options = ["--decimal-integers", "--timestamp-pattern", "dd/MM/yyyy HH:mm:ss"]
    assert main(["dump", export_dir, str(tmp_path / "dump"), *options]) == 0
    assert read_fact_rows(DumpWarehouse(spark, str(tmp_path / "dump"))) == to_multiset(
        five_orders.FCT_SALES
    )

    ddl, *load_transactions = re.findall(
        r"BEGIN;\n(.*?)COMMIT;", (tmp_path / "dump" / "load.sql").read_text(), re.DOTALL
    )
    assert (ddl.count("CREATE TABLE IF NOT EXISTS"), ddl.count("FOREIGN KEY")) == (
        10,
        5,
    )
    for spec, load_sql in zip(STAR_TABLES, load_transactions, strict=True):
        target, files = f"{spec.name} ({', '.join(spec.column_names)})", (
            tmp_path / "dump" / spec.name
        ).glob("part-*")
        assert load_sql.splitlines() == sorted(
            rf"\copy {target} FROM '{spec.name}/{file.name}'" for file in files
        )


def test_list_describe_and_query_commands(spark, small_folder, tmp_path, capsys):
    assert main(["list"]) == main(["describe", write_export(tmp_path / "export")]) == 0
    output = capsys.readouterr().out
    assert "payment_mix" in output and "shop_order_items_dataset.csv" in output
    assert (
        main(
            [
                "query",
                "dim_order_payments",
                small_folder,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "payment_type_id",
        "payment_type",
    ]
