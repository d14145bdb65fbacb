"""Test on synthetic data that streaming jobs match batch results after a post-write crash and restart."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from starloom.cli import main
from starloom.plans.audits import find_dropped_rows
from starloom.plans.dimensions import build_customer_dimension
from starloom.plans.sales import build_sales_lineage
from starloom.sources.shop import SCHEMAS, read_shop
from starloom.streaming.csv_ingest import CsvIngest, stream_file_paths
from starloom.streaming.customers import CustomerDimension
from starloom.streaming.job import STATE_STORE_SETTING
from starloom.streaming.landing import start_job
from starloom.streaming.orders import DailyOrders, PaymentMatch
from starloom.streaming.sales import ItemRouting, SalesAssembly
from starloom.warehouse.tables import StoredTable
from tests.helpers import to_multiset, values
from tests.made_up_shop import make_edge_case_tables, write_table, write_tables

TABLES = make_edge_case_tables()
NUM_BATCHES = 3


def crash_after_writing(job, *streams):
    """Fail between a micro-batch's writes and its checkpoint commit, so that the next run replays the batch."""
    original_apply = job.apply

    def apply_and_fail(batch, load):
        original_apply(batch, load)
        raise OSError("power cut")

    job.apply = apply_and_fail
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up(*streams)


def run_incrementally(spark, folder, make_job, *table_names):
    """Stream the named tables in batches, each to a new job instance, and yield that job with the rows sent so far."""
    for batch_index in range(NUM_BATCHES):
        for name in table_names:
            (folder / name).mkdir(exist_ok=True)
            write_table(
                folder / name / f"{batch_index}.parquet",
                name,
                TABLES[name][batch_index::NUM_BATCHES],
            )
        streams = [
            spark.readStream.schema(SCHEMAS[name]).parquet(str(folder / name))
            for name in table_names
        ]
        if batch_index == 1:
            crash_after_writing(make_job(spark, str(folder / "target")), *streams)
        job = make_job(spark, str(folder / "target"))
        job.catch_up(*streams)
        yield job, {
            name: [
                row
                for n, row in enumerate(TABLES[name])
                if n % NUM_BATCHES <= batch_index
            ]
            for name in table_names
        }


def test_daily_counts_include_every_late_order_once(spark, odd_folder, tmp_path):
    *_, (job, _) = run_incrementally(spark, tmp_path, DailyOrders, "shop_orders")
    assert to_multiset(job.read()) == to_multiset(
        job.plan(read_shop(spark, odd_folder).orders)
    )
    assert sum(values(job.read(), "order_count")) == len(TABLES["shop_orders"])


def test_order_is_marked_paid_when_payment_arrives(spark, odd_folder, tmp_path):
    for job, sent_rows in run_incrementally(
        spark, tmp_path, PaymentMatch, "shop_orders", "shop_order_payments"
    ):
        order_ids, paid_ids = (
            {row["order_id"] for row in rows} - {None} for rows in sent_rows.values()
        )
        ids_by_state = {
            "paid": order_ids & paid_ids,
            "without_payment": order_ids - paid_ids,
            "without_order": paid_ids - order_ids,
        }
        expected = [
            (key, state) for state, keys in ids_by_state.items() for key in keys
        ]
        assert to_multiset(job.read().select("order_id", "match_state")) == to_multiset(
            expected
        )
    shop = read_shop(spark, odd_folder)
    assert to_multiset(job.read()) == to_multiset(
        job.plan(shop.orders, shop.order_payments)
    )
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_customer_ids_stay_dense_and_stable(spark, odd_folder, tmp_path):
    previous_ids = {}
    for job, sent_rows in run_incrementally(
        spark, tmp_path, CustomerDimension, "shop_customers"
    ):
        stored_rows = job.read().collect()
        ids = {row.customer_unique_id: row.id_customer for row in stored_rows}
        assert previous_ids.items() < ids.items()
        assert sorted(ids.values()) == list(range(1, len(stored_rows) + 1))
        assert sum(row.record_count for row in stored_rows) == len(
            sent_rows["shop_customers"]
        )
        previous_ids = ids
    expected = build_customer_dimension(read_shop(spark, odd_folder).customers).drop(
        "id_customer"
    )
    assert to_multiset(job.read().select(*expected.columns)) == to_multiset(expected)


def test_each_item_is_routed_once(spark, odd_folder, tmp_path):
    shop = read_shop(spark, odd_folder)
    *_, (job, _) = run_incrementally(
        spark,
        tmp_path,
        partial(ItemRouting, products=shop.products),
        "shop_order_items",
    )
    assert values(job.read(), "src_ord") == values(shop.order_items, "src_ord")
    assert set(values(job.clean.read(), "destination")) == {"clean"}
    dropped_df = find_dropped_rows(shop).filter(
        "table_name = 'shop_order_items' AND reason <> 'unknown_order'"
    )
    assert to_multiset(dropped_df.select("src_ord", "reason")) <= to_multiset(
        job.quarantine.read().select("src_ord", "destination")
    )


def test_sales_match_full_rebuild_after_every_batch(
    spark, odd_folder, tmp_path, tmp_path_factory
):
    shop = read_shop(spark, odd_folder)
    table_names = (
        "shop_orders",
        "shop_order_items",
        "shop_order_payments",
        "shop_order_reviews",
    )
    make_job = partial(SalesAssembly, products=shop.products, customers=shop.customers)
    for job, sent_rows in run_incrementally(spark, tmp_path, make_job, *table_names):
        shop_snapshot = read_shop(
            spark, write_tables(tmp_path_factory.mktemp("sent"), TABLES | sent_rows)
        )
        assert to_multiset(job.read()) == to_multiset(
            build_sales_lineage(shop_snapshot).select(*job.read().columns)
        )


def test_stream_with_missing_checkpoint_fails_without_writing(spark, tmp_path):
    job, _ = next(run_incrementally(spark, tmp_path, DailyOrders, "shop_orders"))
    rows_before = to_multiset(job.read())
    (tmp_path / "target" / "progress").rename(tmp_path / "mislaid")
    with pytest.raises(
        StreamingQueryException, match="does not belong to these tables"
    ):
        job.catch_up(
            spark.readStream.schema(SCHEMAS["shop_orders"]).parquet(
                str(tmp_path / "shop_orders")
            )
        )
    assert to_multiset(job.read()) == rows_before


@pytest.mark.parametrize("kind", ["customers", "sales"])
def test_rows_read_per_batch_do_not_grow_with_history(
    spark, tmp_path, monkeypatch, kind
):
    shop = read_shop(spark, write_tables(tmp_path, TABLES))
    sales_table_names = (
        "shop_orders",
        "shop_order_items",
        "shop_order_payments",
        "shop_order_reviews",
    )
    table_names, key = (
        (sales_table_names, "order_id")
        if kind == "sales"
        else (("shop_customers",), "customer_unique_id")
    )
    target_dir = str(tmp_path / "target")
    make_sales_job = partial(
        SalesAssembly, products=shop.products, customers=shop.customers
    )
    job = (make_sales_job if kind == "sales" else CustomerDimension)(spark, target_dir)
    for name in table_names:
        (tmp_path / name).mkdir()
    streams = [
        spark.readStream.schema(SCHEMAS[name]).parquet(str(tmp_path / name))
        for name in table_names
    ]
    original_read, scans = StoredTable.read, []

    def read_and_record(*args, **kwargs):
        scans.append(original_read(*args, **kwargs))
        return scans[-1]

    def run_batch_and_count_rows_read(batch_index, batch_size):
        rows = [
            TABLES[table_names[0]][0]
            | {key: f"{batch_index}-{n}", "src_ord": 1000 * batch_index + n}
            for n in range(batch_size)
        ]
        write_table(
            tmp_path / table_names[0] / f"{batch_index}.parquet", table_names[0], rows
        )
        scans.clear()
        job.catch_up(*streams)
        return sum(scan.count() for scan in scans)

    monkeypatch.setattr(StoredTable, "read", read_and_record)
    _, short_history_count, _, long_history_count = (
        run_batch_and_count_rows_read(*batch) for batch in enumerate((50, 5, 500, 5))
    )
    assert 0 < short_history_count == long_history_count <= 5


def test_csv_files_are_ingested_once_and_malformed_records_quarantined(spark, tmp_path):
    landing_dir = tmp_path / "landing zone"
    landing_dir.mkdir()
    file_stream = stream_file_paths(spark, str(landing_dir), files_per_batch=1)

    def make_job():
        return CsvIngest(spark, str(tmp_path / "target"), "zip int, city string")

    (landing_dir / "a 100%.csv").write_text(
        'zip,city\n01037,"two\nlines"\n1,rio\n4,5" nail\n1,rio\nfar,x\n'
    )
    crash_after_writing(make_job(), file_stream)
    (landing_dir / "b.csv").write_text("city,zip\nNA,2\nx,3,surplus\nshort\n")
    (landing_dir / "c.csv").write_text("")
    (landing_dir / "d.txt").write_text("zip,city\n9,ignored\n")
    job = make_job()
    job.catch_up(file_stream)
    assert to_multiset(job.read()) == to_multiset(
        [(1037, "two\nlines"), (1, "rio"), (1, "rio"), (2, None), (None, "short")]
    )
    assert values(job.quarantine.read(), "record_text") == [
        '4,5" nail',
        "far,x",
        "x,3,surplus",
    ]


def test_long_running_job_resumes_after_cli_catch_up(spark, tmp_path):
    landing_dir = tmp_path / "shop_orders.parquet"
    target_dir = str(tmp_path / "target")
    landing_dir.mkdir()
    write_table(
        landing_dir / "early.parquet", "shop_orders", TABLES["shop_orders"][:10]
    )
    assert main(["stream", "daily_orders", str(tmp_path), target_dir]) == 0
    assert sum(values(DailyOrders(spark, target_dir).read(), "order_count")) == 10

    write_table(landing_dir / "late.parquet", "shop_orders", TABLES["shop_orders"][10:])
    query = start_job(
        spark, "daily_orders", str(tmp_path), target_dir, interval="1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert sum(values(DailyOrders(spark, target_dir).read(), "order_count")) == len(
        TABLES["shop_orders"]
    )
