from starloom.plans.sales import build_sales_lineage
from starloom.sources.shop import read_shop
from starloom.streaming.sales import SalesAssembly
from starloom.warehouse.tables import LOAD, KeyedTable
from tests.helpers import to_multiset, create_df, get_physical_plan


def test_large_batch_does_not_materialize_logged_order_details(
    cluster_like, hashed_folder, writes, tmp_path
):
    shop = read_shop(cluster_like, hashed_folder)
    source_dfs = (
        shop.orders,
        shop.order_items,
        shop.order_payments,
        shop.order_reviews,
    )
    sources_by_path = {
        str(tmp_path / str(index)): df for index, df in enumerate(source_dfs)
    }
    job = SalesAssembly(
        cluster_like, str(tmp_path / "target"), shop.products, shop.customers
    )
    for batch_index in range(2):
        for index, (folder, df) in enumerate(sources_by_path.items()):
            df.filter(f"pmod(hash(src_ord, {index}), 2) = {batch_index}").write.mode(
                "append"
            ).save(folder)
        job.catch_up(
            *(
                cluster_like.readStream.schema(df.schema).parquet(path)
                for path, df in sources_by_path.items()
            )
        )
    assert (
        max(write.rows for write in writes if write.is_step and LOAD in write.types)
        <= shop.orders.count()
    )
    assert to_multiset(job.read()) == to_multiset(
        build_sales_lineage(shop).select(*job.read().columns)
    )


def test_changes_too_large_to_broadcast_are_shuffled_once(cluster_like, tmp_path):
    schema = "k string, v int"
    table = KeyedTable.create(cluster_like, str(tmp_path), schema, ["k"])
    table.merge(create_df(cluster_like, schema, [("a", 1), ("b", 1), (None, 1)]))
    table.merge(
        create_df(cluster_like, schema, [(None, 2), ("c", 2)]),
        withdrawn=create_df(cluster_like, schema, [("b", 1)]),
    )
    assert get_physical_plan(table.read()).count("Exchange") == 1
    assert to_multiset(table.read()) == to_multiset([("a", 1), (None, 2), ("c", 2)])
