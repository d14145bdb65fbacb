from pyspark.sql.functions import col

from starloom.plans.dimensions import build_product_dimension
from starloom.plans.order_batches import OrderStore
from starloom.plans.product_updates import ProductStore
from starloom.queries.updates import ORDER_BATCH_MERGE_SQL
from starloom.sources.shop import read_tables
from tests.helpers import assert_matches_sql, to_multiset, values


def test_product_merge_preserves_ids_and_is_idempotent(spark, odd_folder, tmp_path):
    products, updates = read_tables(
        spark, odd_folder, "shop_products", "product_updates"
    )
    store = ProductStore(spark, str(tmp_path))
    store.dimension.merge(build_product_dimension(products))
    ids_before = to_multiset(store.dimension.read().select("product_id", "id_product"))

    assert set(values(store.merge(updates), "merge_action")) == {"inserted", "updated"}
    merged_df = store.dimension.read()
    assert ids_before < to_multiset(merged_df.select("product_id", "id_product"))
    assert values(merged_df, "id_product") == list(range(1, merged_df.count() + 1))
    rejected_rows = to_multiset(
        row
        for row in updates.collect()
        if row.product_id is None or row.product_category_name is None
    )
    assert rejected_rows and to_multiset(store.quarantine.read()) == rejected_rows

    reopened = ProductStore(spark, str(tmp_path))
    assert reopened.merge(updates).isEmpty()
    assert to_multiset(reopened.dimension.read()) == to_multiset(merged_df)
    assert to_multiset(reopened.quarantine.read()) == rejected_rows


def test_order_merge_handles_out_of_order_and_replayed_batches(
    spark, odd_folder, tmp_path
):
    orders, batches = read_tables(spark, odd_folder, "shop_orders", "order_batches")
    for batch_no in (3, 2**33, 1, 4, 2, 1):
        store = OrderStore(spark, str(tmp_path))
        store.start_from(orders)
        store.merge(batches.filter(col("batch_no") == batch_no))
    assert_matches_sql(store.read(), ORDER_BATCH_MERGE_SQL, odd_folder)
    quarantined_rows = to_multiset(store.quarantine.read())
    assert (
        to_multiset(
            batches.filter("order_id IS NULL OR order_purchase_timestamp IS NULL")
        )
        < quarantined_rows
        < to_multiset(batches)
    )


def test_initial_load_can_follow_batch_and_retry_does_not_duplicate_quarantined_rows(
    spark, odd_folder, tmp_path
):
    orders, batches = read_tables(spark, odd_folder, "shop_orders", "order_batches")
    store = OrderStore(spark, str(tmp_path))
    store.merge(batches)
    store.start_from(orders)
    quarantined_rows = to_multiset(store.quarantine.read())
    store.merge(batches)
    assert quarantined_rows and to_multiset(store.quarantine.read()) == quarantined_rows
    assert_matches_sql(store.read(), ORDER_BATCH_MERGE_SQL, odd_folder)
