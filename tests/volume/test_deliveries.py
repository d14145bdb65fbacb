from starloom.plans.increments import IncrementalStarStore
from tests.helpers import values


def test_incremental_load_packs_intermediate_keys_but_stores_strings(
    spark, hashed_shop, writes, tmp_path
):
    IncrementalStarStore(spark, str(tmp_path)).add(hashed_shop, 1)
    stored_df = spark.read.parquet(str(tmp_path / "order_keys"))
    assert values(stored_df, "order_id") == values(hashed_shop.orders, "order_id")
    assert not any(write.text_keys for write in writes if write.is_step)
