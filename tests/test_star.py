from dataclasses import replace

import pytest
from starloom.plans import dimensions
from starloom.plans.schema import STAR_TABLES
from starloom.plans.star import build_star
from starloom.sources.shop import read_shop
from tests.helpers import values


def test_shared_id_sequences_are_dense_and_foreign_keys_resolve(
    cluster_like, odd_folder
):
    tables = {
        name: df.collect()
        for name, df in build_star(read_shop(cluster_like, odd_folder)).tables.items()
    }
    sales_table_names = ["fct_sales", "sales_without_payment", "sales_without_product"]
    for table_group in (["dim_order_dates", "dates_without_sales"], sales_table_names):
        assert all(tables[name] for name in table_group)
        ids = sorted(row[0] for name in table_group for row in tables[name])
        assert ids == list(range(1, len(ids) + 1))
    for spec in STAR_TABLES[:5]:
        referenced_ids = {
            row[spec.primary_key] for name in sales_table_names for row in tables[name]
        } - {None}
        assert referenced_ids <= {row[0] for row in tables[spec.name]}
