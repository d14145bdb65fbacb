from starloom.plans.reports import build_sales_rollup
from tests.helpers import to_multiset, create_df, get_physical_plan


def test_rollup_computes_distinct_counts_without_expand(spark):
    id_columns = (
        "id_sales",
        "id_order",
        "id_customer",
        "orders_date_id",
        "payment_type_id",
        "id_product",
    )
    sales = [
        (1, 1, 1, 1, 1, 1),
        (2, 1, 1, 1, 1, 2),
        (3, 2, 1, 1, 1, 2),
        (4, 3, None, 1, 1, 2),
    ]
    star = {
        "fct_sales": create_df(
            spark, ", ".join(f"{name} bigint" for name in id_columns), sales
        ),
        "dim_products": create_df(
            spark,
            "id_product bigint, product_category_name string",
            [(1, "books"), (2, "toys")],
        ),
        "dim_order_payments": create_df(
            spark, "payment_type_id bigint, payment_type string", [(1, "voucher")]
        ),
        "dim_order_dates": create_df(
            spark, "orders_date_id bigint, order_purchase_year int", [(1, 2024)]
        ),
        "dim_orders": create_df(
            spark,
            "id_order bigint, order_status string",
            [(n, "shipped") for n in (1, 2, 3)],
        ),
        "dim_customers": create_df(
            spark, "id_customer bigint, customer_state string", [(1, None)]
        ),
    }
    rollup = build_sales_rollup(star)
    total_rows = [(depth, None, 4, 3, 1) for depth in range(3)]
    category_rows = [
        (depth, *group)
        for depth in range(3, 6)
        for group in (("books", 1, 1, 1), ("toys", 3, 3, 1))
    ]
    counts = rollup.select(
        "depth", "product_category_name", "fact_rows", "order_count", "customer_count"
    )
    assert to_multiset(counts) == to_multiset(total_rows + category_rows)
    assert "Expand" not in get_physical_plan(rollup)
