"""Person-level customer analytics.

The shop creates a new account (``customer_id``) at most checkouts, so loyalty and value metrics must be
grouped by the person who owns the accounts (``customer_unique_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    min_by,
    xxhash64,
)

from starloom.execution import materialize
from starloom.functions.dates import month_index
from starloom.functions.numbers import money_or_zero
from starloom.operators.components import connected_components
from starloom.operators.history import build_attribute_history
from starloom.operators.joins import lookup_join
from starloom.operators.keys import keep_first
from starloom.operators.ordering import with_preceding_sum
from starloom.plans.dimensions import ADDRESS_COLUMNS, purchase_date, purchase_month
from starloom.plans.order_facts import aggregate_order_payments
from starloom.sources.shop import POSITION_COLUMN, Shop

PERSON_KEY = "customer_unique_id"


def with_buyer(orders: DataFrame, shop: Shop, *attributes: str) -> DataFrame:
    """Add the person key and any other ``attributes`` from the first record of each order's account.

    ``orders`` must derive from ``shop.orders``. Orders whose account is null, unknown or has no person key are dropped.
    """
    records = shop.customers.filter("customer_id IS NOT NULL").select(
        "customer_id", POSITION_COLUMN, PERSON_KEY, *attributes
    )
    accounts = (
        keep_first(records, "customer_id", [POSITION_COLUMN])
        .filter(isnotnull(PERSON_KEY))
        .drop(POSITION_COLUMN)
    )
    return lookup_join(orders, accounts, "customer_id", "inner", origin=shop.orders)


def build_address_history(customers: DataFrame) -> DataFrame:
    """Build each person's address history (SCD Type 2), with validity ranges given as source positions."""
    return build_attribute_history(
        customers.filter(isnotnull(PERSON_KEY)),
        PERSON_KEY,
        ADDRESS_COLUMNS,
        POSITION_COLUMN,
    )


def compare_state_attribution(shop: Shop) -> DataFrame:
    """Count the orders by their state in the customer dimension and the state on their own account.

    The dimension keeps only a person's first address, so orders placed after a move are attributed to the old state.
    """
    records = shop.customers.filter(isnotnull(PERSON_KEY)).select(
        PERSON_KEY, POSITION_COLUMN, "customer_state"
    )
    first_states = keep_first(records, PERSON_KEY, [POSITION_COLUMN]).selectExpr(
        PERSON_KEY, "customer_state AS dimension_state"
    )
    orders = materialize(
        with_buyer(
            shop.orders.select(POSITION_COLUMN, "customer_id"), shop, "customer_state"
        )
    )
    return (
        lookup_join(orders, first_states, PERSON_KEY, "inner")
        .groupBy("dimension_state", col("customer_state").alias("order_state"))
        .agg(count("*").alias("order_count"))
        .withColumn("misattributed", expr("NOT dimension_state <=> order_state"))
    )


def compute_cohort_retention(shop: Shop) -> DataFrame:
    """Group buyers into cohorts by first purchase month, and count the active buyers in each month from then on."""
    purchases = with_buyer(
        shop.orders.select(POSITION_COLUMN, "customer_id", purchase_month()), shop
    )
    # collect_set keeps each month once per person, regardless of their order count.
    active_months = purchases.groupBy(PERSON_KEY).agg(
        collect_set("purchase_month").alias("months")
    )
    offset = (month_index("purchase_month") - month_index("cohort_month")).alias(
        "month_offset"
    )
    cohort_counts = (
        active_months.selectExpr(
            "array_min(months) AS cohort_month", "explode(months) AS purchase_month"
        )
        .groupBy("cohort_month", offset)
        .agg(count("*").alias("active_persons"))
        .withColumn(
            "cohort_size",
            F.max("active_persons").over(Window.partitionBy("cohort_month")),
        )
    )
    return cohort_counts.withColumn("retention", expr("active_persons / cohort_size"))


def compute_rfm_metrics(shop: Shop) -> DataFrame:
    """Compute each buyer's recency in days (as of the shop's latest purchase date), order count and total paid."""
    orders = shop.orders.select("order_id", "customer_id", purchase_date())
    orders_with_payments = orders.join(
        aggregate_order_payments(shop.order_payments), "order_id", "left"
    )
    buyer_metrics = (
        with_buyer(orders_with_payments, shop)
        .groupBy(PERSON_KEY)
        .agg(
            F.max("purchase_date").alias("last_purchase"),
            count("*").alias("order_count"),
            money_or_zero(F.sum("paid_total")).alias("paid_total"),
        )
    )
    recency = datediff(orders.agg(F.max("purchase_date")).scalar(), "last_purchase")
    return buyer_metrics.select(
        PERSON_KEY, recency.alias("recency_days"), "order_count", "paid_total"
    )


def compute_spending_deciles(shop: Shop) -> DataFrame:
    """Add each person's exact ``spend_decile`` (1 to 10) to ``compute_rfm_metrics``. Equal totals share a decile."""
    buyer_metrics = materialize(compute_rfm_metrics(shop))
    spend_distribution = with_preceding_sum(
        buyer_metrics.groupBy("paid_total").count(),
        "below",
        col("count"),
        ["paid_total"],
    )
    deciles = spend_distribution.selectExpr(
        "paid_total", f"int(1 + 10 * below div {buyer_metrics.count()}) AS spend_decile"
    )
    return lookup_join(buyer_metrics, deciles, "paid_total", "inner")


def estimate_buyers_by_state(shop: Shop, sketch_bits: int = 14) -> DataFrame:
    """Estimate each state's monthly and cumulative distinct buyers.

    One HyperLogLog sketch is built per state and month, then merged for the cumulative count, so counting does not
    shuffle person keys. At the default size the standard error is under 1%.
    """
    monthly_sketches = (
        with_buyer(
            shop.orders.select(POSITION_COLUMN, "customer_id", purchase_month()),
            shop,
            "customer_state",
        )
        .groupBy("customer_state", "purchase_month")
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg(xxhash64(PERSON_KEY), sketch_bits).alias("sketch"),
        )
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("customer_state").orderBy("purchase_month")
    )
    estimates = {
        "persons": hll_sketch_estimate("sketch"),
        "persons_to_date": hll_sketch_estimate(cumulative_sketch),
    }
    return monthly_sketches.withColumns(estimates).drop("sketch")


def find_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster the persons that are linked by shared accounts, directly or transitively.

    ``cluster_id`` is the key of the cluster's first person in source order. Each account links its persons
    only to the first of them, so the edge count never exceeds the record count.
    """
    records = customers.filter(isnotnull(PERSON_KEY)).select(
        PERSON_KEY, "customer_id", POSITION_COLUMN
    )
    person_nodes = materialize(
        records.groupBy(PERSON_KEY).agg(F.min(POSITION_COLUMN).alias("node"))
    )
    account_holders = materialize(
        lookup_join(
            records.filter("customer_id IS NOT NULL"), person_nodes, PERSON_KEY, "inner"
        ).drop(PERSON_KEY)
    )
    accounts = account_holders.groupBy("customer_id").agg(
        F.min("node").alias("first"), F.max("node").alias("last")
    )
    edges = lookup_join(
        account_holders, accounts.filter("first <> last"), "customer_id", "inner"
    )
    components = connected_components(edges, "node", "first")

    # Attribute each account to its first person so it is counted only once in its cluster.
    account_counts = accounts.groupBy(col("first").alias("node")).agg(
        count("*").alias("accounts")
    )
    members = materialize(
        person_nodes.join(components, "node", "left")
        .join(account_counts, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    clusters = members.groupBy("component").agg(
        min_by(PERSON_KEY, "node").alias("cluster_id"),
        count("*").alias("person_count"),
        expr("coalesce(sum(accounts), 0) AS account_count"),
    )
    return lookup_join(
        members.select(PERSON_KEY, "component"), clusters, "component", "inner"
    ).drop("component")
