"""Product recommendations based on co-purchase frequency."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    isnotnull,
    lit,
    row_number,
    struct,
)

from starloom.execution import run_concurrently, materialize
from starloom.functions.packed_keys import pack_keys, unpack_keys
from starloom.operators.baskets import find_frequent_pairs
from starloom.operators.joins import equi_join, lookup_join
from starloom.operators.keys import build_value_dictionary
from starloom.operators.ordering import with_dense_id, with_preceding_sum
from starloom.plans.customers import PERSON_KEY, with_buyer
from starloom.plans.dimensions import filter_categorised
from starloom.sources.shop import POSITION_COLUMN, Shop

# Smoothing term added to each score's denominator, so that two orders out of two does not score 1.0.
PRIOR_ORDERS = 10
# Size of the first page of a ranked candidate list. Each subsequent page doubles in size.
FIRST_PAGE = 16
# A buyer's candidates get one extra salt bucket for every this many products purchased.
PURCHASES_PER_PART = 256
OFFERS_PER_TASK = 1_000_000


def recommend_products(shop: Shop, top_k: int = 10) -> DataFrame:
    """Return the ``top_k`` highest-scoring categorised products that each buyer has not purchased.

    A product's ``score`` is the fraction of orders containing it, either among all orders or among those containing
    one of the buyer's products, whichever is higher. ``because_of`` is that product, or null for a best seller.

    The result is equivalent to scoring every product for every buyer. The best sellers and each product's
    co-purchases are ranked once. A buyer with n purchases excludes at most n entries from a list, so only its
    first ``top_k`` + n entries can be recommended, and only the pages containing those are read.

    Orders and products are mapped to integer ids first, so the much larger pair and candidate tables hold no strings.
    """
    spark = shop.orders.sparkSession
    text_keys = shop.text_keys
    packed_shop = shop.packed()
    order_items = shop.order_items.select(
        POSITION_COLUMN, "order_id", "product_id"
    ).dropna(subset=["order_id", "product_id"])
    packed_items = pack_keys(order_items, text_keys)
    product_index, baskets, buyers = run_concurrently(
        spark,
        [
            # Dense ids follow product_id order, so ties break the same way on either column.
            lambda: with_dense_id(
                order_items.select("product_id").distinct(), "item", ["product_id"]
            ),
            lambda: build_value_dictionary(
                packed_items, "order_id", "basket", POSITION_COLUMN
            ),
            lambda: _get_order_buyers(packed_shop),
        ],
    )
    lines = lookup_join(
        packed_items,
        pack_keys(product_index, text_keys),
        "product_id",
        "inner",
        broadcast_hot=True,
    )
    lines = lookup_join(
        lines,
        baskets.join(buyers, "order_id", "left"),
        "order_id",
        "inner",
        origin=packed_items,
    )
    categorised = filter_categorised(shop.products).select(
        "product_id", col(POSITION_COLUMN).alias("product_no")
    )
    lines = (
        lines.select("order_id", "basket", "item", PERSON_KEY)
        .distinct()
        .drop("order_id")
    )
    tables = (lines, product_index.join(categorised, "product_id"))
    lines, eligible_products = run_concurrently(
        spark, [partial(materialize, table) for table in tables]
    )

    purchases, scored = run_concurrently(
        spark,
        [
            lambda: _get_buyer_purchases(lines, buyers, top_k),
            lambda: _score_candidates(lines, eligible_products, product_index),
        ],
    )
    requests = _build_page_requests(purchases)
    candidates = equi_join(
        requests, _paginate_candidates(scored), "page", "inner"
    ).filter("rank < depth")
    # Exclude purchased products: each gets entry_no 0, which outranks all candidates for it and is then filtered out.
    purchased = lookup_join(
        purchases, eligible_products.select("item", "product_no"), "item", "inner"
    )
    purchased = purchased.selectExpr(
        PERSON_KEY, "depth", "array(struct(0L AS entry_no, product_no)) AS entries"
    )
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        requests.count() * FIRST_PAGE // OFFERS_PER_TASK,
    )
    top = materialize(
        _select_top_candidates(
            candidates.select(*purchased.columns).union(purchased),
            top_k,
            num_partitions,
        )
    )
    top = lookup_join(
        top,
        scored.select("entry_no", "product_id", "score", "because_of"),
        "entry_no",
        broadcast_hot=True,
    )
    return unpack_keys(top, {PERSON_KEY} & {*text_keys}).select(
        PERSON_KEY, "place", "product_id", "score", "because_of"
    )


def _get_order_buyers(shop: Shop) -> DataFrame:
    return materialize(
        with_buyer(shop.orders.select("order_id", "customer_id"), shop).select(
            "order_id", PERSON_KEY
        )
    )


def _get_buyer_purchases(lines: DataFrame, buyers: DataFrame, top_k: int) -> DataFrame:
    """Return each buyer's distinct products, plus a null-item row to retain buyers with no known products.

    ``depth`` bounds the entries needed from a ranked list: ``top_k`` plus one per product in each of the buyer's orders.
    """
    buyer_lines = lines.filter(isnotnull(PERSON_KEY)).unionByName(
        buyers, allowMissingColumns=True
    )
    depths = materialize(
        buyer_lines.groupBy(PERSON_KEY).agg((count("item") + top_k).alias("depth"))
    )
    purchases = lookup_join(
        lines.select(PERSON_KEY, "item").dropna(), depths, PERSON_KEY, "inner"
    ).distinct()
    return materialize(purchases.unionByName(depths, allowMissingColumns=True))


def _score_candidates(
    lines: DataFrame, eligible_products: DataFrame, product_index: DataFrame
) -> DataFrame:
    """Score best sellers and the co-purchases of each ``leader``, assigning ``entry_no`` by descending score."""
    co_purchases = find_frequent_pairs(lines, "basket", "item").selectExpr(
        "stack(2, item_a, baskets_a, item_b, item_b, baskets_b, item_a) AS (leader, orders, item)",
        "together",
    )
    total_orders = lines.agg(count_distinct("basket")).scalar()
    best_sellers = (
        lines.groupBy("item")
        .agg(count("*").alias("together"))
        .withColumn("orders", total_orders)
    )
    scored = co_purchases.unionByName(
        best_sellers, allowMissingColumns=True
    ).selectExpr("leader", "item", f"together / (orders + {PRIOR_ORDERS}) AS score")
    scored = materialize(scored)
    with_reasons = lookup_join(
        scored,
        product_index.selectExpr("item AS leader", "product_id AS because_of"),
        "leader",
    )
    candidates = lookup_join(
        with_reasons, eligible_products, "item", "inner", origin=scored
    )
    return with_dense_id(candidates, "entry_no", [desc("score"), "item", "leader"])


def _page_number_sql(rank: str) -> str:
    return f"length(bin({rank} div {FIRST_PAGE} + 1))"


def _page_key_sql(list_id: str, page_no: str) -> str:
    """Build SQL that packs a list id and page number (always below 64) into one join key. Best sellers are list 0."""
    return f"coalesce({list_id}, 0) * 64 + {page_no} AS page"


def _paginate_candidates(candidates: DataFrame) -> DataFrame:
    """Split the lists into chunks of ``FIRST_PAGE`` ``entries``, each with a ``page`` and zero-based start ``rank``."""
    entries = candidates.select("leader", "product_no", "entry_no")
    ranked = with_preceding_sum(entries, "rank", lit(1), ["entry_no"], "leader")
    chunks = ranked.groupBy("leader", expr(f"rank - rank % {FIRST_PAGE} AS start"))
    chunks = chunks.agg(collect_list(struct("entry_no", "product_no")).alias("entries"))
    return materialize(
        chunks.selectExpr(
            _page_key_sql("leader", _page_number_sql("start")),
            "start AS rank",
            "entries",
        )
    )


def _build_page_requests(purchases: DataFrame) -> DataFrame:
    """Return the page keys needed for each buyer. The null-item row maps to the best-seller list."""
    pages = purchases.withColumn(
        "page_no", expr(f"explode(sequence(1, {_page_number_sql('(depth - 1)')}))")
    )
    return pages.selectExpr(PERSON_KEY, "depth", _page_key_sql("item", "page_no"))


def _select_top_candidates(
    candidates: DataFrame, top_k: int, num_partitions: int
) -> DataFrame:
    """Select the ``top_k`` products from each buyer's ``entries``, ranking each product by its lowest ``entry_no``.

    Chunks are shuffled as arrays and exploded afterwards. Only high-volume buyers' chunks are split, salted by product.
    The arrays compress so well that AQE would coalesce too many partitions, so ``num_partitions`` is set explicitly.
    """
    num_salts_sql = f"(depth div {PURCHASES_PER_PART} + 1)"
    unsalted_sql = "array(struct(0L AS part, entries))"
    salted_sql = f"transform(entries, e -> struct(pmod(xxhash64(e.product_no), {num_salts_sql}) AS part, array(e) AS entries))"
    return (
        candidates.selectExpr(
            PERSON_KEY, f"inline(if({num_salts_sql} = 1, {unsalted_sql}, {salted_sql}))"
        )
        .repartition(num_partitions, PERSON_KEY, "part")
        .selectExpr(PERSON_KEY, "part", "inline(entries)")
        .groupBy(PERSON_KEY, "part", "product_no")
        .agg(F.min("entry_no").alias("entry_no"))
        .filter("entry_no > 0")
        .select(
            PERSON_KEY,
            "entry_no",
            row_number()
            .over(Window.partitionBy(PERSON_KEY).orderBy("entry_no"))
            .alias("place"),
        )
        .filter(col("place") <= top_k)
    )
