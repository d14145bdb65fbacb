"""Exact co-occurrence counts for item pairs that share at least two baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, struct

from starloom.execution import materialize
from starloom.functions.columns import named, require_columns
from starloom.operators.joins import lookup_join

BLOCK_ITEMS = 256


def find_frequent_pairs(
    df: DataFrame, basket_col: str, item_col: str, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return one row per pair of items that co-occur in two or more baskets, with ``item_a`` < ``item_b``.

    ``together`` counts the shared baskets, ``baskets_a`` and ``baskets_b`` count each item's baskets, and
    ``lift`` is the ratio of observed to expected co-occurrence. Nulls and duplicate rows are ignored.

    Prefix filtering (Chaudhuri et al., ICDE 2006) avoids generating every pair within a basket. With baskets
    ranked by size, two items that share two baskets must share one that is neither item's largest, so each
    item's largest basket is excluded from candidate generation. The largest basket overall yields no
    candidates, and the second largest yields no false positives. One lookup then completes each count.
    """
    require_columns(df, [basket_col, item_col])
    basket_items = materialize(
        df.select(named(basket_col).alias("basket"), named(item_col).alias("item"))
        .dropna()
        .distinct()
    )
    basket_sizes = materialize(
        basket_items.groupBy("basket").agg(count("*").alias("size"))
    )
    with_sizes_df = lookup_join(basket_items, basket_sizes, "basket", "inner")
    item_stats = with_sizes_df.groupBy("item").agg(
        count("*").alias("baskets"), F.max(struct("size", "basket")).alias("largest")
    )
    prefixes = lookup_join(
        with_sizes_df.filter("size > 1"),
        item_stats,
        "item",
        "inner",
        origin=basket_items,
    )
    candidates = _count_candidates(
        materialize(prefixes.filter("basket <> largest.basket")), block_items
    )

    # The only shared basket that may be uncounted is the lower ranked of the two items' largest baskets.
    probe_df = candidates.selectExpr(
        "*",
        "least(a.largest, b.largest).basket AS basket",
        "if(a.largest < b.largest, b.item, a.item) AS item",
    )
    joined_df = probe_df.join(
        basket_items.withColumn("uncounted", lit(1)), ["basket", "item"], "left"
    )
    pairs = joined_df.selectExpr(
        "a.item AS item_a",
        "b.item AS item_b",
        "counted + coalesce(uncounted, 0) AS together",
        "a.baskets AS baskets_a",
        "b.baskets AS baskets_b",
    ).filter("together >= 2")
    support_product = col("baskets_a").cast("double") * col("baskets_b")
    return pairs.withColumn(
        "lift", col("together").cast("double") * basket_sizes.count() / support_product
    )


def _count_candidates(prefixes: DataFrame, block_items: int) -> DataFrame:
    """Count candidate pairs with a self-join on basket, splitting large baskets into a grid of blocks."""
    large_baskets = prefixes.filter(col("size") > block_items).groupBy("basket")
    prefixes = lookup_join(
        prefixes,
        materialize(large_baskets.agg(ceil(count("*") / block_items).alias("blocks"))),
        "basket",
    )
    n_blocks = "coalesce(blocks, 1)"
    item_block = f"pmod(xxhash64(item), {n_blocks})"
    all_blocks = f"explode(sequence(0, {n_blocks} - 1))"
    item_struct = "struct(item, baskets, largest)"
    left = prefixes.selectExpr(
        "basket",
        f"{item_struct} AS a",
        f"{item_block} AS block_a",
        f"{all_blocks} AS block_b",
    )
    right = prefixes.selectExpr(
        "basket",
        f"{item_struct} AS b",
        f"{all_blocks} AS block_a",
        f"{item_block} AS block_b",
    )
    pairs = left.join(
        right.hint("shuffle_merge"), ["basket", "block_a", "block_b"]
    ).filter("a.item < b.item")
    return pairs.groupBy("a", "b").agg(count("*").alias("counted"))
