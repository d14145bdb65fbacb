"""Compare sketch estimates with exact results and evaluate models on holdout data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit

from starloom.learning.demand import backtest_demand
from starloom.learning.products import (
    FEATURE_COLUMNS,
    estimate_weights,
    suggest_categories,
)
from starloom.learning.recommendations import PRIOR_ORDERS, recommend_products
from starloom.learning.reviews import predict_review_risk
from starloom.learning.segments import RFM_FEATURES, segment_customers
from starloom.plans.customers import estimate_buyers_by_state
from starloom.plans.reports import estimate_price_quantiles
from starloom.queries.quality import JOIN_KEYS, approx_hot_keys
from starloom.queries.shared_sql import BUYER_ORDERS_SQL, SOLD_ITEMS_SQL
from starloom.sources.shop import read_shop
from tests.helpers import to_multiset, connect_duckdb, values

HOLDOUT_PREDICATE = "right({}, 1) IN ('0', '1', '2')"


@pytest.fixture(scope="module")
def shop(spark, medium_folder):
    return read_shop(spark, medium_folder)


@pytest.fixture(scope="module")
def large_folder(data_dir):
    return str(data_dir / "sf0.1")


def fetch_rows(folder, sql):
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).fetchall()


def to_sorted_pandas(df):
    sort_key = df.columns[:2] if "purchase_date" in df.columns else df.columns[0]
    return df.toArrow().to_pandas().sort_values(sort_key, ignore_index=True)


def test_approx_hot_keys_finds_all_hot_keys_within_error_bounds(spark, large_folder):
    estimates = approx_hot_keys(spark, large_folder).collect()
    assert estimates
    for table, columns in JOIN_KEYS.items():
        for column in columns:
            counts = dict(
                fetch_rows(
                    large_folder, f"SELECT {column}, count(*) FROM {table} GROUP BY ALL"
                )
            )
            total = sum(counts.values())
            hot_keys = {
                row.key_value: row for row in estimates if row[:2] == (table, column)
            }
            assert {
                key for key in counts if counts[key] >= 0.01 * total
            } <= hot_keys.keys()
            for key, row in hot_keys.items():
                assert (
                    counts[key]
                    >= 0.005 * total
                    >= abs(row.estimated_rows - counts[key])
                )
                assert row.table_rows == total


def test_price_quantiles_are_observed_values_within_rank_tolerance(spark, large_folder):
    prices = dict(
        fetch_rows(
            large_folder,
            """SELECT product_category_name, list(price ORDER BY price)
               FROM shop_order_items LEFT JOIN shop_products USING (product_id) WHERE isfinite(price) GROUP BY ALL""",
        )
    )
    estimates = estimate_price_quantiles(read_shop(spark, large_folder)).collect()
    assert {row[0]: row.price_count for row in estimates} == {
        name: len(group) for name, group in prices.items()
    }
    for category, count, *quantiles in estimates:
        for probability, price in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect_left(prices[category], price)
            upper_rank = bisect_right(prices[category], price)
            assert (
                lower_rank < upper_rank
                and lower_rank <= (probability + 0.005) * count + 1
                and upper_rank >= (probability - 0.005) * count - 1
            )


def test_distinct_buyer_estimates_are_within_tolerance(spark, large_folder):
    estimates = {
        row[:2]: row[2:]
        for row in estimate_buyers_by_state(read_shop(spark, large_folder)).collect()
    }
    monthly_buyers = fetch_rows(
        large_folder,
        f"""WITH {BUYER_ORDERS_SQL} SELECT customer_state, date_trunc('month', order_purchase_timestamp)::DATE AS month,
            list(customer_unique_id) FROM buyer_orders GROUP BY ALL ORDER BY month""",
    )
    assert len(estimates) == len(monthly_buyers)
    cumulative_buyers = defaultdict(set)
    for state, month, buyer_ids in monthly_buyers:
        cumulative_buyers[state].update(buyer_ids)
        order_count, *distinct_counts = estimates[state, month]
        assert order_count == len(buyer_ids)
        assert distinct_counts == pytest.approx(
            [len(set(buyer_ids)), len(cumulative_buyers[state])], rel=0.04, abs=2
        )


def test_category_model_beats_majority_baseline_without_label_leakage(shop):
    predictions = to_sorted_pandas(suggest_categories(shop.products))
    holdout = predictions[predictions.held_out]
    train_labels = predictions[~predictions.held_out].product_category_name.dropna()
    baseline_accuracy = (holdout.product_category_name == train_labels.mode()[0]).mean()
    assert (
        holdout.predicted_category == holdout.product_category_name
    ).mean() > baseline_accuracy + 0.5
    assert (
        predictions.predicted_category.isin(train_labels).all()
        and predictions.confidence.between(0, 1).all()
    )

    perturbed_label = expr(
        f"if({HOLDOUT_PREDICATE.format('product_id')}, reverse(product_category_name), product_category_name)"
    )
    refit_predictions = to_sorted_pandas(
        suggest_categories(
            shop.products.withColumn("product_category_name", perturbed_label)
        )
    )
    assert refit_predictions.predicted_category.equals(
        predictions.predicted_category
    ) and np.allclose(refit_predictions.confidence, predictions.confidence)


def test_category_model_handles_high_cardinality_labels(spark):
    feature_exprs = [f"exp(id % 2 * 3) AS {name}" for name in FEATURE_COLUMNS[1:]]
    products_df = spark.range(10_001).selectExpr(
        "concat(id, 'f') AS product_id",
        "string(id) AS product_category_name",
        f"exp(id / 20) AS {FEATURE_COLUMNS[0]}",
        *feature_exprs,
    )
    predictions = to_sorted_pandas(suggest_categories(products_df))
    assert predictions.predicted_category.equals(predictions.product_category_name)
    # The two nearest competing categories are 0.1 away on the log scale and may be in other blocks.
    assert predictions.confidence.min() == pytest.approx(1 / (1 + 2 * math.exp(-5)))
    assert (
        np.isclose(predictions.confidence, predictions.confidence.min()).sum()
        == 10_001 - 4
    )


def test_forecast_uses_full_order_history(shop):
    latest_timestamp = shop.orders.agg(F.max("order_purchase_timestamp")).scalar()
    recent_orders_df = shop.orders.where(
        datediff(latest_timestamp, "order_purchase_timestamp") <= 300
    )
    truncated_shop = replace(
        shop,
        order_items=shop.order_items.join(recent_orders_df, "order_id", "left_semi"),
    )
    assert not np.allclose(
        *(
            to_sorted_pandas(backtest_demand(source)).forecast_units
            for source in (shop, truncated_shop)
        )
    )


def test_review_is_labeled_low_if_first_valid_score_is_1_or_2(spark, odd_folder):
    expected_sql = """SELECT order_id, arg_min(review_score, r.src_ord) FILTER (review_score BETWEEN 1 AND 5) <= 2
                      FROM shop_orders LEFT JOIN shop_order_reviews r USING (order_id) GROUP BY ALL"""
    labels_df = predict_review_risk(read_shop(spark, odd_folder)).select(
        "order_id", "is_low"
    )
    assert to_multiset(labels_df) == to_multiset(fetch_rows(odd_folder, expected_sql))


def test_weight_model_beats_median_baseline_without_label_leakage(shop):
    predictions = to_sorted_pandas(estimate_weights(shop.products))
    holdout = predictions[predictions.held_out]
    median = predictions[~predictions.held_out].known_weight_g.median()
    model_error, baseline_error = (
        np.log(estimate / holdout.known_weight_g).abs().mean()
        for estimate in (holdout.predicted_weight_g, median)
    )
    assert model_error < 0.4 * baseline_error
    assert predictions.predicted_weight_g.between(
        0, math.inf, inclusive="neither"
    ).all()
    assert predictions.filled_weight_g.equals(
        predictions.known_weight_g.fillna(predictions.predicted_weight_g)
    )

    perturbed_weight = expr(
        f"product_weight_g * if({HOLDOUT_PREDICATE.format('product_id')}, 1000, 1)"
    )
    refit_predictions = to_sorted_pandas(
        estimate_weights(shop.products.withColumn("product_weight_g", perturbed_weight))
    )
    assert np.allclose(
        refit_predictions.predicted_weight_g, predictions.predicted_weight_g
    )


def test_review_risk_meets_auc_threshold_without_label_leakage(shop):
    predictions = to_sorted_pandas(predict_review_risk(shop))
    positive_scores, negative_scores = (
        predictions[
            predictions.held_out & predictions.is_low.isin([label])
        ].risk.to_numpy()
        for label in (True, False)
    )
    assert (1 + np.sign(positive_scores[:, None] - negative_scores).mean()) / 2 >= 0.8
    assert (
        len(predictions) == shop.orders.count() and predictions.risk.between(0, 1).all()
    )

    perturbed_score = expr(
        f"if({HOLDOUT_PREDICATE.format('order_id')}, 6 - review_score, review_score)"
    )
    refit_predictions = to_sorted_pandas(
        predict_review_risk(
            replace(
                shop,
                order_reviews=shop.order_reviews.withColumn(
                    "review_score", perturbed_score
                ),
            )
        )
    )
    assert np.allclose(refit_predictions.risk, predictions.risk)


def test_predictions_are_null_without_training_data(shop):
    products_df = shop.products.where(HOLDOUT_PREDICATE.format("product_id"))
    assert set(values(suggest_categories(products_df), "predicted_category")) == {None}
    assert set(values(estimate_weights(products_df), "predicted_weight_g")) == {None}
    assert set(
        values(
            predict_review_risk(
                replace(shop, order_reviews=shop.order_reviews.limit(0))
            ),
            "risk",
        )
    ) == {None}


def test_models_handle_single_training_row_or_class(shop):
    train_row = (
        shop.products.where(
            f"NOT {HOLDOUT_PREDICATE.format('product_id')} AND product_weight_g > 0"
        )
        .dropna()
        .first()
    )
    products_df = shop.products.where(
        f"{HOLDOUT_PREDICATE.format('product_id')} OR product_id = '{train_row.product_id}'"
    )
    assert set(values(suggest_categories(products_df), "predicted_category")) == {
        train_row.product_category_name
    }
    assert np.allclose(
        values(estimate_weights(products_df), "predicted_weight_g"),
        train_row.product_weight_g,
    )
    for score, risk in ((5, 0.0), (1, 1.0)):
        single_class_df = shop.order_reviews.withColumn("review_score", lit(score))
        assert set(
            values(
                predict_review_risk(replace(shop, order_reviews=single_class_df)),
                "risk",
            )
        ) == {risk}


def test_segments_are_compact(shop):
    segments = to_sorted_pandas(segment_customers(shop))
    points = np.log1p(
        segments[list(RFM_FEATURES)].astype(float).clip(lower=0).to_numpy()
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    cluster_ids = segments.segment.to_numpy() - 1
    assert set(cluster_ids) == set(range(5))
    distances = (
        (
            points[:, None]
            - np.array([points[cluster_ids == n].mean(axis=0) for n in range(5)])
        )
        ** 2
    ).sum(axis=2)
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert (
        distances[np.arange(len(cluster_ids)), cluster_ids].sum()
        <= 0.45 * (points**2).sum()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, scale):
    folder = str(data_dir / scale)
    sql = f"WITH {SOLD_ITEMS_SQL} SELECT order_purchase_timestamp::DATE, product_category_name FROM sold"
    sold_items = fetch_rows(folder, sql)
    daily_units = Counter((day.toordinal(), category) for day, category in sold_items)
    rows = [
        (day.toordinal(), *rest)
        for day, *rest in backtest_demand(read_shop(spark, folder)).collect()
    ]
    start_day = min(rows)[0]
    assert len(rows) == 28 * len({row[1] for row in rows})
    assert all(
        units == daily_units[day, category] and forecast >= 0
        for day, category, units, forecast in rows
    )
    baseline_sse = sum(
        (units - daily_units[start_day - 7 + (day - start_day) % 7, category]) ** 2
        for day, category, units, _ in rows
    )
    assert (
        sum((units - forecast) ** 2 for *_, units, forecast in rows)
        < 0.8 * baseline_sse
    )


def test_forecast_has_no_leakage_from_test_period(shop):
    backtest = to_sorted_pandas(backtest_demand(shop))
    train_orders_df = shop.orders.where(
        col("order_purchase_timestamp").cast("date") < backtest.purchase_date.min()
    )
    train_only_backtest = to_sorted_pandas(
        backtest_demand(
            replace(
                shop,
                order_items=shop.order_items.join(
                    train_orders_df, "order_id", "left_semi"
                ),
            )
        )
    )
    assert train_only_backtest.units.sum() == 0 and np.allclose(
        train_only_backtest.forecast_units, backtest.forecast_units
    )


def get_purchases_by_customer(folder, condition="true"):
    sql = f"""WITH {BUYER_ORDERS_SQL} SELECT customer_unique_id, list(product_id)
              FROM buyer_orders LEFT JOIN shop_order_items i USING (order_id) WHERE {condition} GROUP BY ALL"""
    return {
        customer: set(products) - {None}
        for customer, products in fetch_rows(folder, sql)
    }


def test_recommendations_match_brute_force_scoring(any_spark, small_folder):
    sql = """SELECT list(DISTINCT product_id) FROM shop_order_items
             WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id"""
    baskets = [basket for (basket,) in fetch_rows(small_folder, sql)]
    item_counts = Counter(product for basket in baskets for product in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    catalog_rows = fetch_rows(
        small_folder,
        "SELECT product_id FROM shop_products WHERE product_category_name IS NOT NULL",
    )

    def score_product(product, purchased):
        confidences = [
            pair_counts[antecedent, product] / (item_counts[antecedent] + PRIOR_ORDERS)
            for antecedent in purchased
            if pair_counts[antecedent, product] > 1
        ]
        return max([item_counts[product] / (len(baskets) + PRIOR_ORDERS), *confidences])

    expected = []
    for customer, purchased in get_purchases_by_customer(small_folder).items():
        candidates = [
            product
            for (product,) in catalog_rows
            if item_counts[product] and product not in purchased
        ]
        ranked = sorted(
            (-score_product(product, purchased), product) for product in candidates
        )
        expected += [
            (customer, rank, product, -negated_score)
            for rank, (negated_score, product) in enumerate(ranked[:10], 1)
        ]
    assert to_multiset(
        recommend_products(read_shop(any_spark, small_folder)).drop("because_of")
    ) == to_multiset(expected)


def test_recommends_remaining_products_for_large_purchase_history(spark, shop):
    # Synthetic dataset in which one order contains all but two of 100,000 products.
    product_ids_df = spark.range(100_000).selectExpr(
        "id AS src_ord", "string(id) AS product_id"
    )
    reseller_shop = replace(
        shop,
        products=product_ids_df.withColumn("product_category_name", lit("toys")),
        customers=spark.range(1).selectExpr(
            "id AS src_ord", "'a' AS customer_id", "'u' AS customer_unique_id"
        ),
        orders=spark.range(1).selectExpr("'large' AS order_id", "'a' AS customer_id"),
        order_items=product_ids_df.withColumn(
            "order_id", expr("if(src_ord IN (7, 99999), 'other', 'large')")
        ),
    )
    assert values(recommend_products(reseller_shop), "product_id", "place") == [
        "7",
        "99999",
    ]


def test_recommendations_beat_popularity_baseline_on_holdout(spark, large_folder):
    holdout_filter = "md5(order_id || product_id) < '2'"
    shop = read_shop(spark, large_folder)
    recommendations = (
        recommend_products(
            replace(shop, order_items=shop.order_items.where(f"NOT {holdout_filter}"))
        )
        .toArrow()
        .to_pydict()
    )
    train_purchases, holdout_purchases = (
        get_purchases_by_customer(large_folder, condition)
        for condition in (f"NOT {holdout_filter}", holdout_filter)
    )
    recommended_pairs = zip(
        recommendations["customer_unique_id"], recommendations["product_id"]
    )
    hits = sum(
        product in holdout_purchases.get(customer, ())
        for customer, product in recommended_pairs
    )
    best_sellers = [
        product
        for product, _ in Counter(
            p for purchased in train_purchases.values() for p in purchased
        ).most_common(300)
    ]
    baseline_hits = sum(
        len(
            products.intersection(
                [p for p in best_sellers if p not in train_purchases.get(customer, ())][
                    :10
                ]
            )
        )
        for customer, products in holdout_purchases.items()
    )
    assert hits > baseline_hits
