"""Predict the probability that an order receives a low review score."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, min_by

from starloom.execution import materialize
from starloom.functions.numbers import sum_money
from starloom.learning.holdout import get_training_rows, with_holdout
from starloom.plans.order_facts import is_valid_score
from starloom.sources.shop import POSITION_COLUMN, Shop

# Knots, in days, of the piecewise-linear delivery time features. The effect is constant after the last knot.
DELIVERY_KNOTS = (0, 5, 10, 15, 20, 30, 60)
HASHED_FEATURES = 1024


def _build_order_features(shop: Shop) -> DataFrame:
    order_totals = shop.order_items.groupBy("order_id").agg(
        count("*").alias("units"),
        sum_money("price").alias("price"),
        sum_money("freight_value").alias("freight"),
    )
    delivery_days = expr(
        "bigint(order_delivered_timestamp - order_purchase_timestamp) / 86400"
    )
    return (
        shop.orders.join(order_totals, "order_id", "left")
        .withColumn("days", delivery_days)
        .selectExpr(
            "order_id",
            "lower(trim(order_status)) AS status",
            "CASE WHEN days IS NULL THEN 'pending' WHEN days < 0 THEN 'misdated' END AS delivery",
            *(
                f"least(greatest(days - {start}, 0) / {end - start}, 1) AS days_from_{start}"
                for start, end in zip(DELIVERY_KNOTS, DELIVERY_KNOTS[1:])
            ),
            *(
                f"log1p(greatest({name}, 0)) AS {name}"
                for name in ("units", "price", "freight")
            ),
        )
    )


def predict_review_risk(shop: Shop) -> DataFrame:
    """Predict each order's ``risk``: the probability that its first valid review scores 1 or 2.

    Fits a logistic regression on order status, delivery time and order size. ``is_low`` is the label,
    where known. Feature hashing keeps the model size fixed regardless of the number of distinct statuses.
    """
    features = _build_order_features(shop)
    reviews_by_order = shop.order_reviews.filter(is_valid_score()).groupBy("order_id")
    labels = reviews_by_order.agg(
        (min_by("review_score", POSITION_COLUMN) <= 2).alias("is_low")
    )
    orders = materialize(
        with_holdout(features.join(labels, "order_id", "left"), "order_id", "is_low")
    )

    risk = lit(None).cast("double")
    if not get_training_rows(orders, "is_low").isEmpty():
        hasher = FeatureHasher(
            inputCols=features.columns[1:],
            outputCol="features",
            numFeatures=HASHED_FEATURES,
        )
        orders = hasher.transform(orders)
        train_df = get_training_rows(orders, "is_low").selectExpr(
            "features", "double(is_low) AS label"
        )
        orders = (
            LogisticRegression(regParam=1e-3, tol=1e-4).fit(train_df).transform(orders)
        )
        risk = vector_to_array(col("probability"))[1]
    return orders.select("order_id", "is_low", "held_out", risk.alias("risk"))
