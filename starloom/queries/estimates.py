"""Prediction, segmentation and recommendation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.learning.demand import backtest_demand
from starloom.learning.products import estimate_weights, suggest_categories
from starloom.learning.recommendations import recommend_products
from starloom.learning.reviews import predict_review_risk
from starloom.learning.segments import segment_customers
from starloom.sources.shop import read_shop, read_table


def predict_missing_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a category for every product from its measures and listing sizes."""
    return suggest_categories(read_table(spark, folder, "shop_products"))


def impute_product_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Return product weights, imputing missing values from size and category."""
    return estimate_weights(read_table(spark, folder, "shop_products"))


def low_review_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the risk of a low review score for each order."""
    return predict_review_risk(read_shop(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group customers into five segments by recency, order count and spending (RFM)."""
    return segment_customers(read_shop(spark, folder))


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest a forecast of daily units per category against the latest four weeks of sales."""
    return backtest_demand(read_shop(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten products per customer, excluding previous purchases."""
    return recommend_products(read_shop(spark, folder))
