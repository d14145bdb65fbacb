"""Estimating a product's missing category or weight from its other attributes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from itertools import batched
from operator import add

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    pandas_udf,
    struct,
    var_pop,
    when,
)

from starloom.execution import materialize, materialize_steps
from starloom.functions.numbers import is_finite
from starloom.learning.holdout import get_training_rows, with_holdout
from starloom.operators.joins import lookup_join
from starloom.sources.shop import PRODUCT_LISTING_SIZES, PRODUCT_MEASURES

CATEGORY = "product_category_name"
WEIGHT, *SIZES = PRODUCT_MEASURES
CATEGORIES_PER_PASS = 1024
MIN_VARIANCE = 1e-3
FEATURE_COLUMNS = [*PRODUCT_MEASURES, *PRODUCT_LISTING_SIZES]
# The best category so far, its score, and the logarithm of the summed odds of all categories so far.
BEST_CATEGORY_SCHEMA = "struct<category: string, score: double, total: double>"
# Keeps exp() of a predicted log weight finite and above zero.
MAX_LOG_WEIGHT = 700.0


def _positive_or_null(name: str) -> Column:
    value = col(name).cast("double")
    return when(is_finite(value) & (value > 0), value)


def suggest_categories(products: DataFrame) -> DataFrame:
    """Give every product a ``predicted_category`` and its probability as ``confidence``.

    The model is Gaussian naive Bayes on the logarithms of the measures and listing sizes, fitted in one
    aggregation. It is written out here because MLlib's needs every input, while most products without a category
    lack their listing sizes too: a missing input simply drops out of the likelihood.

    The model stays in a table, so there may be any number of categories. Each pass over the products scores one
    block of them.
    """
    rows = products.select(
        "product_id",
        CATEGORY,
        *(log(_positive_or_null(name)).alias(name) for name in FEATURE_COLUMNS),
    )
    rows = with_holdout(rows, "product_id", CATEGORY)
    moments = [
        array(*map(moment, FEATURE_COLUMNS)).alias(moment.__name__)
        for moment in (count, avg, var_pop)
    ]
    classes = materialize(
        get_training_rows(rows, CATEGORY)
        .groupBy(CATEGORY)
        .agg(count("*").alias("products"), *moments)
    )

    def pooled(moment: str) -> Column:
        weighted = (
            f"try_divide(sum(count[{n}] * {moment}[{n}]), sum(count[{n}]))"
            for n in range(len(FEATURE_COLUMNS))
        )
        return array(*map(expr, weighted))

    usual, variance = np.nan_to_num(
        np.array(classes.agg(pooled("avg"), pooled("var_pop")).first(), dtype=float)
    )
    blocks = batched(classes.orderBy(CATEGORY).toLocalIterator(), CATEGORIES_PER_PASS)
    passes = (
        partial(_challenge, block, usual, np.maximum(variance, MIN_VARIANCE))
        for block in blocks
    )
    return materialize_steps(
        rows.withColumn("leader", lit(None).cast(BEST_CATEGORY_SCHEMA)), passes
    ).selectExpr(
        "product_id",
        CATEGORY,
        "held_out",
        "leader.category AS predicted_category",
        "exp(leader.score - leader.total) AS confidence",
    )


def _challenge(
    block: Sequence[Row], usual: np.ndarray, variance: np.ndarray, rows: DataFrame
) -> DataFrame:
    """Update each row's ``leader`` with categories that have their own means and a shared variance per input."""
    names = np.array([row[CATEGORY] for row in block], dtype=object)
    priors = np.log([row["products"] for row in block])
    means = np.array([row["avg"] for row in block], dtype=float)
    means = np.where(np.isnan(means), usual, means)

    @pandas_udf(BEST_CATEGORY_SCHEMA)
    def new_leader(inputs: pd.DataFrame, leader: pd.DataFrame) -> pd.DataFrame:
        values = inputs.to_numpy(dtype=float)
        scores = (
            priors
            + np.nan_to_num(values) @ (means / variance).T
            - ~np.isnan(values) @ (means**2 / variance).T / 2
        )
        best = scores.max(axis=1)
        total = best + np.log(np.exp(scores - best[:, None]).sum(axis=1))
        old_best, old_total = (
            leader[["score", "total"]].astype(float).fillna(-np.inf).to_numpy().T
        )
        category = np.where(
            best > old_best, names[scores.argmax(axis=1)], leader["category"]
        )
        merged = {
            "category": category,
            "score": np.maximum(best, old_best),
            "total": np.logaddexp(total, old_total),
        }
        return pd.DataFrame(merged)

    return rows.withColumn("leader", new_leader(struct(*FEATURE_COLUMNS), "leader"))


def estimate_weights(products: DataFrame) -> DataFrame:
    """Give every product a ``predicted_weight_g``, and a ``filled_weight_g`` that prefers the known weight.

    On a log scale, a product weighs what its category usually does, corrected by a linear regression on how far
    its length, height and width are from the category's usual. A missing size corrects nothing, and a category
    without known weights is taken to be like all products together.
    """
    logs = [log(_positive_or_null(name)).alias(name) for name in PRODUCT_MEASURES]
    rows = products.select(
        "product_id", CATEGORY, _positive_or_null(WEIGHT).alias("known_weight_g"), *logs
    )
    rows = with_holdout(rows, "product_id", WEIGHT)
    overall = (
        get_training_rows(rows, WEIGHT)
        .agg(*(avg(name).alias(name) for name in PRODUCT_MEASURES))
        .first()
    )

    predicted = lit(None).cast("double")
    if overall[WEIGHT] is not None:
        means = [avg(name).alias(f"usual_{name}") for name in PRODUCT_MEASURES]
        usual = get_training_rows(rows, WEIGHT).groupBy(CATEGORY).agg(*means)
        rows = (
            lookup_join(rows, materialize(usual), CATEGORY)
            .fillna(
                {f"usual_{name}": overall[name] or 0.0 for name in PRODUCT_MEASURES}
            )
            .withColumns(
                {
                    f"excess_{name}": expr(f"coalesce({name} - usual_{name}, 0)")
                    for name in PRODUCT_MEASURES
                }
            )
        )
        features = [f"excess_{name}" for name in SIZES]
        examples = VectorAssembler(inputCols=features, outputCol="features").transform(
            get_training_rows(rows, WEIGHT)
        )
        model = LinearRegression(
            labelCol=f"excess_{WEIGHT}", solver="normal", regParam=1e-4
        ).fit(examples)
        terms = (
            col(name) * float(slope)
            for name, slope in zip(features, model.coefficients)
        )
        log_weight = reduce(add, terms, col(f"usual_{WEIGHT}") + model.intercept)
        predicted = exp(
            least(greatest(log_weight, lit(-MAX_LOG_WEIGHT)), lit(MAX_LOG_WEIGHT))
        )

    estimated = rows.select(
        "product_id",
        "known_weight_g",
        "held_out",
        predicted.alias("predicted_weight_g"),
    )
    return estimated.withColumn(
        "filled_weight_g", coalesce("known_weight_g", "predicted_weight_g")
    )
