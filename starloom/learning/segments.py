"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from starloom.execution import run_concurrently, materialize
from starloom.plans.customers import compute_rfm_metrics
from starloom.sources.shop import Shop

RFM_FEATURES = ("recency_days", "order_count", "paid_total")


def segment_customers(
    shop: Shop, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return the output of ``compute_rfm_metrics`` with a one-based ``segment`` for each customer.

    Runs k-means on the log-transformed, standardised RFM features. The log transform keeps an outlier, such as a
    reseller, from forming its own cluster. K-means can converge to a poor local optimum, so the lowest-cost model
    from ``num_runs`` initialisations is used.
    """
    rfm = materialize(compute_rfm_metrics(shop))
    if rfm.isEmpty():
        return rfm.withColumn("segment", lit(1))
    log_columns = {
        f"log_{name}": expr(f"log1p(greatest({name}, 0))") for name in RFM_FEATURES
    }
    features = VectorAssembler(inputCols=list(log_columns), outputCol="logs").transform(
        rfm.withColumns(log_columns)
    )
    features = (
        StandardScaler(inputCol="logs", outputCol="features", withMean=True)
        .fit(features)
        .transform(features)
    )
    fit_jobs = [
        partial(KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-2).fit, features)
        for seed in range(num_runs)
    ]
    best_model = min(
        run_concurrently(rfm.sparkSession, fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features).select(
        *rfm.columns, expr("prediction + 1 AS segment")
    )
