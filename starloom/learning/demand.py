"""Daily demand forecasting by product category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    floor,
    greatest,
    least,
    lit,
    median,
    pmod,
    try_divide,
)

from starloom.execution import materialize
from starloom.plans.dimensions import purchase_date
from starloom.plans.reports import CATEGORY_COLUMN, build_category_day_grid
from starloom.sources.shop import Shop

# Days outside these multiples of the seasonal median are outliers (outages or promotions), not normal demand.
NORMAL_VOLUME_RANGE = (0.2, 3.0)
SEASON_DAYS = 91


def backtest_demand(
    shop: Shop, horizon_days: int = 28, half_life_days: int = 56
) -> DataFrame:
    """Forecast the last ``horizon_days`` from all earlier days and return forecasts alongside actual ``units``.

    Each forecast is the product of the shop's average weekday volume, a linear trend factor and the category's share.
    All three use exponentially decaying weights with a half-life of ``half_life_days``. Weekday seasonality and trend
    are pooled across categories because most categories have too few sales to fit individually.
    """
    end_date = F.max(purchase_date())
    test_start = date_sub(end_date, horizon_days - 1)
    start_date = least(F.min(purchase_date()), test_start)
    day_no = datediff("purchase_date", shop.orders.agg(test_start).scalar())
    daily_df = materialize(
        build_category_day_grid(shop, start_date, end_date)
        .drop("revenue")
        .withColumn("day_no", day_no)
    )
    history_df = daily_df.filter("day_no < 0").withColumn(
        "weight", F.expr(f"pow(2, day_no / {half_life_days})")
    )

    def weighted_mean(expr: str) -> str:
        return f"try_divide(sum(weight * {expr}), sum(weight))"

    totals_df = history_df.groupBy("day_no", "weight").agg(
        F.sum("units").alias("total")
    )
    season_window = Window.partitionBy(floor(col("day_no") / SEASON_DAYS))
    inliers_df = materialize(
        totals_df.withColumn("median", median("total").over(season_window)).filter(
            f"median = 0 OR total BETWEEN {NORMAL_VOLUME_RANGE[0]} * median AND {NORMAL_VOLUME_RANGE[1]} * median"
        )
    )
    weekday = pmod("day_no", lit(7))
    mean_volume = weighted_mean("total")
    mean_day = weighted_mean("day_no")
    weekday_volumes_df = inliers_df.groupBy(weekday.alias("weekday")).agg(
        F.expr(f"{mean_volume} AS volume")
    )
    covariance = f"{weighted_mean('total * day_no')} - {mean_volume} * {mean_day}"
    variance = f"greatest({weighted_mean('day_no * day_no')} - pow({mean_day}, 2), 1)"
    growth_rate = f"try_divide({covariance}, {variance} * {mean_volume})"
    trend_df = inliers_df.agg(
        F.expr(
            f"struct({mean_volume} AS volume, {mean_day} AS centre, {growth_rate} AS growth)"
        )
    )
    weighted_units = F.expr("sum(units * weight)")
    category_units_df = history_df.groupBy(CATEGORY_COLUMN).agg(
        weighted_units.alias("recent_units")
    )

    share = try_divide("recent_units", history_df.agg(weighted_units).scalar())
    shop_units = F.expr(
        "coalesce(volume, trend.volume) * (1 + coalesce(trend.growth, 0) * (day_no - trend.centre))"
    )
    return (
        daily_df.filter("day_no >= 0")
        .withColumns({"weekday": weekday, "trend": trend_df.scalar()})
        .join(weekday_volumes_df, "weekday", "left")
        .join(category_units_df, CATEGORY_COLUMN, "left")
        .select(
            "purchase_date",
            CATEGORY_COLUMN,
            "units",
            greatest(share * shop_units, lit(0.0)).alias("forecast_units"),
        )
    )
