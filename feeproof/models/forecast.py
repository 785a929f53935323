"""Forecasts the daily volume of billable operations per product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from feeproof.functions.pricing import IS_POSTED
from feeproof.operators.joins import null_safe_join
from feeproof.sources.scratch import checkpoint

# Prior weight, in days, that shrinks seasonal factors towards 1 so they do not overfit a few outliers.
PRIOR_DAYS = 2
# Half-life of the exponential decay weights used to fit the level and trend.
HALF_LIFE_DAYS = 90
# Damps the trend when the history is not much longer than this many days.
TREND_DAMPING_DAYS = 20


def forecast_volumes(operations: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Return actual and forecast counts of posted operations for each of the last `horizon_days` days.

    The forecast is a linear trend multiplied by day-of-week and day-of-month seasonal factors. It is fitted only on
    days before the horizon, using window functions over one row per product and day.
    """
    daily = _build_daily_series(operations, horizon_days).selectExpr(
        "*", "IF(t < 0, operations, NULL) AS known", "1D AS season"
    )
    product_window = "OVER (PARTITION BY product_type)"
    for cycle in ("dayofweek(day)", "dayofmonth(day)"):
        season_window = f"OVER (PARTITION BY product_type, {cycle})"
        observed = (
            f"coalesce(sum(known) {season_window}, 0) / avg(known) {product_window}"
        )
        expected = f"sum(IF(t < 0, season, 0)) {season_window}"
        daily = daily.withColumn(
            "season",
            expr(f"season * ({observed} + {PRIOR_DAYS}) / ({expected} + {PRIOR_DAYS})"),
        )

    def weighted_mean(term: str) -> str:
        return f"(sum(weight * {term}) {product_window} / sum(weight) {product_window})"

    slope = f"""({weighted_mean("t * level")} - {weighted_mean("t")} * {weighted_mean("level")})
                / ({weighted_mean("t * t")} - {weighted_mean("t")} * {weighted_mean("t")} + {TREND_DAMPING_DAYS**2})"""
    return (
        daily.withColumn("level", expr("known / season"))
        .withColumn(
            "weight", expr(f"IF(t < 0, season * pow(2, t / {HALF_LIFE_DAYS}), 0)")
        )
        .withColumn(
            "forecast",
            expr(
                f"season * greatest({weighted_mean('level')} + {slope} * (t - {weighted_mean('t')}), 0)"
            ),
        )
        .filter("t >= 0")
        .select("product_type", "day", "operations", "forecast")
    )


def _build_daily_series(operations: DataFrame, horizon_days: int) -> DataFrame:
    """Build zero-filled daily counts for products with history. `t` is the offset from the first forecast day."""
    posted = operations.filter(IS_POSTED)
    counts = checkpoint(
        posted.groupBy("product_type", col("operation_date").alias("day")).count()
    )
    date_range = counts.selectExpr(
        f"struct(min(day) AS first, max(day) - {horizon_days - 1} AS cutoff, max(day) AS last)"
    )
    calendar = (
        counts.groupBy("product_type")
        .agg(expr("min(day) AS first_seen"))
        .withColumn("span", date_range.scalar())
        .filter("first_seen < span.cutoff")
        .selectExpr(
            "product_type",
            "span.cutoff",
            "explode(sequence(span.first, span.last)) AS day",
        )
    )
    return (
        null_safe_join(calendar, counts, ["product_type", "day"], "left")
        .selectExpr(
            "product_type",
            "day",
            "coalesce(count, 0) AS operations",
            "datediff(day, cutoff) AS t",
        )
        .repartition("product_type")
    )
