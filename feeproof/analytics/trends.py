"""Time series analysis of deviations. Each analysis first aggregates the control table by product and day or month."""

from __future__ import annotations

import sys
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, try_divide

from feeproof.functions.calendar import MONTH
from feeproof.functions.measures import cast_money_total, total
from feeproof.functions.statistics import exceeds_base_rate
from feeproof.operators.series import fill_gaps

# Pickle the segmentation code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PERIOD_SCHEMA = "product_type string, first_date date, last_date date, operations long, deviations long"


def aggregate_daily_deviations(control: DataFrame) -> DataFrame:
    """Count operations and deviations by product and day. Days without operations are omitted."""
    return control.groupBy("product_type", "operation_date").agg(
        expr("count(*) AS operations"), expr("sum(is_deviation) AS deviations")
    )


def calculate_monthly_trend(control: DataFrame) -> DataFrame:
    """Return gap-filled monthly deviations and loss by product, with month-over-month change and year-to-date loss."""
    monthly = control.groupBy("product_type", expr(f"{MONTH} AS month")).agg(
        expr("count(*) AS operations"),
        expr("sum(is_deviation) AS deviations"),
        total("potential_loss").alias("total_potential_loss"),
    )
    prev_month_loss = (
        "lag(total_potential_loss) OVER (PARTITION BY product_type ORDER BY month)"
    )
    ytd_loss = "sum(total_potential_loss) OVER (PARTITION BY product_type, year(month) ORDER BY month)"
    return fill_gaps(monthly, ["product_type"], "month", "MONTH").withColumns(
        {
            "deviation_rate": try_divide("deviations", "operations"),
            "loss_change": expr(
                f"CAST(total_potential_loss - {prev_month_loss} AS DECIMAL(28, 2))"
            ),
            "year_to_date_loss": cast_money_total(ytd_loss),
        }
    )


def detect_spikes(control: DataFrame, baseline_days: int = 28) -> DataFrame:
    """Flag days when a product's deviations significantly exceed its baseline over the preceding calendar days."""
    window = f"""OVER (PARTITION BY product_type ORDER BY unix_date(operation_date)
                       RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING)"""
    daily = aggregate_daily_deviations(control)
    return daily.selectExpr(
        "*",
        f"sum(operations) {window} AS base_operations",
        f"sum(deviations) {window} AS base_deviations",
    ).select(
        *daily.columns,
        expr("base_deviations / base_operations AS baseline_rate"),
        expr("operations * (base_deviations / base_operations) AS expected_deviations"),
        exceeds_base_rate(
            "deviations", "operations", "base_deviations", "base_operations", sigmas=4
        ).alias("is_spike"),
    )


def detect_change_points(
    control: DataFrame, min_days: int = 7, min_gain: float = 10.0
) -> DataFrame:
    """Split each product's daily series into periods with a stable deviation rate, using binary segmentation.

    A period is split at the point that maximizes the binomial log-likelihood, provided the gain exceeds `min_gain`
    and each side has at least `min_days` days with operations.
    """
    by_product = aggregate_daily_deviations(control).groupBy("product_type")
    periods = by_product.applyInPandas(
        lambda pdf: _segment_series(pdf, min_days, min_gain), PERIOD_SCHEMA
    )
    return periods.selectExpr("*", "deviations / operations AS deviation_rate")


def _segment_series(pdf: pd.DataFrame, min_days: int, min_gain: float) -> pd.DataFrame:
    pdf = pdf.sort_values("operation_date", ignore_index=True)
    cum_trials, cum_events = (
        np.concatenate([[0], pdf[column].cumsum()])
        for column in ("operations", "deviations")
    )

    def log_likelihood(start, end):
        n = cum_trials[end] - cum_trials[start]
        k = cum_events[end] - cum_events[start]
        return k * np.log(np.maximum(k, 1) / n) + (n - k) * np.log(
            np.maximum(n - k, 1) / n
        )

    boundaries = [0, len(pdf)]
    pending = [(0, len(pdf))]
    while pending:
        start, end = pending.pop()
        splits = np.arange(start + min_days, end - min_days + 1)
        gains = (
            log_likelihood(start, splits)
            + log_likelihood(splits, end)
            - log_likelihood(start, end)
        )
        if len(splits) and gains.max() > min_gain:
            best_split = splits[gains.argmax()]
            boundaries.append(best_split)
            pending += [(start, best_split), (best_split, end)]

    product = pdf["product_type"][0]
    dates = pdf["operation_date"]
    return pd.DataFrame(
        (
            product,
            dates[start],
            dates[end - 1],
            cum_trials[end] - cum_trials[start],
            cum_events[end] - cum_events[start],
        )
        for start, end in pairwise(sorted(boundaries))
    )
