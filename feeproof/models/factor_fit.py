"""Estimates the separate effects of product, channel, segment and branch on deviations.

Fits a multiplicative model by iterative proportional fitting until it matches the marginal deviation count of every
product, channel, segment and branch.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from feeproof.operators.joins import fits_broadcast, null_safe_join, salted_join
from feeproof.sources.scratch import Workspace, spool

RELATIVE_FACTORS = {
    "product_type": "product_factor",
    "channel": "channel_factor",
    "client_segment": "segment_factor",
}
FACTORS = {**RELATIVE_FACTORS, "branch_id": "branch_factor"}
FITTED_EXPR = " * ".join(["operations", *FACTORS.values()])

RELATIVE_TOLERANCE = 0.0005
ABSOLUTE_TOLERANCE = 0.025
MAX_PASSES = 1000


def fit_factors(control: DataFrame) -> DataFrame:
    """Return the counts, four factors and fitted deviations for each product, channel, segment and branch combination.

    Product, channel and segment factors each have an operation-weighted mean of 1, so the branch factor is a rate.
    """
    counts_df = control.groupBy(*FACTORS).agg(
        expr("count(*) AS operations"), expr("sum(is_deviation) AS deviations")
    )
    with Workspace("factors") as workspace:
        cells_df = workspace.spool(
            counts_df.withColumns(dict.fromkeys(FACTORS.values(), lit(1.0)))
        )
        can_broadcast = {
            column: fits_broadcast(_compute_margins(cells_df, column))
            for column in FACTORS
        }
        for _ in range(MAX_PASSES):
            if _has_converged(cells_df):
                return spool(_normalise_factors(cells_df), "factors").withColumn(
                    "fitted_deviations", expr(FITTED_EXPR)
                )
            for column in FACTORS:
                previous_df, cells_df = cells_df, workspace.spool(
                    _rescale_factors(cells_df, column, can_broadcast[column])
                )
                workspace.release(previous_df)
    raise RuntimeError(f"The factors did not settle in {MAX_PASSES} passes")


def _compute_margins(cells_df: DataFrame, *group_cols: str) -> DataFrame:
    return cells_df.groupBy(*group_cols).agg(
        expr("sum(deviations) AS observed"), expr(f"sum({FITTED_EXPR}) AS fitted")
    )


def _rescale_factors(
    cells_df: DataFrame, column: str, can_broadcast: bool
) -> DataFrame:
    """Rescale the factors for `column` so that its fitted marginal totals match the observed ones."""
    if can_broadcast:
        joined_df = null_safe_join(
            cells_df, broadcast(_compute_margins(cells_df, column)), [column]
        )
    else:
        joined_df = salted_join(
            cells_df,
            _compute_margins(cells_df, column),
            [column],
            spread_by=", ".join(FACTORS),
        )
    correction = expr("coalesce(try_divide(observed, fitted), 0)")
    return joined_df.withColumn(
        FACTORS[column], col(FACTORS[column]) * correction
    ).select(*cells_df.columns)


def _has_converged(cells_df: DataFrame) -> bool:
    exploded_df = cells_df.selectExpr(
        "*", f"posexplode(array({', '.join(FACTORS)})) AS (dimension, value)"
    )
    exceeds_tolerance = f"abs(fitted - observed) > greatest({RELATIVE_TOLERANCE} * observed, {ABSOLUTE_TOLERANCE})"
    return (
        _compute_margins(exploded_df, "dimension", "value")
        .filter(exceeds_tolerance)
        .isEmpty()
    )


def _normalise_factors(cells_df: DataFrame) -> DataFrame:
    """Move the overall scale into the branch factors. If there are no deviations, all factors remain 0."""
    weighted_mean = "coalesce(nullif(try_divide(sum(operations * {0}), sum(operations)), 0), 1) AS {0}"
    means = (
        cells_df.selectExpr(*map(weighted_mean.format, RELATIVE_FACTORS.values()))
        .first()
        .asDict()
    )
    scaled_cols = {factor: col(factor) / mean for factor, mean in means.items()}
    return cells_df.withColumns(
        {
            **scaled_cols,
            "branch_factor": col("branch_factor") * math.prod(means.values()),
        }
    )
