"""Approximate aggregations using sketches: fixed-size, mergeable summaries that each task builds independently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg, xxhash64

from feeproof.functions.calendar import MONTH
from feeproof.operators.summaries import deviations

# 2^14 HyperLogLog registers: at most 16 KB, with a standard error of 0.8%.
REGISTER_BITS = 14

# The KLL sketch is exact up to this many rows. Beyond that, its rank error is about 1/10,000 of the group size.
QUANTILE_SKETCH_SIZE = 2**15

# With this many counters, the frequency error is at most 0.1% of the group size.
TRACKED_CUSTOMERS = 4096


def build_customer_sketches(control: DataFrame) -> DataFrame:
    """Build a deviation count and an HLL sketch of affected customers per product and month, meant to be persisted."""
    return (
        deviations(control)
        .groupBy("product_type", expr(f"{MONTH} AS month"))
        .agg(
            expr("count(*) AS deviations"),
            hll_sketch_agg(xxhash64("customer_id"), REGISTER_BITS).alias("customers"),
        )
    )


def affected_customers(sketches: DataFrame, window_months: int = 12) -> DataFrame:
    """Estimate distinct affected customers for each month and for the `window_months` months ending with it.

    Requires only the output of `build_customer_sketches`.
    """
    trailing_window = f"""PARTITION BY product_type ORDER BY year(month) * 12 + month(month)
                   RANGE BETWEEN {window_months - 1} PRECEDING AND CURRENT ROW"""
    return sketches.selectExpr(
        "product_type",
        "month",
        "deviations",
        "hll_sketch_estimate(customers) AS month_customers",
        f"hll_sketch_estimate(hll_union_agg(customers) OVER ({trailing_window})) AS year_customers",
    )


def estimate_deviation_quantiles(control: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of deviations' `priority_amount` per product and control status.

    The sketch stores integer cents rather than doubles, so each estimate is an observed amount with no precision loss.
    """
    sketch_expr = f"kll_sketch_agg_bigint(bigint(priority_amount * 100), {QUANTILE_SKETCH_SIZE}) AS cents"
    quantile_template = "CAST(kll_sketch_get_quantile_bigint(cents, 0.{0}D) * 0.01BD AS DECIMAL(18, 2)) AS p{0}"
    return (
        deviations(control)
        .groupBy("product_type", "control_status")
        .agg(expr("count(*) AS deviations"), expr(sketch_expr))
        .selectExpr("* EXCEPT (cents)", *map(quantile_template.format, (50, 90, 99)))
    )


def find_frequent_customers(control: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: all customers with at least `min_share` of a product's deviations.

    The result may include false positives, but none with less than half of `min_share`.
    """
    threshold = 0.75 * min_share
    top_k_expr = f"approx_top_k(customer_id, {round(2 / min_share)}, {TRACKED_CUSTOMERS}) AS leaders"
    return (
        deviations(control)
        .groupBy("product_type")
        .agg(expr("count(*) AS product_deviations"), expr(top_k_expr))
        .selectExpr(
            "product_type",
            "inline(leaders) AS (customer_id, estimated_deviations)",
            "product_deviations",
        )
        .filter(f"estimated_deviations >= {threshold} * product_deviations")
    )
