"""Customer-level analyses of billing errors. Operations may be heavily skewed toward a single customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feeproof.functions.classification import (
    IS_BILLABLE,
    IS_OVERCHARGED,
    IS_UNDERCHARGED,
    ONE_CENT,
)
from feeproof.functions.measures import cast_money_total, total
from feeproof.operators.joins import lookup
from feeproof.operators.ordering import Descending, add_running_columns
from feeproof.operators.summaries import deviations
from feeproof.sources.scratch import checkpoint, spool

PROFILE_COLUMNS = ("client_segment", "region", "branch_id")

IS_CANCELLED = "operation_status IN ('reversed', 'failed')"


def enrich_operations(operations: DataFrame, customers: DataFrame) -> DataFrame:
    """Enrich operations with the customer's current segment, region and branch, flagging changes since booking."""
    profile_struct = f"struct({', '.join(PROFILE_COLUMNS)})"
    booked_profiles = operations.selectExpr(
        "operation_id", "customer_id", f"{profile_struct} AS booked"
    )
    current_profiles = customers.selectExpr(
        "customer_id", *PROFILE_COLUMNS, "true AS is_known"
    )
    return lookup(booked_profiles, current_profiles, ["customer_id"]).selectExpr(
        "operation_id",
        "customer_id",
        *PROFILE_COLUMNS,
        f"IF(is_known, booked != {profile_struct}, NULL) AS differs",
    )


def refunds(control: DataFrame, customers: DataFrame) -> DataFrame:
    """Sum each customer's refund for overcharges and fees on cancelled operations, without netting undercharges."""
    refund_totals = (
        control.filter(
            f"{IS_OVERCHARGED} OR ({IS_CANCELLED} AND overcharge_amount > {ONE_CENT})"
        )
        .groupBy("customer_id")
        .agg(
            expr("count(*) AS operations"),
            total("overcharge_amount").alias("refund_amount"),
            total("overcharge_amount", where=IS_CANCELLED).alias("cancelled_amount"),
            expr("min(operation_date) AS first_date"),
            expr("max(operation_date) AS last_date"),
        )
    )
    known_customers = customers.selectExpr("customer_id", "true AS known_customer")
    return refund_totals.join(known_customers, "customer_id", "left").fillna(
        {"known_customer": False}
    )


def calculate_loss_concentration(control: DataFrame) -> DataFrame:
    """Rank customers by undercharge loss with cumulative share. Tier A covers the first 80% and tier B the next 15%."""
    losses = (
        control.filter(IS_UNDERCHARGED)
        .groupBy("customer_id")
        .agg(expr("count(*) AS undercharges"), total("potential_loss").alias("loss"))
    )
    ranked = add_running_columns(
        losses, [Descending("loss"), "customer_id"], running={"running_loss": "loss"}
    )
    return ranked.withColumn(
        "total_loss", ranked.selectExpr("sum(loss)").scalar()
    ).selectExpr(
        *losses.columns,
        "position",
        "double(running_loss) / double(total_loss) AS running_share",
        """CASE WHEN (running_loss - loss) * 100 < total_loss * 80 THEN 'A'
                WHEN (running_loss - loss) * 100 < total_loss * 95 THEN 'B'
                ELSE 'C' END AS tier""",
    )


def add_trailing_metrics(control: DataFrame, lookback_days: int = 90) -> DataFrame:
    """Return each deviation with its customer's operation count, deviation count and loss over a trailing window.

    The window covers the `lookback_days` days before the deviation's date. Rows are pre-aggregated per customer and
    day, so window partitions are bounded by the number of days even for the busiest customer.
    """
    operations = spool(
        control.select(
            "operation_id",
            "customer_id",
            "operation_date",
            "is_deviation",
            "potential_loss",
        )
    )
    daily_totals = operations.groupBy("customer_id", "operation_date").agg(
        expr("count(*) AS operations"),
        expr("sum(is_deviation) AS deviations"),
        expr("sum(potential_loss) AS loss"),
    )
    window_spec = "PARTITION BY customer_id ORDER BY unix_date(operation_date)"
    trailing_window = (
        f"OVER ({window_spec} RANGE BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING)"
    )
    history_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    last_deviation_date = (
        f"max(IF(deviations > 0, operation_date, NULL)) {history_window}"
    )
    trailing_metrics = daily_totals.withColumns(
        {
            "prior_operations": expr(f"coalesce(sum(operations) {trailing_window}, 0)"),
            "prior_deviations": expr(f"coalesce(sum(deviations) {trailing_window}, 0)"),
            "prior_loss": cast_money_total(f"sum(loss) {trailing_window}"),
            "days_since_deviation": expr(
                f"datediff(operation_date, {last_deviation_date})"
            ),
        }
    )
    return lookup(
        deviations(operations).select("operation_id", "customer_id", "operation_date"),
        checkpoint(
            trailing_metrics.filter("deviations > 0").drop(
                "operations", "deviations", "loss"
            )
        ),
        ["customer_id", "operation_date"],
    )


def find_deviation_streaks(control: DataFrame, min_length: int = 3) -> DataFrame:
    """Find streaks of consecutive incorrect fees per customer (gaps and islands).

    With a customer's operations ordered latest first, all rows in a streak share the same running count of correct
    fees. A count of zero means the streak is ongoing.
    """
    billable = control.filter(IS_BILLABLE).selectExpr(
        "customer_id",
        "operation_id",
        "operation_date",
        "fee_diff",
        "1 - is_deviation AS is_correct",
    )
    latest_first = [Descending("operation_date"), Descending("operation_id")]
    return (
        add_running_columns(
            billable,
            latest_first,
            by=["customer_id"],
            running={"correct_since": "is_correct"},
        )
        .filter("is_correct = 0")
        .groupBy("customer_id", "correct_since")
        .agg(
            expr("max_by(operation_id, position) AS first_operation_id"),
            expr("min(operation_date) AS first_date"),
            expr("max(operation_date) AS last_date"),
            expr("count(*) AS operations"),
            total("fee_diff").alias("total_fee_diff"),
        )
        .filter(f"operations >= {min_length}")
        .selectExpr("* EXCEPT (correct_since)", "correct_since = 0 AS ongoing")
    )
