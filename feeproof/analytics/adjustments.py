"""Analyses of manual fee adjustments: net losses, invalid entries and unapproved waivers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feeproof.functions.classification import IS_UNDERCHARGED, ONE_CENT
from feeproof.functions.measures import total
from feeproof.functions.statistics import exceeds_base_rate
from feeproof.operators.joins import lookup
from feeproof.sources.scratch import checkpoint

IS_APPROVED = "approved_flag = 1"


def aggregate_adjustments(adjustments: DataFrame) -> DataFrame:
    """Aggregate adjustment counts and totals to one row per operation, which prevents join fan-out."""
    return adjustments.groupBy("operation_id").agg(
        expr("count(*) AS adjustments"),
        expr(f"count_if({IS_APPROVED}) AS approvals"),
        total("adjustment_amount").alias("adjusted_total"),
        total("adjustment_amount", where=IS_APPROVED).alias("approved_total"),
    )


def calculate_net_losses(control: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Split each undercharge into approved relief and residual loss."""
    approved_relief = expr(
        "CAST(least(greatest(-approved_total, 0), potential_loss) AS DECIMAL(18, 2))"
    )
    return (
        control.filter(IS_UNDERCHARGED)
        .join(aggregate_adjustments(adjustments), "operation_id", "left")
        .withColumn("approved_relief", approved_relief)
        .selectExpr(
            "operation_id",
            "potential_loss",
            "coalesce(adjustments, 0) AS adjustments",
            "approved_relief",
            "CAST(potential_loss - approved_relief AS DECIMAL(18, 2)) AS residual_loss",
            f"""CASE WHEN potential_loss - approved_relief <= {ONE_CENT} THEN 'explained'
                     WHEN approved_relief > 0 THEN 'partly_explained'
                     WHEN adjustments > 0 THEN 'no_relief'
                     ELSE 'no_adjustment' END AS coverage""",
        )
    )


def suspect_adjustments(control: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Return invalid adjustments, each labeled with the first check it fails.

    The checks, in order, are: unknown_operation; double_entry (duplicates an entry with a lower id); backdated (dated
    before its operation); not_in_charge (the operation's deduplicated entries do not sum to its fee difference).
    """
    dedup_keys = [
        "operation_id",
        "adjustment_date",
        "adjustment_amount",
        "adjustment_reason",
        "approved_flag",
    ]
    deduplicated = checkpoint(
        adjustments.groupBy(*dedup_keys).agg(expr("min(adjustment_id) AS original_id"))
    )
    totals = deduplicated.groupBy("operation_id").agg(
        total("adjustment_amount").alias("recorded_total")
    )
    operations = checkpoint(
        totals.join(
            control.select("operation_id", "operation_date", "fee_diff"), "operation_id"
        )
    )

    with_original_id = lookup(
        adjustments, deduplicated, dedup_keys, spread_by="adjustment_id"
    )
    return (
        lookup(
            with_original_id, operations, ["operation_id"], spread_by="adjustment_id"
        )
        .selectExpr(
            "adjustment_id",
            "operation_id",
            "adjustment_amount",
            "recorded_total",
            "fee_diff",
            f"""CASE WHEN operation_date IS NULL THEN 'unknown_operation'
                     WHEN adjustment_id != original_id THEN 'double_entry'
                     WHEN adjustment_date < operation_date THEN 'backdated'
                     WHEN abs(recorded_total - fee_diff) > {ONE_CENT} THEN 'not_in_charge' END AS fault""",
        )
        .filter("fault IS NOT NULL")
    )


def summarize_waivers_by_branch(
    operations: DataFrame, adjustments: DataFrame
) -> DataFrame:
    """Summarize unapproved fee reductions per branch and flag rates significantly above the bank-wide rate."""
    waivers = (
        adjustments.filter(f"adjustment_amount < 0 AND NOT ({IS_APPROVED})")
        .groupBy("operation_id")
        .agg(expr("-sum(adjustment_amount) AS waived"))
    )
    branch_totals = checkpoint(
        operations.join(waivers, "operation_id", "left")
        .groupBy("branch_id")
        .agg(
            expr("count(*) AS operations"),
            expr("count(waived) AS waived_operations"),
            total("waived").alias("waived_amount"),
        )
    )
    bank_totals = branch_totals.selectExpr(
        "struct(sum(operations) AS operations, sum(waived_operations) AS waived)"
    ).scalar()
    return branch_totals.withColumn("bank", bank_totals).select(
        *branch_totals.columns,
        expr("double(operations) * bank.waived / bank.operations AS expected_waived"),
        exceeds_base_rate(
            "waived_operations",
            "operations",
            "bank.waived",
            "bank.operations",
            sigmas=3,
        ).alias("flagged"),
    )
