"""Audit queries for charges and manual adjustments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feeproof.analytics import adjustments, billing_audit
from feeproof.operators.ledgers import charge_ledger
from feeproof.plans.dataset import Dataset


def tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reconciliation status counts and tolerated amounts across money tolerances."""
    return billing_audit.sweep_tolerances(Dataset(spark, data_dir).control)


def deviation_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the likely root cause of each incorrect fee."""
    data = Dataset(spark, data_dir)
    return billing_audit.classify_root_causes(data.matched, data.prices)


def billing_engine_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each billing engine version references the correct rule and calculates the correct fee."""
    data = Dataset(spark, data_dir)
    return billing_audit.audit_billing_engines(
        data.operations, data.prices, data.charges
    )


def rebilling_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fees that the unbooked billing run would correct or make incorrect."""
    data = Dataset(spark, data_dir)
    return billing_audit.rebilling_effects(
        data.control, charge_ledger(data.billing_results, data.operations)
    )


def income_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile charged fees against booked income for the monthly close."""
    data = Dataset(spark, data_dir)
    return billing_audit.reconcile_income(data.charges, data.operations)


def double_billed_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operations that appear to have been booked and charged twice."""
    data = Dataset(spark, data_dir)
    return billing_audit.find_duplicate_charges(data.operations, data.charges)


def missing_plan_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a customer's recurring plan fee was not billed."""
    data = Dataset(spark, data_dir)
    return billing_audit.missing_plan_fees(data.operations, data.prices)


def fee_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fee rates that are outliers among similar operations."""
    data = Dataset(spark, data_dir)
    return billing_audit.find_rate_outliers(data.operations, data.charges)


def loss_net_of_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the residual loss of each undercharge after approved adjustments."""
    data = Dataset(spark, data_dir)
    return adjustments.calculate_net_losses(data.control, data.adjustments)


def suspect_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adjustments that are duplicated, backdated, missing an operation or not reflected in the charge."""
    data = Dataset(spark, data_dir)
    return adjustments.suspect_adjustments(data.control, data.adjustments)


def unapproved_waivers_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each branch's rate of unapproved fee waivers with the bank-wide rate."""
    data = Dataset(spark, data_dir)
    return adjustments.summarize_waivers_by_branch(data.operations, data.adjustments)
