"""Builds ledgers of charges, adjustments and review outcomes from the results of a billing run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feeproof.functions.pricing import IS_POSTED
from feeproof.operators.ordering import with_serial_ids
from feeproof.operators.tariffs import PriceList

# The first day billed by the second version of the billing engine.
ENGINE_CUTOVER_DATE = date(2025, 1, 1)

HAS_ISSUE = "issue_type IS NOT NULL"
IS_EXCEPTION = "approved_exception = 1"
IS_UNEXPLAINED_WAIVER = "issue_type = 'manual_fee_waiver_without_reason'"


def charge_ledger(
    results: DataFrame, operations: DataFrame, cutover_date: date = ENGINE_CUTOVER_DATE
) -> DataFrame:
    """Return one charge per billed operation. Results with no matching operation are dropped."""
    return _join_billing_results(results, operations).selectExpr(
        "operation_id",
        "actual_fee",
        "actual_fee AS actual_income",
        "billed_rule_id AS applied_tariff_rule_id",
        f"IF({IS_POSTED}, 'charged', 'not_charged') AS charge_status",
        f"IF(operation_date < DATE '{cutover_date}', 'engine_v1', 'engine_v2') AS calculation_version",
    )


def adjustment_ledger(
    results: DataFrame, operations: DataFrame, prices: PriceList
) -> DataFrame:
    """Return one adjustment (billed fee minus expected fee) per issue, approved exception or posted spot check."""
    flagged = _join_billing_results(results, prices.price(operations)).filter(
        f"{HAS_ISSUE} OR {IS_EXCEPTION} OR (spot_check = 1 AND {IS_POSTED})"
    )
    adjustments = flagged.selectExpr(
        "operation_id",
        "date_add(operation_date, adjustment_lag) AS adjustment_date",
        "CAST(actual_fee - expected_fee AS DECIMAL(18, 2)) AS adjustment_amount",
        f"""CASE WHEN {IS_UNEXPLAINED_WAIVER} THEN 'manual_waiver' WHEN {IS_EXCEPTION} THEN 'approved_promo'
                 ELSE fallback_reason END AS adjustment_reason""",
        f"""CASE WHEN {IS_UNEXPLAINED_WAIVER} THEN 0 WHEN {IS_EXCEPTION} THEN 1
                 ELSE fallback_approved END AS approved_flag""",
    )
    return with_serial_ids(
        adjustments, ["operation_id"], "adjustment_id", "ADJ_", digits=7
    )


def incident_ledger(
    results: DataFrame, operations: DataFrame, prices: PriceList
) -> DataFrame:
    """Return one review outcome per issue, approved exception or spot check. Only issues can have a confirmed loss."""
    flagged = _join_billing_results(results, prices.price(operations)).filter(
        f"{HAS_ISSUE} OR {IS_EXCEPTION} OR spot_check = 1"
    )
    incidents = flagged.selectExpr(
        "operation_id",
        "date_add(operation_date, review_lag) AS review_date",
        f"int({HAS_ISSUE}) AS real_issue",
        f"coalesce(issue_type, IF({IS_EXCEPTION}, 'approved_exception', 'no_issue')) AS issue_type",
        f"CAST(IF({HAS_ISSUE}, greatest(expected_fee - actual_fee, 0), 0) AS DECIMAL(18, 2)) AS confirmed_loss",
        f"IF({HAS_ISSUE}, 'confirmed', 'closed_no_issue') AS resolution_status",
    )
    return with_serial_ids(incidents, ["operation_id"], "case_id", "CASE_", digits=7)


def _join_billing_results(results: DataFrame, operations: DataFrame) -> DataFrame:
    actual_fee = expr("CAST(greatest(billed_fee, 0) AS DECIMAL(18, 2))")
    return results.join(operations, "operation_id").withColumn("actual_fee", actual_fee)
