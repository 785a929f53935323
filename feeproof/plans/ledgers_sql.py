"""Reference SQL for the billing run ledgers."""

from feeproof.plans.reconciliation_sql import PRICED

BILLED = f"""(
    SELECT *, CASE WHEN billed_fee < 0 THEN 0 ELSE round(billed_fee, 2) END::DECIMAL(18, 2) AS booked
    FROM billing_results JOIN {PRICED} USING (operation_id))"""

CHARGE_LEDGER = f"""
    SELECT operation_id, booked AS actual_fee, booked AS actual_income, billed_rule_id AS applied_tariff_rule_id,
           CASE operation_status WHEN 'posted' THEN 'charged' ELSE 'not_charged' END AS charge_status,
           CASE WHEN year(operation_date) < 2025 THEN 'engine_v1' ELSE 'engine_v2' END AS calculation_version
    FROM {BILLED}"""

ADJUSTMENT_LEDGER = f"""
    SELECT printf('ADJ_%07d', row_number() OVER (ORDER BY operation_id)) AS adjustment_id, operation_id,
           operation_date + adjustment_lag AS adjustment_date,
           (booked - expected_fee)::DECIMAL(18, 2) AS adjustment_amount,
           ['manual_waiver', 'approved_promo', fallback_reason][kind] AS adjustment_reason,
           [0, 1, fallback_approved][kind] AS approved_flag
    FROM (SELECT *, CASE WHEN issue_type = 'manual_fee_waiver_without_reason' THEN 1
                         WHEN approved_exception = 1 THEN 2 ELSE 3 END AS kind
          FROM {BILLED})
    WHERE issue_type IS NOT NULL OR approved_exception = 1 OR (spot_check = 1 AND operation_status = 'posted')"""

INCIDENT_LEDGER = f"""
    SELECT printf('CASE_%07d', row_number() OVER (ORDER BY operation_id)) AS case_id, *
    FROM (SELECT operation_id, operation_date + review_lag AS review_date, 1 AS real_issue, issue_type,
                 greatest(expected_fee - booked, 0)::DECIMAL(18, 2) AS confirmed_loss, 'confirmed' AS resolution_status
          FROM {BILLED} WHERE issue_type IS NOT NULL
          UNION ALL
          SELECT operation_id, operation_date + review_lag, 0,
                 CASE approved_exception WHEN 1 THEN 'approved_exception' ELSE 'no_issue' END, 0, 'closed_no_issue'
          FROM {BILLED} WHERE issue_type IS NULL AND 1 IN (approved_exception, spot_check))"""
