"""Reference SQL for the charge and adjustment audit queries."""

from feeproof.plans.ledgers_sql import CHARGE_LEDGER
from feeproof.plans.reconciliation_sql import (
    CONTROL,
    MONTH,
    OVERCHARGED,
    PRICED,
    SAME_KEY,
    UNDERCHARGED,
    fee,
    total,
)

TOLERANCE_SWEEP = f"""
    SELECT money_tolerance, product_type,
           count(*) FILTER (billable AND abs_fee_diff <= money_tolerance) AS matched,
           count(*) FILTER (billable AND potential_loss > money_tolerance) AS undercharged,
           count(*) FILTER (billable AND overcharge_amount > money_tolerance) AS overcharged,
           undercharged + overcharged + count(*) FILTER (tariff_rule_id IS NULL) AS deviations,
           {total("potential_loss", "billable AND abs_fee_diff <= money_tolerance")} AS tolerated_loss,
           {total("overcharge_amount", "billable AND abs_fee_diff <= money_tolerance")} AS tolerated_overcharge
    FROM (SELECT *, tariff_rule_id IS NOT NULL AND operation_status = 'posted' AS billable,
                 unnest([0, 0.01, 0.05, 0.5, 1, 5])::DECIMAL(18, 2) AS money_tolerance
          FROM {CONTROL})
    GROUP BY money_tolerance, product_type"""

DEVIATION_ROOT_CAUSES = f"""
    WITH wrong AS (FROM {CONTROL} WHERE {UNDERCHARGED} OR {OVERCHARGED}),
    fitting AS (
        SELECT operation_id, r.tariff_rule_id AS id,
               o.channel = r.channel AS same_channel, o.client_segment = r.client_segment AS same_segment,
               effective_to < operation_date AS expired,
               operation_date BETWEEN effective_from AND effective_to AS covers
        FROM wrong o JOIN tariff_rules r USING (product_type, operation_type)
        WHERE actual_fee <> 0 AND abs({fee()} - actual_fee) <= 0.01),
    explained AS (
        SELECT operation_id,
               min(id) FILTER (same_channel AND same_segment AND expired) AS outdated,
               min(id) FILTER (same_channel AND NOT same_segment AND covers) AS other_segment,
               min(id) FILTER (NOT same_channel AND same_segment AND covers) AS other_channel
        FROM fitting GROUP BY ALL)
    SELECT operation_id, fee_diff,
           CASE WHEN operation_id NOT IN (SELECT operation_id FROM actual_charges) THEN 'no_charge'
                WHEN actual_fee = 0 THEN 'zero_fee'
                WHEN outdated IS NOT NULL THEN 'outdated_tariff'
                WHEN other_segment IS NOT NULL THEN 'wrong_segment'
                WHEN other_channel IS NOT NULL THEN 'wrong_channel'
                WHEN fee_diff = expected_fee THEN 'doubled'
                ELSE 'unexplained' END AS cause,
           coalesce(outdated, other_segment, other_channel) AS explaining_rule_id
    FROM wrong LEFT JOIN explained USING (operation_id)"""

BILLING_ENGINE_AUDIT = f"""
    SELECT calculation_version,
           CASE WHEN o.operation_id IS NULL THEN 'no_operation'
                WHEN applied_tariff_rule_id IS NULL THEN 'no_rule_named'
                WHEN r.tariff_rule_id IS NULL THEN 'unknown_rule'
                WHEN NOT ({SAME_KEY}) THEN 'other_key'
                WHEN operation_date NOT BETWEEN effective_from AND effective_to THEN 'out_of_date'
                WHEN r.tariff_rule_id <> o.tariff_rule_id THEN 'superseded'
                WHEN abs_fee_diff > 0.01 THEN 'wrong_fee'
                ELSE 'correct' END AS finding,
           count(*) AS charges, {total("c.actual_fee")} AS total_actual_fee,
           sum(fee_diff)::DECIMAL(28, 2) AS total_fee_diff
    FROM actual_charges c
    LEFT JOIN {CONTROL} o ON o.operation_id = c.operation_id
    LEFT JOIN tariff_rules r ON r.tariff_rule_id = c.applied_tariff_rule_id
    GROUP BY ALL"""

REBILLING_EFFECTS = f"""
    SELECT product_type,
           CASE WHEN abs(n.actual_fee - expected_fee) <= 0.01 THEN ['keep_right', 'fix'][is_deviation + 1]
                ELSE ['break', 'keep_wrong'][is_deviation + 1] END AS effect,
           count(*) AS operations, {total("expected_fee")} AS expected_fees,
           {total("o.actual_fee")} AS booked_fees, {total("n.actual_fee")} AS rebilled_fees
    FROM {CONTROL} o JOIN ({CHARGE_LEDGER}) n USING (operation_id)
    WHERE control_status = 'matched' OR {UNDERCHARGED} OR {OVERCHARGED}
    GROUP BY ALL"""

INCOME_TIE_OUT = f"""
    SELECT {MONTH} AS month, product_type, count(*) AS charges,
           {total("actual_fee")} AS total_fee, {total("actual_income")} AS total_income,
           count(*) FILTER (abs(gap) > 0.01) AS mismatches,
           {total("greatest(gap, 0)")} AS unbooked, {total("greatest(-gap, 0)")} AS overbooked
    FROM (SELECT *, actual_fee::DECIMAL(20, 2) - actual_income AS gap FROM actual_charges)
    LEFT JOIN operations USING (operation_id)
    GROUP BY ALL"""

DOUBLE_BILLED_OPERATIONS = """
    SELECT operation_id, lag(operation_id) OVER alike AS previous_operation_id, customer_id, amount,
           (operation_date - lag(operation_date) OVER alike)::INT AS days_apart, actual_fee
    FROM operations JOIN actual_charges USING (operation_id)
    WHERE operation_status = 'posted' AND actual_fee > 0
    WINDOW alike AS (PARTITION BY customer_id, product_type, operation_type, channel, amount
                     ORDER BY operation_date, operation_id)
    QUALIFY days_apart <= 2"""

MISSING_PLAN_FEES = f"""
    WITH fees AS (
        SELECT *, {MONTH} AS paid_month FROM {PRICED}
        WHERE operation_type = 'monthly_plan_fee' AND operation_status = 'posted'),
    gaps AS (
        SELECT customer_id, unnest(generate_series(min(paid_month), max(paid_month), INTERVAL 1 MONTH))::DATE AS month
        FROM fees GROUP BY customer_id
        EXCEPT SELECT customer_id, paid_month FROM fees)
    SELECT customer_id, month, operation_id AS last_operation_id, expected_fee AS estimated_loss
    FROM gaps JOIN fees USING (customer_id)
    WHERE operation_date < month
    QUALIFY row_number() OVER (PARTITION BY customer_id, month ORDER BY operation_date DESC, operation_id DESC) = 1"""

FEE_RATE_OUTLIERS = """
    WITH rates AS (
        SELECT operation_id, operation_type, client_segment,
               (n // d - (n % d < 0)::INT)::BIGINT AS rate_bp
        FROM (SELECT *, (actual_fee::DECIMAL(38, 2) * 1000000)::HUGEINT AS n,
                     (amount::DECIMAL(38, 2) * 100)::HUGEINT AS d
              FROM operations JOIN actual_charges USING (operation_id)
              WHERE operation_status = 'posted' AND amount > 0)),
    quartiles AS (
        SELECT operation_type, client_segment,
               list(rate_bp ORDER BY rate_bp)[(count(*) + 3) // 4] AS q1_bp,
               list(rate_bp ORDER BY rate_bp)[(3 * count(*) + 3) // 4] AS q3_bp
        FROM rates GROUP BY operation_type, client_segment HAVING count(*) >= 20)
    SELECT rates.*, q1_bp, q3_bp,
           CASE WHEN rate_bp < q1_bp - 3 * (q3_bp - q1_bp) THEN 'low'
                WHEN rate_bp > q3_bp + 3 * (q3_bp - q1_bp) THEN 'high' END AS side
    FROM rates JOIN quartiles USING (operation_type, client_segment)
    WHERE side IS NOT NULL"""

LOSS_NET_OF_ADJUSTMENTS = f"""
    SELECT *, (potential_loss - approved_relief)::DECIMAL(18, 2) AS residual_loss,
           CASE WHEN residual_loss <= 0.01 THEN 'explained' WHEN approved_relief > 0 THEN 'partly_explained'
                WHEN adjustments > 0 THEN 'no_relief' ELSE 'no_adjustment' END AS coverage
    FROM (SELECT operation_id, potential_loss, count(adjustment_id) AS adjustments,
                 greatest(0, least(potential_loss, {total("-adjustment_amount", "approved_flag = 1")}))::DECIMAL(18, 2)
                     AS approved_relief
          FROM {CONTROL} LEFT JOIN manual_adjustments USING (operation_id)
          WHERE {UNDERCHARGED} GROUP BY operation_id, potential_loss)"""

SUSPECT_ADJUSTMENTS = f"""
    WITH entries AS (
        SELECT *, row_number() OVER (
                      PARTITION BY operation_id, adjustment_date, adjustment_amount, adjustment_reason, approved_flag
                      ORDER BY adjustment_id) AS copy
        FROM manual_adjustments LEFT JOIN {CONTROL} USING (operation_id))
    SELECT adjustment_id, operation_id, adjustment_amount, recorded_total, fee_diff,
           CASE WHEN fee_diff IS NULL THEN 'unknown_operation' WHEN copy > 1 THEN 'double_entry'
                WHEN adjustment_date < operation_date THEN 'backdated'
                WHEN abs(recorded_total - fee_diff) > 0.01 THEN 'not_in_charge' END AS fault
    FROM (SELECT *, (sum(adjustment_amount) FILTER (copy = 1 AND fee_diff IS NOT NULL)
                         OVER (PARTITION BY operation_id))::DECIMAL(28, 2) AS recorded_total
          FROM entries)
    WHERE fault IS NOT NULL"""

UNAPPROVED_WAIVERS_BY_BRANCH = f"""
    WITH branches AS (
        SELECT branch_id, count(DISTINCT operation_id) AS n,
               count(DISTINCT operation_id) FILTER (adjustment_id IS NOT NULL) AS k,
               {total("-adjustment_amount")} AS waived_amount
        FROM operations
        LEFT JOIN (FROM manual_adjustments WHERE adjustment_amount < 0 AND approved_flag <> 1) USING (operation_id)
        GROUP BY branch_id)
    SELECT branch_id, n AS operations, k AS waived_operations, waived_amount, n * all_k / all_n AS expected_waived,
           k >= 3 AND k * all_n >= 2 * n * all_k
               AND (k * all_n - n * all_k) * (k * all_n - n * all_k) > 9 * n * all_k * all_n AS flagged
    FROM (SELECT *, sum(n) OVER () AS all_n, sum(k) OVER () AS all_k FROM branches)"""
