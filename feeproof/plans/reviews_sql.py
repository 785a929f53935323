"""Reference SQL for manual review metrics, queues and case files."""

from feeproof.plans.reconciliation_sql import CONTROL, DEVIATIONS, REVIEW_ORDER, total

LATEST_REVIEWS = """(
    FROM confirmed_incidents
    QUALIFY row_number() OVER (PARTITION BY operation_id ORDER BY review_date DESC, case_id DESC) = 1)"""

CONTROL_REVIEW_AGREEMENT = f"""
    SELECT product_type,
           count(*) FILTER (is_deviation = 1 AND real_issue = 1) AS true_alarms,
           count(*) FILTER (is_deviation = 1 AND real_issue <> 1) AS false_alarms,
           count(*) FILTER (is_deviation = 0 AND real_issue = 1) AS missed,
           count(*) FILTER (is_deviation = 0 AND real_issue <> 1) AS cleared,
           count(*) FILTER (is_deviation = 1 AND case_id IS NULL) AS unreviewed,
           true_alarms / nullif(true_alarms + false_alarms, 0) AS alarm_precision,
           true_alarms / nullif(true_alarms + missed, 0) AS alarm_recall,
           {total("confirmed_loss", "real_issue = 1")} AS confirmed_loss
    FROM {CONTROL} LEFT JOIN {LATEST_REVIEWS} USING (operation_id)
    GROUP BY product_type"""

OVERTURNED_REVIEWS = f"""
    SELECT operation_id, reviews, f.case_id AS first_case_id, f.issue_type AS first_issue_type,
           l.case_id AS last_case_id, l.issue_type AS last_issue_type,
           (l.review_date - f.review_date)::INT AS days_between,
           (l.confirmed_loss - f.confirmed_loss)::DECIMAL(28, 2) AS loss_change
    FROM (SELECT *, count(*) OVER (PARTITION BY operation_id) AS reviews FROM confirmed_incidents
          QUALIFY row_number() OVER (PARTITION BY operation_id ORDER BY review_date, case_id) = 1) f
    JOIN {LATEST_REVIEWS} l USING (operation_id)
    WHERE (f.real_issue = 1) <> (l.real_issue = 1) OR f.issue_type <> l.issue_type"""

REVIEW_BACKLOG = f"""
    WITH cases AS (
        SELECT product_type, priority_amount, operation_date AS opens,
               (SELECT min(review_date) FROM confirmed_incidents i
                WHERE i.operation_id = d.operation_id AND review_date >= operation_date) AS closes
        FROM {DEVIATIONS} d),
    days AS (
        SELECT product_type,
               unnest(generate_series(min(opens), max(coalesce(closes, opens)), INTERVAL 1 DAY))::DATE AS day
        FROM cases GROUP BY product_type)
    SELECT product_type, day, count(*) FILTER (opens = day) AS opened, count(*) FILTER (closes = day) AS closed,
           count(*) FILTER (is_open) AS open_cases, {total("priority_amount", "is_open")} AS open_amount,
           count(*) FILTER (is_open AND day - opens > 30) AS overdue_cases
    FROM (SELECT *, opens <= day AND (closes IS NULL OR closes > day) AS is_open
          FROM days JOIN cases USING (product_type))
    GROUP BY product_type, day"""

REVIEW_LATENCY = """
    SELECT product_type, issue_type, backdated, reviews, lags[(reviews + 1) // 2] AS median_days,
           lags[(9 * reviews + 9) // 10] AS p90_days, list_max(lags) AS max_days, list_avg(lags) AS mean_days
    FROM (SELECT product_type, issue_type,
                 count(*) FILTER (wait < 0) AS backdated, count(*) FILTER (wait >= 0) AS reviews,
                 list(wait ORDER BY wait) FILTER (wait >= 0) AS lags
          FROM (SELECT *, (review_date - operation_date)::INT AS wait
                FROM confirmed_incidents JOIN operations USING (operation_id))
          GROUP BY ALL)"""

BRANCH_REVIEW_QUEUES = f"""
    SELECT branch_id, (row_number() OVER (PARTITION BY branch_id {REVIEW_ORDER}))::INT AS position,
           operation_id, control_status, priority_amount, count(*) OVER (PARTITION BY branch_id) AS branch_cases
    FROM {DEVIATIONS}
    WHERE operation_id NOT IN (SELECT operation_id FROM confirmed_incidents)
      AND operation_id NOT IN (SELECT operation_id FROM manual_adjustments WHERE approved_flag = 1)
    QUALIFY position <= 20"""

CASE_FILES = f"""
    SELECT operation_id, control_status, fee_diff, risk_profile, applied_tariff_rule_id,
           coalesce(adjustment_ids, []) AS adjustment_ids, coalesce(adjusted, 0)::DECIMAL(28, 2) AS adjusted_total,
           coalesce(case_ids, []) AS case_ids, resolution_status
    FROM {DEVIATIONS}
    LEFT JOIN customers USING (customer_id)
    LEFT JOIN actual_charges USING (operation_id)
    LEFT JOIN (SELECT operation_id, list(adjustment_id ORDER BY adjustment_date, adjustment_id) AS adjustment_ids,
                      sum(adjustment_amount) AS adjusted
               FROM manual_adjustments GROUP BY ALL) USING (operation_id)
    LEFT JOIN (SELECT operation_id, list(case_id ORDER BY review_date, case_id) AS case_ids
               FROM confirmed_incidents GROUP BY ALL) USING (operation_id)
    LEFT JOIN {LATEST_REVIEWS} USING (operation_id)"""
