"""Batch SQL queries that compute the final results of the streaming jobs from the complete feeds."""

from feeproof.plans.quality_sql import (
    FEED_QUARANTINE,
    accepted,
    latest_records_sql,
    latest_per_key_sql,
    typed_lines_sql,
)
from feeproof.plans.reconciliation_sql import REVIEW_ORDER, control, priced, summary
from feeproof.plans.updates_sql import stored_and_accepted_sql
from feeproof.schemas import CHARGE_FEED, OPERATION_FEED

LIVE_CONTROL = control(
    latest_records_sql(OPERATION_FEED), charges=latest_records_sql(CHARGE_FEED)
)

# Alias line_id as operation_id so that each feed record is priced independently.
LINES_AS_OPERATIONS = f"""(
    SELECT * RENAME (operation_id AS real_id, line_id AS operation_id) FROM {accepted(OPERATION_FEED)})"""

STREAM_PRICED_OPERATIONS = f"""
    SELECT p.operation_id AS line_id, exported_at, real_id AS operation_id, operation_date, amount, tariff_rule_id,
           expected_fee
    FROM {priced(LINES_AS_OPERATIONS)} p"""

STREAM_CHARGES_UPSERT = f"SELECT * EXCLUDE (exported_at) FROM {latest_per_key_sql(stored_and_accepted_sql(CHARGE_FEED), 'operation_id')}"

STREAM_CONTROL_TABLE = f"""
    SELECT operation_id, tariff_rule_id, expected_fee, actual_fee, fee_diff, control_status,
           EXISTS (FROM charge_feed f WHERE f.operation_id = c.operation_id) AS has_charge
    FROM {LIVE_CONTROL} c"""

STREAM_DAILY_SUMMARY = summary("operation_date, product_type", LIVE_CONTROL)

STREAM_TOP_CASES = f"""
    SELECT operation_id, customer_id, control_status, priority_amount, row_number() OVER ({REVIEW_ORDER}) AS position
    FROM {LIVE_CONTROL} WHERE is_deviation = 1 QUALIFY position <= 100"""

STREAM_OVERDUE_CHARGES = """
    SELECT operation_id, posted_at, first_charge_at,
           CASE WHEN first_charge_at > posted_at + INTERVAL 48 HOUR THEN 'late'
                WHEN first_charge_at IS NULL AND posted_at + INTERVAL 48 HOUR
                    < (SELECT max(exported_at) FROM charge_feed WHERE operation_id <> '') THEN 'missing' END AS state
    FROM (SELECT operation_id, min(exported_at) AS posted_at
          FROM operation_feed WHERE operation_status = 'posted' AND operation_id <> '' GROUP BY ALL)
    LEFT JOIN (SELECT operation_id, min(exported_at) AS first_charge_at
               FROM charge_feed GROUP BY ALL) USING (operation_id)
    WHERE state IS NOT NULL AND operation_id NOT IN (SELECT operation_id FROM actual_charges)"""

STREAM_FEED_HEALTH = f"""
    SELECT period_start, count(*) AS lines, count(*) FILTER (is_bad) AS bad_lines, avg(is_bad::INT) AS bad_share,
           count(*) FILTER (NOT is_bad AND (exported_at AT TIME ZONE 'UTC')::DATE - operation_date > 7)
               AS backdated_lines
    FROM (SELECT *, to_timestamp((floor(epoch(exported_at) / 21600) - unnest([0, 1, 2, 3])) * 21600) AS period_start,
                 line_id IN (SELECT line_id FROM ({FEED_QUARANTINE}) WHERE table_name = 'operation_feed') AS is_bad
          FROM {typed_lines_sql(OPERATION_FEED)})
    GROUP BY period_start"""

STREAM_ZERO_FEE_BURSTS = f"""
    WITH zeros AS (
        SELECT tariff_rule_id, exported_at,
               exported_at > lag(exported_at) OVER (PARTITION BY tariff_rule_id ORDER BY exported_at) + INTERVAL 12 HOUR
                   AS after_pause
        FROM {accepted(CHARGE_FEED)} JOIN tariff_rules ON tariff_rule_id = applied_tariff_rule_id
        WHERE charge_status = 'charged' AND actual_fee = 0 AND fee_type <> 'free')
    SELECT tariff_rule_id, min(exported_at) AS first_at, max(exported_at) AS last_at, count(*) AS lines
    FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY tariff_rule_id ORDER BY exported_at) AS burst
          FROM zeros)
    GROUP BY tariff_rule_id, burst"""
