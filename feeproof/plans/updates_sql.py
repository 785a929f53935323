"""SQL queries that compute the expected results of incremental feed updates with a full rebuild."""

from feeproof.plans.quality_sql import accepted, latest_per_key_sql
from feeproof.plans.reconciliation_sql import CONTROL, control
from feeproof.schemas import CHARGE_FEED, OPERATION_FEED, TARIFF_FEED, Feed


def stored_and_accepted_sql(feed: Feed) -> str:
    """Build a subquery that unions the stored rows with the accepted feed records."""
    return f"(FROM {feed.table.name} UNION ALL BY NAME FROM {accepted(feed)})"


def merged_table_sql(feed: Feed) -> str:
    """Build a subquery that returns the stored table with the feed upserted into it."""
    return f"(SELECT {', '.join(feed.table.columns)} FROM {latest_per_key_sql(stored_and_accepted_sql(feed), feed.table.key)})"


OPERATIONS_UPSERT = f"""
    SELECT n.*,
           CASE WHEN o.operation_id IS NULL THEN 'inserted' WHEN n = o THEN 'unchanged' ELSE 'updated' END AS change
    FROM {merged_table_sql(OPERATION_FEED)} n LEFT JOIN operations o ON o.operation_id = n.operation_id"""

MART_INCREMENTAL_REFRESH = f"""
    WITH earlier AS {CONTROL}, later AS {control(merged_table_sql(OPERATION_FEED), charges=merged_table_sql(CHARGE_FEED))}
    SELECT operation_id, o.control_status AS old_status, n.control_status AS new_status,
           o.fee_diff AS old_fee_diff, n.fee_diff AS new_fee_diff
    FROM (FROM later EXCEPT FROM earlier) n LEFT JOIN earlier o USING (operation_id)"""

TARIFF_AMENDMENT_RESTATEMENT = f"""
    SELECT operation_id, date_trunc('month', n.operation_date)::DATE AS month,
           o.tariff_rule_id AS old_rule_id, n.tariff_rule_id AS new_rule_id,
           o.expected_fee AS old_fee, n.expected_fee AS new_fee,
           o.control_status AS old_status, n.control_status AS new_status
    FROM {CONTROL} o JOIN {control(rules=merged_table_sql(TARIFF_FEED))} n USING (operation_id)
    WHERE o.tariff_rule_id IS DISTINCT FROM n.tariff_rule_id OR o.expected_fee <> n.expected_fee"""

CHARGE_HISTORY = f"""
    WITH changes AS (
        FROM {stored_and_accepted_sql(CHARGE_FEED)}
        WINDOW by_time AS (PARTITION BY operation_id ORDER BY exported_at NULLS FIRST, line_id)
        QUALIFY (actual_fee, charge_status) IS DISTINCT FROM lag((actual_fee, charge_status)) OVER by_time)
    SELECT operation_id, (row_number() OVER by_time)::INT AS version, actual_fee, charge_status,
           exported_at AS valid_from, lead(exported_at) OVER by_time AS valid_to
    FROM changes
    WINDOW by_time AS (PARTITION BY operation_id ORDER BY exported_at NULLS FIRST, line_id)"""
