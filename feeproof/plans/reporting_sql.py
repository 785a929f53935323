"""Reference SQL for the expected contents of the data mart and reports."""

from feeproof.plans.quality_sql import latest_records_sql, union
from feeproof.plans.reconciliation_sql import (
    CONTROL,
    CONTROL_TABLE,
    MEASURES,
    TOP_CASES,
    control,
    ranked_summary,
    summary,
    total,
)
from feeproof.schemas import CHARGE_FEED, OPERATION_FEED, TARIFF_FEED


def _report_totals_sql(
    report_name: str, key_columns: str, relation: str = "control"
) -> str:
    return f"""SELECT '{report_name}' AS report, count(DISTINCT [{key_columns}]) AS row_count,
                      count(*) FILTER (is_deviation = 1) AS deviations,
                      {total("potential_loss")} AS total_potential_loss,
                      {total("overcharge_amount")} AS total_overcharge_amount
               FROM {relation}"""


CSV_TO_REPORTS = f"SELECT * FROM {control(latest_records_sql(OPERATION_FEED), latest_records_sql(TARIFF_FEED), latest_records_sql(CHARGE_FEED))}"
TABLES_TO_REPORTS = f"SELECT * EXCLUDE (position) FROM ({TOP_CASES})"

OPERATION_LEVEL_REPORT = CONTROL_TABLE
STORED_CONTROL_TABLE = CONTROL_TABLE
CONTROL_TABLE_FROM_DATABASE = CONTROL_TABLE

MART_BUILD = f"""
    SELECT 'fee_deviation_by_' || CASE grouping(product_type, channel)
               WHEN 0 THEN 'product_channel' WHEN 1 THEN 'product' WHEN 2 THEN 'channel' ELSE 'segment' END AS report,
           product_type, channel, client_segment, {MEASURES}
    FROM {CONTROL}
    GROUP BY GROUPING SETS ((product_type), (channel), (client_segment), (product_type, channel))"""

REPORTS_FROM_MART = ranked_summary("product_type, channel")
REPORTS_FROM_DATABASE = summary("product_type, control_status")

FULL_RUN_WITH_RESTART = f"WITH control AS {CONTROL} " + union(
    [
        _report_totals_sql("expected_actual_operation_level", "operation_id"),
        _report_totals_sql("fee_deviation_by_product", "product_type"),
        _report_totals_sql("fee_deviation_by_channel", "channel"),
        _report_totals_sql("fee_deviation_by_segment", "client_segment"),
        _report_totals_sql("fee_deviation_by_product_channel", "product_type, channel"),
        _report_totals_sql(
            "top_potential_loss_cases", "operation_id", f"({TOP_CASES})"
        ),
    ]
)
