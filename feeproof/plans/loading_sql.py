"""Reference SQL for the expected output of the load and export jobs."""

from feeproof.plans.quality_sql import union, value
from feeproof.schemas import FEEDS, RAW_TABLES, TEXT, Feed, Table

# The amount and date columns used to reconcile each table with its source.
CONTROL_COLUMNS = {
    "customers": ("NULL::DECIMAL(18, 2)", "signup_date"),
    "tariff_rules": ("fixed_fee", "effective_from"),
    "operations": ("amount", "operation_date"),
    "actual_charges": ("actual_fee", "NULL::DATE"),
    "manual_adjustments": ("adjustment_amount", "adjustment_date"),
    "confirmed_incidents": ("confirmed_loss", "review_date"),
}


def _control_totals_sql(table: Table) -> str:
    amount_column, date_column = CONTROL_COLUMNS[table.name]
    text_columns = ", ".join(
        field.name for field in table.schema if field.dataType == TEXT
    )
    return f"""SELECT '{table.name}' AS table_name, count(*) AS row_count, count(DISTINCT {table.key}) AS distinct_keys,
                      coalesce(sum(length(concat({text_columns}))), 0)::BIGINT AS text_chars,
                      sum({amount_column})::DECIMAL(28, 2) AS money_total, min({date_column}) AS first_date, max({date_column}) AS last_date
               FROM {table.name}"""


def _faults(feed: Feed, column: str) -> str:
    non_empty_value = f"nullif({column}, '')"
    missing_count = (
        "0" if column in feed.table.optional else f"count(*) - count({non_empty_value})"
    )
    duplicate_count = (
        f"count({non_empty_value}) - count(DISTINCT {non_empty_value})"
        if column == feed.table.key
        else "0"
    )
    return f"""SELECT '{feed.name}' AS table_name, '{column}' AS column_name, {missing_count} AS missing,
                      count({non_empty_value}) - count({value(feed.table, column)}) AS unreadable, {duplicate_count} AS repeated,
                      count(*) AS offered, (SELECT count(*) FROM {feed.table.name}) AS held
               FROM {feed.name}"""


INFERRED_OPERATIONS = "SELECT * REPLACE (amount::DOUBLE AS amount) FROM operations"
TYPED_ADJUSTMENTS = "SELECT * FROM manual_adjustments"

RAW_FULL_REFRESH = union(map(_control_totals_sql, RAW_TABLES))
FILLED_RAW_TABLES = RAW_FULL_REFRESH

STRICT_LOAD_GATE = f"""
    SELECT * EXCLUDE (offered, held), CASE WHEN accepted THEN offered ELSE held END AS rows_after
    FROM (SELECT *, sum(missing + unreadable + repeated) OVER () = 0 AS accepted
          FROM ({union(_faults(feed, column) for feed in FEEDS for column in feed.table.columns)}))"""

DATASET_SUMMARY = union(
    [
        *(
            f"SELECT '{table.name}' AS metric, count(*)::DOUBLE AS value FROM {table.name}"
            for table in RAW_TABLES
        ),
        "SELECT 'confirmed_issue_rate', coalesce(avg(real_issue), 0) FROM confirmed_incidents",
        "SELECT 'confirmed_loss_total', coalesce(sum(confirmed_loss), 0)::DOUBLE FROM confirmed_incidents",
    ]
)
DATASET_EXPORT_SUMMARY = DATASET_SUMMARY
