"""Reference SQL for the data quality queries on the feeds and raw tables."""

from collections.abc import Iterable

from feeproof.schemas import (
    ADJUSTMENTS,
    CHARGE_FEED,
    CHARGES,
    DATE,
    FEEDS,
    OPERATION_FEED,
    OPERATIONS,
    TARIFF_FEED,
    TARIFF_RULES,
    TEXT,
    Feed,
    Table,
)

DAY = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
NUMERAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
NUMBER = f"{NUMERAL}([eE][+-]?[0-9]+)?"


def union(statements: Iterable[str]) -> str:
    """Combine the statements with UNION ALL."""
    return " UNION ALL ".join(f"({statement})" for statement in statements)


def value(table: Table, column: str) -> str:
    """Build an expression that casts a text column to its type in `table`; empty or malformed values become null."""
    data_type = table.schema[column].dataType
    trimmed = f"trim({column}, ' ')"
    if data_type == TEXT:
        return f"nullif({column}, '')"
    if data_type == DATE:
        has_date_format = f"regexp_full_match({trimmed}, '(?s){DAY}([ T].*)?') AND left({trimmed}, 4) <> '0000'"
        return f"CASE WHEN {has_date_format} THEN try_cast(left({trimmed}, 10) AS DATE) END"
    return f"CASE WHEN regexp_full_match({trimmed}, '{NUMBER}') THEN try_cast({trimmed} AS {data_type.simpleString()}) END"


def typed_lines_sql(feed: Feed) -> str:
    """Build a subquery of a feed's distinct lines, cast to the declared schema."""
    typed_columns = ", ".join(
        f"{value(feed.table, column)} AS {column}" for column in feed.table.columns
    )
    return f"(SELECT DISTINCT line_id, exported_at, {typed_columns} FROM {feed.name})"


def accepted(feed: Feed) -> str:
    """Build a subquery of a feed's distinct typed lines that have no nulls in required columns."""
    return f"(FROM {typed_lines_sql(feed)} WHERE {' AND '.join(f'{column} IS NOT NULL' for column in feed.table.required)})"


def latest_per_key_sql(relation: str, key: str) -> str:
    """Build a subquery of the latest line for each non-null key."""
    row_number = f"row_number() OVER (PARTITION BY {key} ORDER BY exported_at DESC NULLS LAST, line_id DESC)"
    return f"(FROM {relation} WHERE {key} IS NOT NULL QUALIFY {row_number} = 1)"


def latest_records_sql(feed: Feed) -> str:
    """Build a subquery of the latest typed record for each key, without the feed metadata columns."""
    return f"(SELECT * EXCLUDE (line_id, exported_at) FROM {latest_per_key_sql(typed_lines_sql(feed), feed.table.key)})"


def _quarantine_sql(feed: Feed) -> str:
    null_checks = ", ".join(
        f"CASE WHEN {column} IS NULL THEN '{column}' END"
        for column in feed.table.required
    )
    return f"""SELECT '{feed.name}' AS table_name, line_id, concat_ws(',', {null_checks}) AS bad_columns
               FROM {typed_lines_sql(feed)} WHERE bad_columns <> ''"""


def _duplicate_keys_sql(feed: Feed) -> str:
    content_columns = ", ".join(
        f"coalesce({column}, '')" for column in feed.table.columns
    )
    return f"""SELECT '{feed.name}' AS table_name, coalesce({feed.table.key}, '') AS key_value, count(*) AS lines,
                      count(DISTINCT line_id) AS distinct_lines, count(DISTINCT [{content_columns}]) AS distinct_contents
               FROM {feed.name} GROUP BY key_value HAVING lines > 1 OR key_value = ''"""


def _foreign_key_violations_sql(
    table: str, primary_key: str, foreign_key: str, target_table: str, target_key: str
) -> str:
    return f"""SELECT '{table}' AS table_name, {primary_key} AS row_id, '{target_table}' AS target_table, {foreign_key} AS missing_value
               FROM {table} WHERE {foreign_key} IS NOT NULL AND {foreign_key} NOT IN (SELECT {target_key} FROM {target_table})"""


def _column_type_sql(table: Table, position: int, column: str) -> str:
    return f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name, {position} AS position,
                      CASE WHEN bool_and(regexp_full_match(text, '[+-]?[0-9]+')) THEN 'integer'
                           WHEN bool_and(regexp_full_match(text, '{NUMERAL}')) THEN 'number'
                           WHEN bool_and(regexp_full_match(text, '{DAY}') AND try_cast(text AS DATE) IS NOT NULL)
                               THEN 'date'
                           ELSE 'text' END AS kind,
                      count(*) AS filled
               FROM (SELECT {column}::VARCHAR AS text FROM {table.name}) WHERE text <> ''"""


CURRENT_OPERATIONS = f"SELECT * FROM {latest_records_sql(OPERATION_FEED)}"

CURRENT_CHARGES = f"""
    SELECT * REPLACE (coalesce(c.actual_fee, 0)::DECIMAL(18, 2) AS actual_fee), c.actual_fee IS NULL AS fee_defaulted
    FROM {latest_records_sql(CHARGE_FEED)} c"""

CURRENT_TARIFFS = f"SELECT *, (effective_from <= effective_to) IS TRUE AS can_apply FROM {latest_records_sql(TARIFF_FEED)}"

FEED_QUARANTINE = union(map(_quarantine_sql, FEEDS))

PRIMARY_KEY_CHECK = union(map(_duplicate_keys_sql, FEEDS))

NOT_NULL_CHECK = union(
    f"""SELECT '{feed.name}' AS table_name, '{column}' AS column_name, count(*) AS nulls
        FROM {feed.name} WHERE {value(feed.table, column)} IS NULL"""
    for feed in FEEDS
    for column in feed.table.required
)

BROKEN_LINKS = union(
    [
        _foreign_key_violations_sql(
            "operations", "operation_id", "customer_id", "customers", "customer_id"
        ),
        _foreign_key_violations_sql(
            "operations",
            "operation_id",
            "operation_id",
            "actual_charges",
            "operation_id",
        ),
        _foreign_key_violations_sql(
            "actual_charges",
            "operation_id",
            "operation_id",
            "operations",
            "operation_id",
        ),
        _foreign_key_violations_sql(
            "manual_adjustments",
            "adjustment_id",
            "operation_id",
            "operations",
            "operation_id",
        ),
        _foreign_key_violations_sql(
            "confirmed_incidents",
            "case_id",
            "operation_id",
            "operations",
            "operation_id",
        ),
        _foreign_key_violations_sql(
            "actual_charges",
            "operation_id",
            "applied_tariff_rule_id",
            "tariff_rules",
            "tariff_rule_id",
        ),
    ]
)

CSV_TYPE_INFERENCE = union(
    _column_type_sql(table, position, column)
    for table in (OPERATIONS, TARIFF_RULES, CHARGES, ADJUSTMENTS)
    for position, column in enumerate(table.columns, 1)
)
