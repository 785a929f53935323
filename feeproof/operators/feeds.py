"""Parses raw export lines into typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, desc, expr, isnull, when
from pyspark.sql.types import StringType, StructField

from feeproof.functions.parsing import blank_as_null, parse
from feeproof.operators.ordering import first_per_key
from feeproof.operators.tariffs import CAN_APPLY
from feeproof.schemas import CHARGE_FEED, TARIFF_FEED, Feed

LINE_COLUMNS = ("line_id", "exported_at")


def latest_first_order() -> list[Column]:
    """Return the latest-first sort order for deduplication. Stored rows have no line metadata and sort last."""
    return [desc("exported_at"), desc("line_id")]


def latest(lines: DataFrame, key: str) -> DataFrame:
    """Return the latest line for each key. Nulls are not filled from older lines."""
    return first_per_key(lines, [key], latest_first_order())


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each line to the table's column types. Empty or unparseable values become null."""
    return lines.select(
        *LINE_COLUMNS,
        *(_parse_field(field).alias(field.name) for field in feed.table.schema),
    )


def bad_columns(feed: Feed) -> Column:
    """Return the comma-separated names of empty or unparseable required columns, or an empty string if valid."""
    required = [
        field for field in feed.table.schema if field.name in feed.table.required
    ]
    return concat_ws(
        ",", *(when(isnull(_parse_field(field)), field.name) for field in required)
    )


def get_accepted_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the parsed lines that pass schema validation."""
    return parse_lines(lines, feed).dropna(subset=feed.table.required)


def get_rejected_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the raw lines that fail schema validation, with `bad_columns` added."""
    return lines.withColumn("bad_columns", bad_columns(feed)).filter(
        "bad_columns != ''"
    )


def get_latest_records(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest parsed record for each key, even if it fails validation. Lines without a key are dropped."""
    key = feed.table.key
    return latest(parse_lines(lines.filter(f"{key} != ''"), feed), key).drop(
        *LINE_COLUMNS
    )


def current_charges(lines: DataFrame) -> DataFrame:
    """Return the current charges. A missing or unparseable fee defaults to 0 and sets `fee_defaulted`."""
    return get_latest_records(lines, CHARGE_FEED).withColumns(
        {
            "actual_fee": expr("coalesce(actual_fee, 0)"),
            "fee_defaulted": isnull("actual_fee"),
        }
    )


def get_current_tariffs(lines: DataFrame) -> DataFrame:
    """Return the current tariff rules. `can_apply` is false if a rule's effective date range is empty."""
    return get_latest_records(lines, TARIFF_FEED).withColumn(
        "can_apply", expr(f"coalesce({CAN_APPLY}, false)")
    )


def _parse_field(field: StructField) -> Column:
    return (
        blank_as_null(field.name)
        if isinstance(field.dataType, StringType)
        else parse(field.name, field.dataType)
    )
