"""Builds the version history of each charge (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feeproof.operators.key_sets import KeySet
from feeproof.operators.ordering import add_running_columns
from feeproof.operators.stacking import union_all


def build_charge_history(charges: DataFrame, accepted_lines: DataFrame) -> DataFrame:
    """Return one row per charge version, with its validity interval, from the stored charges and accepted lines.

    A line only creates a version if it changes the fee or status, so duplicate lines have no effect. Charges with no
    updates, which are the vast majority, are neither sorted nor shuffled.
    """
    columns = ["operation_id", "actual_fee", "charge_status"]
    stored = charges.select(*columns)
    updates = accepted_lines.select(*columns, "exported_at", "line_id")
    updated_keys = KeySet(updates)

    # The stored row has a null `exported_at`, so it sorts first.
    entries = add_running_columns(
        union_all([updates, updated_keys.keep(stored)]).distinct(),
        ["exported_at", "line_id"],
        by=["operation_id"],
        previous={"previous_fee": "actual_fee", "previous_status": "charge_status"},
    )
    changes = entries.filter(
        "NOT (actual_fee <=> previous_fee AND charge_status <=> previous_status)"
    )
    versions = add_running_columns(
        changes.selectExpr(*columns, "exported_at AS valid_from", "position AS entry"),
        ["entry"],
        by=["operation_id"],
    )
    next_versions = versions.selectExpr(
        "operation_id", "position - 1 AS position", "valid_from AS valid_to"
    )
    updated_history = versions.join(
        next_versions.filter("position > 0"), ["operation_id", "position"], "left"
    ).selectExpr(
        "operation_id",
        "int(position) AS version",
        "actual_fee",
        "charge_status",
        "valid_from",
        "valid_to",
    )
    return union_all(
        [updated_history, updated_keys.drop(stored).selectExpr("*", "1 AS version")]
    )
