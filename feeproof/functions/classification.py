"""Fee control statuses and the expressions that assign them to operations."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

from feeproof.functions.pricing import IS_POSTED

ONE_CENT = Decimal("0.01")

MISSING_RULE = "missing_tariff_rule"
NOT_POSTED = "excluded_non_posted"
MATCHED = "matched"
UNDERCHARGED = "undercharged_potential_loss"
OVERCHARGED = "overcharged_customer_impact"

IS_DEVIATION = "is_deviation = 1"
IS_UNDERCHARGED = f"control_status = '{UNDERCHARGED}'"
IS_OVERCHARGED = f"control_status = '{OVERCHARGED}'"
IS_BILLABLE = f"tariff_rule_id IS NOT NULL AND {IS_POSTED}"


def tolerance_literal(tolerance: Decimal | float | str) -> str:
    """Format a tolerance as an exact SQL decimal literal, so that a difference equal to it still matches."""
    value = Decimal(str(tolerance))
    if not value.is_finite() or value < 0:
        raise ValueError(f"The money tolerance must be zero or more, not {tolerance}")
    return f"{value:f}BD"


def control_status(tolerance: Decimal = ONE_CENT) -> Column:
    """Classify a row by its `fee_diff`. A missing rule is reported even if the operation is not posted."""
    return expr(f"""
        CASE WHEN tariff_rule_id IS NULL THEN '{MISSING_RULE}'
             WHEN NOT ({IS_POSTED}) THEN '{NOT_POSTED}'
             WHEN abs(fee_diff) <= {tolerance_literal(tolerance)} THEN '{MATCHED}'
             WHEN fee_diff < 0 THEN '{UNDERCHARGED}'
             ELSE '{OVERCHARGED}' END""")


def deviation_flag(tolerance: Decimal = ONE_CENT) -> Column:
    """Return 1 for a deviation (a missing rule, an undercharge or an overcharge), otherwise 0."""
    is_fee_mismatch = f"{IS_POSTED} AND abs(fee_diff) > {tolerance_literal(tolerance)}"
    return expr(f"IF(tariff_rule_id IS NULL OR ({is_fee_mismatch}), 1, 0)")


def relative_difference(tolerance: Decimal = ONE_CENT) -> Column:
    """Return `fee_diff` as a fraction of the expected fee, or 0 if that fee is within the tolerance of zero."""
    return expr(
        f"IF(abs(expected_fee) > {tolerance_literal(tolerance)}, double(fee_diff) / double(expected_fee), 0D)"
    )
