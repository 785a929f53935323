"""SQL equivalents of the individual reconciliation steps."""

from feeproof.plans.quality_sql import latest_records_sql, value
from feeproof.plans.reconciliation_sql import (
    CONTROL,
    DEVIATIONS,
    IS_VALID,
    PRICED,
    REVIEW_ORDER,
    fee,
    priced,
    ranked_summary,
)
from feeproof.schemas import CHARGES, OPERATION_FEED, OPERATIONS, TARIFF_FEED

PRICE_TERMS = "amount, fee_type, rate, fixed_fee, min_fee, max_fee"
RULE_CHOICE = (
    "operation_id, operation_date, tariff_rule_id, effective_from, effective_to"
)
RULE_FEES = f"SELECT operation_id, {PRICE_TERMS}, {fee('r.amount::DECIMAL(20, 2) * r.rate')} AS fee FROM {PRICED} r"
FEES = "operation_id, expected_fee, actual_fee"

PARSED_DATES = f"""
    SELECT DISTINCT line_id, operation_date AS text, {value(OPERATIONS, "operation_date")} AS operation_date
    FROM operation_feed"""

PARSED_FEES = f"""
    SELECT DISTINCT line_id, actual_fee AS text,
           coalesce({value(CHARGES, "actual_fee")}, 0)::DECIMAL(18, 2) AS actual_fee
    FROM charge_feed"""

PRICED_FEED = f"""
    SELECT operation_id, tariff_rule_id, {PRICE_TERMS}, expected_fee
    FROM {priced(latest_records_sql(OPERATION_FEED), latest_records_sql(TARIFF_FEED))}"""

VALID_RULES = (
    f"SELECT {RULE_CHOICE} FROM operations o JOIN tariff_rules r ON {IS_VALID}"
)
PREVAILING_RULES = (
    f"SELECT {RULE_CHOICE} FROM {PRICED} WHERE tariff_rule_id IS NOT NULL"
)
UNMATCHED_OPERATIONS = f"SELECT * FROM operations o WHERE NOT EXISTS (FROM tariff_rules r WHERE {IS_VALID})"
MATCHED_AND_UNMATCHED = f"SELECT {RULE_CHOICE} FROM {PRICED}"

FLAT_FEES = f"{RULE_FEES} WHERE fee_type IN ('free', 'fixed')"
RATE_FEES = f"{RULE_FEES} WHERE fee_type = 'rate_min_max'"

OPERATION_CHARGES = """
    SELECT o.operation_id, coalesce(actual_fee, 0)::DECIMAL(18, 2) AS actual_fee,
           c.* EXCLUDE (operation_id, actual_fee), c.operation_id IS NOT NULL AS has_charge
    FROM operations o LEFT JOIN actual_charges c ON c.operation_id = o.operation_id"""

FEE_DIFFERENCES = f"SELECT {FEES}, fee_diff, abs_fee_diff FROM {CONTROL}"
LOSSES_AND_OVERCHARGES = (
    f"SELECT {FEES}, potential_loss, overcharge_amount FROM {CONTROL}"
)
RELATIVE_DIFFERENCES = f"SELECT {FEES}, relative_diff FROM {CONTROL}"
CONTROL_STATUSES = (
    f"SELECT {FEES}, tariff_rule_id, operation_status, control_status FROM {CONTROL}"
)
DEVIATION_FLAGS = f"SELECT {FEES}, control_status, is_deviation FROM {CONTROL}"
PRIORITY_AMOUNTS = f"SELECT {FEES}, priority_amount FROM {CONTROL}"

ALL_DEVIATIONS = f"SELECT * FROM {DEVIATIONS}"
CONTROL_IN_REVIEW_ORDER = f"SELECT * FROM {CONTROL} {REVIEW_ORDER}"

NUMBERED_DEVIATIONS = f"""
    SELECT printf('DEV_%07d', row_number() OVER ({REVIEW_ORDER})) AS ticket_id, operation_id, priority_amount
    FROM {DEVIATIONS}"""

RANKED_CUSTOMER_SUMMARY = ranked_summary("customer_id")
