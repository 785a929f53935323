"""Reference SQL for fee reconciliation and its standard reports."""

KEY = "product_type, operation_type, channel, client_segment"

# Join conditions for operation `o` and rule `r`: a null-safe tariff key match, plus the effective dates in IS_VALID.
SAME_KEY = " AND ".join(
    f"o.{column} IS NOT DISTINCT FROM r.{column}" for column in KEY.split(", ")
)
IS_VALID = (
    f"{SAME_KEY} AND o.operation_date BETWEEN r.effective_from AND r.effective_to"
)

MONTH = "date_trunc('month', operation_date)::DATE"
UNDERCHARGED = "control_status = 'undercharged_potential_loss'"
OVERCHARGED = "control_status = 'overcharged_customer_impact'"


def total(amount_expr: str, where: str = "true") -> str:
    """Build an exact decimal sum of a monetary expression, defaulting to 0 when no rows match."""
    return f"coalesce(sum({amount_expr}) FILTER ({where}), 0)::DECIMAL(28, 2)"


def fee(
    variable_fee: str = "o.amount::DECIMAL(20, 2) * r.rate", cap: str = "r.max_fee"
) -> str:
    """Build the fee expression for operation `o` under rule `r`."""
    fee_with_minimum = f"greatest(coalesce({variable_fee}, 0) + coalesce(r.fixed_fee, 0), coalesce(r.min_fee, 0))"
    return f"""
        CASE r.fee_type
            WHEN 'fixed' THEN coalesce(r.fixed_fee, 0)
            WHEN 'rate_min_max' THEN round(CASE WHEN {cap} > 0 AND {fee_with_minimum} > {cap} THEN {cap} ELSE {fee_with_minimum} END, 2)
            ELSE 0
        END::DECIMAL(18, 2)"""


def priced(operations: str = "operations", rules: str = "tariff_rules") -> str:
    """Build a subquery of operations with their effective tariff rule and expected fee."""
    return f"""(
        SELECT o.*, r.* EXCLUDE ({KEY}),
               CASE WHEN o.operation_status = 'posted' THEN {fee()} ELSE 0 END::DECIMAL(18, 2) AS expected_fee
        FROM {operations} o LEFT JOIN {rules} r ON {IS_VALID}
        QUALIFY row_number() OVER (PARTITION BY o.operation_id ORDER BY r.effective_from DESC, r.tariff_rule_id) = 1)"""


def control(
    operations: str = "operations",
    rules: str = "tariff_rules",
    charges: str = "actual_charges",
) -> str:
    """Build the control table subquery from the given operation, rule and charge relations."""
    return f"""(
        SELECT p.operation_id, customer_id, client_segment, region, branch_id, operation_date, product_type,
               operation_type, channel, amount, operation_status, tariff_rule_id, expected_fee,
               coalesce(c.actual_fee, 0)::DECIMAL(18, 2) AS actual_fee,
               (coalesce(c.actual_fee, 0) - expected_fee)::DECIMAL(18, 2) AS fee_diff,
               abs(fee_diff) AS abs_fee_diff,
               CASE WHEN abs(expected_fee) > 0.01 THEN fee_diff::DOUBLE / expected_fee ELSE 0 END AS relative_diff,
               greatest(-fee_diff, 0)::DECIMAL(18, 2) AS potential_loss,
               greatest(fee_diff, 0)::DECIMAL(18, 2) AS overcharge_amount,
               CASE WHEN tariff_rule_id IS NULL THEN 'missing_tariff_rule'
                    WHEN operation_status IS DISTINCT FROM 'posted' THEN 'excluded_non_posted'
                    WHEN fee_diff < -0.01 THEN 'undercharged_potential_loss'
                    WHEN fee_diff > 0.01 THEN 'overcharged_customer_impact'
                    ELSE 'matched' END AS control_status,
               (control_status NOT IN ('matched', 'excluded_non_posted'))::INT AS is_deviation,
               greatest(potential_loss, overcharge_amount) AS priority_amount
        FROM {priced(operations, rules)} p LEFT JOIN {charges} c USING (operation_id))"""


PRICED = priced()
CONTROL = control()
DEVIATIONS = f"(FROM {CONTROL} WHERE is_deviation = 1)"

MEASURES = f"""
    count(*) AS operations,
    sum(is_deviation)::BIGINT AS deviations,
    {total("amount")} AS total_amount,
    {total("expected_fee")} AS total_expected_fee,
    {total("actual_fee")} AS total_actual_fee,
    {total("fee_diff")} AS total_fee_diff,
    {total("potential_loss")} AS total_potential_loss,
    {total("overcharge_amount")} AS total_overcharge_amount,
    avg(abs_fee_diff) AS avg_abs_fee_diff,
    avg(is_deviation) AS deviation_rate"""

REVIEW_ORDER = "ORDER BY priority_amount DESC, operation_id"


def summary(group_by: str, relation: str = CONTROL) -> str:
    """Build a query that aggregates the ten summary measures for each group."""
    return f"SELECT {group_by}, {MEASURES} FROM {relation} GROUP BY {group_by}"


def ranked_summary(group_by: str) -> str:
    """Build a summary query that ranks groups by potential loss, then by deviation count."""
    row_number = f"row_number() OVER (ORDER BY total_potential_loss DESC, deviations DESC, {group_by})"
    return f"SELECT *, {row_number} AS position FROM ({summary(group_by)})"


TARIFF_IN_FORCE = f"""
    SELECT operation_id, tariff_rule_id, effective_from, effective_to, tariff_version, fee_type, rate, fixed_fee,
           min_fee, max_fee
    FROM {PRICED}"""

EXPECTED_FEES = f"""
    SELECT operation_id, tariff_rule_id, expected_fee,
           CASE WHEN tariff_rule_id IS NULL THEN 'no_rule'
                WHEN operation_status <> 'posted' THEN 'not_posted'
                WHEN fee_type IN ('fixed', 'free') THEN fee_type
                WHEN fee_type <> 'rate_min_max' THEN 'unknown_type'
                WHEN max_fee > 0 AND (unbounded > max_fee OR min_fee > max_fee) THEN 'cap'
                WHEN unbounded < min_fee THEN 'floor'
                ELSE 'rate' END AS basis
    FROM (SELECT *, amount::DECIMAL(20, 2) * rate + fixed_fee AS unbounded FROM {PRICED})"""

CONTROL_TABLE = f"SELECT * FROM {CONTROL}"

DEVIATION_SUMMARY = ranked_summary("region, branch_id")
SUMMARY_BY_PRODUCT = summary("product_type")
SUMMARY_BY_CHANNEL = summary("channel")
SUMMARY_BY_SEGMENT = summary("client_segment")
SUMMARY_BY_PRODUCT_CHANNEL = summary("product_type, channel")

TOP_CASES = f"SELECT *, row_number() OVER ({REVIEW_ORDER}) AS position FROM {DEVIATIONS} QUALIFY position <= 100"

PRIORITY_RANKING = f"""
    SELECT operation_id, control_status, priority_amount,
           row_number() OVER ({REVIEW_ORDER}) AS position,
           (sum(priority_amount) OVER ({REVIEW_ORDER}))::DECIMAL(28, 2) AS running_amount
    FROM {CONTROL}"""
