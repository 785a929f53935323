"""SQL queries for tariff quality checks and impact analysis of price changes."""

from feeproof.plans.reconciliation_sql import (
    CONTROL,
    EXPECTED_FEES,
    IS_VALID,
    KEY,
    MONTH,
    PRICED,
    SAME_KEY,
    fee,
    priced,
    total,
)

RULES_WITH_VALID_DATES = "(FROM tariff_rules WHERE effective_from <= effective_to)"

TARIFF_CANDIDATES = f"""
    SELECT operation_id, tariff_rule_id, is_valid,
           CASE WHEN is_valid THEN row_number() OVER (
               PARTITION BY operation_id, is_valid ORDER BY effective_from DESC, tariff_rule_id) END::INT AS precedence
    FROM (SELECT *, (operation_date BETWEEN effective_from AND effective_to) IS TRUE AS is_valid
          FROM operations LEFT JOIN tariff_rules USING ({KEY}))"""

OPERATIONS_WITHOUT_TARIFF = f"""
    SELECT operation_id, operation_date, {KEY}, amount,
           CASE WHEN count(r.tariff_rule_id) = 0 THEN 'unknown_key'
                WHEN bool_and(r.effective_from > operation_date) THEN 'before_first'
                WHEN bool_and(r.effective_to < operation_date) THEN 'after_last'
                ELSE 'gap' END AS reason
    FROM {PRICED} o LEFT JOIN {RULES_WITH_VALID_DATES} r USING ({KEY})
    WHERE o.tariff_rule_id IS NULL
    GROUP BY operation_id, operation_date, {KEY}, amount"""

PRICING_CONVENTION_DIFFERENCES = f"""
    WITH other AS (
        SELECT operation_id, tariff_rule_id AS other_rule_id,
               amount::DECIMAL(20, 2) * rate + fixed_fee AS unbounded,
               CASE WHEN min_fee > 0 AND unbounded < min_fee THEN min_fee ELSE unbounded END AS floored,
               CASE WHEN operation_status <> 'posted' OR tariff_rule_id IS NULL OR fee_type = 'free' THEN 0
                    WHEN fee_type = 'fixed' THEN fixed_fee
                    WHEN max_fee > 0 AND floored > max_fee THEN max_fee
                    ELSE round(floored, 2) END::DECIMAL(18, 2) AS other_fee
        FROM operations o LEFT JOIN tariff_rules r ON {IS_VALID}
        QUALIFY row_number() OVER (PARTITION BY operation_id ORDER BY effective_from DESC, tariff_rule_id DESC) = 1)
    SELECT operation_id, tariff_rule_id, expected_fee, other_rule_id, other_fee
    FROM {PRICED} JOIN other USING (operation_id)
    WHERE tariff_rule_id <> other_rule_id OR expected_fee <> other_fee"""

TARIFF_VERSION_LOOKUP = f"""
    SELECT operation_id, o.tariff_version, max(r.tariff_rule_id) AS expected_tariff_rule_id,
           max(r.tariff_rule_id) IS NOT DISTINCT FROM o.tariff_rule_id AS agrees
    FROM (SELECT * REPLACE (CASE WHEN year(operation_date) < 2025 THEN 'v2024' ELSE 'v2025' END AS tariff_version)
          FROM {PRICED}) o
    LEFT JOIN tariff_rules r USING ({KEY}, tariff_version)
    GROUP BY operation_id, o.tariff_version, o.tariff_rule_id"""

TARIFF_OVERLAPS = f"""
    SELECT * EXCLUDE ({KEY}),
           (SELECT count(*) FROM operations o
            WHERE {SAME_KEY} AND operation_date BETWEEN overlap_from AND overlap_to) AS operations
    FROM (SELECT {KEY}, w.tariff_rule_id AS winning_rule_id, l.tariff_rule_id AS losing_rule_id,
                 w.effective_from = l.effective_from AS same_start,
                 greatest(w.effective_from, l.effective_from) AS overlap_from,
                 least(w.effective_to, l.effective_to) AS overlap_to
          FROM tariff_rules w JOIN tariff_rules l USING ({KEY})
          WHERE (w.effective_from, l.tariff_rule_id) > (l.effective_from, w.tariff_rule_id)) r
    WHERE overlap_from <= overlap_to"""

TARIFF_TIMELINE = f"""
    WITH days AS (
        SELECT {KEY}, unnest(generate_series(min(effective_from), max(effective_to), INTERVAL 1 DAY))::DATE
                   AS operation_date
        FROM {RULES_WITH_VALID_DATES} GROUP BY {KEY}),
    ruled AS (
        SELECT o.*, first(tariff_rule_id ORDER BY effective_from DESC, tariff_rule_id) AS tariff_rule_id
        FROM days o LEFT JOIN tariff_rules r ON {IS_VALID} GROUP BY ALL),
    runs AS (
        SELECT *, operation_date - (row_number() OVER (PARTITION BY {KEY}, tariff_rule_id ORDER BY operation_date))::INT
                      AS run
        FROM ruled)
    SELECT {KEY}, min(operation_date) AS valid_from, max(operation_date) AS valid_to, tariff_rule_id,
           count(operation_id) AS operations
    FROM runs LEFT JOIN operations USING ({KEY}, operation_date)
    GROUP BY {KEY}, tariff_rule_id, run"""

TARIFF_USAGE = f"""
    SELECT tariff_rule_id, count(operation_id) AS operations, count(DISTINCT customer_id) AS customers,
           count(*) FILTER (basis = 'floor') AS at_floor, count(*) FILTER (basis = 'cap') AS at_cap,
           {total("expected_fee")} AS total_expected_fee,
           {total(f"{fee(cap='0')} - expected_fee", "operation_status = 'posted'")} AS capped_away,
           min(operation_date) AS first_used, max(operation_date) AS last_used
    FROM tariff_rules r LEFT JOIN ({EXPECTED_FEES}) USING (tariff_rule_id) LEFT JOIN operations o USING (operation_id)
    GROUP BY tariff_rule_id"""

TARIFF_GRID = f"""
    SELECT printf('TR_%05d', row_number() OVER (ORDER BY {KEY}, tariff_version)) AS tariff_rule_id, *
    FROM (SELECT product_type, operation_type, c.factor_name AS channel, s.factor_name AS client_segment,
                 p.effective_from, p.effective_to, p.factor_name AS tariff_version, fee_type,
                 round(rate::DECIMAL(38, 8) * s.factor * c.factor * p.factor, 8)::DECIMAL(18, 8) AS rate,
                 round(fixed_fee::DECIMAL(38, 2) * s.factor * c.factor * p.factor, 2)::DECIMAL(18, 2) AS fixed_fee,
                 round(min_fee::DECIMAL(38, 2) * s.factor, 2)::DECIMAL(18, 2) AS min_fee,
                 round(max_fee::DECIMAL(38, 2) * s.factor, 2)::DECIMAL(18, 2) AS max_fee
          FROM base_prices
          JOIN price_factors c ON c.factor_kind = 'channel' AND list_contains(channels, c.factor_name)
          JOIN price_factors s ON s.factor_kind = 'segment'
          JOIN price_factors p ON p.factor_kind = 'period')"""

PROPOSED_TARIFF_IMPACT = f"""
    WITH repriced AS (
        SELECT p.factor_name AS tariff_version, o.product_type, o.client_segment, customer_id, expected_fee,
               r.tariff_rule_id IS NULL AS is_unpriced,
               CASE WHEN is_unpriced THEN expected_fee ELSE {fee()} END AS proposed_fee
        FROM {PRICED} o
        JOIN price_factors p ON p.factor_kind = 'period'
        LEFT JOIN ({TARIFF_GRID}) r ON {SAME_KEY} AND r.tariff_version = p.factor_name
        WHERE operation_status = 'posted')
    SELECT tariff_version, product_type, client_segment, count(*) AS operations,
           count(*) FILTER (is_unpriced) AS unpriced,
           {total("expected_fee")} AS present_fees, {total("proposed_fee")} AS proposed_fees,
           count(DISTINCT customer_id) FILTER (rise > 0) AS customers_paying_more
    FROM (SELECT *, sum(proposed_fee - expected_fee)
                        OVER (PARTITION BY tariff_version, product_type, client_segment, customer_id) AS rise
          FROM repriced)
    GROUP BY ALL"""

OPERATIONS_SHIFTED_BACK_ONE_YEAR = "(SELECT * REPLACE ((operation_date - INTERVAL 1 YEAR)::DATE AS operation_date) FROM operations)"

FEE_INCOME_BRIDGE = f"""
    WITH months AS (
        SELECT product_type, {MONTH} AS month, sum(actual_fee) AS actual, sum(expected_fee) AS expected,
               sum(fee_diff) AS errors, sum(repriced_fee) AS repriced
        FROM {CONTROL} JOIN (SELECT operation_id, expected_fee AS repriced_fee FROM {priced(OPERATIONS_SHIFTED_BACK_ONE_YEAR)})
        USING (operation_id) GROUP BY ALL)
    SELECT n.product_type, n.month, o.actual::DECIMAL(28, 2) AS prior_fees, n.actual::DECIMAL(28, 2) AS current_fees,
           (n.repriced - o.expected)::DECIMAL(28, 2) AS volume_effect,
           (n.expected - n.repriced)::DECIMAL(28, 2) AS price_effect,
           (n.errors - o.errors)::DECIMAL(28, 2) AS billing_effect
    FROM months n JOIN months o ON o.product_type = n.product_type AND o.month + INTERVAL 1 YEAR = n.month"""

OPERATIONS_WITH_CURRENT_SEGMENT = """(
    SELECT o.* REPLACE (c.client_segment AS client_segment) FROM operations o JOIN customers c USING (customer_id))"""

SEGMENT_MISMATCH_REPRICING = f"""
    SELECT b.client_segment AS booked_segment, n.client_segment AS customer_segment, count(*) AS operations,
           count(DISTINCT b.customer_id) AS customers,
           {total("b.expected_fee")} AS booked_fees, {total("n.expected_fee")} AS repriced_fees,
           count(*) - count(n.tariff_rule_id) AS unpriced
    FROM {PRICED} b JOIN {priced(OPERATIONS_WITH_CURRENT_SEGMENT)} n USING (operation_id)
    WHERE b.operation_status = 'posted' AND b.client_segment <> n.client_segment
    GROUP BY ALL"""

RATE_CALIBRATION = f"""
    WITH trials AS (
        SELECT product_type, fee_type, fixed_fee, min_fee, max_fee, expected_fee,
               amount::DECIMAL(20, 2) * rate AS by_rate, (unnest(range(1000, 4001)) * 0.001)::DECIMAL(4, 3) AS m
        FROM {PRICED} WHERE operation_status = 'posted'),
    totals AS (
        SELECT product_type, m, {total("expected_fee")} AS present_fees,
               {total(fee("CASE WHEN by_rate > 0 THEN by_rate * m ELSE by_rate * 1.000 END"))} AS fees
        FROM trials r GROUP BY ALL)
    SELECT product_type, present_fees, min(m) FILTER (fees >= 1.05 * present_fees) AS multiplier,
           min(fees) FILTER (fees >= 1.05 * present_fees OR m = 4) AS reached_fees
    FROM totals WHERE present_fees > 0 GROUP BY ALL"""
