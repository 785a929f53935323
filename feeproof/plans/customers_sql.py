"""Reference SQL for the customer-level billing error queries."""

from feeproof.plans.reconciliation_sql import CONTROL, OVERCHARGED, UNDERCHARGED, total

CANCELLED = "operation_status IN ('reversed', 'failed')"

CUSTOMER_ENRICHMENT = """
    SELECT operation_id, customer_id, c.client_segment, c.region, c.branch_id,
           c.client_segment <> o.client_segment OR c.region <> o.region OR c.branch_id <> o.branch_id AS differs
    FROM operations o LEFT JOIN customers c USING (customer_id)"""

CUSTOMER_REFUNDS = f"""
    SELECT customer_id, count(*) AS operations, {total("overcharge_amount")} AS refund_amount,
           {total("overcharge_amount", CANCELLED)} AS cancelled_amount,
           min(operation_date) AS first_date, max(operation_date) AS last_date,
           customer_id IN (SELECT customer_id FROM customers) AS known_customer
    FROM {CONTROL}
    WHERE {OVERCHARGED} OR ({CANCELLED} AND overcharge_amount > 0.01)
    GROUP BY customer_id"""

CUSTOMER_LOSS_CONCENTRATION = f"""
    SELECT customer_id, undercharges, loss, position, running::DOUBLE / whole AS running_share,
           CASE WHEN running - loss < 0.8 * whole THEN 'A'
                WHEN running - loss < 0.95 * whole THEN 'B'
                ELSE 'C' END AS tier
    FROM (SELECT *, row_number() OVER by_loss AS position, sum(loss) OVER by_loss AS running, sum(loss) OVER () AS whole
          FROM (SELECT customer_id, count(*) AS undercharges, {total("potential_loss")} AS loss
                FROM {CONTROL} WHERE {UNDERCHARGED} GROUP BY customer_id)
          WINDOW by_loss AS (ORDER BY loss DESC, customer_id))"""

CUSTOMER_TRAILING_LOSS = f"""
    WITH control AS {CONTROL}
    SELECT operation_id, customer_id, operation_date, count(*) FILTER (age <= 90) AS prior_operations,
           count(*) FILTER (age <= 90 AND is_deviation = 1) AS prior_deviations,
           {total("potential_loss", "age <= 90")} AS prior_loss,
           (min(age) FILTER (is_deviation = 1))::INT AS days_since_deviation
    FROM (SELECT d.operation_id, d.customer_id, d.operation_date, h.is_deviation, h.potential_loss,
                 d.operation_date - h.operation_date AS age
          FROM (FROM control WHERE is_deviation = 1) d
          LEFT JOIN control h ON h.customer_id = d.customer_id AND h.operation_date < d.operation_date)
    GROUP BY operation_id, customer_id, operation_date"""

DEVIATION_STREAKS = f"""
    WITH billed AS (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY operation_date, operation_id) AS place,
               row_number() OVER (PARTITION BY customer_id, is_deviation ORDER BY operation_date, operation_id)
                   AS among_like,
               count(*) OVER (PARTITION BY customer_id) AS last_place
        FROM {CONTROL} WHERE control_status = 'matched' OR {UNDERCHARGED} OR {OVERCHARGED})
    SELECT customer_id, arg_min(operation_id, place) AS first_operation_id,
           min(operation_date) AS first_date, max(operation_date) AS last_date, count(*) AS operations,
           {total("fee_diff")} AS total_fee_diff, bool_or(place = last_place) AS ongoing
    FROM billed WHERE is_deviation = 1
    GROUP BY customer_id, place - among_like HAVING count(*) >= 3"""
