"""Reference SQL for deviation trends and patterns."""

from feeproof.plans.reconciliation_sql import CONTROL, MEASURES, MONTH, total

MONTHLY_CONTROL = f"(SELECT *, {MONTH} AS month FROM {CONTROL})"
CUBE_DIMENSIONS = "product_type, channel, client_segment, region"
SLICE_DIMENSIONS = "operation_type, channel, client_segment, branch_id, month"

MONTHLY_LOSS_TREND = f"""
    WITH control AS {MONTHLY_CONTROL},
    months AS (
        SELECT product_type, month, count(operation_id) AS operations, count(*) FILTER (is_deviation = 1) AS deviations,
               {total("potential_loss")} AS total_potential_loss
        FROM (SELECT product_type, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
              FROM control GROUP BY product_type)
        LEFT JOIN control USING (product_type, month) GROUP BY ALL)
    SELECT *, deviations / nullif(operations, 0) AS deviation_rate,
           (total_potential_loss - lag(total_potential_loss) OVER (PARTITION BY product_type ORDER BY month))
               ::DECIMAL(28, 2) AS loss_change,
           (sum(total_potential_loss) OVER (PARTITION BY product_type, year(month) ORDER BY month))
               ::DECIMAL(28, 2) AS year_to_date_loss
    FROM months"""

DEVIATION_SPIKES = f"""
    WITH days AS (
        SELECT product_type, operation_date, count(*) AS n, sum(is_deviation) AS k FROM {CONTROL} GROUP BY ALL)
    SELECT product_type, operation_date, n AS operations, k::BIGINT AS deviations, base_k / base_n AS baseline_rate,
           n * base_k / base_n AS expected_deviations,
           (k >= 3 AND k * base_n >= 2 * n * base_k
               AND (k * base_n - n * base_k) * (k * base_n - n * base_k) > 16 * n * base_k * base_n) IS TRUE AS is_spike
    FROM (SELECT d.*, sum(b.n) AS base_n, sum(b.k) AS base_k
          FROM days d
          LEFT JOIN days b ON b.product_type = d.product_type AND d.operation_date - b.operation_date BETWEEN 1 AND 28
          GROUP BY ALL)"""

DEVIATION_CUBE = f"""
    SELECT grouping({CUBE_DIMENSIONS})::INT AS level, {CUBE_DIMENSIONS}, {MEASURES},
           count(DISTINCT customer_id) FILTER (is_deviation = 1) AS affected_customers
    FROM {CONTROL} GROUP BY CUBE ({CUBE_DIMENSIONS}) HAVING count(*) > 0"""

DEVIATION_HOTSPOTS = f"""
    SELECT {SLICE_DIMENSIONS}, n AS operations, k AS deviations, total_priority_amount,
           (k / n) / (all_k / all_n) AS lift
    FROM (SELECT {SLICE_DIMENSIONS}, 5 - bit_count(grouping({SLICE_DIMENSIONS})) AS fixed,
                 count(*) AS n, sum(is_deviation)::BIGINT AS k, max(all_n) AS all_n, max(all_k) AS all_k,
                 {total("priority_amount", "is_deviation = 1")} AS total_priority_amount
          FROM (SELECT *, count(*) OVER () AS all_n, sum(is_deviation) OVER () AS all_k FROM {MONTHLY_CONTROL})
          GROUP BY CUBE ({SLICE_DIMENSIONS}))
    WHERE fixed BETWEEN 1 AND 3 AND n >= 20 AND 1000 * n >= all_n AND k >= 1 AND k * all_n >= 2 * n * all_k"""
