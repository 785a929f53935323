"""Reference SQL for the implied tariff regression, the only model with a closed-form solution."""

from feeproof.plans.reconciliation_sql import EXPECTED_FEES

IMPLIED_TARIFF_FIT = f"""
    SELECT tariff_rule_id, operations, rate, fixed_fee,
           CASE WHEN abs(slope) < 1e-12 THEN 0 ELSE slope END AS fitted_rate,
           CASE WHEN abs(intercept) < 1e-4 THEN 0 ELSE intercept END AS fitted_fixed_fee
    FROM (SELECT tariff_rule_id, count(*) AS operations,
                 regr_slope(actual_fee, amount) AS slope, regr_intercept(actual_fee, amount) AS intercept
          FROM ({EXPECTED_FEES}) JOIN operations USING (operation_id) JOIN actual_charges USING (operation_id)
          WHERE basis = 'rate' AND actual_fee > 0
          GROUP BY tariff_rule_id HAVING count(*) >= 10 AND count(DISTINCT amount) >= 2)
    JOIN tariff_rules USING (tariff_rule_id)"""
