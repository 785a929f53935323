"""Reference SQL for the monetary unit sample, the only non-random sample."""

MONETARY_UNIT_SAMPLE = """
    SELECT operation_id, actual_fee, running_fee,
           len([k FOR k IN range(1, 501) IF (2 * k - 1) * whole > 1000 * (running_fee - actual_fee)
                                        AND (2 * k - 1) * whole <= 1000 * running_fee])::INT AS hits
    FROM (SELECT *, (sum(actual_fee) OVER (ORDER BY operation_id))::DECIMAL(28, 2) AS running_fee,
                 sum(actual_fee) OVER () AS whole
          FROM actual_charges WHERE actual_fee > 0)
    WHERE hits > 0"""
