"""Builds operation-level features for the review models.

No feature uses review data. All features are numeric and non-null, so missing charges, missing customers and products
not seen in training need no special handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeproof.analytics.adjustments import IS_APPROVED
from feeproof.functions.classification import IS_OVERCHARGED, IS_UNDERCHARGED
from feeproof.functions.pricing import IS_POSTED
from feeproof.operators.joins import lookup

FEATURES = {
    "is_posted": IS_POSTED,
    "lacks_rule": "tariff_rule_id IS NULL",
    "has_unknown_fee_type": "fee_type NOT IN ('free', 'fixed', 'rate_min_max')",
    "lacks_charge": "NOT has_charge",
    "is_undercharged": IS_UNDERCHARGED,
    "is_overcharged": IS_OVERCHARGED,
    "has_zero_fee": "has_charge AND actual_fee = 0",
    "relative_error": "least(greatest(relative_diff, -2), 5)",
    "log_error": "log1p(abs_fee_diff)",
    "log_expected_fee": "log1p(abs(expected_fee))",
    "income_differs": "actual_income != actual_fee",
    "names_no_rule": "has_charge AND applied_tariff_rule_id IS NULL",
    "names_rule_in_force": "applied_tariff_rule_id = tariff_rule_id",
    "names_expired_rule": "named_until < operation_date",
    "names_other_segment": "named_segment != client_segment",
    "names_other_channel": "named_channel != channel",
    "adjustment_count": "adjustments",
    "approval_count": "approvals",
    "adjusted_share": "least(greatest(try_divide(coalesce(adjusted, 0), fee_diff), -1), 2)",
    "approved_share": "least(greatest(try_divide(coalesce(approved, 0), fee_diff), -1), 2)",
    "was_waived": "waivers > 0",
    "was_promoted": "promotions > 0",
    "customer_risk": "array_position(array('low', 'medium', 'high'), risk_profile)",
    "customer_changed_segment": "customer_segment != client_segment",
}


def build_review_features(
    matched: DataFrame,
    rules: DataFrame,
    customers: DataFrame,
    adjustments: DataFrame,
    operations: DataFrame | None = None,
    charges: DataFrame | None = None,
) -> DataFrame:
    """Return the features for each row from `match_charges`, along with the control columns the models need.

    If the source `operations` and `charges` are provided, hot keys are detected from them so the match runs only once.
    """
    applied_rules_df = rules.selectExpr(
        "tariff_rule_id AS applied_tariff_rule_id",
        "client_segment AS named_segment",
        "channel AS named_channel",
        "effective_to AS named_until",
    )
    profiles_df = customers.selectExpr(
        "customer_id", "client_segment AS customer_segment", "risk_profile"
    )
    adjustment_totals_df = adjustments.groupBy("operation_id").agg(
        F.expr("count(*) AS adjustments"),
        F.expr(f"count_if({IS_APPROVED}) AS approvals"),
        F.expr("double(sum(adjustment_amount)) AS adjusted"),
        F.expr(
            f"double(sum(adjustment_amount) FILTER (WHERE {IS_APPROVED})) AS approved"
        ),
        F.expr("count_if(lower(trim(adjustment_reason)) = 'manual_waiver') AS waivers"),
        F.expr(
            "count_if(lower(trim(adjustment_reason)) = 'approved_promo') AS promotions"
        ),
    )
    joined_df = matched.join(adjustment_totals_df, "operation_id", "left")
    joined_df = lookup(
        joined_df, applied_rules_df, ["applied_tariff_rule_id"], keys_from=charges
    )
    joined_df = lookup(joined_df, profiles_df, ["customer_id"], keys_from=operations)
    return joined_df.selectExpr(
        "operation_id",
        "operation_date",
        "control_status",
        "is_deviation",
        "potential_loss",
        *(f"coalesce(double({expr}), 0) AS {name}" for name, expr in FEATURES.items()),
    )
