"""Unsupervised anomaly scoring for charges. Uses no tariffs or labels, to surface errors that no rule covers yet.

The score combines three signals: a fee that deviates from its peer group by more than is normal for its customer,
branch and product; an applied rule that is rare among similar charges; and anomaly flags that are rare for its product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, nvl2

from feeproof.analytics.adjustments import aggregate_adjustments
from feeproof.functions.calendar import MONTH
from feeproof.functions.pricing import IS_POSTED
from feeproof.operators.joins import lookup
from feeproof.schemas import TARIFF_KEY
from feeproof.sources.scratch import checkpoint, spool

TRAITS = {
    "no_operation": "operation_date IS NULL",
    "unknown_customer": "operation_date IS NOT NULL AND signup_date IS NULL",
    "before_signup": "operation_date < signup_date",
    "fee_without_posting": "operation_status != 'posted' AND actual_fee != 0",
    "fee_but_not_charged": "charge_status != 'charged' AND actual_fee != 0",
    "negative_fee": "actual_fee < 0",
    "income_differs": "actual_income != actual_fee",
    "unapproved_adjustment": "adjustments > approvals",
}

CONTEXTS = {
    "customer_score": "customer_id",
    "branch_score": "branch_id",
    "product_score": "product_type",
}

# The baseline fee comes from the fine-grained peer group, falling back to the coarse group if there are too few peers.
CLOSE_PEERS = (*TARIFF_KEY, "named_rule", "is_posted", "amount_band")
DISTANT_PEERS = ("operation_type", "is_posted", "amount_band")
MIN_CLOSE_PEERS = 3

# Added to fees before taking logarithms, so that a zero fee gives a large but finite log ratio.
FEE_OFFSET = 0.1
# Pseudo-count and standard deviation of the prior on log fee ratios, which stabilises estimates for small groups.
PRIOR_CHARGES = 20
PRIOR_SPREAD = 0.3


def score_anomalies(
    operations: DataFrame,
    charges: DataFrame,
    customers: DataFrame,
    adjustments: DataFrame,
) -> DataFrame:
    """Return each charge with its peer baseline fee, flags, five component scores and their sum, `anomaly_score`.

    Each score is a surprisal in nats, with 0 for a typical charge. All statistics are aggregated and joined back, so
    no single task has to hold all the rows of a customer or branch.
    """
    gaps_df = spool(
        _with_fee_gaps(
            spool(
                _build_charge_profiles(operations, charges, customers, adjustments),
                "profiles",
            )
        ),
        "gaps",
    )

    scored_df = gaps_df
    for score_col, group_col in CONTEXTS.items():
        scored_df = _with_gap_score(scored_df, gaps_df, group_col, score_col)
    with_rule_df = gaps_df.filter("named_rule IS NOT NULL")
    scored_df = _with_rarity_score(
        scored_df, with_rule_df, [*TARIFF_KEY, "month"], "named_rule", "rule_score"
    )
    scored_df = _with_rarity_score(
        scored_df, gaps_df, ["product_type"], "traits", "trait_score"
    )

    # Charges without an operation have no product, so score them by their frequency among all charges.
    orphan_rarity = gaps_df.selectExpr(
        "ln(try_divide(count(*), count_if(product_type IS NULL)))"
    ).scalar()
    score_cols = [*CONTEXTS, "rule_score", "trait_score"]
    return scored_df.withColumn(
        "trait_score", nvl2("product_type", "trait_score", orphan_rarity)
    ).selectExpr(
        "operation_id",
        *CONTEXTS.values(),
        "actual_fee",
        "try_cast(usual_fee AS DECIMAL(18, 2)) AS usual_fee",
        "traits",
        *score_cols,
        f"{' + '.join(score_cols)} AS anomaly_score",
    )


def _build_charge_profiles(
    operations: DataFrame,
    charges: DataFrame,
    customers: DataFrame,
    adjustments: DataFrame,
) -> DataFrame:
    joined_df = charges.join(operations, "operation_id", "left").join(
        aggregate_adjustments(adjustments), "operation_id", "left"
    )
    flags_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in TRAITS.items()
    )
    signups_df = customers.select("customer_id", "signup_date")
    return lookup(
        joined_df, signups_df, ["customer_id"], keys_from=operations
    ).selectExpr(
        "operation_id",
        "customer_id",
        "branch_id",
        *TARIFF_KEY,
        "actual_fee",
        "applied_tariff_rule_id AS named_rule",
        f"concat_ws(',', {flags_sql}) AS traits",
        f"{IS_POSTED} AS is_posted",
        f"{MONTH} AS month",
        "int(sign(amount) * 2 * log1p(abs(amount))) AS amount_band",
        "greatest(double(abs(amount)), 0.01D) AS size",
        # Approved adjustments are not anomalies, so subtract them from the fee.
        "double(actual_fee - coalesce(approved_total, 0)) AS fee",
    )


def _with_fee_gaps(profiles_df: DataFrame) -> DataFrame:
    """Add `usual_fee`, from the peer median fee or rate (whichever is closer), and `gap`, the fee's log ratio to it."""
    df = profiles_df
    for prefix, peer_cols, min_peers in (
        ("close", CLOSE_PEERS, MIN_CLOSE_PEERS),
        ("distant", DISTANT_PEERS, 1),
    ):
        medians_df = profiles_df.groupBy(*peer_cols).agg(
            expr("count(*) AS peers"),
            expr(f"percentile_approx(fee, 0.5, 100) AS {prefix}_fee"),
            expr(f"percentile_approx(fee / size, 0.5, 100) AS {prefix}_rate"),
        )
        df = lookup(
            df,
            checkpoint(medians_df.filter(f"peers >= {min_peers}").drop("peers")),
            peer_cols,
        )

    flat_fee = "coalesce(close_fee, distant_fee)"
    rate_fee = "coalesce(close_rate, distant_rate) * size"
    usual_fee = f"IF(abs(fee - {flat_fee}) <= abs(fee - {rate_fee}), {flat_fee}, {rate_fee}) AS usual_fee"
    log_ratio = f"ln((greatest(fee, 0) + {FEE_OFFSET}) / (greatest(usual_fee, 0) + {FEE_OFFSET})) AS gap"
    return df.selectExpr(*profiles_df.columns, usual_fee).selectExpr(
        "* EXCEPT (is_posted, amount_band, size, fee)", log_ratio
    )


def _with_gap_score(
    df: DataFrame, gaps_df: DataFrame, group_col: str, score_col: str
) -> DataFrame:
    """Add ln(1 + z^2) as `score_col`, where z is the leave-one-out z-score of a charge's `gap` within its group."""
    stats_df = gaps_df.groupBy(group_col).agg(
        expr("count(*) AS n"), expr("sum(gap) AS s1"), expr("sum(gap * gap) AS s2")
    )
    smoothed_count = f"(n - 1 + {PRIOR_CHARGES})"
    mean = f"((s1 - gap) / {smoothed_count})"
    variance = f"(s2 - gap * gap + {PRIOR_CHARGES * PRIOR_SPREAD**2}D) / {smoothed_count} - {mean} * {mean}"
    score_sql = f"log1p(pow(gap - {mean}, 2) / ({variance})) AS {score_col}"
    return lookup(df, checkpoint(stats_df), [group_col]).selectExpr(
        "* EXCEPT (n, s1, s2)", score_sql
    )


def _with_rarity_score(
    df: DataFrame,
    gaps_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    score_col: str,
) -> DataFrame:
    """Add `score_col`, the negative log relative frequency of a charge's `value_col` value within its group."""
    score_sql = f"ln(sum(count) OVER (PARTITION BY {', '.join(group_cols)}) / count) AS {score_col}"
    scores_df = (
        gaps_df.groupBy(*group_cols, value_col)
        .count()
        .selectExpr(*group_cols, value_col, score_sql)
    )
    return lookup(df, checkpoint(scores_df), [*group_cols, value_col]).fillna(
        {score_col: 0.0}
    )
