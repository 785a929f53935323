"""Root cause analysis of incorrect fees, and checks for billing errors that tariff reconciliation cannot detect."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, inline, struct, xxhash64

from feeproof.functions.calendar import MONTH
from feeproof.functions.classification import (
    IS_BILLABLE,
    IS_OVERCHARGED,
    IS_UNDERCHARGED,
    MATCHED,
    NOT_POSTED,
    ONE_CENT,
    control_status,
    tolerance_literal,
)
from feeproof.functions.measures import total
from feeproof.functions.pricing import IS_POSTED, rule_fee
from feeproof.functions.statistics import histogram_quantile
from feeproof.operators.joins import null_safe_join, lookup
from feeproof.operators.ordering import first_per_key, add_running_columns
from feeproof.operators.tariffs import COVERS_DATE, PriceList
from feeproof.schemas import TARIFF_KEY
from feeproof.sources.scratch import checkpoint, spool

SWEPT_TOLERANCES = tuple(map(Decimal, ("0", "0.01", "0.05", "0.50", "1", "5")))


def sweep_tolerances(
    control: DataFrame, tolerances: Sequence[Decimal] = SWEPT_TOLERANCES
) -> DataFrame:
    """Return status counts and tolerated loss and overcharge amounts per product and money tolerance.

    Each difference is first rounded up in magnitude to the nearest tolerance, which preserves its status under all of
    them. One aggregation then leaves a few rows per product, and only those are classified under every tolerance.
    """
    bounds = [tolerance_literal(tolerance) for tolerance in sorted(set(tolerances))]
    when_clauses = " ".join(
        f"WHEN abs_fee_diff <= {bound} THEN {bound}" for bound in bounds
    )
    buckets = control.groupBy(
        "product_type",
        expr("nvl2(tariff_rule_id, 'any', NULL) AS tariff_rule_id"),
        expr(f"IF({IS_BILLABLE}, operation_status, NULL) AS operation_status"),
        expr(
            f"IF(fee_diff < 0, -1, 1) * CASE {when_clauses} ELSE {bounds[-1]} + 1 END AS fee_diff"
        ),
    ).agg(
        expr("count(*) AS n"),
        expr("sum(potential_loss) AS loss"),
        expr("sum(overcharge_amount) AS excess"),
    )

    statuses = (
        struct(
            expr(f"CAST({tolerance_literal(t)} AS DECIMAL(18, 2))"), control_status(t)
        )
        for t in set(tolerances)
    )
    is_matched = f"control_status = '{MATCHED}'"
    return (
        buckets.select(
            "*", inline(array(*statuses)).alias("money_tolerance", "control_status")
        )
        .groupBy("money_tolerance", "product_type")
        .agg(
            expr(f"sum(IF({is_matched}, n, 0)) AS matched"),
            expr(f"sum(IF({IS_UNDERCHARGED}, n, 0)) AS undercharged"),
            expr(f"sum(IF({IS_OVERCHARGED}, n, 0)) AS overcharged"),
            expr(
                f"sum(IF(control_status IN ('{MATCHED}', '{NOT_POSTED}'), 0, n)) AS deviations"
            ),
            total("loss", where=is_matched).alias("tolerated_loss"),
            total("excess", where=is_matched).alias("tolerated_overcharge"),
        )
    )


def classify_root_causes(matched: DataFrame, prices: PriceList) -> DataFrame:
    """Classify the likely root cause of each incorrect fee in the output of `match_charges`.

    A rule explains a fee if it reproduces it to the cent and is an expired rule for the same tariff key, or an active
    one for another segment or another channel, in that order of precedence. Only incorrect fees are repriced.
    """
    mischarged = matched.filter(f"{IS_UNDERCHARGED} OR {IS_OVERCHARGED}").selectExpr(
        "operation_id",
        "operation_date",
        *TARIFF_KEY,
        "amount",
        "expected_fee",
        "actual_fee",
        "fee_diff",
        "has_charge",
    )
    candidate_rules = prices.rules.withColumnsRenamed(
        {"channel": "rule_channel", "client_segment": "rule_segment"}
    )
    cause_rank = expr(f"""
        CASE WHEN channel = rule_channel AND client_segment = rule_segment
                 THEN IF(effective_to < operation_date, 1, NULL)
             WHEN channel = rule_channel AND {COVERS_DATE} THEN 2
             WHEN client_segment = rule_segment AND {COVERS_DATE} THEN 3 END""")
    fee_matches = F.abs(rule_fee(prices.convention) - col("actual_fee")) <= ONE_CENT
    join_condition = expr("actual_fee != 0") & cause_rank.isNotNull() & fee_matches
    candidate_causes = lookup(
        mischarged,
        candidate_rules,
        ["product_type", "operation_type"],
        where=join_condition,
    )
    candidate_causes = candidate_causes.withColumn("mix_up", cause_rank)
    return first_per_key(
        candidate_causes, ["operation_id"], ["mix_up", "tariff_rule_id"]
    ).selectExpr(
        "operation_id",
        "fee_diff",
        """CASE WHEN NOT has_charge THEN 'no_charge'
                WHEN actual_fee = 0 THEN 'zero_fee'
                WHEN mix_up IS NOT NULL THEN elt(mix_up, 'outdated_tariff', 'wrong_segment', 'wrong_channel')
                WHEN actual_fee = 2 * expected_fee THEN 'doubled'
                ELSE 'unexplained' END AS cause""",
        "tariff_rule_id AS explaining_rule_id",
    )


def audit_billing_engines(
    operations: DataFrame, prices: PriceList, charges: DataFrame
) -> DataFrame:
    """Summarize charges by billing engine version and first failed check, validating the applied rule, then the fee."""
    priced = prices.price(operations).selectExpr(
        "operation_id", "operation_date", *TARIFF_KEY, "tariff_rule_id", "expected_fee"
    )
    applied_rules = prices.rules.selectExpr(
        "tariff_rule_id AS applied_tariff_rule_id",
        *(f"{column} AS named_{column}" for column in TARIFF_KEY),
        "effective_from",
        "effective_to",
        "true AS is_known_rule",
    )
    enriched_charges = lookup(
        charges.join(priced, "operation_id", "left"),
        applied_rules,
        ["applied_tariff_rule_id"],
    )
    finding = expr(f"""
        CASE WHEN expected_fee IS NULL THEN 'no_operation'
             WHEN applied_tariff_rule_id IS NULL THEN 'no_rule_named'
             WHEN is_known_rule IS NULL THEN 'unknown_rule'
             WHEN NOT ({" AND ".join(f"{column} <=> named_{column}" for column in TARIFF_KEY)}) THEN 'other_key'
             WHEN NOT ({COVERS_DATE}) THEN 'out_of_date'
             WHEN NOT (applied_tariff_rule_id <=> tariff_rule_id) THEN 'superseded'
             WHEN abs(actual_fee - expected_fee) > {ONE_CENT} THEN 'wrong_fee'
             ELSE 'correct' END AS finding""")
    return enriched_charges.groupBy("calculation_version", finding).agg(
        expr("count(*) AS charges"),
        total("actual_fee").alias("total_actual_fee"),
        expr(
            "CAST(sum(actual_fee) - sum(expected_fee) AS DECIMAL(28, 2)) AS total_fee_diff"
        ),
    )


def rebilling_effects(control: DataFrame, new_charges: DataFrame) -> DataFrame:
    """Summarize the effect a rebilling run would have on each product's fees: fix, break, keep_right or keep_wrong."""
    was_correct, is_correct = (
        f"abs({fee} - expected_fee) <= {ONE_CENT}" for fee in ("actual_fee", "new_fee")
    )
    effect = f"IF({was_correct}, IF({is_correct}, 'keep_right', 'break'), IF({is_correct}, 'fix', 'keep_wrong')) AS effect"
    return (
        control.filter(IS_BILLABLE)
        .join(
            new_charges.selectExpr("operation_id", "actual_fee AS new_fee"),
            "operation_id",
        )
        .groupBy("product_type", expr(effect))
        .agg(
            expr("count(*) AS operations"),
            total("expected_fee").alias("expected_fees"),
            total("actual_fee").alias("booked_fees"),
            total("new_fee").alias("rebilled_fees"),
        )
    )


def reconcile_income(charges: DataFrame, operations: DataFrame) -> DataFrame:
    """Reconcile charged fees with booked income per month and product. Charges without an operation form one row."""
    return (
        charges.join(operations, "operation_id", "left")
        .groupBy(expr(f"{MONTH} AS month"), "product_type")
        .agg(
            expr("count(*) AS charges"),
            total("actual_fee").alias("total_fee"),
            total("actual_income").alias("total_income"),
            expr(
                f"count_if(abs(actual_fee - actual_income) > {ONE_CENT}) AS mismatches"
            ),
            total(
                "actual_fee - actual_income", where="actual_fee > actual_income"
            ).alias("unbooked"),
            total(
                "actual_income - actual_fee", where="actual_income > actual_fee"
            ).alias("overbooked"),
        )
    )


def find_duplicate_charges(
    operations: DataFrame, charges: DataFrame, max_days_apart: int = 2
) -> DataFrame:
    """Find repeat charges for the same customer, product, type, channel and amount within `max_days_apart` days."""
    dedup_keys = ["customer_id", "product_type", "operation_type", "channel", "amount"]
    posted = operations.filter(IS_POSTED).withColumn("likeness", xxhash64(*dedup_keys))
    # Most operations have no duplicate. Prefilter on repeated key hashes so that only the candidates are sorted.
    repeated_hashes = checkpoint(
        posted.groupBy("likeness").count().filter("count > 1").select("likeness")
    )
    candidates = lookup(posted, repeated_hashes, ["likeness"], "left_semi").join(
        charges.filter("actual_fee > 0"), "operation_id"
    )
    with_previous = add_running_columns(
        candidates.select("operation_id", "operation_date", *dedup_keys, "actual_fee"),
        ["operation_date", "operation_id"],
        by=dedup_keys,
        previous={
            "previous_operation_id": "operation_id",
            "previous_date": "operation_date",
        },
    )
    return with_previous.selectExpr(
        "operation_id",
        "previous_operation_id",
        "customer_id",
        "amount",
        "datediff(operation_date, previous_date) AS days_apart",
        "actual_fee",
    ).filter(f"days_apart <= {max_days_apart}")


def missing_plan_fees(
    operations: DataFrame, prices: PriceList, operation_type: str = "monthly_plan_fee"
) -> DataFrame:
    """Find missing months between a customer's recurring fees, valued at the last expected fee before the gap."""
    plan_fees = operations.filter(IS_POSTED).filter(
        col("operation_type") == operation_type
    )
    monthly_fees = first_per_key(
        prices.price(plan_fees).withColumn("paid_month", expr(MONTH)),
        ["customer_id", "paid_month"],
        [desc("operation_date"), desc("operation_id")],
    )
    return (
        monthly_fees.selectExpr(
            "*",
            "lead(paid_month) OVER (PARTITION BY customer_id ORDER BY paid_month) AS next_month",
        )
        .filter("next_month > add_months(paid_month, 1)")
        .selectExpr(
            "customer_id",
            "explode(sequence(add_months(paid_month, 1), add_months(next_month, -1), INTERVAL 1 MONTH)) AS month",
            "operation_id AS last_operation_id",
            "expected_fee AS estimated_loss",
        )
    )


def find_rate_outliers(
    operations: DataFrame,
    charges: DataFrame,
    min_peers: int = 20,
    iqr_multiplier: int = 3,
) -> DataFrame:
    """Find fee rates more than `iqr_multiplier` interquartile ranges outside the quartiles of their peer group.

    The quartiles are exact. They come from a histogram of integer basis points, so no peer group is ever collected.
    """
    peer_keys = ["operation_type", "client_segment"]
    # DIV truncates toward zero, so subtract the remainder from negative fees to get floor division.
    rate_expr = "(actual_fee * 10000 - IF(actual_fee < 0, pmod(actual_fee * 10000, amount), 0)) DIV amount"
    rates = spool(
        operations.filter(f"{IS_POSTED} AND amount > 0")
        .join(charges, "operation_id")
        .selectExpr("operation_id", *peer_keys, f"{rate_expr} AS rate_bp"),
        "rates",
    )
    counts = rates.groupBy(*peer_keys, "rate_bp").count()
    histogram = add_running_columns(
        counts, ["rate_bp"], by=peer_keys, running={"up_to": "count"}
    )
    group_sizes = (
        histogram.groupBy(*peer_keys)
        .agg(expr("sum(count) AS size"))
        .filter(f"size >= {min_peers}")
    )
    quartiles = (
        null_safe_join(histogram, group_sizes, peer_keys)
        .groupBy(*peer_keys)
        .agg(
            histogram_quantile(
                "rate_bp", Fraction(1, 4), running="up_to", size="size"
            ).alias("q1_bp"),
            histogram_quantile(
                "rate_bp", Fraction(3, 4), running="up_to", size="size"
            ).alias("q3_bp"),
        )
    )
    is_outlier = f"greatest(q1_bp - rate_bp, rate_bp - q3_bp) > {iqr_multiplier} * (q3_bp - q1_bp)"
    outliers = lookup(rates, checkpoint(quartiles), peer_keys, "inner", is_outlier)
    return outliers.selectExpr("*", "IF(rate_bp < q1_bp, 'low', 'high') AS side")
