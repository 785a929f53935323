"""Price list coverage analysis: rule precedence, coverage gaps, overlapping rules and unused rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, row_number

from feeproof.functions.measures import cast_money_total
from feeproof.functions.pricing import (
    ALTERNATIVE,
    RATE_CHARGE,
    STANDARD,
    Convention,
    clamp_fee,
    fee_basis,
)
from feeproof.operators.joins import null_safe_join, lookup
from feeproof.operators.stacking import union_all
from feeproof.operators.tariffs import CAN_APPLY, COVERS_DATE, PriceList
from feeproof.schemas import TARIFF_KEY

# Effective date of the yearly tariff v2025; all earlier dates belong to v2024.
VERSION_CHANGE_DATE = date(2025, 1, 1)

LOOKUP_COLUMNS = ("operation_id", "operation_date", *TARIFF_KEY)


def rank_candidate_rules(operations: DataFrame, prices: PriceList) -> DataFrame:
    """List the rules matching each operation's tariff key, and rank those valid on its date by precedence."""
    is_valid = expr(f"coalesce({COVERS_DATE}, false)")
    candidates = prices.candidates(operations.select(*LOOKUP_COLUMNS)).withColumn(
        "is_valid", is_valid
    )
    # Sort only valid candidates. Shuffling after the join sizes the tasks by the rows they actually sort.
    rank = row_number().over(
        Window.partitionBy("operation_id").orderBy(*prices.precedence)
    )
    subsets = [
        candidates.filter("is_valid").withColumn("precedence", rank),
        candidates.filter("NOT is_valid"),
    ]
    return union_all(subsets).select(
        "operation_id", "tariff_rule_id", "is_valid", "precedence"
    )


def find_uncovered_operations(operations: DataFrame, prices: PriceList) -> DataFrame:
    """Return operations that no rule covers, with the reason: unknown_key, before_first, after_last or gap."""
    date_ranges = (
        prices.rules.filter(CAN_APPLY)
        .groupBy(*TARIFF_KEY)
        .agg(
            expr("min(effective_from) AS first_day"),
            expr("max(effective_to) AS last_day"),
        )
    )
    return lookup(prices.uncovered(operations), date_ranges, TARIFF_KEY).selectExpr(
        *LOOKUP_COLUMNS,
        "amount",
        """CASE WHEN first_day IS NULL THEN 'unknown_key'
                WHEN operation_date < first_day THEN 'before_first'
                WHEN operation_date > last_day THEN 'after_last'
                ELSE 'gap' END AS reason""",
    )


def find_overlapping_rules(operations: DataFrame, prices: PriceList) -> DataFrame:
    """Return rule pairs with overlapping date ranges, with the winning rule and the overlap's operation count."""
    rules = prices.rules.filter(CAN_APPLY)
    winning_rules, losing_rules = (
        rules.selectExpr(
            *TARIFF_KEY,
            f"struct(tariff_rule_id AS id, effective_from, effective_to) AS {alias}",
        )
        for alias in ("winner", "loser")
    )
    tie_break_op = "<" if prices.convention.tie_break == "lowest" else ">"
    # The winner never starts earlier, so two rules overlap if and only if the loser covers the winner's start date.
    overlap_condition = f"""winner.effective_from BETWEEN loser.effective_from AND loser.effective_to
                      AND (winner.effective_from > loser.effective_from OR winner.id {tie_break_op} loser.id)"""
    pairs = null_safe_join(
        winning_rules, losing_rules, TARIFF_KEY, where=overlap_condition
    ).selectExpr(
        *TARIFF_KEY,
        "winner.id AS winning_rule_id",
        "loser.id AS losing_rule_id",
        "winner.effective_from = loser.effective_from AS same_start",
        "winner.effective_from AS overlap_from",
        "least(winner.effective_to, loser.effective_to) AS overlap_to",
    )
    return _count_operations(pairs, operations, "overlap_from", "overlap_to").drop(
        *TARIFF_KEY
    )


def build_coverage_timeline(operations: DataFrame, prices: PriceList) -> DataFrame:
    """Merge each tariff key's consecutive periods with the same rule (or no rule) and count their operations."""
    by_key = f"PARTITION BY {', '.join(TARIFF_KEY)}"
    merged_periods = (
        prices.periods.selectExpr(
            "*",
            f"tariff_rule_id <=> lag(tariff_rule_id) OVER ({by_key} ORDER BY valid_from) AS continues",
            f"max(valid_to) OVER ({by_key}) AS last_day",
        )
        .filter("NOT continues")
        .selectExpr(
            *TARIFF_KEY,
            "valid_from",
            f"coalesce(date_sub(lead(valid_from) OVER ({by_key} ORDER BY valid_from), 1), last_day) AS valid_to",
            "tariff_rule_id",
        )
    )
    return _count_operations(merged_periods, operations, "valid_from", "valid_to")


def summarize_rule_usage(operations: DataFrame, prices: PriceList) -> DataFrame:
    """Summarize operations, customers, floor and cap hits, and fees lost to the cap for every rule, used or not."""
    priced = prices.price(operations).withColumns(
        {
            "basis": fee_basis(prices.convention),
            "uncapped": clamp_fee(RATE_CHARGE, prices.convention, capped=False),
        }
    )
    usage = priced.groupBy("tariff_rule_id").agg(
        expr("count(*) AS operations"),
        expr("count(DISTINCT customer_id) AS customers"),
        expr("count_if(basis = 'floor') AS at_floor"),
        expr("count_if(basis = 'cap') AS at_cap"),
        expr("sum(expected_fee) AS total_expected_fee"),
        expr(
            "sum(uncapped - expected_fee) FILTER (WHERE basis = 'cap') AS capped_away"
        ),
        expr("min(operation_date) AS first_used"),
        expr("max(operation_date) AS last_used"),
    )
    return prices.rules.join(usage, "tariff_rule_id", "left").select(
        "tariff_rule_id",
        *(
            expr(f"coalesce({name}, 0) AS {name}")
            for name in ("operations", "customers", "at_floor", "at_cap")
        ),
        *(
            cast_money_total(name).alias(name)
            for name in ("total_expected_fee", "capped_away")
        ),
        "first_used",
        "last_used",
    )


def label_versions(
    operations: DataFrame, prices: PriceList, cutover: date = VERSION_CHANGE_DATE
) -> DataFrame:
    """Label each operation with its yearly tariff version, that version's rule, and whether it is the rule in effect.

    The version lookup ignores effective dates. If several rules share a key and version, the highest id is used.
    """
    join_keys = [*TARIFF_KEY, "tariff_version"]
    by_version = prices.rules.groupBy(*join_keys).agg(
        expr("max(tariff_rule_id) AS expected_tariff_rule_id")
    )
    version = expr(
        f"IF(operation_date < DATE '{cutover}', 'v{cutover.year - 1}', 'v{cutover.year}')"
    )
    return lookup(
        prices.attach(operations).withColumn("tariff_version", version),
        by_version,
        join_keys,
    ).selectExpr(
        "operation_id",
        "tariff_version",
        "expected_tariff_rule_id",
        "expected_tariff_rule_id <=> tariff_rule_id AS agrees",
    )


def compare_conventions(
    operations: DataFrame,
    rules: DataFrame,
    convention: Convention = STANDARD,
    other: Convention = ALTERNATIVE,
) -> DataFrame:
    """Return operations whose rule or fee differs under the `other` pricing convention."""
    priced_with_other = PriceList(rules, other).price(operations)
    priced_with_both = PriceList(rules, convention).price(
        priced_with_other.selectExpr(
            *operations.columns,
            "tariff_rule_id AS other_rule_id",
            "expected_fee AS other_fee",
        )
    )
    return priced_with_both.filter(
        "NOT (tariff_rule_id <=> other_rule_id) OR expected_fee != other_fee"
    ).select(
        "operation_id", "tariff_rule_id", "expected_fee", "other_rule_id", "other_fee"
    )


def _count_operations(
    periods: DataFrame, operations: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Add an operation count to each distinct period, using counts pre-aggregated by tariff key and day."""
    daily = operations.groupBy(*TARIFF_KEY, "operation_date").count()
    joined = null_safe_join(
        periods,
        daily,
        TARIFF_KEY,
        "left",
        f"operation_date BETWEEN {start_col} AND {end_col}",
    )
    return joined.groupBy(*periods.columns).agg(
        expr("coalesce(sum(count), 0) AS operations")
    )
