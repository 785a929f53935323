"""Builds the control table: the expected fee, actual fee and control status of every operation."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DecimalType

from feeproof.functions.classification import (
    ONE_CENT,
    control_status,
    deviation_flag,
    relative_difference,
)
from feeproof.functions.pricing import STANDARD, Convention
from feeproof.operators.coercion import coerce_to_schema
from feeproof.operators.joins import fits_broadcast, row_size_sql
from feeproof.operators.key_sets import KeySet
from feeproof.operators.ordering import estimate_sort_partitions
from feeproof.operators.tariffs import PriceList
from feeproof.schemas import CHARGES, CONTROL, MONEY, OPERATIONS
from feeproof.sources.scratch import checkpoint


def reconcile(
    operations: DataFrame,
    rules: DataFrame,
    charges: DataFrame,
    tolerance: Decimal = ONE_CENT,
    convention: Convention = STANDARD,
    *,
    whole_rows: bool = False,
) -> DataFrame:
    """Build the control table, with one row per operation.

    `operation_id` must be unique in `operations` and in `charges`. Dates and amounts may be strings: an unparseable
    date matches no rule, and a missing or unparseable charge defaults to 0. Charges without an operation are dropped.
    The join to the charges is the only step that shuffles operations.

    `whole_rows` is an optimization for callers that write all columns from stored inputs; the result is the same. If
    the charges are too large to broadcast, only ids and fees are compared first, and exact matches skip the join.
    """
    prices = PriceList(rules, convention)
    operations = coerce_to_schema(
        operations.selectExpr(*OPERATIONS.columns), OPERATIONS
    )
    fees = coerce_to_schema(charges.selectExpr("operation_id", "actual_fee"), CHARGES)
    if not whole_rows or fits_broadcast(fees):
        return match_charges(prices.price(operations), fees, tolerance).selectExpr(
            *CONTROL.columns
        )

    mismatched_ids = KeySet(
        checkpoint(_mismatched_operation_ids(prices.price(operations), fees))
    )
    (candidates, exact_matches), (candidate_fees, _) = mismatched_ids.split(
        operations
    ), mismatched_ids.split(fees)
    candidate_results = match_charges(
        prices.price(candidates), candidate_fees, tolerance
    )
    exact_results = compare_fees(
        prices.price(exact_matches).withColumn("actual_fee", col("expected_fee")),
        tolerance,
    )
    return exact_results.selectExpr(*CONTROL.columns).union(
        candidate_results.selectExpr(*CONTROL.columns)
    )


def match_charges(
    priced: DataFrame, charges: DataFrame, tolerance: Decimal = ONE_CENT
) -> DataFrame:
    """Left join priced operations to charges and compare fees, keeping all columns and adding `has_charge`."""
    joined = priced.join(
        charges.selectExpr("*", "true AS has_charge"), "operation_id", "left"
    )
    return compare_fees(
        joined.withColumn("has_charge", expr("has_charge IS NOT NULL")), tolerance
    )


def compare_fees(
    df: DataFrame, tolerance: Decimal = ONE_CENT, money_type: DecimalType = MONEY
) -> DataFrame:
    """Add the differences and the verdict to priced operations that have an `actual_fee`, null if never charged.

    The tolerance decides the verdict only. Loss and overcharge are stated in full on every row, as `money`.
    """
    return (
        df.withColumn("actual_fee", expr("coalesce(actual_fee, 0)"))
        .withColumn("fee_diff", expr("actual_fee - expected_fee").cast(money_type))
        .withColumns(
            {
                "abs_fee_diff": expr("abs(fee_diff)"),
                "relative_diff": relative_difference(tolerance),
                "potential_loss": expr("greatest(-fee_diff, 0)"),
                "overcharge_amount": expr("greatest(fee_diff, 0)"),
                "control_status": control_status(tolerance),
                "is_deviation": deviation_flag(tolerance),
                "priority_amount": expr("abs(fee_diff)"),
            }
        )
    )


def _mismatched_operation_ids(priced: DataFrame, fees: DataFrame) -> DataFrame:
    """Return the ids of operations whose actual and expected fees differ, or that were charged more than once."""
    # Double the size estimate: each task sorts its actual fees and about as many expected fees.
    num_partitions = estimate_sort_partitions(
        fees.sparkSession, 2 * fees.selectExpr(f"sum({row_size_sql(fees)})").first()[0]
    )
    expected = priced.select("operation_id", "expected_fee").repartition(
        num_partitions, "operation_id"
    )
    actual = fees.repartition(num_partitions, "operation_id")
    actual_with_counts = actual.selectExpr(
        "*", "count(*) OVER (PARTITION BY operation_id) AS charges"
    )
    joined = expected.join(actual_with_counts.hint("merge"), "operation_id", "left")
    return joined.filter(
        "charges > 1 OR NOT (coalesce(actual_fee, 0) <=> expected_fee)"
    ).select("operation_id")
