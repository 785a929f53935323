"""Individual reconciliation steps. Each query returns a step's inputs alongside its outputs for auditing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from feeproof.functions.parsing import parse_date, parse_decimal
from feeproof.functions.pricing import rule_fee
from feeproof.operators import summaries
from feeproof.operators.feeds import get_latest_records
from feeproof.operators.ordering import first_per_key, with_serial_ids
from feeproof.operators.stacking import union_all
from feeproof.operators.tariffs import PriceList
from feeproof.plans.dataset import Dataset
from feeproof.schemas import CHARGE_FEED, CHARGES, MONEY, OPERATION_FEED, TARIFF_FEED
from feeproof.sources.scratch import checkpoint

PRICE_TERMS = ("amount", "fee_type", "rate", "fixed_fee", "min_fee", "max_fee")


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed date of each operation feed record."""
    raw_df = (
        Dataset(spark, data_dir)
        .read(OPERATION_FEED)
        .selectExpr("line_id", "operation_date AS text")
        .distinct()
    )
    return raw_df.withColumn("operation_date", parse_date("text"))


def parsed_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed fee of each charge feed record. Missing or malformed fees default to 0."""
    raw_df = (
        Dataset(spark, data_dir)
        .read(CHARGE_FEED)
        .selectExpr("line_id", "actual_fee AS text")
        .distinct()
    )
    return raw_df.withColumn(
        "actual_fee", coalesce(parse_decimal("text", MONEY), lit(0))
    )


def priced_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the operation feed using the rules in the tariff feed, treating null amounts and prices as 0."""
    dataset = Dataset(spark, data_dir)
    prices = PriceList(
        checkpoint(get_latest_records(dataset.read(TARIFF_FEED), TARIFF_FEED))
    )
    priced_df = prices.price(
        get_latest_records(dataset.read(OPERATION_FEED), OPERATION_FEED)
    )
    return priced_df.select(
        "operation_id", "tariff_rule_id", *PRICE_TERMS, "expected_fee"
    )


def valid_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each operation to every rule that matches its tariff key and date."""
    return _get_valid_rules(Dataset(spark, data_dir))


def prevailing_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-precedence rule for each operation that has a valid rule."""
    return _get_top_ranked_rules(Dataset(spark, data_dir))


def unmatched_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns of the operations that have no valid rule."""
    dataset = Dataset(spark, data_dir)
    return dataset.prices.uncovered(dataset.operations)


def matched_and_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every operation with its top-ranked rule, if any, to cross-check the flattened price list lookup."""
    dataset = Dataset(spark, data_dir)
    unmatched_df = dataset.prices.uncovered(dataset.operations).select(
        "operation_id", "operation_date"
    )
    return union_all([_get_top_ranked_rules(dataset), unmatched_df])


def flat_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fees for operations matched to free or fixed-fee rules."""
    return _compute_rule_fees(Dataset(spark, data_dir), "free", "fixed")


def rate_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fees for operations matched to rules with a rate, floor and cap."""
    return _compute_rule_fees(Dataset(spark, data_dir), "rate_min_max")


def operation_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operation with its charge, if any."""
    return Dataset(spark, data_dir).matched.select(*CHARGES.columns, "has_charge")


def fee_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual fee minus the expected fee, both signed and absolute."""
    return _select_with_fees(spark, data_dir, "fee_diff", "abs_fee_diff")


def losses_and_overcharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fee difference as a potential loss to the bank or an overcharge to the customer."""
    return _select_with_fees(spark, data_dir, "potential_loss", "overcharge_amount")


def relative_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fee difference as a fraction of the expected fee."""
    return _select_with_fees(spark, data_dir, "relative_diff")


def control_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operation's control status and the columns it is derived from."""
    return _select_with_fees(
        spark, data_dir, "tariff_rule_id", "operation_status", "control_status"
    )


def deviation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operation's control status and whether it is a deviation that requires action."""
    return _select_with_fees(spark, data_dir, "control_status", "is_deviation")


def priority_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount used to prioritize each operation for review."""
    return _select_with_fees(spark, data_dir, "priority_amount")


def all_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the control table rows flagged as deviations."""
    return summaries.deviations(Dataset(spark, data_dir).control)


def control_in_review_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the control table, sorted as in the operation-level report."""
    return Dataset(spark, data_dir).control.orderBy(summaries.review_order())


def numbered_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ticket IDs to all deviations in descending order of priority amount."""
    deviations_df = all_deviations(spark, data_dir).select(
        "operation_id", "priority_amount"
    )
    return with_serial_ids(
        deviations_df, summaries.REVIEW_ORDER, "ticket_id", "DEV_", digits=7
    )


def ranked_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ten summary measures by customer and apply the standard summary ranking."""
    return summaries.ranked_summary(Dataset(spark, data_dir).control, ["customer_id"])


def _get_valid_rules(dataset: Dataset) -> DataFrame:
    valid_df = dataset.prices.valid_rules(dataset.operations)
    return valid_df.select(
        "operation_id",
        "operation_date",
        "tariff_rule_id",
        "effective_from",
        "effective_to",
    )


def _get_top_ranked_rules(dataset: Dataset) -> DataFrame:
    return first_per_key(
        _get_valid_rules(dataset), ["operation_id"], dataset.prices.precedence
    )


def _compute_rule_fees(dataset: Dataset, *fee_types: str) -> DataFrame:
    matched_df = dataset.prices.attach(dataset.operations).filter(
        col("fee_type").isin(*fee_types)
    )
    return matched_df.select("operation_id", *PRICE_TERMS, rule_fee().alias("fee"))


def _select_with_fees(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return Dataset(spark, data_dir).control.select(
        "operation_id", "expected_fee", "actual_fee", *columns
    )
