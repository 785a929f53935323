"""Queries for fee reconciliation and its standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feeproof.functions.pricing import fee_basis
from feeproof.operators import summaries
from feeproof.plans.dataset import Dataset
from feeproof.schemas import TARIFF_KEY, TARIFF_RULES

RULE_TERMS = [column for column in TARIFF_RULES.columns if column not in TARIFF_KEY]


def tariff_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each operation to the tariff rule in effect on its date."""
    dataset = Dataset(spark, data_dir)
    return dataset.prices.attach(dataset.operations).select("operation_id", *RULE_TERMS)


def expected_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the expected fee and fee basis for each operation."""
    dataset = Dataset(spark, data_dir)
    priced_operations = dataset.prices.price(dataset.operations)
    return priced_operations.select(
        "operation_id", "tariff_rule_id", "expected_fee", fee_basis().alias("basis")
    )


def control_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operation's expected fee, actual fee and control status."""
    return Dataset(spark, data_dir).control


def deviation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ten summary measures by region and branch, ranked by potential loss."""
    return summaries.ranked_summary(
        control_table(spark, data_dir), ["region", "branch_id"]
    )


def summary_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deviations by product, highest potential loss first."""
    return _summarize_and_sort(control_table(spark, data_dir), ["product_type"])


def summary_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deviations by channel, highest potential loss first."""
    return _summarize_and_sort(control_table(spark, data_dir), ["channel"])


def summary_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deviations by client segment, highest potential loss first."""
    return _summarize_and_sort(control_table(spark, data_dir), ["client_segment"])


def summary_by_product_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deviations by product and channel, highest potential loss first."""
    return _summarize_and_sort(
        control_table(spark, data_dir), ["product_type", "channel"]
    )


def top_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the review queue of the top 100 deviations by priority amount."""
    return summaries.build_review_queue(control_table(spark, data_dir))


def priority_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all operations in review order, with a running total of the priority amount."""
    return summaries.priority_ranking(control_table(spark, data_dir))


def _summarize_and_sort(control: DataFrame, by: list[str]) -> DataFrame:
    return summaries.summarize(control, by).orderBy(summaries.summary_order(by))
