"""Customer-level billing error queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feeproof.analytics import customers
from feeproof.plans.dataset import Dataset
from feeproof.sources.parquet import publish
from feeproof.sources.scratch import new_scratch_path


def customer_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each operation with its customer's current segment, region and branch."""
    data = Dataset(spark, data_dir)
    return customers.enrich_operations(data.operations, data.customers)


def customer_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the refund owed to each customer and return the stored result."""
    data = Dataset(spark, data_dir)
    return publish(
        customers.refunds(data.control, data.customers),
        new_scratch_path(spark, "refunds"),
    )


def customer_loss_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated undercharge losses are across customers."""
    return customers.calculate_loss_concentration(Dataset(spark, data_dir).control)


def customer_trailing_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deviation with its customer's metrics for the previous 90 days."""
    return customers.add_trailing_metrics(Dataset(spark, data_dir).control)


def deviation_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive billing errors per customer."""
    return customers.find_deviation_streaks(Dataset(spark, data_dir).control)
