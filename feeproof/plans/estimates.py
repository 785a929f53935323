"""Sampling and approximate aggregation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feeproof.analytics import sampling, sketches
from feeproof.plans.dataset import Dataset
from feeproof.sources.parquet import publish
from feeproof.sources.scratch import new_scratch_path


def monetary_unit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monetary unit audit sample of charges, weighted by fee."""
    return sampling.monetary_unit_sample(Dataset(spark, data_dir).charges)


def spot_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample 1.5% of the operations that passed the fee control, stratified by product and segment."""
    return sampling.sample_passed_operations(Dataset(spark, data_dir).control)


def sampled_deviation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's deviation rate from a 5% random sample of its operations."""
    dataset = Dataset(spark, data_dir)
    return sampling.estimate_deviation_rates(
        dataset.operations, dataset.rules, dataset.charges
    )


def approx_affected_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct affected customers per month and trailing year from stored monthly sketches."""
    monthly_sketches = sketches.build_customer_sketches(
        Dataset(spark, data_dir).control
    )
    return sketches.affected_customers(
        publish(monthly_sketches, new_scratch_path(spark, "sketches"))
    )


def approx_deviation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of deviation amounts for setting review thresholds."""
    return sketches.estimate_deviation_quantiles(Dataset(spark, data_dir).control)


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers that account for at least 1% of a product's deviations."""
    return sketches.find_frequent_customers(Dataset(spark, data_dir).control)
