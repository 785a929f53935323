"""Queries for manual review metrics, queues and case files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feeproof.analytics import reviews
from feeproof.plans.dataset import Dataset
from feeproof.sources.parquet import publish
from feeproof.sources.scratch import new_scratch_path


def control_review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the fee control's precision and recall against manual review outcomes."""
    dataset = Dataset(spark, data_dir)
    return reviews.calculate_review_agreement(dataset.control, dataset.incidents)


def overturned_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operations whose latest review outcome differs from the first."""
    return reviews.find_overturned_reviews(Dataset(spark, data_dir).incidents)


def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the daily count and amount of deviations awaiting review."""
    dataset = Dataset(spark, data_dir)
    return reviews.calculate_review_backlog(dataset.control, dataset.incidents)


def review_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate review latency in days by product and issue type."""
    dataset = Dataset(spark, data_dir)
    return reviews.calculate_review_latency(dataset.incidents, dataset.operations)


def branch_review_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each branch's 20 largest open cases, partitioned by branch, and read them back."""
    dataset = Dataset(spark, data_dir)
    queues = reviews.build_branch_review_queues(
        dataset.control, dataset.adjustments, dataset.incidents
    )
    return publish(queues, new_scratch_path(spark, "queues"), split_by="branch_id")


def case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one case record per deviation for investigators and read the records back."""
    dataset = Dataset(spark, data_dir)
    case_records = reviews.case_files(
        dataset.matched, dataset.customers, dataset.adjustments, dataset.incidents
    )
    return publish(case_records, new_scratch_path(spark, "case_files"))
