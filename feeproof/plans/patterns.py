"""Queries for deviation trends and patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feeproof.analytics import patterns, trends
from feeproof.plans.dataset import Dataset


def monthly_loss_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deviations and potential loss by product and month."""
    return trends.calculate_monthly_trend(Dataset(spark, data_dir).control)


def deviation_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a product's deviations spike above its trailing baseline."""
    return trends.detect_spikes(Dataset(spark, data_dir).control)


def deviation_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points (sustained shifts) in each product's deviation rate."""
    return trends.detect_change_points(Dataset(spark, data_dir).control)


def deviation_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of subtotals over product, channel, segment and region."""
    return patterns.cube(Dataset(spark, data_dir).control)


def deviation_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of operation type, channel, segment, branch and month with elevated deviation rates."""
    return patterns.find_hotspots(Dataset(spark, data_dir).control)


def linked_deviation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each deviation to a group of related deviations to investigate together."""
    return patterns.group_linked_deviations(Dataset(spark, data_dir).control)
